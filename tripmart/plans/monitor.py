"""Monitoring job: publish seven views on credits, cost, query health, storage and freshness."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tripmart.functions.sql import as_of_or_now
from tripmart.operators import monitoring_views as views
from tripmart.operators.frames import union_all
from tripmart.plans.layers import LAYERS, load_cleaning_rules
from tripmart.session import run_in_parallel
from tripmart.sources.dataset import get_table_relation
from tripmart.sources.warehouse import Warehouse

MONITORING_LAYER = "monitoring"

# View of row counts per stored layer, used by ``load_freshness``. It does not depend on the logs.
LAYER_ROWS = f"{MONITORING_LAYER}.layer_rows"

# Maps each source placeholder in the view SQL to its input table.
_LOG_TABLES = {
    "metering": "warehouse_metering",
    "query_log": "query_history",
    "storage": "storage_usage",
    "table_metadata": "table_metadata",
}


def publish_layer_rows(warehouse: Warehouse) -> None:
    """Publish ``LAYER_ROWS`` over the existing layers. Later builds add new layers to it."""
    table_names = _catalog_names(warehouse)
    layers = [
        name
        for name in views.LAYER_COUNT_COLUMNS
        if warehouse.has(LAYERS[name].address)
    ]
    warehouse.publish_view(
        LAYER_ROWS, views.stored_layer_sizes(layers).format(**table_names)
    )


def publish_monitoring(
    warehouse: Warehouse,
    logs_dir: str,
    as_of: datetime | None = None,
    implied_sizes: bool = False,
) -> list[str]:
    """Create or replace the views over the logs in ``logs_dir`` and return their names.

    The views are not materialized: each read uses the current logs and, unless ``as_of`` is set,
    the current time. The freshness view reports stored row counts, with null for layers never
    built. With ``implied_sizes``, it reports the counts derived from the raw table instead.
    """
    now = as_of_or_now(as_of)
    if implied_sizes:
        layer_sizes_sql = views.implied_layer_sizes(load_cleaning_rules(warehouse))
    else:
        publish_layer_rows(warehouse)
        layer_sizes_sql = f"SELECT * FROM {warehouse.catalog_name(LAYER_ROWS)}"
    sql_templates = {
        "credits_daily": views.credits_daily(now),
        "cost_month": views.cost_month(now),
        "queries_health": views.queries_health(now),
        "slowest_queries": views.slowest_queries(now),
        "failed_queries": views.failed_queries(now),
        "storage_recent": views.storage_recent(now),
        "load_freshness": views.load_freshness(now, layer_sizes_sql),
    }
    sources = _catalog_names(warehouse)
    for source, table in _LOG_TABLES.items():
        sources[source] = get_table_relation(warehouse.spark, logs_dir, table)

    def publish(name: str) -> None:
        warehouse.publish_view(
            f"{MONITORING_LAYER}.{name}", sql_templates[name].format(**sources)
        )

    return list(run_in_parallel(warehouse.spark, publish, sql_templates))


def count_view_rows(warehouse: Warehouse, view_names: list[str]) -> DataFrame:
    """Return the current row count of each named monitoring view."""

    def count_rows(name: str) -> DataFrame:
        df = warehouse.read(f"{MONITORING_LAYER}.{name}")
        return df.agg(lit(name).alias("view_name"), count("*").alias("row_count"))

    return union_all(run_in_parallel(warehouse.spark, count_rows, view_names).values())


def _catalog_names(warehouse: Warehouse) -> dict[str, str]:
    return {
        name: warehouse.catalog_name(layer.address) for name, layer in LAYERS.items()
    }
