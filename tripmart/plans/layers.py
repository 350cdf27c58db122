"""The seven layers from raw data to marts, with their table addresses and dependencies."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from tripmart.functions import money
from tripmart.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_trips,
    clean_trips_view,
    rejected_trips,
)
from tripmart.operators.frames import union_all
from tripmart.operators.marts import build_all_marts
from tripmart.operators.metrics import metrics_from_raw
from tripmart.sources.files import Folder
from tripmart.sources.raw import RawTable
from tripmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Layer:
    """A layer's table address, dependencies, and optional revenue and trip count columns."""

    address: str
    depends_on: tuple[str, ...] = ()
    revenue: str | None = None
    trips: str | None = None


LAYERS = {
    "raw": Layer("raw.raw_trips", revenue="total_amount"),
    "lookup": Layer("staging.taxi_zones"),
    "staging": Layer("staging.clean_trips", ("raw",), "total_amount"),
    "metrics": Layer("staging.trip_metrics", ("staging",), "total_amount"),
    "daily": Layer("final.daily_summary", ("metrics",), "total_revenue", "trip_count"),
    "hourly": Layer("final.hourly_patterns", ("metrics",), trips="trip_count"),
    "zone": Layer(
        "final.zone_analysis", ("metrics", "lookup"), "total_revenue", "total_trips"
    ),
}

# Tables published on demand, outside the regular build.
FACT_TRIPS = "final.fact_trips"
REJECTED_TRIPS = "quarantine.rejected_trips"
DEV_SAMPLE = "sandbox.dev_sample"


def open_warehouse(spark: SparkSession, root: str, prefix: str = "trips") -> Warehouse:
    """Open or initialize the warehouse at ``root`` and register it in the session's catalog.

    Existing data is unchanged, and the staging view keeps the rules it was last published with.
    """
    warehouse = Warehouse(spark, root, prefix)
    warehouse.register_tables()
    if not warehouse.has(LAYERS["raw"].address):
        get_or_create_raw_table(warehouse)
    if not warehouse.has(LAYERS["staging"].address):
        publish_staging(warehouse)
    return warehouse


def create_layers(warehouse: Warehouse) -> None:
    """Create the raw, staging and final schemas if they do not exist."""
    for layer in LAYERS.values():
        warehouse.create_layer(layer.address.partition(".")[0])


def get_or_create_raw_table(warehouse: Warehouse) -> RawTable:
    """Return the warehouse's raw table, creating it if it does not exist."""
    return RawTable(warehouse.table(LAYERS["raw"].address))


def load_cleaning_rules(warehouse: Warehouse) -> CleaningRules:
    """Load the latest cleaning rules stored for staging, falling back to the defaults."""
    folder = _rules_folder(warehouse)
    if latest_file := folder.last_name("*.json"):
        return CleaningRules.from_record(json.loads(folder.read_text(latest_file)))
    return DEFAULT_RULES


def publish_staging(
    warehouse: Warehouse, rules: CleaningRules | None = None
) -> DataFrame:
    """Publish the clean trips as a view over the raw table and return it as a DataFrame.

    If provided, ``rules`` are stored in the warehouse and stay active until replaced.
    """
    active_rules = load_cleaning_rules(warehouse)
    rules = rules or active_rules
    if rules != active_rules:
        folder = _rules_folder(warehouse)
        file_name = f"{len(folder.names('*.json')) + 1:06d}.json"
        folder.create_text(file_name, json.dumps(rules.as_record()))
    raw = LAYERS["raw"].address
    staging = LAYERS["staging"].address
    warehouse.publish_view(
        staging, clean_trips_view(warehouse.catalog_name(raw), rules)
    )
    return warehouse.read(staging)


def publish_quarantine(warehouse: Warehouse) -> DataFrame:
    """Publish the raw rows rejected by the active cleaning rules and return the stored table."""
    rejected = rejected_trips(
        warehouse.read(LAYERS["raw"].address), load_cleaning_rules(warehouse)
    )
    return warehouse.publish_table(REJECTED_TRIPS, rejected)


def derive_layers(
    raw: DataFrame, zones: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Derive every layer's DataFrame from ``raw`` without publishing anything."""
    staging = clean_trips(raw, rules)
    metrics = metrics_from_raw(raw, rules)
    marts = build_all_marts(metrics, zones)
    return {
        "raw": raw,
        "lookup": zones,
        "staging": staging,
        "metrics": metrics,
        **marts._asdict(),
    }


def read_published_layers(
    warehouse: Warehouse, names: Iterable[str] = LAYERS
) -> dict[str, DataFrame]:
    """Read the named layers, skipping any that do not exist in the warehouse."""
    addresses = {name: LAYERS[name].address for name in names}
    return {
        name: warehouse.read(addr)
        for name, addr in addresses.items()
        if warehouse.has(addr)
    }


def layer_sizes(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, trip count and revenue of each layer.

    Trip counts and revenue must reconcile across staging and all downstream layers.
    """

    def compute_size(name: str) -> DataFrame:
        layer = LAYERS[name]
        return layers[name].agg(
            lit(name).alias("layer"),
            count("*").alias("row_count"),
            (zeroifnull(F.sum(layer.trips)) if layer.trips else count("*")).alias(
                "trip_count"
            ),
            money.sum_of_sums(layer.revenue or lit(None)).alias("total_revenue"),
        )

    return union_all(map(compute_size, layers))


def _rules_folder(warehouse: Warehouse) -> Folder:
    return Folder(
        warehouse.spark, f"{warehouse.location(LAYERS['staging'].address)}/rules"
    )
