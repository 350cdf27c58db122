"""CLI entry point. Each command runs one job and exits with 1 if an error-level check fails."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart import __doc__ as description
from tripmart.operators.checks import ERROR, PASS, DataCheckError, run_checks
from tripmart.operators.cleaning import CleaningRules
from tripmart.operators.marts import fact_trips
from tripmart.operators.profiling import load_control_totals
from tripmart.operators.sampling import dev_sample
from tripmart.plans import build as building
from tripmart.plans import upkeep as tidying
from tripmart.plans.layers import (
    DEV_SAMPLE,
    FACT_TRIPS,
    LAYERS,
    open_warehouse,
    publish_quarantine,
    read_published_layers,
    get_or_create_raw_table,
    load_cleaning_rules,
)
from tripmart.plans.monitor import LAYER_ROWS, MONITORING_LAYER, publish_monitoring
from tripmart.plans.profile import profile_months
from tripmart.plans.report import write_report
from tripmart.plans.suite import SUITE
from tripmart.queries.catalog import all_queries
from tripmart.session import build_session, checkpoint
from tripmart.sources.lookup import load_lookup, read_lookup_csv
from tripmart.sources.warehouse import Warehouse
from tripmart.streaming.jobs import (
    JOB_SOURCE_TABLES,
    start_raw_table_refresh,
    start_job,
)

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace


def run(args: Arguments) -> None:
    """Load new landing files, then rebuild and check every layer."""
    warehouse = _open_warehouse(args)
    zones_df = read_lookup_csv(warehouse.spark, args.zones)
    rules = _resolve_cleaning_rules(args, warehouse)
    result = building.full_run(
        warehouse, args.landing, zones_df, SUITE, rules, args.incremental
    )
    _report_result(args, result.summary(), result)


def refresh(args: Arguments) -> None:
    """Load and build incrementally, then show the actual row count of each layer."""
    warehouse = _open_warehouse(args)
    result = building.refresh(
        warehouse, args.landing, read_lookup_csv(warehouse.spark, args.zones)
    )
    _report_result(args, warehouse.read(LAYER_ROWS), result)


def load(args: Arguments) -> None:
    """Append new landing files to the raw table, skipping those already loaded."""
    raw_table = get_or_create_raw_table(_open_warehouse(args))
    raw_table.load_new_files(args.landing)
    _show(args, load_control_totals(raw_table.read()))


def lookup(args: Arguments) -> None:
    """Replace the zone lookup, unless the file is malformed or has duplicate ids."""
    load_lookup(_open_warehouse(args).table(LAYERS["lookup"].address), args.zones)


def reset(args: Arguments) -> None:
    """Truncate the raw table and clear its load history."""
    get_or_create_raw_table(_open_warehouse(args)).reset()


def build(args: Arguments) -> None:
    """Rebuild and check every layer from the current raw table."""
    warehouse = _open_warehouse(args)
    zones_df = read_lookup_csv(warehouse.spark, args.zones)
    rules = _resolve_cleaning_rules(args, warehouse)
    result = building.build_layers(warehouse, zones_df, SUITE, rules, args.incremental)
    _report_result(args, result.summary(), result)


def check(args: Arguments) -> None:
    """Run the data checks on the published layers and list those that don't pass."""
    layers = read_published_layers(_open_warehouse(args))
    results_df = checkpoint(run_checks(layers, {name: SUITE[name] for name in layers}))
    _show(args, results_df.filter(results_df.status != PASS))
    if error_count := results_df.filter(results_df.status == ERROR).count():
        raise DataCheckError(f"{error_count} checks failed.")


def report(args: Arguments) -> None:
    """Write the analysis report tables from the published layers."""
    warehouse = _open_warehouse(args)
    layers = {name: warehouse.read(layer.address) for name, layer in LAYERS.items()}
    kpi_df = write_report(warehouse, layers)["headline_figures"]
    _show(args, kpi_df.orderBy("kpi", "position", "item"))


def facts(args: Arguments) -> None:
    """Publish the trip fact table: every clean trip, enriched with zone names."""
    warehouse = _open_warehouse(args)
    trips_df, zones_df = (
        warehouse.read(LAYERS[name].address) for name in ("metrics", "lookup")
    )
    warehouse.publish_table(FACT_TRIPS, fact_trips(trips_df, zones_df))


def quarantine(args: Arguments) -> None:
    """Publish the raw rows rejected by cleaning, and count them by rejection reasons."""
    _show(args, publish_quarantine(_open_warehouse(args)).groupBy("reasons").count())


def sample(args: Arguments) -> None:
    """Publish a deterministic sample of raw rows for development."""
    warehouse = _open_warehouse(args)
    raw_df = warehouse.read(LAYERS["raw"].address)
    warehouse.publish_table(
        DEV_SAMPLE, dev_sample(raw_df, args.fraction, load_cleaning_rules(warehouse))
    )


def profile(args: Arguments) -> None:
    """Profile the data quality of monthly landing files without loading them."""
    sections = profile_months(_open_warehouse(args), args.landing, args.months)
    _show(args, sections["overview"].orderBy("source_month"))


def monitor(args: Arguments) -> None:
    """Publish and show the monitoring views over the usage logs."""
    warehouse = _open_warehouse(args)
    for name in publish_monitoring(warehouse, args.logs, args.as_of):
        print(name)
        _show(args, warehouse.read(f"{MONITORING_LAYER}.{name}"))


def stream(args: Arguments) -> None:
    """Stream updates into a live-layer table from the raw table, or from a table in --data."""
    if args.data:
        start_job(_open_warehouse(args), args.job, args.data, args.interval).drain()
    else:
        start_raw_table_refresh(_open_warehouse(args), args.job, args.interval).drain()


def sql(args: Arguments) -> None:
    """Run a Spark SQL statement on the warehouse's tables."""
    _show(args, _open_warehouse(args).spark.sql(args.statement))


def unused(args: Arguments) -> None:
    """List the data folders that no table references any more. Nothing is deleted."""
    for table in _open_warehouse(args).stored_tables().values():
        for folder in table.unused_folders():
            print(folder)


def upkeep(args: Arguments) -> None:
    """Compact small files, expire old versions, and list the folders that can then be deleted."""
    for folder in tidying.run_maintenance(_open_warehouse(args), args.keep):
        print(folder)


def query(args: Arguments) -> None:
    """Run a built-in query on a folder of input tables."""
    result_df = all_queries()[args.name](_get_session(args), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(args, result_df)


def queries(args: Arguments) -> None:
    """List the built-in queries."""
    for name, query_fn in sorted(all_queries().items()):
        print(f"{name:28}{_get_doc_summary(query_fn)}")


_OPTIONS = {
    "--warehouse": {"required": True, "help": "folder in which the tables are stored"},
    "--prefix": {
        "default": "trips",
        "help": "start of the names of the catalog schemas",
    },
    "--period": {
        "nargs": 2,
        "type": datetime.fromisoformat,
        "metavar": ("FROM", "BEFORE"),
        "help": "from now on, clean to these pickup times (at first: 2024 and 2025)",
    },
    "--max-mph": {
        "type": float,
        "help": "from now on, drop faster trips from the metrics; 0 turns that off, as at first",
    },
    "--keep": {
        "type": int,
        "default": tidying.DEFAULT_RETAINED_VERSIONS,
        "help": "versions to keep per table",
    },
    "--landing": {"required": True, "help": "folder of monthly trip files"},
    "--zones": {"required": True, "help": "CSV file of the zone lookup"},
    "--incremental": {
        "action": "store_true",
        "help": "add only new loads to the metrics table",
    },
    "--fraction": {
        "type": float,
        "default": 0.01,
        "help": "share of rows (default: 0.01)",
    },
    "--months": {"required": True, "nargs": "+", "metavar": "YYYY-MM"},
    "--logs": {"required": True, "help": "folder of the usage logs"},
    "--as-of": {"type": datetime.fromisoformat, "help": "time taken as the present"},
    "--data": {"help": "folder of input tables"},
    "--output": {"help": "new folder to write the whole result to, as Parquet"},
    "--interval": {
        "help": "such as '1 minute'; without it the job ends once it has caught up"
    },
    "statement": {},
    "job": {"choices": list(JOB_SOURCE_TABLES)},
    "name": {"choices": sorted(all_queries()), "metavar": "name"},
}

_WAREHOUSE_OPTIONS = ("--warehouse", "--prefix")
_BUILD_OPTIONS = (
    *_WAREHOUSE_OPTIONS,
    "--zones",
    "--incremental",
    "--period",
    "--max-mph",
)

_COMMANDS = {
    run: (*_BUILD_OPTIONS, "--landing"),
    refresh: (*_WAREHOUSE_OPTIONS, "--landing", "--zones"),
    load: (*_WAREHOUSE_OPTIONS, "--landing"),
    lookup: (*_WAREHOUSE_OPTIONS, "--zones"),
    reset: _WAREHOUSE_OPTIONS,
    build: _BUILD_OPTIONS,
    check: _WAREHOUSE_OPTIONS,
    report: _WAREHOUSE_OPTIONS,
    facts: _WAREHOUSE_OPTIONS,
    quarantine: _WAREHOUSE_OPTIONS,
    sample: (*_WAREHOUSE_OPTIONS, "--fraction"),
    profile: (*_WAREHOUSE_OPTIONS, "--landing", "--months"),
    monitor: (*_WAREHOUSE_OPTIONS, "--logs", "--as-of"),
    stream: (*_WAREHOUSE_OPTIONS, "job", "--data", "--interval"),
    sql: (*_WAREHOUSE_OPTIONS, "statement"),
    unused: _WAREHOUSE_OPTIONS,
    upkeep: (*_WAREHOUSE_OPTIONS, "--keep"),
    query: ("name", "--data", "--output"),
    queries: (),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    try:
        args.command(args)
    except DataCheckError as exc:
        logger.error("%s", exc)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmart", description=description)
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="most rows to print of a table"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        summary = _get_doc_summary(command)
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for option in options:
            extra_kwargs = (
                {"required": True} if (command, option) == (query, "--data") else {}
            )
            subparser.add_argument(option, **_OPTIONS[option], **extra_kwargs)
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_session(args: Arguments) -> SparkSession:
    return build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )


def _resolve_cleaning_rules(args: Arguments, warehouse: Warehouse) -> CleaningRules:
    """Return the current cleaning rules with any command-line overrides applied."""
    rules = load_cleaning_rules(warehouse)
    if args.period:
        rules = replace(rules, period_start=args.period[0], period_end=args.period[1])
    return (
        rules if args.max_mph is None else replace(rules, max_mph=args.max_mph or None)
    )


def _open_warehouse(args: Arguments) -> Warehouse:
    return open_warehouse(_get_session(args), args.warehouse, args.prefix)


def _show(args: Arguments, df: DataFrame) -> None:
    df.show(args.rows, truncate=60)


def _report_result(
    args: Arguments, summary_df: DataFrame, result: building.BuildResult
) -> None:
    _show(args, summary_df)
    result.raise_on_error()
