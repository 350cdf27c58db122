"""Main job: load files from the landing directory and rebuild each layer, subject to quality gates.

A build scans trips three times: once to validate raw and staging, once to write the metrics, and
once over the stored metrics to validate them and build all three marts.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Row

from tripmart.operators.checks import (
    ERROR,
    PASS,
    DataCheckError,
    RowCheck,
    Suite,
    run_checks,
    worst_status,
)
from tripmart.operators.cleaning import CleaningRules
from tripmart.operators.frames import create_small_dataframe
from tripmart.operators.marts import marts_from_totals
from tripmart.operators.metrics import metrics_from_raw
from tripmart.plans.incremental import Backlog, append_metrics, find_backlog
from tripmart.plans.layers import (
    LAYERS,
    create_layers,
    layer_sizes,
    publish_staging,
    get_or_create_raw_table,
    load_cleaning_rules,
)
from tripmart.plans.monitor import LAYER_ROWS, publish_layer_rows
from tripmart.plans.suite import SUITE
from tripmart.plans.tallies import (
    Tally,
    get_failure_predicates,
    tally_metrics,
    tally_raw_and_staging,
)
from tripmart.session import run_in_parallel
from tripmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SKIPPED = "skipped"

_CheckResult = Row("layer", "column_name", "kind", "failures", "status")


@dataclass(frozen=True)
class BuildResult:
    """The status of every layer, plus the DataFrames, failed checks and tallies of built layers."""

    statuses: dict[str, str] = field(default_factory=dict)
    layers: dict[str, DataFrame] = field(default_factory=dict)
    findings: dict[str, list[Row]] = field(default_factory=dict)
    tallies: dict[str, Tally] = field(default_factory=dict)

    @property
    def status(self) -> str:
        """The most severe status among the built layers."""
        return worst_status(self.statuses[name] for name in self.layers)

    @property
    def failed(self) -> bool:
        """Whether any layer failed a check of severity ``error``."""
        return self.status == ERROR

    def raise_on_error(self) -> None:
        """Raise ``DataCheckError`` if the build failed."""
        if self.failed:
            raise DataCheckError(
                f"The build stopped at failed checks: {self.statuses}."
            )

    def sizes(self) -> DataFrame:
        """Return ``layer_sizes`` for the published layers without rescanning the trips."""
        scanned = layer_sizes(
            {n: df for n, df in self.layers.items() if n not in self.tallies}
        )
        precomputed = [
            (name, tally.rows, tally.rows, tally.revenue)
            for name, tally in self.tallies.items()
            if name in self.layers
        ]
        schema = "layer STRING, row_count BIGINT, trip_count BIGINT, total_revenue DECIMAL(22,2)"
        return create_small_dataframe(
            scanned.sparkSession, precomputed, schema
        ).unionByName(scanned)

    def summary(self) -> DataFrame:
        """Return the status, row count and revenue of each layer."""
        sizes = self.sizes().drop("trip_count")
        statuses = create_small_dataframe(
            sizes.sparkSession, self.statuses.items(), "layer STRING, status STRING"
        )
        return statuses.join(sizes, "layer", "left")


def full_run(
    warehouse: Warehouse,
    landing_dir: str,
    zones: DataFrame,
    suite: Suite = SUITE,
    rules: CleaningRules | None = None,
    incremental: bool = False,
) -> BuildResult:
    """Load new files from ``landing_dir``, then rebuild and validate every layer.

    Each step publishes atomically, so the job is safe to rerun after an interruption.
    """
    create_layers(warehouse)
    get_or_create_raw_table(warehouse).load_new_files(landing_dir)
    return build_layers(warehouse, zones, suite, rules, incremental)


def refresh(warehouse: Warehouse, landing_dir: str, zones: DataFrame) -> BuildResult:
    """Run the recurring job: an incremental ``full_run`` monitored through ``LAYER_ROWS``.

    The view is published first, so it also reflects the state left by an interrupted run.
    """
    get_or_create_raw_table(warehouse)
    publish_layer_rows(warehouse)
    return full_run(warehouse, landing_dir, zones, incremental=True)


def build_layers(
    warehouse: Warehouse,
    zones: DataFrame,
    suite: Suite = SUITE,
    rules: CleaningRules | None = None,
    incremental: bool = False,
) -> BuildResult:
    """Rebuild the layers from the warehouse's raw table, validating each after it is built.

    An error skips downstream layers, which keep serving their last good data. Warnings do not
    block the build. Pass an empty ``suite`` to disable the quality gates. ``rules`` defaults to
    the rules stored in the warehouse. With ``incremental``, only raw rows added since the last
    incremental build are read.
    """
    builder = _LayerBuilder(
        warehouse, suite, rules or load_cleaning_rules(warehouse), incremental
    )
    builder.step(raw=builder.raw, lookup=lambda: builder.store("lookup", zones))
    builder.step(staging=lambda: publish_staging(warehouse, builder.rules))
    builder.step(metrics=builder.metrics)
    builder.step(**{name: builder.mart(name) for name in ("daily", "hourly", "zone")})
    return builder.result


class _LayerBuilder:
    """Publishes and validates the layers for a single build."""

    def __init__(
        self,
        warehouse: Warehouse,
        suite: Suite,
        rules: CleaningRules,
        incremental: bool,
    ):
        self.warehouse = warehouse
        self.suite = suite
        self.rules = rules
        self.result = BuildResult()
        self._totals: DataFrame | None = None
        self._backlog: Backlog | None = None
        if incremental:
            metrics, raw = (
                warehouse.table(LAYERS[name].address) for name in ("metrics", "raw")
            )
            self._backlog = find_backlog(metrics, raw, rules)
        self._is_monitored = warehouse.has(LAYER_ROWS)

    def step(self, **publishers: Callable[[], DataFrame]) -> None:
        """Publish and validate independent layers in parallel, skipping any blocked upstream."""

        def publish_and_check(name: str) -> tuple[DataFrame, list[Row]]:
            df = publishers[name]()
            return df, self._findings(name, df)

        result = self.result
        names = filter(self._gate_is_open, publishers)
        built_layers = run_in_parallel(self.warehouse.spark, publish_and_check, names)
        result.statuses.update(dict.fromkeys(publishers, SKIPPED))
        for name, (df, failed_checks) in built_layers.items():
            result.layers[name], result.findings[name] = df, failed_checks
            result.statuses[name] = worst_status(
                check.status for check in failed_checks
            )
            _log_check_failures(failed_checks)
        if built_layers and self._is_monitored:
            publish_layer_rows(self.warehouse)

    def raw(self) -> DataFrame:
        """Tally raw and staging, scanning only new rows if the previous tallies can be reused."""
        raw_df = scan_df = self.warehouse.read(LAYERS["raw"].address)
        prior_tallies = self._carried_tallies()
        if self._backlog:
            scan_df = self._backlog.rows if prior_tallies else self._backlog.all_rows
        for name, tally in tally_raw_and_staging(
            scan_df, self.suite, self.rules
        ).items():
            self.result.tallies[name] = (
                tally + prior_tallies[name] if prior_tallies else tally
            )
        return raw_df

    def metrics(self) -> DataFrame:
        """Write the metrics, then scan them once to compute their tally and the mart totals."""
        if self._backlog:
            tallies = {
                name: asdict(tally) for name, tally in self.result.tallies.items()
            }
            df = append_metrics(self._backlog, tallies=tallies)
        else:
            df = self.store(
                "metrics", metrics_from_raw(self.result.layers["raw"], self.rules)
            )
        self.result.tallies["metrics"], self._totals = tally_metrics(df, self.suite)
        return df

    def mart(self, name: str) -> Callable[[], DataFrame]:
        """Return a callable that publishes the named mart from the totals."""

        def publish() -> DataFrame:
            marts = marts_from_totals(self._totals, self.result.layers["lookup"])
            return self.store(name, getattr(marts, name))

        return publish

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a layer's table."""
        return self.warehouse.publish_table(LAYERS[name].address, df)

    def _gate_is_open(self, name: str) -> bool:
        dependencies = LAYERS[name].depends_on
        return all(
            self.result.statuses[dep] not in (ERROR, SKIPPED) for dep in dependencies
        )

    def _carried_tallies(self) -> dict[str, Tally]:
        stored_tallies = (
            self._backlog.base.progress.get("tallies", {}) if self._backlog else {}
        )
        prior_tallies = {
            name: Tally(**fields) for name, fields in stored_tallies.items()
        }
        covers_all_checks = all(
            tally.offenders.keys()
            >= set(get_failure_predicates(self.suite.get(name, ())))
            for name, tally in prior_tallies.items()
        )
        return prior_tallies if covers_all_checks else {}

    def _findings(self, name: str, df: DataFrame) -> list[Row]:
        """Return the layer's failed checks. Those evaluated from its tally count failing rows."""
        tally = self.result.tallies.get(name)
        failed_checks = []
        remaining_checks = []
        for check in self.suite.get(name, ()):
            if not (tally and isinstance(check, RowCheck)):
                remaining_checks.append(check)
            elif failures := tally.offenders[check.offends]:
                failed_checks.append(
                    _CheckResult(
                        name, check.column, check.kind, failures, check.severity
                    )
                )
        if remaining_checks:
            results = run_checks(
                {**self.result.layers, name: df}, {name: remaining_checks}
            ).collect()
            failed_checks += [result for result in results if result.status != PASS]
        return failed_checks


def _log_check_failures(failed_checks: Sequence[Row]) -> None:
    for layer, column, kind, failures, status in failed_checks:
        level = logging.ERROR if status == ERROR else logging.WARNING
        logger.log(level, "%s.%s fails %s: %d", layer, column, kind, failures)
