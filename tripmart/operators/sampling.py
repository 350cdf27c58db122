"""Deterministic sampling for development."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tripmart.functions.sql import identifier
from tripmart.operators.cleaning import DEFAULT_RULES, CleaningRules
from tripmart.operators.frames import broadcast_if_small
from tripmart.session import checkpoint

# Rows with up to this many copies are preselected by hash alone; those with more need a lookup.
_DUPLICATE_COUNT_THRESHOLD = 4

# Maximum number of copies of one row that a task generates in a single block.
_REPEAT_BLOCK_SIZE = 10_000


def dev_sample(
    raw_df: DataFrame,
    fraction: float = 0.01,
    rules: CleaningRules = DEFAULT_RULES,
    seed: int = 0,
) -> DataFrame:
    """Sample raw rows, stratified by source file and an added ``is_clean`` validity flag."""
    flagged_df = raw_df.withColumn("is_clean", rules.passes())
    return stratified_sample(flagged_df, ["source_file", "is_clean"], fraction, seed)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Sample about ``fraction`` of each stratum, and at least one row, without replacement.

    Each row's contents are hashed to a value between 0 and 1 (``lot``), so the sample is stable
    across row orders and retries. Duplicate rows share a hash. To avoid selecting them
    all-or-nothing, ``ceil(copies * fraction - lot)`` copies are kept, which averages
    ``copies * fraction``. Counting duplicates shuffles only the hashes; full rows are shuffled only
    if they are candidates for the sample.
    """
    if not 0 < fraction <= 1:
        raise ValueError(
            f"The fraction must lie above 0 and not above 1, got {fraction}."
        )
    columns = list(map(identifier, df.columns))
    hashed_df = df.withColumns(
        {
            "stratum": xxhash64(*strata),
            "lot": shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53),
        }
    )
    sample_count = greatest(ceil(count("*") * fraction - col("lot")), "at_least")
    sampled_df = (
        hashed_df.join(
            broadcast_if_small(_find_extra_sample_candidates(hashed_df, fraction)),
            ["stratum", "lot"],
            "left",
        )
        .filter(
            (col("lot") < _DUPLICATE_COUNT_THRESHOLD * fraction) | isnotnull("at_least")
        )
        .groupBy(*columns, "lot", "at_least")
        .agg(sample_count.alias("taken"))
        .filter("taken > 0")
    )
    return _repeat_rows(sampled_df, "taken").select(*columns)


def _find_extra_sample_candidates(hashed_df: DataFrame, fraction: float) -> DataFrame:
    """Find the hashes that can be sampled even if they exceed the preselection threshold.

    These are each stratum's minimum hash and the hashes of heavily duplicated rows.
    """
    row_hash = col("lot")
    copy_count = col("count")
    frequent_hash = when(
        (copy_count > _DUPLICATE_COUNT_THRESHOLD) & (row_hash < copy_count * fraction),
        row_hash,
    )
    # All other hashes in a stratum fall into the null group, where only the minimum is kept.
    candidates = checkpoint(
        hashed_df.groupBy("stratum", "lot")
        .count()
        .groupBy("stratum", frequent_hash.alias("repeated"))
        .agg(F.min(row_hash).alias("lot"))
    )
    min_hashes = candidates.groupBy("stratum").agg(F.min(row_hash).alias("lowest"))
    min_sample_count = (row_hash == col("lowest")).cast("int").alias("at_least")
    return checkpoint(
        candidates.join(min_hashes, "stratum").select(
            "stratum", "lot", min_sample_count
        )
    )


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, rebalancing large counts in blocks to avoid skew."""
    block_starts = sequence(lit(1), count_col, lit(_REPEAT_BLOCK_SIZE))
    copy_numbers = sequence(
        "first_copy", least(count_col, col("first_copy") + (_REPEAT_BLOCK_SIZE - 1))
    )
    blocks = df.withColumn("first_copy", explode(block_starts)).hint("rebalance")
    return blocks.withColumn("copy_no", explode(copy_numbers))
