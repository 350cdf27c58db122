"""Detect benchmark contamination in training documents, allowing for token substitutions.

A spaced seed hashes the tokens at a mask's ``#`` positions and skips its ``-`` positions. Document
seeds are joined to benchmark seeds to generate candidates, which are then verified token by token.
The masks are validated to be lossless: every overlap matches at least one of them.

Tokens are alphanumeric runs in the lowercased text, indexed from 0. This module uses only built-in
Spark functions.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tripmart.llm.rows import row_key, filter_by_keys, sanitised_text
from tripmart.operators.frames import broadcast_if_small
from tripmart.session import scratch_table

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Split texts into blocks before exploding, so per-position rows do not carry the full text.
_BLOCK_TOKENS = 256


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapConfig:
    """Match ``window`` consecutive benchmark tokens with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full. Items shorter than every mask
    are too short to indicate contamination and never match.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##--##--##", "#-#-#-#-#-#", "########")

    def __post_init__(self):
        if not self.masks or any(
            "#" not in mask or set(mask) - {"#", "-"} for mask in self.masks
        ):
            raise ValueError("Each mask must consist of # and -, with at least one #.")
        placements = [
            {shift + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks miss a window whose tokens {mismatches} are changed."
                )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Report benchmark overlaps, with one output row per row of ``docs``.

    - ``doc_id`` and a ``contaminated`` flag.
    - ``overlaps``: one entry per alignment with a benchmark item, in text order. Document tokens
      from ``start`` to ``end`` (exclusive) align with those of ``item_id`` starting at
      ``item_start``, with ``substitutions`` mismatches.
    - ``matched_tokens``: the maximum number of matching tokens in any overlap, or 0.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Null and empty texts never match. Ids
    may be null, duplicate documents get identical results, and benchmark items are deduplicated.
    Texts are not truncated, either input may be empty, and other columns are ignored.
    """
    overlap = struct("start", "end", "item_id", "item_start", "substitutions")
    n_matched = col("end") - col("start") - col("substitutions")
    overlaps_by_doc = (
        _find_overlaps(docs, benchmark, config)
        .groupBy("key")
        .agg(
            sort_array(collect_set(overlap)).alias("overlaps"),
            F.max(n_matched).alias("matched"),
        )
    )
    return (
        docs.select(row_key().alias("key"))
        .join(scratch_table(overlaps_by_doc, "overlaps"), "key", "left")
        .select(
            "key.doc_id",
            isnotnull("overlaps").alias("contaminated"),
            zeroifnull("matched").alias("matched_tokens"),
            coalesce("overlaps", array()).alias("overlaps"),
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``contamination_report`` would flag and return the rest unchanged."""
    contaminated_keys = _find_overlaps(docs, benchmark, config).select("key").distinct()
    return filter_by_keys(
        docs, scratch_table(contaminated_keys, "contaminated"), "anti"
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    docs = docs.select("doc_id", "text")
    item_key = struct("item_id", xxhash64(sanitised_text()).alias("text_hash")).alias(
        "item"
    )
    items = benchmark.select("item_id", "text").distinct().select(item_key, _tokenise())
    candidates = scratch_table(_find_candidates(docs, items, config), "candidates")

    # Slice each candidate's tokens before exploding to avoid copying the full text per candidate.
    candidates_with_tokens = transform(
        "candidates",
        lambda span: span.withField(
            "own", F.slice("tokens", span.start + 1, span.length)
        ),
    )
    aligned = (
        filter_by_keys(docs, candidates, "semi")
        .select(row_key().alias("key"), "text")
        .distinct()
        .join(candidates, "key")
        .select("key", "candidates", _tokenise())
        .select("key", inline(candidates_with_tokens))
        .join(items, "item")
        .withColumn("theirs", F.slice("tokens", col("item_start") + 1, size("own")))
    )
    return _verify(aligned, config)


def _find_candidates(
    docs: DataFrame, items: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return candidate spans covering all possible overlaps for each document with a seed hit."""
    item_seeds = _seeds(items, "item", config).select("seed", "item.*", "position")
    item_seeds = scratch_table(
        item_seeds.withColumnRenamed("position", "at"), "benchmark_seeds"
    )
    shift = col("shift")
    item_start = greatest(F.min("at") - config.window + 1, -shift, lit(0))
    span = struct(
        "item",
        (item_start + shift).alias("start"),
        item_start.alias("item_start"),
        (F.max("at") + config.window - item_start).alias("length"),
    )
    return (
        _seeds(docs.select(row_key().alias("key"), _tokenise()), "key", config)
        .join(broadcast_if_small(item_seeds), "seed")
        .withColumn("item", struct("item_id", "text_hash"))
        .withColumn("shift", col("position") - col("at"))
        .groupBy("key", "item", "shift")
        .agg(span.alias("stretch"))
        .groupBy("key")
        .agg(collect_list("stretch").alias("candidates"))
    )


def _seeds(texts: DataFrame, key: str, config: OverlapConfig) -> DataFrame:
    """Compute a ``seed`` hash for each mask at every ``position`` where the mask fits."""
    slice_length = _BLOCK_TOKENS + max(map(len, config.masks)) - 1
    starts = sequence(lit(0), size("hashes"), lit(_BLOCK_TOKENS))
    blocks = transform(starts, lambda start: F.slice("hashes", start + 1, slice_length))
    block, index = col("block"), col("step")
    indices = sequence(lit(0), least(size(block), lit(_BLOCK_TOKENS - 1)))
    seeds = [
        when(
            index + len(mask) <= size(block),
            xxhash64(
                lit(mask_id),
                *(get(block, index + offset) for offset in _get_mask_offsets(mask)),
            ),
        )
        for mask_id, mask in enumerate(config.masks)
    ]
    position = col("block_no") * _BLOCK_TOKENS + index
    return (
        texts.select(
            key, transform("tokens", lambda token: xxhash64(token)).alias("hashes")
        )
        .select(key, posexplode(blocks).alias("block_no", "block"))
        .withColumn("step", explode(indices))
        .select(key, position.alias("position"), explode(array(*seeds)).alias("seed"))
        .filter(isnotnull("seed"))
    )


def _verify(aligned: DataFrame, config: OverlapConfig) -> DataFrame:
    """Compare document (``own``) and benchmark (``theirs``) tokens to verify each candidate.

    The result spans the first to the last valid run. A run starts after a mismatch and ends before
    the mismatch that would exceed the substitution limit. It is valid if it is at least one window
    long.
    """
    window = least(size("tokens"), lit(config.window))
    max_mismatches = when(window < config.window, 0).otherwise(config.substitutions)
    mismatches = transform("theirs", lambda token, i: when(token != get("own", i), i))
    boundaries = concat(
        lit([-1]), "changed", array_repeat(size("theirs"), max_mismatches + 1)
    )
    runs = zip_with(
        boundaries,
        F.slice(boundaries, max_mismatches + 2, size(boundaries)),
        lambda before, after: struct(
            (before + 1).alias("first"), (after - 1).alias("last")
        ),
    )
    valid_runs = F.filter(runs, lambda run: run.last - run.first + 1 >= window)
    span_positions = sequence(array_min("good.first"), array_max("good.last"))
    matches_or_empty = array_compact(array(array_except(span_positions, "changed")))
    start = array_min("equal")
    end = array_max("equal") + 1
    return (
        aligned.withColumn("changed", array_compact(mismatches))
        .withColumn("good", valid_runs)
        # Explode instead of filtering: predicate pushdown would recompute these columns.
        .withColumn("equal", explode(matches_or_empty))
        .select(
            "key",
            (col("start") + start).alias("start"),
            (col("start") + end).alias("end"),
            "item.item_id",
            (col("item_start") + start).alias("item_start"),
            (end - start - size("equal")).alias("substitutions"),
        )
    )


def _tokenise() -> Column:
    return regexp_extract_all(lower(sanitised_text()), lit(TOKEN_PATTERN), 0).alias(
        "tokens"
    )
