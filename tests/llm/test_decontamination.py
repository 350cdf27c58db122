"""Tests that spaced-seed matching finds the same overlaps as a brute-force window comparison."""

import random
from itertools import combinations

import pytest

from tests.building import setting
from tests.comparing import collect_by_key, collect_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    with_conflicting_columns,
)
from tests.test_query_plans import get_query_plan
from tripmart.llm import decontamination
from tripmart.llm.decontamination import (
    OverlapConfig,
    contamination_report,
    decontaminate,
)
from tripmart.operators import frames
from tripmart.session import scratch_table

ITEM_TOKENS = [f"q{i}" for i in range(13)]


def make_benchmark_df(spark, *texts):
    return make_documents_df(spark, enumerate(texts)).withColumnRenamed(
        "doc_id", "item_id"
    )


def build_report(spark, texts, *items):
    return contamination_report(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, *items)
    )


def brute_force_overlaps(
    doc_tokens: list[str], item_tokens: list[str], item_id: int
) -> list[tuple]:
    overlaps = []
    for offset in range(-len(item_tokens), len(doc_tokens)):
        positions = range(
            max(0, -offset), min(len(item_tokens), len(doc_tokens) - offset)
        )
        matches = {
            pos for pos in positions if doc_tokens[pos + offset] == item_tokens[pos]
        }
        windows = [
            matches.intersection(range(pos, pos + 13)) for pos in positions[:-12]
        ]
        if covered := set().union(*(window for window in windows if len(window) >= 11)):
            span = range(min(covered), max(covered) + 1)
            mismatches = len(set(span) - matches)
            overlaps.append(
                (
                    span.start + offset,
                    span.stop + offset,
                    item_id,
                    span.start,
                    mismatches,
                )
            )
    return overlaps


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_LIMIT_BYTES, 0])
def test_overlaps_match_brute_force_search(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    rng = random.Random(3)
    items = [rng.choices("ab", k=size) for size in (13, 20, 300)]
    texts = [rng.choices("ab", k=size) for size in (12, 13, 14, 30, 255, 256, 257, 600)]
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        report = contamination_report(
            docs, make_benchmark_df(spark, *map(" ".join, items))
        )
        actual = collect_by_key(report, "doc_id", "overlaps")
    for doc_id, tokens in enumerate(texts):
        expected = [
            overlap
            for n, item in enumerate(items)
            for overlap in brute_force_overlaps(tokens, item, n)
        ]
        assert actual[doc_id] == sorted(expected)
    assert sum(map(len, actual.values())) > 100


def test_matching_tolerates_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if pos in positions else ITEM_TOKENS[pos] for pos in range(13))
        for positions in substitutions
    ]
    report = build_report(spark, texts, " ".join(ITEM_TOKENS))
    expected = {
        doc_id: len(positions) == 2 for doc_id, positions in enumerate(substitutions)
    }
    assert collect_by_key(report, "doc_id", "contaminated") == expected


def test_short_items_require_full_match_and_items_below_min_length_are_ignored(spark):
    short_item = "one two three four five six seven eight nine"
    texts = [
        f"So: {short_item.upper()}!",
        short_item.replace("nine", "ten"),
        "yes or no",
    ]
    report = build_report(spark, texts, short_item, texts[2])
    assert collect_by_key(report, "doc_id", "matched_tokens") == {0: 9, 1: 0, 2: 0}


def test_edge_case_rows_are_checked_independently(spark):
    leaked_text = ", ".join(ITEM_TOKENS)
    contaminated_rows = [
        (21, leaked_text),
        (None, leaked_text),
        (40, leaked_text),
        (40, leaked_text),
        (41, f"{LONG_TEXT} {leaked_text}"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows),
        "tokens",
        "item_id",
        "overlaps",
    )
    items = make_documents_df(
        spark, [(None, leaked_text), (None, leaked_text), (1, None), (2, "")]
    )
    items = items.withColumnRenamed("doc_id", "item_id")
    report = contamination_report(docs, with_conflicting_columns(items, "doc_id"))
    assert sort_rows(
        report.selectExpr("doc_id", "size(overlaps)").collect()
    ) == sort_rows(
        (doc_id, int((doc_id, text) in contaminated_rows))
        for doc_id, text in EDGE_CASE_ROWS + contaminated_rows
    )
    clean_df = decontaminate(docs, items)
    assert clean_df.columns == docs.columns
    assert sort_rows(collect_tuples(clean_df, "doc_id", "text")) == sort_rows(
        EDGE_CASE_ROWS
    )


def test_empty_tables_have_no_overlaps(spark):
    assert (
        contamination_report(
            make_documents_df(spark, []),
            make_benchmark_df(spark, " ".join(ITEM_TOKENS)),
        ).count()
        == 0
    )
    assert (
        decontaminate(
            make_documents_df(spark, [(1, " ".join(ITEM_TOKENS))]),
            make_benchmark_df(spark),
        ).count()
        == 1
    )


def test_plans_have_no_python_udfs_or_nested_loop_joins(spark, monkeypatch):
    plans = []

    def capture_plan_and_store(df, label):
        plans.append(get_query_plan(df))
        return scratch_table(df, label)

    monkeypatch.setattr(decontamination, "scratch_table", capture_plan_and_store)
    text = " ".join(ITEM_TOKENS)
    plans.append(get_query_plan(build_report(spark, [text], text)))
    assert not any(
        name in plan for plan in plans for name in ("Python", "Arrow", "NestedLoop")
    )


@pytest.mark.parametrize("masks", [("#######",), ("##--##--##",), ("#?#",), ()])
def test_rejects_masks_that_could_miss_an_overlap(masks):
    with pytest.raises(ValueError, match="mask"):
        OverlapConfig(masks=masks)
