"""Tests that seed-based license matching finds every notice a brute-force span search finds."""

import random
from itertools import combinations

import pytest

from tests.comparing import collect_by_key, collect_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)
from tripmart.llm.licenses import NOTICES, LicenseNotice, LicenseScanner, scan_licenses


def edit_distance(first: str, second: str) -> int:
    row = range(len(second) + 1)
    for i, first_char in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (first_char != second_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def add_typos(phrase: str, n_edits: int, rng: random.Random) -> str:
    """The phrase with typing errors that are made up for the test."""
    for _ in range(n_edits):
        pos = rng.randrange(len(phrase) + 1)
        phrase = (
            phrase[:pos]
            + rng.choice(["", "e", "x", " "])
            + phrase[pos + rng.randrange(2) :]
        )
    return phrase


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_min_edit_distance_matches_brute_force_span_search(max_edits):
    phrase = "all rights reserved"
    rng = random.Random(max_edits)
    scanner = LicenseScanner([LicenseNotice("reserved", phrase, max_edits)])
    for _ in range(300):
        prefix, suffix = (rng.choice(["", " ", " so a ", " all "]) for _ in range(2))
        text = prefix + add_typos(phrase, rng.randrange(6), rng) + suffix
        words = text.split()
        spans = (
            " ".join(words[a:b]) for a, b in combinations(range(len(words) + 1), 2)
        )
        min_edits = min(edit_distance(phrase, span) for span in spans)
        _, matches = scanner.scan(text)
        assert [edits for _, _, edits, *_ in matches] == [min_edits] * (
            min_edits <= max_edits
        ), text
        for *_, start, end in matches:
            assert (
                edit_distance(phrase, " ".join(text[start:end].split())) == min_edits
            ), text


def test_notices_report_word_and_character_offsets(spark):
    # The misspellings are intentional.
    text = "Été: CC-BY-NC 4.0!\nGNU  Genral Public\tLicence; cc by. Not acc by, nor cc bye."
    (row,) = scan_licenses(make_documents_df(spark, [(1, text)])).collect()
    assert [(n.label, n.edits, n.word, text[n.start : n.end]) for n in row.notices] == [
        ("cc-by", 0, 1, "CC-BY"),
        ("cc-by-nc", 0, 1, "CC-BY-NC"),
        ("gpl", 2, 7, "Genral Public\tLicence"),
        ("cc-by", 0, 10, "cc by"),
    ]
    assert (row.n_words, row.licenses, row.score) == (
        18,
        ["cc-by", "cc-by-nc", "gpl"],
        1,
    )


def test_edits_lower_score_and_long_texts_are_fully_scanned(spark):
    texts = ["all rights reservd", f"{LONG_TEXT} MIT License", "cc by " * 2000]
    result_df = scan_licenses(make_documents_df(spark, enumerate(texts)))
    assert collect_by_key(
        result_df.selectExpr("*", "size(notices) AS n"), "doc_id", "n", "score"
    ) == {
        0: (1, pytest.approx(18 / 19)),
        1: (1, 1),
        2: (2000, 1),
    }


def test_reports_all_overlapping_exact_matches():
    _, matches = LicenseScanner([LicenseNotice("echo", "la la", 1)]).scan("la la la")
    assert [(edits, word_index) for _, _, edits, word_index, *_ in matches] == [
        (0, 0),
        (0, 1),
    ]


def test_edge_case_rows_have_no_notices(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "notices", "score", "licenses"
    )
    actual = collect_tuples(
        scan_licenses(docs), "notices", "licenses", "score", "label"
    )
    assert actual == [([], [], 0, "extra")] * len(EDGE_CASE_ROWS)
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("notices", [[], [*NOTICES, LicenseNotice("any", "ab", 2)]])
def test_rejects_notices_that_match_nothing_or_everything(notices):
    with pytest.raises(ValueError):
        LicenseScanner(notices)
