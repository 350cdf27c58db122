"""Detect short licence notices in documents, using fuzzy matching to tolerate misspellings.

A phrase that allows k edits is split into k + 1 seeds, so any match contains at least one exact
seed. A single Aho-Corasick pass finds all seeds, and fuzzy matching runs only on a small window
around each hit. Texts and phrases are normalised to ASCII-lowercased words joined by single spaces.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    lit,
    transform,
)

from tripmart.llm.rows import with_batch_columns

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else 32 for byte in range(256)
).lower()

_SCHEMA = """n_words long, notices array<struct<
    label: string, phrase: string, edits: int, word: long, start: long, end: long>>"""


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a licence, with the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Common licence phrases. Short ones must match exactly, since one edit could name another licence.
NOTICES = (
    LicenseNotice("agpl", "affero general public license", 3),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("bsd", "bsd license"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc0", "cc0 1 0"),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("lgpl", "lesser general public license", 3),
    LicenseNotice("mit", "mit license"),
    LicenseNotice("mit", "under the mit license", 2),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "into the public domain", 2),
    LicenseNotice("reserved", "all rights reserved", 2),
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Scan each text for licence notices and add the following columns.

    - ``notices``: whole-word phrase matches in text order. Each has a ``label``, a ``phrase``, the
      minimum number of ``edits``, the index of its first ``word``, and ``start`` and ``end``
      offsets such that ``text[start:end]`` is the notice. When matches of the same phrase overlap,
      all exact matches are kept; otherwise the fewest edits take priority, then the earliest start.
    - ``licenses``: the sorted, distinct labels of those matches.
    - ``score``: the highest similarity (1 - edits / phrase length), or 0 if nothing matches.
    - ``n_words``: the word count.

    Null or empty texts have no words or notices, and texts are not truncated. All rows are
    preserved regardless of id, including duplicates. Empty input gives empty output, and existing
    columns with these names are overwritten.
    """
    scanner = LicenseScanner(notices)

    def scan_batch(texts: pa.Array) -> list[list]:
        return [
            list(column)
            for column in zip(*map(scanner.scan, texts.to_pylist()), strict=True)
        ]

    similarities = transform(
        "notices", lambda match: 1 - match.edits / F.length(match.phrase)
    )
    return with_batch_columns(docs, scan_batch, _SCHEMA).withColumns(
        {
            "licenses": array_sort(array_distinct("notices.label")),
            "score": coalesce(array_max(similarities), lit(0.0)),
        }
    )


class LicenseScanner:
    """Match licence notices using an Aho-Corasick seed index and fuzzy regex patterns."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        if not notices:
            raise ValueError("There must be a notice to look for.")
        self._notices = [
            LicenseNotice(n.label, _normalise(n.phrase), n.max_edits) for n in notices
        ]
        self._patterns = [_patterns(notice) for notice in self._notices]
        self._seeds = ahocorasick.Automaton()
        for notice_id, notice in enumerate(self._notices):
            length, n_seeds = len(notice.phrase), notice.max_edits + 1
            if length < n_seeds:
                raise ValueError(f"{notice} allows as many edits as it has characters.")
            for start, end in pairwise(
                length * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed = notice.phrase[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice_id, end)]
                )
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count and the licence notices found in ``text``."""
        normalised = _normalise(text)
        n_words = normalised.count(" ") + bool(normalised)
        matches = self._places(normalised)
        spans = [word.span() for word in _WORD.finditer(text)] if matches else []
        results, first_word, prev_start = [], 0, 0
        for start, end, notice_id, edits in sorted(matches):
            first_word = first_word + normalised.count(" ", prev_start, start)
            prev_start = start
            last_word = first_word + normalised.count(" ", start, end)
            notice = self._notices[notice_id]
            results.append(
                (
                    notice.label,
                    notice.phrase,
                    edits,
                    first_word,
                    spans[first_word][0],
                    spans[last_word][1],
                )
            )
        return n_words, results

    def _places(self, normalised: str) -> list[tuple[int, int, int, int]]:
        """Return verified ``(start, end, notice_id, edits)`` matches after resolving overlaps."""
        candidates = {
            (notice_id, last_index + 1 - seed_end)
            for last_index, entries in self._seeds.iter(normalised)
            for notice_id, seed_end in entries
        }
        verified = {
            match
            for candidate in candidates
            if (match := self._verify(normalised, *candidate))
        }
        matches, covered = [], set()
        for edits, start, end, notice_id in sorted(verified):
            positions = {(notice_id, position) for position in range(start, end)}
            if edits == 0 or covered.isdisjoint(positions):
                covered |= positions
                matches.append((start, end, notice_id, edits))
        return matches

    def _verify(
        self, normalised: str, notice_id: int, start: int
    ) -> tuple[int, int, int, int] | None:
        """Return the match with the fewest edits near the candidate offset ``start``, or None."""
        length = len(self._notices[notice_id].phrase)
        for edits, pattern in enumerate(self._patterns[notice_id]):
            low = max(start - edits - 1, -1)
            high = start + length + edits + 1
            window = (
                " " * (low < 0)
                + normalised[max(low, 0) : high]
                + " " * (high > len(normalised))
            )
            if match := pattern.search(window):
                return edits, low + match.start(), low + match.end(), notice_id
        return None


def _patterns(notice: LicenseNotice) -> list["regex.Pattern"]:
    """Compile a space-delimited phrase pattern for each edit distance from 0 to ``max_edits``."""
    phrase = regex.escape(notice.phrase)
    return [
        regex.compile(rf"(?<= )(?:{phrase}){{e<={edits}}}(?= )")
        for edits in range(notice.max_edits + 1)
    ]


def _normalise(text: str) -> str:
    return b" ".join(text.encode().translate(_NORMALISATION_TABLE).split()).decode()
