"""Re-Pair grammar compression of a sequence of ids (Larsson and Moffat, 2000).

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass replaces the
few thousand most frequent pairs at once, giving priority to the more frequent when two overlap.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tripmart.llm.words import lengths_to_offsets

PASSES = 8
PAIRS_PER_PASS = 4096

# A rule takes as much storage as four symbols, so replacing a rarer pair saves no space.
_MIN_COUNT = 4
_NO_PRIORITY = np.uint16(2**16 - 1)
_PREFILTER_BITS = 17
_ODD_MULTIPLIER = 0x9E3779B1
_PAIRS_PER_BATCH = 2**15


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols and the rules that expand it to the original ids.

    The first symbols are terminals for the ids in ``alphabet``. Each later symbol expands to the
    pair in its row of ``rules``. ``lengths`` holds the number of ids each symbol expands to.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the symbols that cover that range."""
        offsets = lengths_to_offsets(self.lengths[self.sequence])
        first = offsets.searchsorted(start, "right") - 1
        last = offsets.searchsorted(stop)
        symbols = self.sequence[first:last]
        is_used = np.bincount(symbols, minlength=len(self.lengths)) > 0
        expansions = pa.ListArray.from_arrays(
            lengths_to_offsets(self.lengths * is_used),
            self._expand(np.flatnonzero(is_used)),
        )
        ids = expansions.take(symbols).values.to_numpy()
        return ids[start - offsets[first] : stop - offsets[first]]

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        while (is_rule := symbols >= len(self.alphabet)).any():
            rule_pairs = self.rules[symbols[is_rule] - len(self.alphabet)]
            symbols = symbols.repeat(1 + is_rule)
            symbols[is_rule.repeat(1 + is_rule)] = rule_pairs.ravel()
        return self.alphabet[symbols]


def compress(ids: np.ndarray, passes: int = PASSES) -> Grammar:
    """Compress ``ids`` to a grammar, with 16-bit symbols unless there are too many distinct ids."""
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present).astype(np.uint32)
    symbol_dtype, pair_dtype = (
        ("<u2", "<u4") if len(alphabet) + PAIRS_PER_PASS <= 2**16 else ("<u4", "<u8")
    )
    sequence = (is_present.cumsum() - 1).astype(symbol_dtype)[ids]
    rules = np.zeros((0, 2), symbol_dtype)
    lengths = np.ones(len(alphabet), np.uint32)

    for _ in range(passes):
        pairs = np.stack([sequence[:-1], sequence[1:]], axis=1).view(pair_dtype).ravel()
        n_free_symbols = np.iinfo(symbol_dtype).max + 1 - len(lengths)
        top_pairs = _find_most_frequent_pairs(
            pairs, min(PAIRS_PER_PASS, n_free_symbols)
        )
        if not len(top_pairs):
            break
        positions, ranks = _find_non_overlapping_positions(pairs, top_pairs)
        is_repeated = np.bincount(ranks, minlength=len(top_pairs)) > 1
        positions = positions[is_repeated[ranks]]
        ranks = ranks[is_repeated[ranks]]

        sequence[positions] = (len(lengths) + is_repeated.cumsum() - 1).astype(
            symbol_dtype
        )[ranks]
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        new_rules = top_pairs[is_repeated].view(symbol_dtype).reshape(-1, 2)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32)]
        )
    return Grammar(alphabet, rules, lengths, sequence)


def _find_most_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    sorted_pairs, lag = np.sort(pairs), _MIN_COUNT - 1
    # Dropping each pair's first ``lag`` occurrences removes rare pairs and preserves the ranking.
    repeats = sorted_pairs[lag:].compress(sorted_pairs[lag:] == sorted_pairs[:-lag])
    run_starts = np.flatnonzero(
        np.append(True, repeats[1:] != repeats[:-1])[: len(repeats)]
    )
    counts = np.diff(run_starts, append=len(repeats))
    return repeats[run_starts[np.argsort(-counts, kind="stable")[:limit]]]


def _lookup_pair_ranks(pairs: np.ndarray, top_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``top_pairs``, or -1. A hash prefilter avoids most lookups."""

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return values * _ODD_MULTIPLIER >> 8 * values.itemsize - _PREFILTER_BITS

    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[hash_to_slots(top_pairs)] = True
    batches = np.split(pairs, range(_PAIRS_PER_BATCH, len(pairs), _PAIRS_PER_BATCH))
    candidates = np.flatnonzero(
        np.concatenate([prefilter.take(hash_to_slots(batch)) for batch in batches])
    )
    ranks = np.full(len(pairs), -1, np.int16)
    ranks[candidates] = pd.Index(top_pairs).get_indexer(pairs[candidates])
    return ranks


def _find_non_overlapping_positions(
    pairs: np.ndarray, top_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks of non-overlapping occurrences of ``top_pairs``."""
    ranks = _lookup_pair_ranks(pairs, top_pairs)
    priority = np.full(len(pairs) + 2, _NO_PRIORITY)
    current = priority[1:-1]
    left = priority[:-2]
    right = priority[2:]
    # Rank -1 (not found) wraps to _NO_PRIORITY. In a run of one symbol, even positions win ties.
    current[:] = ranks.astype(np.uint16) * 2 + 1
    current[::2] -= current[::2] != _NO_PRIORITY

    is_selected = np.zeros(len(pairs), bool)
    while (is_local_min := (current < left) & (current < right)).any():
        is_selected |= is_local_min
        exclusion_mask = is_local_min * _NO_PRIORITY
        for view in (current, left, right):
            view |= exclusion_mask
    positions = np.flatnonzero(is_selected)
    return positions, ranks[positions].astype(np.intp)
