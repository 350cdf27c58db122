"""An inverted index of sparse vectors for exact top-k dot product search.

Postings are split into blocks of vectors, and each term's maximum weight per block is stored. These
maxima give an upper bound on any score in the block. Blocks are scanned in descending bound order
until no remaining bound reaches the k-th best score (Ding and Suel, "Faster top-k document
retrieval using block-max indexes"). A *cell* is a (term, block) pair. Only non-empty cells are
stored, so the index size scales with the number of postings rather than with terms times blocks.
"""

import numpy as np

from tripmart.llm.words import lengths_to_offsets

BLOCK_SIZE = 64

# Scores are rounded to this precision, so that floating-point summation order cannot break a tie.
_DIGITS = 10
_INITIAL_BLOCKS = 4


class BlockMaxIndex:
    """Index of sparse vectors, built from parallel ``ids``, ``terms`` and positive ``weights``."""

    def __init__(
        self, ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        unique_ids, vector_indices = np.unique(ids, return_inverse=True)
        # Cluster vectors into blocks by their highest-weight term to keep the bounds tight.
        top_entries = np.lexsort((terms, weights, vector_indices))[
            np.cumsum(np.bincount(vector_indices)) - 1
        ]
        vector_order = np.lexsort((weights[top_entries], terms[top_entries]))
        rows = vector_order.argsort()[vector_indices]
        self._ids = unique_ids[vector_order]
        self._n_blocks = -(-len(unique_ids) // BLOCK_SIZE)

        cells = terms.astype(np.int64) * self._n_blocks + rows // BLOCK_SIZE
        cell_order = cells.argsort(kind="stable")
        self._rows = rows[cell_order].astype(np.int32)
        self._weights = weights[cell_order]
        unique_cells, sizes = np.unique(cells, return_counts=True)
        cell_terms, self._blocks = np.divmod(unique_cells, max(self._n_blocks, 1))
        self._first_cells = lengths_to_offsets(
            np.bincount(cell_terms, minlength=n_terms)
        )
        self._starts = lengths_to_offsets(sizes)
        self._maxima = np.maximum.reduceat(self._weights, self._starts[:-1])

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors that share a term with the query.

        Results are sorted by descending score, with ties broken by ascending id.
        """
        cells, sizes = _get_list_positions(self._first_cells, terms)
        weights = weights.repeat(sizes)
        upper_bounds = np.bincount(self._blocks[cells], weights * self._maxima[cells])
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        ids, scores = self._ids[:0], np.zeros(0)
        batch_size = _INITIAL_BLOCKS
        while len(pending_blocks):
            new_ids, new_scores = self._read(
                pending_blocks[:batch_size], cells, weights
            )
            ids = np.concatenate([ids, new_ids])
            scores = np.concatenate([scores, new_scores])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 2 * batch_size
            if len(ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1] - 10**-_DIGITS
                ]
        return ids, scores

    def _read(
        self, blocks: np.ndarray, cells: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of vectors in ``blocks`` with postings in the query's cells."""
        block_mask = np.zeros(self._n_blocks, bool)
        block_mask[blocks] = True
        selected = np.flatnonzero(block_mask[self._blocks[cells]])
        postings, sizes = _get_list_positions(self._starts, cells[selected])
        products = self._weights[postings] * weights[selected].repeat(sizes)
        rows, inverse_indices = np.unique(self._rows[postings], return_inverse=True)
        return self._ids[rows], np.bincount(inverse_indices, products).round(_DIGITS)


def _get_list_positions(
    offsets: np.ndarray, list_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat element indices and sizes of the selected lists, delimited by ``offsets``."""
    starts = offsets[list_indices]
    sizes = offsets[list_indices + 1] - starts
    return (
        np.repeat(starts - (sizes.cumsum() - sizes), sizes) + np.arange(sizes.sum()),
        sizes,
    )
