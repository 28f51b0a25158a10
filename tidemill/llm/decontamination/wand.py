"""An inverted index with batched block-max WAND search (Ding and Suel, 2011).

Blocks are fixed ranges of entry IDs (Dimopoulos, Nepomnyachiy and Suel, 2013), so block boundaries
align across terms and a query can prune a block with a single sum.
"""

from itertools import pairwise

import numpy as np
import pandas as pd

from tidemill.llm.arrays import lengths_to_bounds, concat_ranges, run_bounds

# A term's remaining postings in a block are stored as a one-byte bitmask whose lowest set bit is the cursor.
_BLOCK_SIZE = 8
_LOWEST_BIT = np.array(
    [(mask & -mask).bit_length() - 1 for mask in range(2**_BLOCK_SIZE)]
)

# Approximate number of block maxima and upper bounds held in memory per batch.
_WORK_LIMIT = 2**19

_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex:
    """An inverted index built from parallel arrays of hashed `terms`, zero-based `entry_ids` and positive `impacts`."""

    def __init__(self, terms: np.ndarray, entry_ids: np.ndarray, impacts: np.ndarray):
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        self._vocabulary = pd.Index(vocabulary)
        self._blocks = int(entry_ids.max(initial=0)) // _BLOCK_SIZE + 1
        # A run holds the postings for one (term, block) pair.
        run_keys, run_ids = np.unique(
            term_ids * self._blocks + entry_ids // _BLOCK_SIZE, return_inverse=True
        )
        self._run_block = run_keys % self._blocks
        self._term_runs = np.bincount(
            run_keys // self._blocks, minlength=len(vocabulary)
        )
        self._first_run = lengths_to_bounds(self._term_runs)
        self._impacts = np.zeros((len(run_keys), _BLOCK_SIZE))
        self._impacts[run_ids, entry_ids % _BLOCK_SIZE] = impacts
        self._block_max = self._impacts.max(axis=1)
        self._postings = np.packbits(
            self._impacts > 0, axis=1, bitorder="little"
        ).ravel()

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Map term hashes to term IDs, using -1 for out-of-vocabulary terms."""
        return self._vocabulary.get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query ID, entry ID, score) whose score is at least `threshold`.

        The inputs must form distinct (query ID, term ID) pairs, sorted by query ID. An entry's score is
        the sum of the impacts of the query's terms.
        """
        offsets, hits = run_bounds(query_ids), []
        cumulative_cost = lengths_to_bounds(self._term_runs[terms])[
            offsets[1:]
        ] + self._blocks * np.arange(1, len(offsets))
        for start, end in pairwise(run_bounds(cumulative_cost // _WORK_LIMIT)):
            query_sizes = np.diff(offsets[start : end + 1])
            batch_terms = terms[offsets[start] : offsets[end]]
            for cell_id, position, score in self._pivot(
                *self._live_runs(query_sizes, batch_terms, threshold), threshold
            ):
                query_idx, block_idx = divmod(cell_id, self._blocks)
                hits.append(
                    (
                        int(query_ids[offsets[start + query_idx]]),
                        block_idx * _BLOCK_SIZE + position,
                        score,
                    )
                )
        return hits

    def _live_runs(
        self, query_sizes: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune (query, block) cells whose upper bound is below the threshold; return the remaining cell and run IDs."""
        run_counts = self._term_runs[terms]
        run_ids = concat_ranges(self._first_run[terms], run_counts)
        cell_ids = (
            np.repeat(
                np.repeat(np.arange(len(query_sizes)) * self._blocks, query_sizes),
                run_counts,
            )
            + self._run_block[run_ids]
        )
        candidates = np.flatnonzero(
            (
                np.bincount(cell_ids, self._block_max[run_ids])
                >= threshold - _ROUNDING_TOLERANCE
            )[cell_ids]
        )
        return cell_ids[candidates], run_ids[candidates]

    def _pivot(self, cell_ids: np.ndarray, run_ids: np.ndarray, threshold: float):
        """Run vectorized WAND over all cells, yielding (cell ID, position in block, score) for each hit."""
        masks = self._postings[run_ids]
        while len(cell_ids):
            order = np.argsort(cell_ids * _BLOCK_SIZE + _LOWEST_BIT[masks])
            cell_ids = cell_ids[order]
            run_ids = run_ids[order]
            masks = masks[order]
            offsets = run_bounds(cell_ids)
            prefix_sums = np.append(0, np.cumsum(self._block_max[run_ids]))
            # The pivot is the first cursor where the summed maxima reach the threshold; no earlier entry can be a hit.
            pivot_cursors = (
                np.searchsorted(
                    prefix_sums,
                    prefix_sums[offsets[:-1]] + threshold - _ROUNDING_TOLERANCE,
                )
                - 1
            )
            has_pivot = pivot_cursors < offsets[1:]
            pivots = _LOWEST_BIT[masks[pivot_cursors[has_pivot]]]
            cursor_counts = np.diff(offsets)[has_pivot]
            cursors = concat_ranges(offsets[:-1][has_pivot], cursor_counts)
            positions = np.repeat(pivots, cursor_counts)

            scores = np.add.reduceat(
                self._impacts[run_ids[cursors], positions],
                lengths_to_bounds(cursor_counts)[:-1],
            )
            is_hit = scores >= threshold - _ROUNDING_TOLERANCE
            hit_cell_ids = cell_ids[pivot_cursors[has_pivot][is_hit]]
            yield from zip(
                hit_cell_ids.tolist(), pivots[is_hit].tolist(), scores[is_hit].tolist()
            )

            next_masks = masks[cursors] & (-2 << positions)
            cursors = cursors[next_masks > 0]
            masks = next_masks[next_masks > 0]
            cell_ids = cell_ids[cursors]
            run_ids = run_ids[cursors]
