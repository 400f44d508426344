"""Exact top-k cosine search over sparse vectors, using a block-max inverted index.

Vectors are grouped into blocks, and each term's posting list stores its maximum weight per block
(Ding and Suel, 2011). Summing these over the query terms gives an upper bound on the cosine
similarity of any vector in the block. Blocks are scored in descending order of upper bound, until
the bound falls below the kth best score.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from leadmill.llm.words import lengths_to_offsets, expand_ranges

# Round scores so that ties don't depend on floating-point summation order.
_DECIMAL_PLACES = 12


class SparseVector(NamedTuple):
    """Term ids in ascending order and their positive weights."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Inverted index over unit vectors. Pruning works best when similar vectors are adjacent."""

    def __init__(
        self, vectors: Sequence[SparseVector], n_terms: int, block_size: int = 64
    ) -> None:
        self._block_size = block_size
        self._blocks = -(-len(vectors) // block_size)
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(vector.terms) for vector in vectors]
        )
        term_ids, weights = (np.concatenate(arrays) for arrays in zip(*vectors))
        term_order = np.argsort(term_ids, kind="stable")
        self._owners = vector_ids[term_order]
        self._weights = weights[term_order]

        # A run is the segment of a term's posting list that falls within a single block.
        run_keys = term_ids[term_order] * self._blocks + self._owners // block_size
        runs, self._run_starts, self._run_lengths = np.unique(
            run_keys, return_index=True, return_counts=True
        )
        self._run_blocks = runs % self._blocks
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_starts)
        self._term_runs = np.bincount(runs // self._blocks, minlength=n_terms)
        self._term_starts = lengths_to_offsets(self._term_runs)

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of the ``k`` nearest vectors.

        Only vectors that share a term with the query are considered. Results are sorted by
        descending similarity, with ties broken by the lower index.
        """
        run_counts = self._term_runs[query.terms]
        runs = expand_ranges(self._term_starts[query.terms], run_counts)
        query_weights = np.repeat(query.weights, run_counts)
        blocks = self._run_blocks[runs]
        bounds = np.bincount(blocks, query_weights * self._run_maxima[runs]).round(
            _DECIMAL_PLACES
        )
        pending = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]
        vector_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 2
        while pending.size:
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            slots = np.full(len(bounds), -1)
            slots[batch] = np.arange(len(batch))
            in_batch = slots[blocks] >= 0
            lengths = self._run_lengths[runs[in_batch]]
            postings = expand_ranges(self._run_starts[runs[in_batch]], lengths)
            bins = np.repeat(slots[blocks[in_batch]] * self._block_size, lengths)
            bins += self._owners[postings] % self._block_size
            sums = np.bincount(
                bins,
                np.repeat(query_weights[in_batch], lengths) * self._weights[postings],
            )
            slot, offset = np.divmod(np.flatnonzero(sums), self._block_size)
            vector_ids = np.append(vector_ids, batch[slot] * self._block_size + offset)
            scores = np.append(scores, sums[sums > 0].round(_DECIMAL_PLACES))
            top_k = np.lexsort((vector_ids, -scores))[:k]
            vector_ids = vector_ids[top_k]
            scores = scores[top_k]
            if len(vector_ids) == k:
                pending = pending[bounds[pending] >= scores[-1]]
        return vector_ids, scores
