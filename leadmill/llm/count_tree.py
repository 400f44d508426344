"""An R-tree over token count vectors, for Jaccard set similarity joins.

Tokens are hashed into groups, and each set is represented by its vector of token counts per group.
The overlap of two sets is at most the sum of the element-wise minimum of their vectors. The same
sum against a bounding box's upper corner bounds the overlap with every set in the box, so whole
subtrees can be pruned (Zhang, Li, Wang, Zhang, Xing and Yuan, 2017). The remaining candidate pairs
are verified by comparing their tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from leadmill.llm.words import expand_ranges

_FAN_OUT = 16
# More tokens per group would make the count vectors of unrelated sets too similar to prune.
_TOKENS_PER_GROUP = 3
_MAX_GROUPS = 2048


@dataclass(frozen=True)
class TokenSets:
    """Token sets stored as a flat array with offsets.

    Set ``i`` has ``sizes[i]`` tokens in total, of which ``tokens[offsets[i] : offsets[i + 1]]`` are
    stored. Omitted tokens occur in no other set. Tokens are random 64-bit integers, sorted in
    ascending order within each set.
    """

    tokens: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of the probe set with each candidate set.

        Every set involved must have at least one stored token.
        """
        probe_tokens = self.tokens[self.offsets[probe] : self.offsets[probe + 1]]
        lengths = self.offsets[candidates + 1] - self.offsets[candidates]
        tokens = self.tokens[expand_ranges(self.offsets[candidates], lengths)]
        is_shared = (
            probe_tokens.take(np.searchsorted(probe_tokens, tokens), mode="clip")
            == tokens
        )
        return np.add.reduceat(is_shared, np.cumsum(lengths) - lengths, dtype=np.int64)


def meets_jaccard_threshold(threshold: Fraction, overlap, size, other_size):
    """Check whether Jaccard similarity is at least ``threshold``. Accepts arrays or columns."""
    return threshold.denominator * overlap >= threshold.numerator * (
        size + other_size - overlap
    )


class _BoundingBoxes(NamedTuple):
    """One tree level. Box ``i`` covers up to ``_FAN_OUT`` children starting at ``i * _FAN_OUT``."""

    upper_corners: np.ndarray
    least_sizes: np.ndarray
    greatest_sizes: np.ndarray


class CountTree:
    """A packed R-tree over the sets in ``indexed_ids``. Any set in ``sets`` can be a probe."""

    def __init__(
        self, sets: TokenSets, indexed_ids: np.ndarray, threshold: Fraction
    ) -> None:
        self._sets, self._threshold = sets, threshold
        lengths = np.diff(sets.offsets)
        n_groups = int(
            np.clip(lengths.mean() / _TOKENS_PER_GROUP, _FAN_OUT, _MAX_GROUPS)
        )
        bins = (
            np.repeat(np.arange(len(lengths)) * n_groups, lengths)
            + sets.tokens % n_groups
        )
        counts = np.bincount(bins, minlength=len(lengths) * n_groups)
        self._points = counts.astype(np.min_scalar_type(counts.max())).reshape(
            -1, n_groups
        )

        self._entries = self._packed(indexed_ids)
        sizes = sets.sizes[self._entries]
        self._levels = [_BoundingBoxes(self._points[self._entries], sizes, sizes)]
        while len((children := self._levels[-1]).least_sizes) > _FAN_OUT:
            starts = np.arange(0, len(children.least_sizes), _FAN_OUT)
            reducers = (np.maximum, np.minimum, np.maximum)
            self._levels.append(
                _BoundingBoxes(
                    *(f.reduceat(x, starts) for f, x in zip(reducers, children))
                )
            )

    def candidates(self, probe: int) -> np.ndarray:
        """Return the indexed sets whose similarity bound meets the threshold, highest first."""
        point = self._points[probe]
        size = self._sets.sizes[probe]
        boxes = np.zeros(1, np.int64)
        for level in reversed(self._levels):
            boxes = (boxes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            boxes = boxes[boxes < len(level.least_sizes)]
            bounds = np.minimum(level.upper_corners[boxes], point).sum(
                axis=1, dtype=np.int64
            )
            bounds = np.minimum(bounds, level.greatest_sizes[boxes])
            # The best case is the smallest possible set that attains the overlap bound.
            best_case_sizes = np.maximum(bounds, level.least_sizes[boxes])
            may_match = meets_jaccard_threshold(
                self._threshold, bounds, size, best_case_sizes
            )
            boxes = boxes[may_match]
            priorities = (bounds / (size + best_case_sizes))[may_match]
        return self._entries[boxes[np.argsort(-priorities, kind="stable")]]

    def verified(self, probe: int, set_ids: np.ndarray) -> np.ndarray:
        """Filter ``set_ids`` to those whose exact similarity to the probe meets the threshold."""
        if not set_ids.size:
            return set_ids
        sizes = self._sets.sizes
        overlaps = self._sets.overlaps(probe, set_ids)
        return set_ids[
            meets_jaccard_threshold(
                self._threshold, overlaps, sizes[probe], sizes[set_ids]
            )
        ]

    def links(self, probes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe with all indexed sets that match it."""
        for probe in probes:
            yield probe, self.verified(probe, self.candidates(probe))

    def connect(self, probes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the component labels after merging each probe with its matches.

        Each merge keeps the smaller label. Sets that already share a label aren't verified, so a
        cluster of near-duplicates needs about one verification per set.
        """
        labels = labels.copy()
        for probe in probes:
            pending, batch_size = self.candidates(probe), 1
            while (pending := pending[labels[pending] != labels[probe]]).size:
                matches = self.verified(probe, pending[:batch_size])
                for label in np.unique(labels[matches]):
                    min_label, max_label = sorted((label, labels[probe]))
                    labels[labels == max_label] = min_label
                pending = pending[batch_size:]
                batch_size = 4 * batch_size
            if (labels == labels[0]).all():
                break
        return labels

    def _packed(self, set_ids: np.ndarray) -> np.ndarray:
        """Sort sets into leaf order by splitting on the widest axis at subtree boundaries."""
        if len(set_ids) <= _FAN_OUT:
            return set_ids
        subtree_size = _FAN_OUT
        while subtree_size * _FAN_OUT < len(set_ids):
            subtree_size *= _FAN_OUT
        coords = np.column_stack([self._sets.sizes[set_ids], self._points[set_ids]])
        set_ids = set_ids[
            np.argsort(coords[:, np.ptp(coords, axis=0).argmax()], kind="stable")
        ]
        split = subtree_size * max(1, len(set_ids) // subtree_size // 2)
        return np.concatenate(
            [self._packed(set_ids[:split]), self._packed(set_ids[split:])]
        )
