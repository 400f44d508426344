"""Dictionary-encoded tokenisation, so that string operations run once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive ranges to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


@dataclass(frozen=True)
class Words:
    """Tokenised texts, where text ``i`` is ``vocabulary[codes[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, token_lists: pa.ListArray) -> "Words":
        """Encode each list of tokens as one text, dropping empty strings."""
        lengths = pc.list_value_length(token_lists).fill_null(0).to_numpy()
        tokens = token_lists.flatten()
        offsets = lengths_to_offsets(lengths)
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        if not non_empty.all():
            tokens = tokens.filter(non_empty)
            offsets -= np.searchsorted(np.flatnonzero(~non_empty), offsets)
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The text index of each entry in ``codes``."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def places_in(self, terms: pa.Array) -> np.ndarray:
        """Return the index of each vocabulary word in ``terms``, or -1 if it is absent."""
        return pc.index_in(self.vocabulary, terms).fill_null(-1).to_numpy()

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text. Expects one value for each entry in ``codes``."""
        totals = np.zeros(len(self.offsets) - 1)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            values, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return totals

    def expanded(self, subtokens: "Words") -> "Words":
        """Replace each word with its subtokens. ``subtokens`` has one text per vocabulary word."""
        lengths = subtokens.lengths[self.codes]
        codes = subtokens.codes[expand_ranges(subtokens.offsets[self.codes], lengths)]
        return Words(
            subtokens.vocabulary, codes, lengths_to_offsets(lengths)[self.offsets]
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenise texts on ASCII whitespace. A null text yields no tokens."""
    return Words.from_lists(pc.ascii_split_whitespace(texts))


def split_on_non_letters(texts: pa.Array) -> Words:
    """Tokenise texts into lowercase sequences of Unicode letters and combining marks."""
    tokens = split_on_whitespace(texts)
    subtokens = pc.split_pattern_regex(pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM]+")
    return tokens.expanded(Words.from_lists(subtokens))
