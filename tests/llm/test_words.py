import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from leadmill.llm.batches import iter_bounded_slices
from leadmill.llm.words import Words, split_on_non_letters, split_on_whitespace

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x1c\xa0aBé字1.'", max_size=12), max_size=6
)


def to_word_lists(words: Words) -> list[list[str]]:
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    return [
        flat_words[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ]


@given(TEXTS)
def test_tokenization_matches_reference_regex(texts):
    array = pa.array(["before the slice", *texts], pa.string())[1:]
    assert to_word_lists(split_on_whitespace(array)) == [
        re.findall(r"[^ \t-\r]+", text or "") for text in texts
    ]
    letter_tokens = [re.findall(r"[^\W\d]+", (text or "").lower()) for text in texts]
    assert to_word_lists(split_on_non_letters(array)) == letter_tokens


@given(TEXTS)
def test_sums_are_zero_for_texts_without_words(texts):
    words = split_on_whitespace(pa.array(texts, pa.string()))
    assert words.sums(np.ones(len(words.codes))).tolist() == words.lengths.tolist()


def test_bounded_slices_cover_all_rows_and_isolate_oversized_row():
    slices = iter_bounded_slices(np.array([1, 0, 1 << 30, 4 << 20, 1, 4 << 20]))
    assert [(span.start, span.stop) for span in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
