import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, desc, lit
from tokenizers import Tokenizer

from leadmill.llm.packing import (
    SequenceLimits,
    pack_bins_by_dot_product,
    pack_sequences,
    make_turn,
)
from leadmill.llm.queries import packed_sequences
from tests.llm.corpus import generate_text, documents, read
from tests.support import to_multiset, create_df, get_physical_plan

EOS_TOKEN_ID = 2


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_encoder(name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_within_limits(segments, limits):
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        assert len(sequence) <= limits.segments
        assert sum(segment.length for segment in sequence) <= limits.tokens
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens


@given(
    st.lists(st.tuples(st.integers(1, 10), st.just(1), st.integers(0, 6)), min_size=1)
)
def test_bin_packing_assigns_each_item_once_and_fills_bins_greedily(items):
    demands = np.array(items).T
    capacity = np.array([10, 3, 6])
    bins = list(pack_bins_by_dot_product(demands, capacity))
    assert sorted(sum(bins, [])) == list(range(len(items)))
    for i, bin_items in enumerate(bins):
        remaining_capacity = capacity - demands[:, bin_items].sum(axis=1)
        assert (remaining_capacity >= 0).all()
        assert not any(
            (demands[:, item] <= remaining_capacity).all()
            for item in sum(bins[i + 1 :], [])
        )


def test_bin_packing_pairs_items_with_complementary_demands():
    # Longest-first packing would pair the long prompts and need a separate bin for each long reply.
    demands = np.array([(45, 1, 5)] * 20 + [(42, 1, 40)] * 20).T
    assert len(list(pack_bins_by_dot_product(demands, np.array([100, 8, 50])))) == 20


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packing(spark, name):
    texts = [
        None,
        "",
        " \n",
        "ΟΔΟΣ é ́x\xa0y\x1cz",
        "a<|endoftext|>b",
        "'s 'S 12",
        "x" * 3000,
    ]
    rows = [
        *enumerate([*texts, generate_text(1, 30_000), "tie", "tie"]),
        (3, texts[3]),
        (None, "no id"),
    ]
    limits = SequenceLimits(64, 3, 64)
    encode = load_encoder(name)
    packed_df = pack_sequences(
        documents(spark, rows),
        array(make_turn("text")),
        get_tokenizer_path(name),
        EOS_TOKEN_ID,
        limits,
    )
    segments = packed_df.collect()

    assert_within_limits(segments, limits)
    actual = Counter(
        (segment.doc_id, segment.doc_tokens, position, token)
        for segment in segments
        for position, token in enumerate(
            np.frombuffer(segment.ids, "<u4"), segment.start
        )
    )
    examples = [(doc_id, [*encode(text), EOS_TOKEN_ID]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in examples
        for indexed_token in enumerate(ids)
    )
    assert "Exchange" not in get_physical_plan(packed_df)


def test_masks_prompts_from_loss_and_respects_all_limits(spark):
    # Synthetic prompts and replies.
    rows = [
        (n, generate_text(n, n % 17), generate_text(-n, n % 23)) for n in range(200)
    ] + [(200, None, None)]
    examples_df = create_df(spark, "doc_id long, prompt string, reply string", rows)
    turns = array(make_turn("prompt", False), lit(None), make_turn("reply"))
    limits = SequenceLimits(96, 4, 32)
    encode = load_encoder()
    segments = pack_sequences(
        examples_df, turns, get_tokenizer_path(), EOS_TOKEN_ID, limits
    ).collect()

    assert_within_limits(segments, limits)
    masks = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        masks[segment.doc_id].extend(
            np.unpackbits(bytearray(segment.loss_mask), count=segment.length)
        )
    for doc_id, prompt, reply in rows:
        assert masks[doc_id] == [0] * len(encode(prompt)) + [1] * (
            len(encode(reply)) + 1
        )
    min_sequences = (
        sum(segment.loss_tokens for segment in segments) / limits.loss_tokens
    )
    assert len({segment.sequence_id for segment in segments}) <= 1.05 * min_sequences
    reordered_df = pack_sequences(
        examples_df.orderBy(desc("doc_id")),
        turns,
        get_tokenizer_path(),
        EOS_TOKEN_ID,
        limits,
    )
    assert to_multiset(reordered_df) == to_multiset(segments)


def test_handles_empty_input_and_rejects_zero_limit(spark):
    assert (
        pack_sequences(
            documents(spark, []),
            array(make_turn("text")),
            get_tokenizer_path(),
            EOS_TOKEN_ID,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(segments=0)


def test_packs_entire_corpus_with_low_padding(spark, small_dir):
    segments = packed_sequences(spark, small_dir).collect()
    encode = load_encoder()
    corpus = read(small_dir, "documents")
    token_ids_by_doc = {
        row.doc_id: [*encode(row.text), EOS_TOKEN_ID] for row in corpus.itertuples()
    }
    assert_within_limits(segments, SequenceLimits())
    for segment in segments:
        expected_ids = np.array(
            token_ids_by_doc[segment.doc_id][
                segment.start : segment.start + segment.length
            ],
            "<u4",
        )
        assert segment.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    total_tokens = sum(segment.length for segment in segments)
    assert total_tokens == sum(map(len, token_ids_by_doc.values()))
    assert total_tokens >= 0.99 * 4096 * len(
        {segment.sequence_id for segment in segments}
    )
