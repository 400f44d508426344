import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm import jaccard, sql
from leadmill.llm.count_tree import CountTree, TokenSets
from leadmill.llm.jaccard import JaccardJoin, JoinSettings
from leadmill.llm.queries import near_duplicate_groups
from leadmill.llm.shingles import shingle_sets
from leadmill.llm.words import lengths_to_offsets
from leadmill.storage.scratch import materialize
from tests.llm.corpus import generate_text, documents, read, run_sql
from tests.support import to_multiset, values


def shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def is_similar(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def components(sets, threshold):
    labels = {key: key for key in sets}
    for a, b in combinations(sets, 2):
        if labels[a] != labels[b] and is_similar(sets[a], sets[b], threshold):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                key: min_label if label == max_label else label
                for key, label in labels.items()
            }
    return labels


def build_count_tree(sets, threshold):
    tokens = np.array([token for token_set in sets for token in sorted(token_set)])
    sizes = np.array([len(token_set) for token_set in sets])
    return CountTree(
        TokenSets(tokens, lengths_to_offsets(sizes), sizes),
        np.arange(len(sets)),
        threshold,
    )


@given(
    st.lists(st.none() | st.text("aAbé \n", max_size=14), max_size=5), st.integers(1, 5)
)
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, width):
    hashes, sizes = shingle_sets(pa.array(texts, pa.string()), width)
    actual = [set(doc_hashes) for doc_hashes in np.split(hashes, np.cumsum(sizes))[:-1]]
    expected = [shingles(text, width) for text in texts]
    assert sizes.tolist() == [len(shingle_set) for shingle_set in expected]
    assert [len(a & b) for a, b in combinations(actual, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


@settings(deadline=None, max_examples=15)
@given(st.integers(0, 999), st.sampled_from([1, 17, 300]), st.integers(2, 4))
def test_count_tree_finds_all_similar_pairs(seed, num_sets, numerator):
    rng = random.Random(seed)
    threshold = Fraction(numerator, 4)
    pools = [[rng.getrandbits(63) for _ in range(size)] for size in (4, 12, 40, 40)]
    sets = [
        set(rng.sample(pool, rng.randint(len(pool) // 2, len(pool))))
        for pool in rng.choices(pools, k=num_sets)
    ]
    tree = build_count_tree(sets, threshold)
    set_ids = np.arange(num_sets)
    for probe, matches in tree.links(set_ids):
        assert set(matches) == {
            i for i in set_ids if is_similar(sets[probe], sets[i], threshold)
        }
    expected = components(dict(enumerate(sets)), threshold)
    assert tree.connect(set_ids, set_ids).tolist() == list(expected.values())


def test_count_tree_prunes_disjoint_sets_of_equal_size():
    rng = random.Random(0)
    tree = build_count_tree(
        [{rng.getrandbits(63) for _ in range(200)} for _ in range(400)], Fraction(3, 4)
    )
    assert all(tree.candidates(probe).tolist() == [probe] for probe in range(400))


def make_edge_case_corpus():
    """Return (doc_id, text) rows covering near-duplicate detection edge cases.

    Includes exact duplicates, a dense cluster with outliers, a long chain of overlapping texts,
    texts sharing a passage, and pairs at the similarity threshold.
    """
    rng = random.Random(1)
    base = generate_text(1, 120).split()
    chain = generate_text(2, 500).split()
    passage = generate_text(3, 60)
    cluster_texts = [
        " ".join(
            f"edit{rng.randrange(3)}" if rng.random() < n / 2500 else word
            for word in base
        )
        for n in range(120)
    ]
    boundary_texts = [
        " ".join(f"w{i}" for i in range(num_words)) for num_words in (7, 8, 10)
    ]
    texts = [
        *cluster_texts,
        *(" ".join(chain[start : start + 60]) for start in range(0, 440, 6)),
        *(f"{passage} {generate_text(50 + n, n)}" for n in range(30)),
        *boundary_texts,
        *[generate_text(4, 30)] * 100,
        *(
            "Two words",
            "two\tWORDS ",
            "two",
            "É",
            "é",
            None,
            None,
            "",
            "",
            " \n",
            "a a a a a a a",
        ),
        *(generate_text(5, 60_000) + suffix for suffix in ("", " and more")),
        generate_text(5, 40_000),
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_components_and_pairs_match_brute_force_with_small_blocks(spark, no_broadcast):
    rows = make_edge_case_corpus()
    threshold = Fraction(3, 4)
    docs_df = documents(spark, [*rows, *rows[::7], (None, rows[0][1])])
    join = JaccardJoin(
        docs_df, JoinSettings(chunk_bytes=100_000, block_shingles=12_000)
    )

    sets = {doc_id: shingles(text, 5) for doc_id, text in rows}
    labels = components(sets, threshold)
    assert to_multiset(join.components()) == to_multiset(
        (doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id, _ in rows + rows[::7]
    )
    text_ids = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    assert to_multiset(join.members().distinct()) == to_multiset(
        (doc_id, len(sets[doc_id]), text_ids[text] if sets[doc_id] else doc_id)
        for doc_id, text in rows
    )
    all_pairs = combinations(sorted(text_ids.values()), 2)
    expected_pairs = [
        (a, b) for a, b in all_pairs if is_similar(sets[a], sets[b], threshold)
    ]
    assert to_multiset(join.pairs()) == to_multiset(expected_pairs)


def test_routes_chained_revisions_only_to_neighbouring_blocks(spark, monkeypatch):
    materialized = {}

    def spy_materialize(df, purpose):
        materialized[purpose] = materialize(df, purpose)
        return materialized[purpose]

    monkeypatch.setattr(jaccard, "materialize", spy_materialize)
    chain = [
        (n, " ".join(f"w{i}" for i in range(10 * n, 10 * n + 100))) for n in range(600)
    ]
    join = JaccardJoin(documents(spark, chain), JoinSettings(block_shingles=6000))

    assert to_multiset(join.components()) == to_multiset((n, 96, 0) for n in range(600))
    assert materialized["routes"].select("block").distinct().count() > 50
    assert max(to_multiset(materialized["routes"].select("text_id")).values()) < 20
    assert to_multiset(join.pairs()) == to_multiset((n, n + 1) for n in range(599))


def test_deduplicates_with_custom_width_and_threshold(spark):
    rows = [(1, "a b c d"), (2, "a b c e"), (3, "a x y z"), (4, None), (5, None)]
    docs_df = documents(spark, rows + rows[:2])
    deduped_df = JaccardJoin(
        docs_df, JoinSettings(width=2, threshold=Fraction(1, 2))
    ).representatives()
    assert deduped_df.columns == docs_df.columns and values(deduped_df, "doc_id") == [
        1,
        3,
        4,
        5,
    ]


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []
    with pytest.raises(ValueError, match="threshold"):
        JoinSettings(threshold=Fraction(0))


def test_near_duplicate_groups_match_reference_sql(spark, small_dir):
    expected = run_sql(
        sql.NEAR_DUPLICATE_GROUPS, documents=read(small_dir, "documents")
    )
    assert to_multiset(near_duplicate_groups(spark, small_dir)) == to_multiset(expected)
