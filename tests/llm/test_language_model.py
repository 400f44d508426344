import math
import random
import zlib
from itertools import product

import numpy as np
import pytest

from leadmill.llm import sql
from leadmill.llm.language_model import LanguageModel, ModelSettings
from leadmill.llm.log_bilinear import LogBilinear, ModelShape, Trainer
from leadmill.llm.queries import language_model_scores
from tests.llm.corpus import documents, read, run_sql
from tests.support import to_multiset, collect_as_dict

SHAPE = ModelShape(symbols=5, context=2, dimensions=3)
NOISE_DISTRIBUTION = np.array([0.4, 0.3, 0.1, 0.1, 0.1])


def make_random_model(shape):
    num_weights = len(LogBilinear(shape).weights)
    return LogBilinear(shape, np.random.default_rng(1).normal(0, 0.5, num_weights))


def reference_scores(weights, context):
    input_embeddings, output_embeddings, position_weights, biases = np.split(
        np.float64(weights), [15, 30, 48]
    )
    predicted = input_embeddings.reshape(5, 3)[
        list(context)
    ].ravel() @ position_weights.reshape(6, 3)
    return output_embeddings.reshape(5, 3) @ predicted + biases


def test_probabilities_match_softmax_of_scores():
    model = make_random_model(SHAPE)
    ngrams = np.array(list(product(range(5), repeat=3)))[::-1]
    exp_scores = [
        np.exp(reference_scores(model.weights, ngram[:2])) for ngram in ngrams
    ]
    expected = [
        scores[ngram[2]] / scores.sum() for scores, ngram in zip(exp_scores, ngrams)
    ]
    assert np.exp(model.log_probabilities(ngrams)) == pytest.approx(expected, rel=1e-5)

    large_vocab_ngrams = np.array(list(product(range(30), repeat=3)))
    probabilities = np.exp(
        make_random_model(ModelShape(30, 2, 3)).log_probabilities(large_vocab_ngrams)
    )
    assert probabilities.reshape(-1, 30).sum(axis=1) == pytest.approx(1, rel=1e-5)


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    model = make_random_model(SHAPE)
    ngrams = rng.integers(5, size=(8, 3))
    noise_samples = rng.integers(5, size=(2, 3))

    def objective(weights):
        total = 0
        for i, (*context, target) in enumerate(ngrams):
            logits = reference_scores(weights, context) - np.log(3 * NOISE_DISTRIBUTION)
            total -= np.logaddexp(
                0, [-logits[target], *logits[noise_samples[i // 4]]]
            ).sum()
        return total / len(ngrams)

    steps = 1e-5 * np.eye(len(model.weights))
    numerical_grad = [
        (objective(model.weights + s) - objective(model.weights - s)) / 2e-5
        for s in steps
    ]
    analytic_grad = model.nce_gradient(
        ngrams, noise_samples, np.log(NOISE_DISTRIBUTION, dtype=np.float32)
    )
    assert analytic_grad == pytest.approx(numerical_grad, abs=1e-5)


def test_training_learns_dependency_on_first_context_token():
    ngrams = np.random.default_rng(3).integers(5, size=(60_000, 3))
    ngrams[:, 2] = (ngrams[:, 0] + 1) % 5
    trainer = Trainer(
        LogBilinear.untrained(ModelShape(5, 2, 8), NOISE_DISTRIBUTION),
        NOISE_DISTRIBUTION,
        0.01,
        [0],
    )
    trainer.train(ngrams, batch_size=128)
    assert np.exp(trainer.model.log_probabilities(ngrams)).min() > 0.9


def test_learns_word_order_and_scores_edge_cases_regardless_of_broadcast_limit(
    spark, no_broadcast
):
    rng = random.Random(0)
    train_rows = [
        (n, "one two three four " * rng.randint(1, 9) + f"rare{n % 40}")
        for n in range(200)
    ]
    train_df = documents(spark, [*train_rows, (None, None), (201, "")])
    texts = [
        "ONE two\tthree four rare7",
        "four three two one rare7",
        None,
        "",
        "Ünknown",
    ]
    long_text = "one two three four " * 99_999
    eval_rows = [*enumerate(texts), (0, texts[0]), (None, texts[0]), (5, long_text)]

    def train_and_score(broadcast_tokens):
        settings = ModelSettings(
            6, 4, least_events=100_000, broadcast_tokens=broadcast_tokens
        )
        return LanguageModel(train_df, settings).score(documents(spark, eval_rows))

    scored_df = train_and_score(broadcast_tokens=4)
    assert scored_df.count() == len(eval_rows) and to_multiset(
        scored_df
    ) == to_multiset(train_and_score(broadcast_tokens=1000))
    scores, base_scores, known_counts = (
        collect_as_dict(scored_df.distinct(), "doc_id", name)
        for name in ("score", "base_score", "n_known")
    )
    assert known_counts == {0: 6, 1: 6, 2: 1, 3: 1, 4: 1, None: 6, 5: 399_997}
    assert (
        base_scores[0] == pytest.approx(base_scores[1])
        and scores[1] < base_scores[0] < scores[0] < 0
    )
    assert scores[2] == pytest.approx(scores[3]) and scores[4] < scores[3]
    assert scores[5] > base_scores[5] / 2


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    model = LanguageModel(documents(spark, []))
    (row,) = model.score(documents(spark, [(1, "two words")])).collect()
    assert (model.tokens, row.n_tokens, row.n_known, row.base_score) == (0, 3, 0, 0)
    assert row.score == pytest.approx(3 * math.log10(1 / 2), abs=0.1)
    assert model.score(documents(spark, [])).collect() == []


def test_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    corpus = read(small_dir, "documents")
    corpus["held_out"] = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in corpus.doc_id
    ]
    actual = language_model_scores(spark, small_dir).toPandas().sort_values("doc_id")

    expected = sorted(run_sql(sql.UNIGRAM_SCORES, documents=corpus))
    assert np.allclose(
        actual[["doc_id", "n_tokens", "n_known", "base_score"]], expected, rtol=1e-12
    )
    assert set(actual.train_tokens) == {actual.n_tokens[~actual.held_out].sum()}
    held_out = actual[actual.held_out]
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() >= 0.3
