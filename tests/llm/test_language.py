import math
import re
from collections import Counter, defaultdict
from statistics import mean

import pytest

from leadmill.llm.language import LanguageIdentifier
from leadmill.llm.queries import document_languages
from tests.llm.corpus import generate_text, documents, read

# Synthetic languages, distinguished by their syllables.
SYLLABLES = {
    "aa": "ba do ki lu me na",
    "bb": "sch ung ei ter ki",
    "cc": "é ou que ai lu",
}


def features(word, order):
    padded = word if order == 1 else f" {word} "
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_identify_language(train_rows, text, min_frequency):
    counts = defaultdict(Counter)
    for _, train_text, lang in train_rows:
        for word in re.findall(r"[^\W\d_]+", train_text.lower()):
            for order in range(6):
                counts[lang, order].update(features(word, order))

    def score_feature(lang, order, feature):
        frequency = counts[lang, order][feature] / counts[lang, order].total()
        return (
            math.log10(10 * frequency / min_frequency)
            if frequency >= min_frequency
            else 0
        )

    words, scores = re.findall(r"[^\W\d_]+", text.lower()), dict.fromkeys(SYLLABLES, 0)
    for word in words:
        for order in (0, 5, 4, 3, 2, 1):
            if known_features := [
                f
                for f in features(word, order)
                if any(score_feature(x, order, f) for x in scores)
            ]:
                scores = {
                    x: scores[x]
                    + mean(score_feature(x, order, f) for f in known_features)
                    for x in scores
                }
                break
    best_lang = max(scores, key=scores.get)
    normalizer = sum(
        10 ** ((score - scores[best_lang]) / math.sqrt(len(words)))
        for score in scores.values()
    )
    return best_lang, pytest.approx(1 / normalizer)


def predict_languages(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.identify("text")
    )
    return [tuple(prediction) for _, prediction in sorted(predictions_df.collect())]


def test_backoff_scoring_matches_reference_implementation(spark):
    train_rows = [
        (n, generate_text(n, 40, SYLLABLES[lang]), lang)
        for n in range(5)
        for lang in SYLLABLES
    ]
    train_rows += train_rows[:2]
    invalid_rows = [(None, None, "aa"), (90, "zzz", None), (91, "", "bb")]
    model = LanguageIdentifier.fit(
        documents(spark, train_rows + invalid_rows), least_share=0.004
    )

    texts = [
        "ki",
        "Schungschungeiter!",
        "xqx",
        "badoxque KI lu",
        "éééé",
        generate_text(9, 50, "ki lu ou"),
    ]
    expected = [reference_identify_language(train_rows, text, 0.004) for text in texts]
    assert predict_languages(spark, model, texts) == expected

    long_text = (
        generate_text(1, 500, SYLLABLES["aa"])
        + " "
        + generate_text(2, 300_000, SYLLABLES["cc"])
    )
    edge_case_results = predict_languages(
        spark, model, [None, "", "12 + 3 ́", "字", long_text, "ung" * 200_000]
    )
    assert edge_case_results[:4] == [("und", 0.0)] * 3 + [("aa", 0.0)]
    assert [lang for lang, _ in edge_case_results[4:]] == ["cc", "bb"]


def test_unseen_script_lowers_score_of_single_language_model(spark):
    model = LanguageIdentifier.fit(documents(spark, [(1, generate_text(1, 40), "aa")]))
    texts = ["ki lu bado me", "ki lu bado кошка", "ki кошка на ковре", "кошка на ковре"]
    assert predict_languages(spark, model, texts) == [
        ("aa", score) for score in (1, 0.75, 0.25, 0)
    ]


def test_empty_training_set_predicts_undetermined(spark):
    model = LanguageIdentifier.fit(documents(spark, []))
    assert predict_languages(spark, model, ["word", None]) == [("und", 0.0)] * 2
    assert predict_languages(spark, model, []) == []


def test_identifies_language_of_held_out_documents(spark, small_dir):
    ground_truth = read(small_dir, "documents")
    predictions = document_languages(spark, small_dir).toPandas().merge(ground_truth)
    assert (
        len(predictions) == len(ground_truth) and predictions.score.between(0, 1).all()
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.99
