"""Quality, toxicity and language models: held-out accuracy, gradients and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from kestrel.llm import language, quality, toxicity
from tests.llm.rows import WORDS, documents, odd_texts, prose


def _labels(spark, pairs):
    return spark.createDataFrame(pairs, "doc_id long, label int")


def test_quality_tells_repetitive_text_from_prose_and_scores_odd_rows(spark):
    # Made-up junk repeats one word.
    texts = {i: prose(i, 80) if i % 2 else " ".join([prose(i, 1)] * 80) for i in range(200)}
    weights = quality.fit_quality(documents(spark, {i: t for i, t in texts.items() if i < 150}),
                                  _labels(spark, [(i, i % 2) for i in range(150)] + [(3, None), (999, 1)]))
    scored = {r.doc_id: r for r in quality.score_quality(
        documents(spark, {i: t for i, t in texts.items() if i >= 150}), weights).collect()}
    assert all(r.predicted == i % 2 for i, r in scored.items())
    odd = quality.score_quality(documents(spark, odd_texts()), weights).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r.score <= 1 for r in odd)
    assert odd[0].text is None and odd[0].score == odd[1].score == odd[2].score
    assert quality.score_quality(documents(spark, []), weights).count() == 0


def test_quality_without_labels_scores_one_half(spark):
    weights = quality.fit_quality(documents(spark, {1: "a b"}), _labels(spark, []))
    assert quality.score_quality(documents(spark, {1: "a b"}), weights).first().score == 0.5


def test_toxicity_learns_stems_and_handles_odd_rows(spark):
    # "blarg" with changing ends is an insult made up for the test.
    def text(i):
        return prose(i, 50) + (f" you blarg{prose(i, 1)[:-1]} " if i % 3 == 0 else " you ") + prose(i + 1, 50)

    training = documents(spark, {i: text(i) for i in range(600)})
    model = toxicity.fit_toxicity(training, _labels(spark, [(i, int(i % 3 == 0)) for i in range(600)]))
    scored = toxicity.score_toxicity(documents(spark, {i: text(i) for i in range(600, 700)}), *model).collect()
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in scored]) > 0.97
    odd = toxicity.score_toxicity(documents(spark, odd_texts()), *model).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r.score <= 1 and not r.predicted for r in odd)


def test_toxicity_without_both_labels_gives_their_share(spark):
    model = toxicity.fit_toxicity(documents(spark, {1: "a b"}), _labels(spark, [(1, 0)]))
    assert toxicity.score_toxicity(documents(spark, {1: "a b"}), *model).first().score == 0


def test_language_gradients_match_differences():
    network = language.ByteNetwork(["a", "b", "c"])
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    random = np.random.default_rng(1)
    words, labels = random.integers(97, 110, (5, 4)).astype(np.uint8), np.array([0, 1, 2, 1, 0])

    def loss():
        return -np.log(network.probabilities(words)[:, np.arange(5), labels]).mean()

    for name, gradient in network.gradients(words, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        network.weights[name][at] += 1e-3
        above = loss()
        network.weights[name][at] -= 2e-3
        below = loss()
        network.weights[name][at] += 1e-3
        assert gradient[at] == pytest.approx((above - below) / 2e-3, rel=1e-2)


def test_language_is_told_on_held_out_texts_and_unknown_without_letters(spark):
    langs = list(WORDS)
    rows = [(langs[i % 2], prose(i, 60, langs[i % 2])) for i in range(120)] + [(None, "x y"), ("en", None)]
    network = language.fit_language(spark.createDataFrame(rows, "lang string, text string"))
    fresh = documents(spark, {i: prose(i, 40, langs[i % 2]) for i in range(500, 540)})
    assert all(r.lang_pred == langs[r.doc_id % 2] for r in language.predict_language(fresh, network).collect())
    odd = {r.doc_id: r for r in language.predict_language(documents(spark, odd_texts()), network).collect()}
    assert [odd[i].lang_pred for i in (1, 2, 3, 10)] == ["und"] * 4 and odd[1].score == 0
    assert odd[6].lang_pred in langs and odd[7].lang_pred in langs
    nothing = language.fit_language(spark.createDataFrame([], "lang string, text string"))
    assert language.predict_language(fresh, nothing).first().lang_pred == "und"


def test_every_language_is_learned_from_a_bounded_number_of_distinct_texts(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(language, "MAX_DOCUMENTS", 3)
    monkeypatch.setattr(language, "TRAINING_WORDS", 1_000_000)
    monkeypatch.setattr(language, "train_network", lambda words, labels, languages: learned.append((labels, languages)))
    rows = [(prose(i % 5, 20, lang), lang) for lang in ("de", "en") for i in range(3000)]
    language.fit_language(spark.createDataFrame(rows, "text string, lang string"))
    (labels, languages), = learned
    assert languages == ["de", "en"] and [sum(labels == i) for i in (0, 1)] == [60, 60]
