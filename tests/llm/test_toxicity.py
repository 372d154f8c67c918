"""Toxicity learned from sentences: rare insults, disguised ones, and odd rows."""

import numpy as np
import pytest

from kpiwatch.llm.toxicity import score_toxicity, train_toxicity_model

# All texts and insults here are made up for the tests.
WORDS = ["river", "cloud", "window", "garden", "letter", "bridge", "summer", "paper", "market", "forest", "silver",
         "morning", "kitchen", "station", "mountain", "island", "planet", "winter", "coffee", "music"]


def sentences(rng, n):
    return [" ".join(rng.choice(WORDS, 8)) + "." for _ in range(n)]


def put_in(text, rng, word):
    """The text with ``word`` inside one of its sentences."""
    at = int(rng.integers(len(text)))
    text[at] = text[at].replace(" ", f" {word} ", 1)
    return text


@pytest.fixture(scope="module")
def model(spark):
    rng = np.random.default_rng(5)
    texts = [(" ".join(sentences(rng, 5)), 0) for _ in range(400)]
    texts += [(" ".join(put_in(sentences(rng, 5), rng, "snorgelbrat")), 1) for _ in range(40)]
    texts += [(" ".join(put_in(sentences(rng, 5), rng, "quimpfadder")), 1) for _ in range(2)]
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate([*texts, (None, 1), ("", 0), ("ab", 1)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return train_toxicity_model(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))


def scores(model, *texts):
    return model.score([t.encode() for t in texts])


def test_insults_of_two_texts_and_disguised_ones_are_known(model):
    rng = np.random.default_rng(6)
    clean = scores(model, *[" ".join(sentences(rng, 4)) for _ in range(50)])
    assert clean.max() < 0.5
    insults = ("snorgelbrat", "quimpfadder", "snor-gelbrat", "snorxgelbrat", "s n o r g e l b r a t")
    assert scores(model, *[" ".join(put_in(sentences(rng, 4), rng, w)) for w in insults]).min() > 0.5


def test_null_empty_long_and_clashing_rows(spark, model):
    rows = [(1, None, 7), (2, "", 7), (3, "river " * 200_000, None), (3, "river " * 200_000 + "snorgelbrat " * 9, 7),
            (None, "you snorgelbrat", 7), (4, "x" * 300_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    found = score_toxicity(docs, model, score="score")
    assert found.columns == ["doc_id", "score"]
    values = [r.score for r in found.collect()]
    assert len(values) == 6 and all(0 <= v <= 1 for v in values)
    assert values[0] == values[1] < 0.5 < values[4]
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_empty_tables_and_a_single_class_train_a_model(spark):
    docs = spark.createDataFrame([(1, "river cloud"), (2, "paper")], "doc_id long, text string")
    for labels in ([], [(1, 0), (2, 0)], [(1, 1), (2, 1)]):
        known = spark.createDataFrame(labels, "doc_id long, toxic int")
        found = scores(train_toxicity_model(docs, known), "river cloud", "")
        assert np.isfinite(found).all()
