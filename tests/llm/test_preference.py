import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlestack.llm import preference, text
from candlestack.llm.preference import features, judged, learnt

LABELS = "doc_id long, good boolean"


def test_features_do_not_depend_on_how_texts_are_cut(monkeypatch):
    texts = pa.array([None, "", "a Aé a! 1\n", "x" * 400, "b c " * 100])
    whole = features(texts)
    monkeypatch.setattr(preference, "CHUNK_BYTES", 7)
    monkeypatch.setattr(text, "CHUNK_BYTES", 64)
    assert np.array_equal(features(texts), whole)
    alone = [features(texts.slice(i, 1))[0] for i in range(len(texts))]
    assert np.array_equal(np.stack(alone), whole)


def test_learnt_scores_follow_preference_odds():
    # document i has strength i / 2; preferences are drawn with the model's own odds
    rng = np.random.default_rng(5)
    rows = np.column_stack([np.arange(9) / 2, rng.normal(size=9)])
    a, b = rng.integers(0, 9, (2, 60_000))
    first = rng.random(60_000) < 1 / (1 + np.exp(rows[b, 0] - rows[a, 0]))
    model = learnt(rows, np.where(first, a, b), np.where(first, b, a), 1 / 3)
    assert model.weights / model.scale == pytest.approx([1, 0], abs=0.05)
    assert (model.scores(rows) >= preference.THRESHOLD).tolist() == [False] * 3 + [True] * 6


def _documents():
    """Invented texts: good ones are plain, bad ones shout or repeat themselves; the last ones are odd."""
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(rng.randrange(3, 90))]
        good = i % 4 > 0
        if not good:
            words = [w.upper() + "!" for w in words] if i % 8 else [w for w in words for _ in range(4)]
        rows.append((i, " ".join(words), good))
    return rows + [(400, None, None), (401, "", None), (402, "ab cd " * 60_000, None), (None, "abc de", True), (7, "abc de", None)]


def test_held_out_documents_are_judged_right(spark):
    rows = _documents()
    docs = spark.createDataFrame([(*r[:2], "x", 1.0) for r in rows], "doc_id long, text string, good string, key double").repartition(3)
    # one label is contradicted and one is null: neither is learnt from
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[2] is not None] + [(1, False), (2, None)], LABELS)
    found = judged(docs, labels, F.col("doc_id") % 5 == 0).collect()
    assert len(found) == len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    truth = {i: good for i, _, good in rows if good is not None}
    held_out = [r for r in found if r.held_out and r.doc_id in truth]
    assert len(held_out) == 80
    assert np.mean([r.predicted == truth[r.doc_id] for r in held_out]) > 0.95


@pytest.mark.parametrize("labels", [[], [(1, True), (2, True)]])
def test_without_two_kinds_of_labels_nothing_is_rejected(spark, labels):
    docs = spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, "b c")], "doc_id long, text string")
    found = judged(docs, spark.createDataFrame(labels, LABELS), F.lit(False)).collect()
    assert len(found) == 4 and all(r.predicted == 1 for r in found)
    assert judged(docs.limit(0), spark.createDataFrame(labels, LABELS), F.lit(False)).count() == 0
