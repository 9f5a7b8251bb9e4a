"""Quality scores learnt from preferences between documents.

A preference says that one document is better than another.  The Bradley-Terry
model gives every document a score, so that the difference of two scores is the
log odds of preferring the first.  Scores are weighted sums of surface features
of the whole text, so a preference only needs the difference of two feature
rows.  A quantile of the scores is the threshold between good and bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.llm.text import CHUNK_BYTES, slices, text_bytes, word_hashes

# Labelled documents that the model is fitted on, about; more are sampled by a hash of doc_id.
TRAINING_DOCS = 20_000
# Partners of each document of the rarer label.
PARTNERS = 20
# Scores at the threshold, by convention.
THRESHOLD = 0.3
PENALTY = 1e-3

# Kinds of bytes that are counted: each ASCII mark by itself, then line ends, other white space and
# control characters, digits, capitals, small letters and the bytes of all other characters.
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_KIND = np.full(256, len(_MARKS) + 5, dtype=np.int64)
_KIND[_MARKS] = np.arange(len(_MARKS))
_KIND[:33], _KIND[127] = len(_MARKS) + 1, len(_MARKS) + 1
_KIND[10] = len(_MARKS)
_KIND[48:58], _KIND[65:91], _KIND[97:123] = len(_MARKS) + 2, len(_MARKS) + 3, len(_MARKS) + 4
KINDS = len(_MARKS) + 6


def _kind_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each kind every text has."""
    counts = np.zeros(KINDS * (len(offsets) - 1), dtype=np.int64)
    for at in range(int(offsets[0]), int(offsets[-1]), CHUNK_BYTES):
        to = min(at + CHUNK_BYTES, int(offsets[-1]))
        inside = np.diff(np.clip(offsets, at, to))
        first = int(np.argmax(inside > 0))
        last = len(inside) - int(np.argmax(inside[::-1] > 0))
        text = np.repeat(np.arange(last - first), inside[first:last])
        found = np.bincount(text * KINDS + _KIND[data[at:to]], minlength=KINDS * (last - first))
        counts[KINDS * first : KINDS * last] += found
    return counts.reshape(-1, KINDS)


def _distinct(items: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Number of distinct items of each text; hashes are shortened to leave room for the text's number."""
    keys = np.sort((text.astype(np.uint64) << np.uint64(40)) | (items >> np.uint64(24)))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=texts)


def features(texts: pa.Array) -> np.ndarray:
    """One row of surface features for each text: its length, character kinds and repetition."""
    counts = _kind_counts(*text_bytes(texts))
    words, bounds = word_hashes(texts, fold_case=True)
    n = np.diff(bounds)
    text = np.repeat(np.arange(len(n)), n)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    some = np.maximum(n, 1)
    rates = np.sqrt(counts / some[:, None])
    repeated = np.bincount(text[again], minlength=len(n)) / some
    fresh = _distinct(words, text, len(n)) / np.sqrt(some)
    plain = [np.log1p(n), n == 0, np.sqrt(repeated), fresh / np.sqrt(some), np.log1p(fresh)]
    return np.column_stack([rates, rates > 0, *plain])


@dataclass(frozen=True)
class Preferences:
    """Weights of the features, and the score at which good documents begin."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; those of good documents are ``THRESHOLD`` or more."""
        above = np.clip((rows - self.centre) / self.scale, -8, 8) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(above, -30, 30)) * (1 - THRESHOLD) / THRESHOLD)


def learnt(rows: np.ndarray, better: np.ndarray, worse: np.ndarray, bad_share: float) -> Preferences:
    """Fit scores to preferences: document ``better[i]`` of ``rows`` is preferred to ``worse[i]``.

    The threshold is the quantile of all scores below which ``bad_share`` of them lie.
    """
    centre, scale = (rows.mean(axis=0), rows.std(axis=0)) if len(rows) else (0.0, np.ones(rows.shape[1]))
    scale = np.where(scale > 1e-9, scale, 1.0)
    scaled = np.clip((rows - centre) / scale, -8, 8)
    weights = np.zeros(rows.shape[1])
    apart = scaled[better] - scaled[worse]
    loss = lambda w: np.logaddexp(0, -apart @ w).mean() + PENALTY * (w @ w) / 2
    for _ in range(50 if len(apart) else 0):  # Newton's method, with shorter steps where a whole one overshoots
        doubt = 1 / (1 + np.exp(np.clip(apart @ weights, -500, 500)))
        slope = PENALTY * weights - apart.T @ doubt / len(apart)
        curve = (apart.T * (doubt * (1 - doubt))) @ apart / len(apart) + PENALTY * np.eye(len(weights))
        step, now = np.linalg.solve(curve, slope), loss(weights)
        while loss(weights - step) > now and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    raw = scaled @ weights
    return Preferences(np.asarray(centre), scale, weights, float(np.quantile(raw, bad_share, method="midpoint")) if len(raw) else 0.0)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            rows = pa.array(list(features(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.record_batch([batch.column("doc_id"), batch.column("good"), rows], ["doc_id", "good", "features"])


def fitted(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> Preferences:
    """A model from about ``most`` of the ``labels``, which have one row of ``doc_id, good`` for each id.

    Each sampled document of the rarer label is compared with ``PARTNERS`` of the
    other label.  If several rows of ``docs`` share an id, one of them is learnt
    from.  The driver receives a few hundred bytes for each sampled label.
    """
    share = most / max(most, labels.count())
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # about ``most`` rows are broadcast
    rows = texts.select("doc_id", "good", "text").mapInArrow(_feature_rows, "doc_id bigint, good boolean, features array<double>")
    found = rows.groupBy("doc_id").agg(F.min(F.struct("good", "features")).alias("row")).select("doc_id", "row.*").toPandas().sort_values("doc_id")
    if found.empty:
        width = features(pa.array([""])).shape[1]
        return learnt(np.zeros((0, width)), np.zeros(0, int), np.zeros(0, int), 0.0)
    good = found["good"].to_numpy(dtype=bool)
    sides = [np.flatnonzero(good), np.flatnonzero(~good)]
    rarer = int(len(sides[1]) < len(sides[0]))
    one = np.repeat(sides[rarer], PARTNERS if len(sides[1 - rarer]) else 0)
    other = np.resize(sides[1 - rarer], len(one))
    better, worse = (other, one) if rarer else (one, other)
    return learnt(np.stack(found["features"]), better, worse, len(sides[1]) / len(good))


def _scored(batches: Iterator[pa.RecordBatch], model: Preferences) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            score = model.scores(features(batch.column("text")))
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))]
            yield pa.record_batch(columns, ["doc_id", "held_out", "score", "predicted"])


def judged(docs: DataFrame, labels: DataFrame, held_out: Column, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``good``; rows of ``docs`` that are ``held_out``
    are not learnt from, nor are ids with conflicting or null labels.  Null texts
    count as empty; texts without words are scored by what they lack.  Without
    labels of both kinds all documents score alike and count as good.  Repeated rows and
    rows without ``doc_id`` get a line each, other columns are ignored, and an
    empty table gives none.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    agreed = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.min("good").alias("good"), F.max("good").alias("most"))
    agreed = agreed.where("doc_id is not null and good = most").drop("most")
    model = docs.sparkSession.sparkContext.broadcast(fitted(rows.where("not held_out"), agreed, training_docs))
    texts = rows.select("doc_id", "held_out", "text")
    return texts.mapInArrow(lambda batches: _scored(batches, model.value), "doc_id bigint, held_out boolean, score double, predicted int")


def preference_report(spark, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents, by a checksum of their id, is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("good"))
    return judged(docs, labels, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
