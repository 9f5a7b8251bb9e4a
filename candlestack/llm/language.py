"""Language identification by known words, backing off to character n-grams.

The model holds each language's log frequencies of its common words and of
character n-grams of one to four letters.  A known word is scored by its word
frequencies.  An unseen word is scored by the longest n-grams that the model
knows some of.  A text's language is the one with the highest total.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.llm.text import row_key, slices

# Labelled documents of each language that the model is fitted on, about; of more, a sample is taken.
TRAINING_DOCS = 5_000
# Entries kept per language: words, and n-grams of each length.
WORDS, GRAMS = 30_000, 10_000
LONGEST = 4
UNDETERMINED = "und"
# Scored words that a worker remembers.
REMEMBERED = 200_000

_LETTERS = re.compile(r"[^\W\d_]+")
# Number signs such as ½ or ² match the pattern, but are no letters.
_SIGNS = frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
_WITHOUT_SIGNS = str.maketrans(dict.fromkeys(_SIGNS, " "))


def _words(text: str) -> list[str]:
    """The runs of letters in a text, in lower case."""
    text = text.lower()
    if not text.isascii() and not _SIGNS.isdisjoint(text):
        text = text.translate(_WITHOUT_SIGNS)
    return _LETTERS.findall(text)


def _grams(word: str, n: int) -> list[str]:
    """The word's n-grams; from two letters on, its ends count as a letter."""
    padded = f" {word} " if n > 1 else word
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            counts.update((lang, word) for word in _words(text.as_py()))
        columns = [pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.string()), pa.array(counts.values(), pa.int64())]
        yield pa.record_batch(columns, ["lang", "word", "n"])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for lang, word, times in zip(*(batch.column(c).to_pylist() for c in ("lang", "word", "n"))):
            for n in range(1, LONGEST + 1):
                for gram in _grams(word, n):
                    counts[lang, n, gram] += times
        columns = [pa.array([k[i] for k in counts], t) for i, t in enumerate((pa.string(), pa.int32(), pa.string()))]
        yield pa.record_batch([*columns, pa.array(counts.values(), pa.int64())], ["lang", "size", "entry", "n"])


class LanguageModel:
    """Log frequencies per language of words (size 0) and n-grams (their length), as one table per size."""

    def __init__(self, rows: list[tuple[str, int, str, int]]):
        self.languages = sorted({lang for lang, *_ in rows})
        place = {lang: i for i, lang in enumerate(self.languages)}
        counts: list[dict[str, np.ndarray]] = [{} for _ in range(LONGEST + 1)]
        for lang, size, entry, n in rows:
            counts[size].setdefault(entry, np.zeros(len(place)))[place[lang]] = n
        self.tables = []
        for table in counts:
            totals = sum(table.values(), np.zeros(len(place))) + 0.5 * max(1, len(table))
            self.tables.append({entry: np.log((n + 0.5) / totals) for entry, n in table.items()})

    def word(self, word: str) -> np.ndarray:
        """One score per language; all 0 if not even a letter is known."""
        known = self.tables[0].get(word)
        for n in range(LONGEST, 0, -1):
            if known is not None:
                return known
            found = [self.tables[n][gram] for gram in _grams(word, n) if gram in self.tables[n]]
            known = np.mean(found, axis=0) if found else None
        return known if known is not None else np.zeros(len(self.languages))


class _Remembered(dict):
    """Places of scored words in ``scores``; an absent word is scored first."""

    def __init__(self, model: LanguageModel):
        self.model, self.scores = model, []

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self.scores)
        self.scores.append(self.model.word(word))
        return place


def _predicted(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    known = _Remembered(model)
    for whole in batches:
        for batch in slices(whole, "text"):
            found, bounds = [], [0]
            for text in batch.column("text"):
                found.extend(map(known.__getitem__, _words(text.as_py() or "")))
                bounds.append(len(found))
            totals = np.zeros((batch.num_rows, max(1, len(model.languages))))
            filled = np.diff(bounds) > 0
            if found and model.languages:
                scores = np.array(known.scores)[found]
                totals[filled] = np.add.reduceat(scores, np.array(bounds[:-1])[filled])
            shares = np.exp(totals - totals.max(axis=1, keepdims=True))
            best, sure = totals.argmax(axis=1), filled & bool(model.languages)
            score = np.where(sure, 1 / shares.sum(axis=1), 0.0)
            names = [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, sure)]
            yield pa.record_batch([batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "held_out", "lang_pred", "score"])
            if len(known) > REMEMBERED:
                known = _Remembered(model)


def fitted(labelled: DataFrame, docs: int = TRAINING_DOCS, words: int = WORDS, grams: int = GRAMS) -> LanguageModel:
    """A model of the languages in ``lang``, from the ``text`` of about ``docs`` rows of each.

    A language with fewer rows is learnt from all of them.  Rows without text or
    ``lang`` are left out.  The driver receives at most ``words + 4 * grams``
    entries per language.
    """
    usable = labelled.where("text is not null and lang is not null")
    place, kept = F.pmod(row_key(), F.lit(1 << 30)), F.lit(True)
    for lang, n in usable.groupBy("lang").count().where(F.col("count") > docs).collect():
        kept = F.when(F.col("lang") == lang, place < docs / n * (1 << 30)).otherwise(kept)
    sample = usable.where(kept).select("lang", "text")
    counted = sample.mapInArrow(_count_words, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    parts = counted.mapInArrow(_count_grams, "lang string, size int, entry string, n bigint")
    entries = parts.groupBy("lang", "size", "entry").agg(F.sum("n").alias("n")).unionByName(
        counted.select("lang", F.lit(0).alias("size"), F.col("word").alias("entry"), "n")
    )
    place = F.row_number().over(Window.partitionBy("lang", "size").orderBy(F.desc("n"), "entry"))
    kept = entries.withColumn("place", place).where(F.col("place") <= F.when(F.col("size") == 0, words).otherwise(grams))
    return LanguageModel([tuple(row) for row in kept.select("lang", "size", "entry", "n").collect()])


def identified(docs: DataFrame, held_out: Column, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row; rows that are ``held_out`` are not learnt from.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored.
    ``score`` is the predicted language's share of the likelihood.  Texts without
    letters, null ones included, and all texts if nothing is labelled, are
    ``und`` with score 0.  Of equally likely languages the first by name wins.
    Repeated rows get a line each; an empty table gives none.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.col("lang").cast("string").alias("lang"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    model = docs.sparkSession.sparkContext.broadcast(fitted(rows.where("not held_out"), training_docs))
    texts = rows.select("doc_id", "held_out", "text")
    return texts.mapInArrow(lambda batches: _predicted(batches, model.value), "doc_id bigint, held_out boolean, lang_pred string, score double")


def language_report(spark, tables_dir: str) -> DataFrame:
    """The language of every document; a third of the documents, by a checksum of their id, is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return identified(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
