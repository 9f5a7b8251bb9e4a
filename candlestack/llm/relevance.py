"""Score documents by how much better a target model predicts them than a background model.

Both are word-pair models with exact counts of every word and pair.  Documents
are dealt into blocks.  Each block sends the counts of its own words and pairs,
packed by ranges of their hashes, and gets back how often other blocks have
them; no task or driver ever holds the counts of the whole corpus.  The
background counts cover all documents and are scaled to the target's size, so
both models are smoothed alike.  A document's score is the mean difference of the two losses per word;
below 0 it resembles the target more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.text import mixed, slices, word_count, word_hashes

# Words of a block, which one task holds in memory with their pairs.
BLOCK_WORDS = 1 << 19
# Words of the corpus for each range of hashes; one task holds the counts of a range.
PART_WORDS = 1 << 20
SMOOTHING = 50.0

_PARCEL = "part bigint, block bigint, size bigint, packed binary"


def _packed(*columns: np.ndarray) -> bytes:
    """Whole numbers of equal count, compressed byte place by byte place, as most high bytes are 0."""
    return pa.compress(np.stack([c.astype("<u8") for c in columns]).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, size: int, columns: int) -> np.ndarray:
    places = np.frombuffer(pa.decompress(packed, 8 * columns * size, "zstd"), np.uint8)
    return np.ascontiguousarray(places.reshape(8, -1).T).view("<u8").reshape(columns, size)


def _parcels(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * 4
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["part", "block", "size", "packed"])


def _counted(items: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct items in order, each item's place among them, and their counts in all and in target texts."""
    found, at = np.unique(items, return_inverse=True)
    return found, at, np.bincount(at, minlength=len(found)), np.bincount(at[target], minlength=len(found))


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each batch."""
    for whole in batches:
        for batch in slices(whole, "text"):
            words, _ = word_hashes(batch.column("text"), fold_case=True)
            yield pa.record_batch([pa.array(np.unique(words).view(np.int64))], ["word"])


def _joined(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


class _Block:
    """The words and pairs of a block's texts, with their counts in it."""

    def __init__(self, docs: pa.Table, goods: pa.ChunkedArray):
        words, self.bounds = word_hashes(_joined(docs["text"]), fold_case=True)
        self.sizes = np.diff(self.bounds)
        self.first = np.zeros(len(words), dtype=bool)
        self.first[self.bounds[:-1][self.sizes > 0]] = True
        later = np.flatnonzero(~self.first)
        pairs = mixed(words[later - 1] * np.uint64(0x9E3779B97F4A7C15) + words[later])
        good = pc.and_(docs["doc_id"].is_valid(), pc.is_in(docs["doc_id"], goods.drop_null()))
        target = np.repeat(good.to_numpy().astype(bool), self.sizes)
        self.items, at, self.n, self.n_target = _counted(np.concatenate([words, pairs]), np.concatenate([target, target[later]]))
        self.words, self.pairs = at[: len(words)], np.zeros(len(words), dtype=np.int64)
        self.pairs[later] = at[len(words) :]

    def loss(self, counts: np.ndarray, total: float, vocabulary: int) -> np.ndarray:
        """Each word's loss in nats, given the word before it; the first word of a text has none."""
        alone = (counts[self.words] + 1.0) / (total + vocabulary)
        seen = np.zeros(len(self.words))
        seen[1:] = counts[self.words[:-1]]
        seen[self.first] = 0.0
        together = np.where(self.first, 0.0, counts[self.pairs])
        return -np.log((together + SMOOTHING * alone) / (seen + SMOOTHING))


def _own_counts(docs: pa.Table, goods: pa.Table, parts: int) -> pa.Table:
    """A block's items and counts, one row for each range of hashes."""
    if not docs.num_rows:
        return _parcels([])
    own, block = _Block(docs, goods["good"]), docs["block"][0].as_py()
    part = ((own.items >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    return _parcels([
        (int(part[a]), block, b - a, _packed(np.diff(own.items[a:b], prepend=np.uint64(0)), own.n[a:b], own.n_target[a:b]))
        for a, b in zip(cuts, cuts[1:]) if b > a
    ])


def _others_counts(parcels: pa.Table) -> pa.Table:
    """For each block's items in a range of hashes, in the same order, their counts in all other blocks."""
    sizes = parcels["size"].to_pylist()
    sent = [_unpacked(packed.as_py(), size, 3) for packed, size in zip(parcels["packed"], sizes)]
    _, at = np.unique(np.concatenate([np.cumsum(s[0], dtype=np.uint64) for s in sent]), return_inverse=True)
    others = []
    for row in (1, 2):
        own = np.concatenate([s[row] for s in sent]).astype(np.int64)
        others.append(np.bincount(at, weights=own).astype(np.int64)[at] - own)
    ends = np.cumsum(sizes).tolist()
    keys = zip(parcels["part"].to_pylist(), parcels["block"].to_pylist(), sizes, ends)
    return _parcels([(part, block, size, _packed(*(o[end - size : end] for o in others))) for part, block, size, end in keys])


def relevance(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, difference`` for every row of ``docs``.

    ``targets`` has the ``doc_id`` of the rows that the target model learns from;
    null ids name none.  Texts without words, null ones included, have null
    losses.  Without target rows both models are smooth, and no text is preferred
    by much.  Repeated rows count and are scored one by one; other columns are
    ignored; an empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    wanted = targets.select(F.col("doc_id").cast("bigint").alias("good")).where("good is not null").distinct()
    sizes = rows.groupBy("doc_id").agg(F.sum(word_count(F.col("text"))).alias("n"))
    in_target = F.when(F.col("good").isNotNull(), F.col("n"))
    total, target_total = (x or 0 for x in sizes.join(wanted, F.col("doc_id") == F.col("good"), "left").agg(F.sum("n"), F.sum(in_target)).first())
    vocabulary = rows.select("text").mapInArrow(_vocabulary, "word bigint").distinct().count()
    scale = max(1, target_total) / max(1, total)

    blocks, parts = (max(1, total // words) for words in (BLOCK_WORDS, PART_WORDS))
    block_of = lambda key: F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block")
    # Texts move once, to their blocks, and the ids of target documents follow them there.
    dealt = rows.select("doc_id", "text", block_of(F.coalesce("doc_id", F.xxhash64("text"))))
    goods = wanted.select("good", block_of("good"), *(F.lit(None).cast(t).alias(c) for c, t in (("part", "bigint"), ("size", "bigint"), ("packed", "binary"))))
    own = dealt.groupBy("block").cogroup(goods.groupBy("block")).applyInArrow(lambda texts, goods: _own_counts(texts, goods, parts), _PARCEL)
    others = own.groupBy("part").applyInArrow(_others_counts, _PARCEL)

    def scored(texts: pa.Table, mail: pa.Table) -> pa.Table:
        own, parcels = _Block(texts, mail["good"]), mail.filter(mail["part"].is_valid()).sort_by("part")
        if parcels.num_rows:
            counts = [_unpacked(p.as_py(), size, 2) for p, size in zip(parcels["packed"], parcels["size"].to_pylist())]
            n, n_target = np.concatenate(counts, axis=1).astype(np.int64)
            own.n, own.n_target = own.n + n, own.n_target + n_target
        means = []
        for model, size in ((own.n_target, target_total), (own.n * scale, total * scale)):
            sums = np.concatenate([[0.0], np.cumsum(own.loss(model, size, vocabulary))])
            means.append((sums[own.bounds[1:]] - sums[own.bounds[:-1]]) / np.maximum(own.sizes, 1))
        losses = [pa.array(m, pa.float64(), mask=own.sizes == 0) for m in (*means, means[0] - means[1])]
        return pa.table([texts["doc_id"], pa.array(own.sizes, pa.int64()), *losses], ["doc_id", "n_words", "target_loss", "background_loss", "difference"])

    schema = "doc_id bigint, n_words bigint, target_loss double, background_loss double, difference double"
    mail = others.unionByName(goods, allowMissingColumns=True)
    return dealt.groupBy("block").cogroup(mail.groupBy("block")).applyInArrow(scored, schema)


def relevance_report(spark, tables_dir: str) -> DataFrame:
    """How much each document resembles those that are labelled good and not toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return relevance(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels.where("quality = 1 and toxic = 0"))
