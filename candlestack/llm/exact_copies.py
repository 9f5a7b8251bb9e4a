"""Exact duplicates by a cuckoo-filter index of live digests.

A text's digest is the SHA-256 of its UTF-8 bytes with A-Z lower-cased.  Each
task keeps a :class:`CuckooIndex` of the digests it has met lately: a miss in
the filter inserts the digest, a hit is verified against the stored digests of
its bucket and merges the two rows.  When the index holds more than
``live`` digests, the oldest are deleted from it and passed on.  Tasks first
merge what they read, so a text that fills a third of the table reaches the
shuffle as a few rows; a second index merges the rest by digest.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.text import cut_lineage, one_of_each, row_key

SLOTS = 4
MOVES = 200
LIVE_DIGESTS = 100_000


class CuckooIndex:
    """Keys with values: a cuckoo filter in front of key lists kept by bucket.

    The filter holds a 15-bit fingerprint of each key in one of two buckets, so
    most absent keys are told without looking at stored keys.  ``delete``
    removes one fingerprint.  A filter that overflows is rebuilt at twice the
    size from the stored keys.
    """

    def __init__(self, buckets: int = 1024):
        self._size = 0
        self._build(buckets, [])

    def __len__(self) -> int:
        return self._size

    def _places(self, key: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(key[:2], "little") | 1
        home = int.from_bytes(key[2:10], "little") & self._mask
        return mark, home, self._other(home, mark)

    def _other(self, place: int, mark: int) -> int:
        return (place ^ (mark * 0x5BD1E995)) & self._mask

    def _build(self, buckets: int, entries: list) -> None:
        while True:
            self._mask = buckets - 1
            self._marks = [[] for _ in range(buckets)]
            self._keys = [{} for _ in range(buckets)]
            if all(self._place(key, value) for key, value in entries):
                return
            buckets *= 2

    def _place(self, key: bytes, value) -> bool:
        """Store the key; False if its fingerprint found no room."""
        mark, place, other = self._places(key)
        self._keys[place][key] = value
        if len(self._marks[place]) >= SLOTS:
            place = other
        for move in range(MOVES):
            marks = self._marks[place]
            if len(marks) < SLOTS:
                marks.append(mark)
                return True
            slot = move % SLOTS
            marks[slot], mark = mark, marks[slot]
            place = self._other(place, mark)
        return False

    def get(self, key: bytes):
        """The key's value, or None; only a fingerprint hit looks at stored keys."""
        mark, home, other = self._places(key)
        if mark in self._marks[home] or mark in self._marks[other]:
            return self._keys[home].get(key)
        return None

    def insert(self, key: bytes, value) -> None:
        """Add a key that is not in the index."""
        self._size += 1
        if not self._place(key, value):
            entries = [entry for bucket in self._keys for entry in bucket.items()]
            self._build(2 * len(self._keys), entries)

    def delete(self, key: bytes):
        """Take a stored key out and return its value."""
        mark, home, other = self._places(key)
        value = self._keys[home].pop(key)
        self._marks[home if mark in self._marks[home] else other].remove(mark)
        self._size -= 1
        return value


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        digests = [sha256((t.as_py() or b"").lower()).digest() for t in texts]
        yield pa.record_batch([batch.column("doc_id"), batch.column("key"), pa.array(digests, pa.binary())], ["doc_id", "key", "digest"])


def _merged(batches: Iterator[pa.RecordBatch], live: int) -> Iterator[pa.RecordBatch]:
    index, ages = CuckooIndex(), deque()

    def taken(n: int) -> pa.RecordBatch:
        keys = [ages.popleft() for _ in range(n)]
        values = [index.delete(key) for key in keys]
        columns = [pa.array(keys, pa.binary()), pa.array([v[0] for v in values], pa.int64()), pa.array([v[1] for v in values], pa.int64())]
        return pa.record_batch(columns, ["digest", "keep_id", "group_size"])

    for batch in batches:
        for key, doc_id, n in zip(*(batch.column(c).to_pylist() for c in ("digest", "keep_id", "group_size"))):
            found = index.get(key)
            if found is None:
                index.insert(key, [doc_id, n])
                ages.append(key)
            else:
                found[1] += n
                if doc_id is not None and (found[0] is None or doc_id > found[0]):
                    found[0] = doc_id
        if len(index) > live:
            yield taken(len(index) - live)
    yield taken(len(index))


def _grouped(docs: DataFrame, live: int) -> DataFrame:
    """``digest, doc_id, key, keep_id, group_size`` for every row."""
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), row_key().alias("key"))
    rows = cut_lineage(rows.mapInArrow(_digests, "doc_id bigint, key bigint, digest binary"))
    schema = "digest binary, keep_id bigint, group_size bigint"
    each = rows.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    merge = lambda batches: _merged(batches, live)
    groups = each.mapInArrow(merge, schema).repartition("digest").sortWithinPartitions("digest").mapInArrow(merge, schema)
    return rows.join(groups, "digest")


def exact_copies(docs: DataFrame, live: int = LIVE_DIGESTS) -> DataFrame:
    """Which row of each group of equal texts stays: the one with the largest ``doc_id``.

    Returns ``doc_id, digest, keep_id, group_size, kept`` for every row of
    ``docs`` (``doc_id``, ``text``; other columns are ignored).  A null text
    counts as empty.  A null ``doc_id`` loses against any number.  Rows that
    repeat both ``doc_id`` and text count as one document that is kept or
    dropped together, each adding to ``group_size``.  An empty table gives none.
    """
    return _grouped(docs, live).select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, one with the largest ``doc_id``; all columns stay."""
    copies = _grouped(docs, LIVE_DIGESTS).where("group_size > 1")
    return one_of_each(docs, copies.select("key", F.col("digest").alias("group"), F.col("doc_id").alias("rank")))


def exact_copy_report(spark, tables_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays, its group's size and its text's digest."""
    found = exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
