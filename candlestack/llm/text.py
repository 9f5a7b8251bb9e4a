"""What a word is, and fast word fingerprints for Arrow batches of text.

A word is a maximal run of characters other than the six ASCII white-space
characters, so every other character, case and punctuation included, counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.session import work_root

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

# Text bytes that are hashed at once: bounds the working arrays of one task.
CHUNK_BYTES = 1 << 21


def cut_lineage(df: DataFrame) -> DataFrame:
    """The same rows, read back from the session's shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    root = work_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def row_key() -> Column:
    """A 64-bit name of a row's ``doc_id`` and ``text`` together; it is never null."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def one_of_each(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """``docs`` with exactly one row of each group of ``judged``; rows that are in no group all stay.

    ``judged`` has ``key, group, rank`` for every row of a group, ``key`` being its
    :func:`row_key`.  The row with the largest rank stays, one without rank only
    if no other has one.  Of rows with the same ``doc_id`` and text, any may stay.
    """
    rows = judged.groupBy("group", "key").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("rank"))
    best = rows.groupBy("group").agg(F.sum("n").alias("size"), F.max(F.struct("rank", "key"))["key"].alias("best")).where("size > 1")
    other = rows.join(best, "group").where("key <> best or n > 1")
    other = cut_lineage(other.select("key", (F.col("key") == F.col("best")).alias("repeated")))
    keyed = docs.select(F.struct(*docs.columns).alias("document"), row_key().alias("key"))
    left = keyed.join(other.select("key"), "key", "left_anti")
    repeated = other.where("repeated").select("key")
    if not repeated.isEmpty():
        left = left.unionByName(keyed.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return left.select("document.*")


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers in which every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(0, 1 << 64, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
# Every ASCII character other than a letter or digit; the bytes of other characters are all above 127.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_UP, _DOWN = powers(_BASE, CHUNK_BYTES + 1), powers(_INVERSE, CHUNK_BYTES + 1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets where texts begin and end; null texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return data, offsets


def _hash_chunk(data: np.ndarray, breaks: np.ndarray, codes: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words in ``data``; ``breaks`` are positions where a text begins."""
    n = len(data)
    up, down = (_UP, _DOWN) if n < len(_UP) else (powers(_BASE, n + 1), powers(_INVERSE, n + 1))
    solid = ~between[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    inner = breaks[(breaks > 0) & (breaks < n)]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(codes[data] * up[:n], out=sums[1:])
    return starts, mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.Array, fold_case: bool = False, between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a string array, and where each text's words begin.

    Text ``i`` has the hashes from ``bounds[i]`` to ``bounds[i + 1]``; a null or
    blank text has none.  ``fold_case`` lower-cases A-Z only.  ``between`` marks
    the 256 byte values that separate words.  Long texts are hashed in pieces that
    end between words, so memory follows the piece.
    """
    codes = _FOLDED if fold_case else _CODES
    data, offsets = text_bytes(texts)
    at, end = int(offsets[0]), int(offsets[-1])
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    while at < end:
        to = min(end, at + CHUNK_BYTES)
        size = CHUNK_BYTES
        while to < end:  # a word that is cut moves to the next piece as a whole
            text_start = int(offsets[np.searchsorted(offsets, to, side="right") - 1])
            spaces = np.flatnonzero(between[data[max(at, text_start) : to]])
            cut = max(at, text_start) + int(spaces[-1]) + 1 if len(spaces) else text_start
            if cut > at:
                to = cut
                break
            size *= 2
            to = min(end, at + size)
        breaks = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, to, side="right")] - at
        s, h = _hash_chunk(data[at:to], breaks, codes, between)
        starts.append(s + at)
        hashes.append(h)
        at = to
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 * CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose texts have about ``limit`` bytes each, or a single longer text."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
