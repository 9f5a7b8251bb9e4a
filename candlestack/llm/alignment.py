"""Align the tokens of two tokenizers on the same texts.

Both tokenizers cut a text's bytes.  Where tokens of both end at the same byte,
the text is cut into groups: the smallest runs of tokens that cover the same
bytes on both sides.  Shared ends are found by divide and conquer: the one
nearest to the middle of an interval is found by bisection, then both sides of
it are searched; an interval without any is one group.  All intervals of a
level are searched together.

The last tokens of a group are linked, and the counts of all links say which
tokens of the two vocabularies stand for each other.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.packing import default_tokenizer, encoding
from candlestack.llm.text import CHUNK_BYTES, slices, text_bytes
from candlestack.session import new_work_dir

ALIGNED = "doc_id bigint, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"


@dataclass(frozen=True)
class Tokenizer:
    """A way to encode texts, each with a space before it, and the bytes of every token."""

    encode: Callable[[list[str]], list]
    tokens: pa.Array


@lru_cache(maxsize=2)
def byte_level(tokenizer_json: bytes) -> Tokenizer:
    """A byte-level BPE tokenizer file; special tokens in texts are plain text."""
    encoder = encoding(tokenizer_json)
    special = {encoder.encode_single_token(t) for t in encoder.special_tokens_set}
    tokens = [b"" if i in special else encoder.decode_single_token_bytes(i) for i in range(encoder.n_vocab)]
    return Tokenizer(lambda texts: [encoder.encode_to_numpy(f" {text}", disallowed_special=()) for text in texts], pa.array(tokens, pa.large_binary()))


@lru_cache(maxsize=2)
def word_pieces(model: bytes) -> Tokenizer:
    """A sentence-piece model that puts a space before each text itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    piece = lambda i: bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i) else processor.id_to_piece(i).replace("▁", " ").encode()
    tokens = [piece(i) for i in range(processor.get_piece_size())]
    return Tokenizer(lambda texts: processor.encode(texts, num_threads=1), pa.array(tokens, pa.large_binary()))


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the values that ``b`` has too; both ascend without repeats and end alike."""
    if not len(a):
        return np.zeros(0, np.int64)
    found = [np.array([len(a) - 1])]
    low, high = np.array([0]), np.array([len(a) - 1])  # places from low to high - 1 are not searched yet
    while len(low):
        middle = (low + high) // 2
        cut = np.full(len(low), -1)
        for step, left in ((0, np.arange(len(low))), (1, None)):  # from the middle up, then down from it
            left = np.flatnonzero(cut < 0) if left is None else left
            at = middle[left] - step
            while len(left):
                inside = (at >= low[left]) & (at < high[left])
                left, at = left[inside], at[inside]
                side = "right" if step else "left"
                other = np.searchsorted(b, a[at], side) - step
                # below all values of b there is nothing left to find
                left, at, other = left[other >= 0], at[other >= 0], other[other >= 0]
                same = b[other] == a[at]
                cut[left[same]] = at[same]
                left, at = left[~same], np.searchsorted(a, b[other[~same]], side) - step
        some = cut >= 0
        found.append(cut[some])
        # the nearest cut leaves nothing between itself and the middle
        low, middle, high, cut = low[some], middle[some], high[some], cut[some]
        above = cut >= middle
        low, high = np.concatenate([low, cut[above] + 1]), np.concatenate([np.minimum(cut, middle), high[above]])
        order = np.argsort(low[low < high])
        low, high = low[low < high][order], high[low < high][order]
    return np.sort(np.concatenate(found))


def _encoded(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts in a row, and where each text's begin."""
    ids = [np.asarray(i, dtype=np.int32) for i in tokenizer.encode(texts.to_pylist())]
    return np.concatenate([np.zeros(0, np.int32), *ids]), np.cumsum([0, *map(len, ids)])


def _faithful(tokenizer: Tokenizer, ids: np.ndarray, bounds: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Which texts the tokens' bytes spell, with a space before."""
    spelt, ends = text_bytes(tokenizer.tokens.take(pa.array(ids)))
    data, offsets = text_bytes(texts)
    starts, stops = ends[bounds[:-1]], ends[bounds[1:]]
    same = stops - starts == np.diff(offsets) + 1
    for i in np.flatnonzero(same):
        same[i] = spelt[starts[i]] == 32 and np.array_equal(spelt[starts[i] + 1 : stops[i]], data[offsets[i] : offsets[i + 1]])
    return same


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


def _aligned(batches: Iterator[pa.RecordBatch], a: Tokenizer, b: Tokenizer) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text", CHUNK_BYTES):
            texts = batch.column("text").fill_null("")
            used = np.diff(text_bytes(texts)[1]) > 0
            sides = [(t, *_encoded(t, pc.if_else(pa.array(used), texts, ""))) for t in (a, b)]
            for side in sides:
                used &= _faithful(*side, texts)
            ids, bounds, ends = [], [], []
            for tokenizer, all_ids, starts in sides:
                size = np.diff(starts)
                ids.append(all_ids[np.repeat(used, size)])
                bounds.append(np.cumsum([0, *np.where(used, size, 0)]))
                length = pc.binary_length(tokenizer.tokens).to_numpy()
                ends.append(np.cumsum(length[ids[-1]]))
            cut = shared_ends(*ends)
            cuts = cut + 1, np.searchsorted(ends[1], ends[0][cut]) + 1
            groups = np.searchsorted(cuts[0], bounds[0], "right")
            sizes = [_lists(np.diff(c, prepend=0), groups) for c in cuts]
            yield pa.record_batch([batch.column("doc_id"), *map(_lists, ids, bounds), *sizes], ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])


def _texts_and_aligner(docs: DataFrame, byte_level_json: bytes, piece_model: bytes) -> tuple[DataFrame, Callable]:
    files = docs.sparkSession.sparkContext.broadcast((byte_level_json, piece_model))  # two vocabulary files
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts, lambda batches: _aligned(batches, byte_level(files.value[0]), word_pieces(files.value[1]))


def aligned(docs: DataFrame, byte_level_json: bytes, piece_model: bytes) -> DataFrame:
    """The tokens of both tokenizers for every row of ``docs``, and how many each group has on both sides.

    The result has ``doc_id, a_ids, b_ids, a_sizes, b_sizes``: group i takes the
    next ``a_sizes[i]`` tokens of ``a_ids`` and ``b_sizes[i]`` of ``b_ids``.  Texts
    that are null, empty or not spelt by both tokenizers byte for byte have no
    tokens.  Repeated rows and rows without ``doc_id`` get a line each; other
    columns are ignored; an empty table gives none.
    """
    texts, align = _texts_and_aligner(docs, byte_level_json, piece_model)
    return texts.mapInArrow(align, ALIGNED)


@lru_cache(maxsize=1)
def _numerals(size: int) -> pa.Array:
    """All ids below ``size`` in decimals, followed by a comma, then by a bar, then by a semicolon."""
    return pa.array([f"{i}{end}".encode() for end in ",|;" for i in range(size)], pa.large_binary())


def _digests(a_ids, b_ids, a_ends, b_ends, bounds) -> list[str]:
    """For each text, a checksum of its groups written as ``a1,a2|b1;a3|b2,b3``; ``bounds`` are its groups."""
    last = [np.zeros(len(ids), dtype=np.int64) for ids in (a_ids, b_ids)]
    size = 1 << int(max(a_ids.max(initial=0), b_ids.max(initial=0))).bit_length()
    last[0][a_ends - 1], last[1][b_ends - 1] = size, 2 * size
    # within a group the tokens of b follow those of a
    a_sizes, b_sizes = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    written = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
    written[np.arange(len(a_ids)) + np.repeat(b_ends - b_sizes, a_sizes)] = a_ids + last[0]
    written[np.arange(len(b_ids)) + np.repeat(a_ends, b_sizes)] = b_ids + last[1]
    data, offsets = text_bytes(_numerals(size).take(pa.array(written)))
    at = offsets[np.concatenate([[0], a_ends + b_ends])[bounds]]
    return [sha256(data[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(at, at[1:])]


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = column.offsets.to_numpy()
    return column.flatten().to_numpy(), offsets - offsets[0]


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes and digest of each text's groups, and its distinct links with the times they occur."""
    for batch in batches:
        (a_ids, a_bounds), (b_ids, b_bounds), (a_sizes, bounds), (b_sizes, _) = (_flat(batch.column(i)) for i in range(1, 5))
        a_ends, b_ends = np.cumsum(a_sizes, dtype=np.int64), np.cumsum(b_sizes, dtype=np.int64)
        links = a_ids[a_ends - 1].astype(np.int64) << 32 | b_ids[b_ends - 1]
        distinct = [np.unique(links[i:j], return_counts=True) for i, j in zip(bounds, bounds[1:])]
        starts = np.cumsum([0, *(len(link) for link, _ in distinct)])
        flat = [np.concatenate([np.zeros(0, np.int64), *(d[i] for d in distinct)]) for i in (0, 1)]
        columns = [
            *(pa.array(np.diff(b), pa.int64()) for b in (a_bounds, b_bounds, bounds, bounds)),
            pa.array(_digests(a_ids, b_ids, a_ends, b_ends, bounds), pa.string()),
            pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(flat[0])), _lists(flat[1], starts),
        ]
        yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times"])


def _link_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links, at = np.unique(_flat(batch.column("links"))[0], return_inverse=True)
        n = np.bincount(at, weights=_flat(batch.column("times"))[0], minlength=len(links)).astype(np.int64)
        yield pa.record_batch([pa.array(links), pa.array(n)], ["link", "n"])


def _rated(batches: Iterator[pa.RecordBatch], links: np.ndarray, n: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (found, bounds), (times, _) = _flat(batch.column("links")), _flat(batch.column("times"))
        at = np.searchsorted(links, found)
        sums = [np.concatenate([[0], np.cumsum(times * of[at], dtype=np.int64)]) for of in (best, n)]
        columns = [pa.array(s[bounds[1:]] - s[bounds[:-1]]) for s in sums]
        kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
        yield pa.record_batch([*(batch.column(c) for c in kept), *columns], [*kept, "n_best", "count_sum"])


def link_quality(docs: DataFrame, byte_level_json: bytes, piece_model: bytes) -> DataFrame:
    """How well each text's links agree with those of all texts, one row for each row of :func:`aligned`.

    The result has ``doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best,
    count_sum``.  A link's count is how often the corpus has it; ``n_best`` are
    the links with the highest count for their second token.  Groups are summed
    up in the task that aligns them, so the token lists never leave it.
    """
    spark = docs.sparkSession
    rows, align = _texts_and_aligner(docs, byte_level_json, piece_model)
    sizes = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
    stored = f"{new_work_dir(spark, 'alignment')}/links"
    rows.mapInArrow(lambda batches: _summed(align(batches)), f"{sizes}, links array<bigint>, times array<int>").write.parquet(stored)
    texts = spark.read.parquet(stored)
    # Of two linked tokens one ends with the other, so there are no more links than bytes in both vocabularies.
    totals = texts.select("links", "times").mapInArrow(_link_totals, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n"))
    counts = totals.toPandas().sort_values("link")
    best = (counts["n"] == counts.groupby(counts["link"] & 0xFFFFFFFF)["n"].transform("max")).to_numpy(dtype=np.int64)
    known = spark.sparkContext.broadcast((counts["link"].to_numpy(), counts["n"].to_numpy(), best))
    return texts.mapInArrow(lambda batches: _rated(batches, *known.value), f"{sizes}, n_best bigint, count_sum bigint")


def default_piece_model() -> bytes:
    """The sentence-piece model of the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def alignment_report(spark, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer align in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return link_quality(docs, default_tokenizer(), default_piece_model())
