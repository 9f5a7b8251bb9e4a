"""Ranked lexical search with bit-sliced Bloom signatures.

Documents of similar length form blocks.  A document's signature is a Bloom
filter of its terms and of how often they occur, and a block stores the
signatures bit by bit: each slice is a bitmap of the block's documents.  The
slices of a query term, combined, mark every document that has the term and a
few that may not.  Summed by term weight, these marks give each document an
upper bound of its score for each query.  Every document whose bound reaches
the best scores found so far is scored exactly from its text.  Bounds are never
too low, so the ranking is exact.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.llm.text import CHUNK_BYTES, NOT_ALPHANUMERIC, mixed, slices, word_hashes

TOP = 50
# Queries that are answered in one pass over the documents.
QUERIES_A_PASS = 1000

# Times a term occurs: a signature has one entry for each of these numbers that the document reaches.
OFTEN = (1, 2, 3, 4, 5, 6, 8, 11, 16, 32)
ENTRY_BITS, ENTRY_SLICES = 8, 3
WIDEST = 1 << 20
# Bits of one block.
BLOCK_BITS = 1 << 25

_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_OFTEN_KEYS = mixed(np.arange(1, len(OFTEN) + 1, dtype=np.uint64))


def terms(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return _TERM.findall(text.lower())


def _slices_of(terms_: np.ndarray, often: int, width: int) -> np.ndarray:
    """Numbers of the slices, one row for each term, that mark documents where it occurs ``OFTEN[often]`` times."""
    keys = mixed(terms_ ^ _OFTEN_KEYS[often])
    return np.stack([(keys >> np.uint64(21 * i)) & np.uint64(width - 1) for i in range(ENTRY_SLICES)], axis=1).astype(np.int64)


def _saturated(times, length):
    """Share of a term's weight, in billionths, for a document where it occurs ``times`` times."""
    return (1_000_000_000 * times) // (1000 * times + 20 * length)


class Queries:
    """The distinct terms of some queries, with their weights once the corpus is known."""

    def __init__(self, rows: list[tuple]):
        self.items = [item for item, _ in rows]
        found = [sorted(set(terms((text or "").encode()))) for _, text in rows]
        self.number = {t: i for i, t in enumerate(sorted({t for some in found for t in some}))}
        self.hashes = word_hashes(pa.array(list(self.number), pa.binary()), between=NOT_ALPHANUMERIC)[0]
        self.asked = np.array([i for i, some in enumerate(found) if some], dtype=np.int64)
        self.terms = np.array([self.number[t] for some in found for t in some], dtype=np.int64)
        self.starts = np.cumsum([0, *(len(some) for some in found if some)])[:-1]
        self.owner = np.repeat(np.arange(len(self.asked)), np.diff([*self.starts, len(self.terms)]))

    def weigh(self, holders: np.ndarray, documents: int, length: int) -> None:
        """Take the number of documents that hold each term, and of all documents with terms and their length."""
        self.documents, self.length = documents, max(1, length)
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)

    def lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Document lengths in hundredths of the mean, moved half way towards it."""
        return 50 + (50 * sizes * self.documents) // self.length

    def scores(self, text: bytes) -> np.ndarray:
        """A document's exact score for each query that has terms."""
        found = terms(text)
        hits = [(self.number[t], n) for t, n in Counter(found).items() if t in self.number]
        worth = np.zeros(len(self.number), dtype=np.int64)
        if hits:
            at, times = np.array(hits, dtype=np.int64).T
            worth[at] = self.weights[at] * _saturated(times, self.lengths(np.array(len(found))))
        return np.add.reduceat(worth[self.terms], self.starts)


class Block:
    """Signatures of some documents, stored as one bitmap of the documents for each signature bit."""

    def __init__(self, documents: list[tuple[np.ndarray, np.ndarray]], width: int):
        self.width, self.size = width, len(documents)
        bits = np.zeros((width, self.size), dtype=bool)
        for i, (hashes, times) in enumerate(documents):
            for often, least in enumerate(OFTEN):
                some = hashes[times >= least]
                if not len(some):
                    break
                bits[_slices_of(some, often, width), i] = True
        self.slices = np.packbits(bits, axis=1)

    def bounds(self, queries: Queries, lengths: np.ndarray) -> np.ndarray:
        """No less than each document's score, one row for each query that has terms."""
        total = np.zeros((len(queries.asked), self.size), dtype=np.int64)
        marks, alive, before = None, np.arange(len(queries.terms)), np.zeros(self.size, dtype=np.int64)
        for often in range(len(OFTEN)):
            found = np.bitwise_and.reduce(self.slices[_slices_of(queries.hashes[queries.terms[alive]], often, self.width)], axis=1)
            marks = found if marks is None else found & marks  # who has a term three times has it twice
            some = marks.any(axis=1)
            marks, alive = marks[some], alive[some]
            if not len(alive):
                break
            owner = queries.owner[alive]
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            weighted = np.unpackbits(marks, axis=1, count=self.size) * queries.weights[queries.terms[alive], None].astype(np.int32)
            most = _saturated(OFTEN[often + 1] - 1, lengths) if often + 1 < len(OFTEN) else np.full(self.size, 1_000_000)
            total[owner[first]] += np.add.reduceat(weighted, first, axis=0).astype(np.int64) * (most - before)
            before = most
        return total


def blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, Block]]:
    """Places of documents that have terms, their numbers of terms, and their block."""
    hashes, bounds = word_hashes(texts, fold_case=True, between=NOT_ALPHANUMERIC)
    sizes = np.diff(bounds)
    counted = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(bounds, bounds[1:])]
    entries = np.array([sum(int((times >= least).sum()) for least in OFTEN[:4]) for _, times in counted])
    widths = np.minimum(1 << np.ceil(np.log2(np.maximum(ENTRY_BITS * entries, 64))).astype(np.int64), WIDEST)
    for width in np.unique(widths[sizes > 0]).tolist():
        alike = np.flatnonzero((widths == width) & (sizes > 0))
        for some in np.array_split(alike, -(-len(alike) * width // BLOCK_BITS)):
            if len(some):
                yield some, sizes[some], Block([counted[i] for i in some], width)


class _Best:
    """The best documents of each query so far: higher scores first, then smaller ids."""

    def __init__(self, queries: int, top: int):
        self.top, self.scores, self.ids = top, np.zeros((queries, top), dtype=np.int64), np.full((queries, top), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        scores, ids = np.hstack([self.scores, scores]), np.hstack([self.ids, np.tile(ids, (len(scores), 1))])
        order = np.lexsort((ids, -scores), axis=1)[:, : self.top]
        self.scores, self.ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    @property
    def least(self) -> np.ndarray:
        """What a document must reach to be among the best."""
        return np.maximum(self.scores[:, -1:], 1)


def _counted(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[pa.RecordBatch]:
    """How many documents hold each query term; the last number (-1) has all documents with terms, and their terms."""
    holders, documents, length = Counter(), 0, 0
    for batch in batches:
        for text in batch.column("text"):
            found = terms(text.as_buffer().to_pybytes()) if text.is_valid else []
            holders.update(queries.number.keys() & set(found))
            documents, length = documents + bool(found), length + len(found)
    numbers = [*(queries.number[t] for t in holders), -1]
    columns = [numbers, [*holders.values(), documents], [*(0 for _ in holders), length]]
    yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["term", "n", "length"])


def _best_of_task(batches: Iterator[pa.RecordBatch], queries: Queries, top: int) -> Iterator[pa.RecordBatch]:
    best = _Best(len(queries.asked), top)
    for whole in batches:
        for batch in slices(whole, "text", 8 * CHUNK_BYTES):
            texts, ids = batch.column("text"), batch.column("doc_id").to_numpy()
            for places, sizes, block in blocks(texts):
                bounds = block.bounds(queries, queries.lengths(sizes))
                left = np.ones(len(places), dtype=bool)
                # the most promising documents of each query come first, as they raise what the others must reach
                likely = np.argpartition(-bounds, min(top, len(places)) - 1, axis=1)[:, :top]
                for only in (np.isin(np.arange(len(places)), likely), left):
                    chosen = np.flatnonzero(only & left & (bounds >= best.least).any(axis=0))
                    left[chosen] = False
                    if len(chosen):
                        exact = [queries.scores(texts[int(i)].as_buffer().to_pybytes()) for i in places[chosen]]
                        best.add(ids[places[chosen]], np.stack(exact, axis=1))
    query, place = np.nonzero(best.scores)
    columns = [pa.array(queries.asked[query]), pa.array(best.ids[query, place]), pa.array(best.scores[query, place])]
    part = pa.array(np.full(len(query), TaskContext.get().partitionId()), pa.int64())
    yield pa.record_batch([*columns, part], ["query", "doc_id", "score", "part"])


def _searched(docs: DataFrame, rows: list[tuple], item_type: str, top: int) -> DataFrame:
    """The best documents for some queries, in two passes over ``docs``."""
    spark, queries = docs.sparkSession, Queries(rows)
    counts = docs.select("text").mapInArrow(lambda batches: _counted(batches, queries), "term bigint, n bigint, length bigint")
    totals = {term: (n, length) for term, n, length in counts.groupBy("term").agg(F.sum("n"), F.sum("length")).collect()}
    documents, length = totals.get(-1, (0, 0))
    queries.weigh(np.array([totals.get(i, (0, 0))[0] for i in range(len(queries.number))], dtype=np.int64), documents, length)
    shared = spark.sparkContext.broadcast(queries)  # at most QUERIES_A_PASS queries
    named = docs.where("doc_id is not null")
    found = named.mapInArrow(lambda batches: _best_of_task(batches, shared.value, top), "query bigint, doc_id bigint, score bigint, part bigint")
    # first among groups of tasks, so that no task ranks the finds of all others
    best_first = (F.desc("score"), "doc_id")
    for keys in (["query", F.col("part") % 64], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first))).where(F.col("rank") <= top)
    items = spark.createDataFrame([(i, item) for i, item in enumerate(queries.items)], f"query bigint, item_id {item_type}")
    return found.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score")


def searched(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``top`` highest-scoring documents for each query.

    ``docs`` has ``doc_id, text`` and ``queries`` has ``item_id, text``; other
    columns are ignored.  Scores grow with a term's rarity, and with its frequency
    in the document at a falling rate; long documents need more of it.  Only
    documents with a score above 0 are ranked; equal scores go by ``doc_id``.
    Null texts have no terms.  Documents without ``doc_id`` count in the
    statistics but can't be found.  Repeated documents take a rank each, and
    repeated queries are answered one by one.  Empty tables give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    asked = queries.select("item_id", F.col("text").cast("string").alias("text"))
    passes = max(1, -(-asked.count() // QUERIES_A_PASS))
    item_type = asked.schema["item_id"].dataType.simpleString()
    found = []
    for i in range(passes):
        rows = [tuple(r) for r in asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()]
        if any(terms((text or "").encode()) for _, text in rows):
            found.append(_searched(docs, rows, item_type, top))
    empty = docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionAll, found) if found else empty


def search_report(spark, tables_dir: str) -> DataFrame:
    """The 50 documents that resemble each benchmark item most."""
    return searched(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
