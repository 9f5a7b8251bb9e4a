"""Remove passages that already occur earlier in the corpus, by recompression.

A text is a sequence of word names.  In every round of naming, runs of one name
and then chosen pairs of neighbours get a new name, which depends on nothing but
the names it replaces.  Equal passages therefore get equal names inside,
wherever they stand, and differ at most near their ends.

1. *Reveal.*  Blocks of documents send the names of the last round to the tasks
   that own them, and learn which ones other blocks have too.  A window of words
   can only occur twice if every name that is settled inside it does.
2. *Verify.*  The windows that are left are compared as a whole: their owners
   tell each block which of them also start earlier.

Blocks send each name or window once, so one that is very frequent costs no more
than any other, and texts stay with their block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.text import CHUNK_BYTES, cut_lineage, mixed, powers, slices, word_hashes

WINDOW_WORDS = 20
NAMING_ROUNDS = 2
BLOCK_BYTES = 2 * CHUNK_BYTES
# Blocks whose names one owner receives on average.
BLOCKS_PER_OWNER = 4

_FAR = np.int64(1 << 60)


def named(words: np.ndarray, bounds: np.ndarray, rounds: int = NAMING_ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the last round, and from which word to which one each of them is settled.

    The words in that range alone decide the name, so it appears wherever they
    do.  A name that depends on where its text begins or ends has no such range:
    it reaches to -1 or beyond the last word.
    """
    names, low = words, np.arange(len(words), dtype=np.int64)
    high, text = low + 1, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))

    def neighbours() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        joint = text[1:] == text[:-1]
        before, after = np.full(len(names), -1, dtype=np.int64), np.full(len(names), _FAR)
        before[1:][joint] = low[:-1][joint]
        after[:-1][joint] = high[1:][joint]
        return joint, before, after

    for turn in range(rounds):
        if not len(names):
            break
        # Runs: their ends are where a neighbour differs, so the neighbours count too.
        joint, before, after = neighbours()
        first = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | ~joint]))
        last = np.append(first[1:], len(names)) - 1
        length = (last - first + 1).astype(np.uint64)
        names = np.where(length > 1, mixed(names[first] + mixed(length)), names[first])
        low, high, text = before[first], after[last], text[first]
        # Pairs: a name of kind 0 and a following one of kind 1 become one.
        joint, before, after = neighbours()
        kind = mixed(names + np.uint64(turn + 1)) >> np.uint64(63) == 1
        pair = np.flatnonzero(joint & ~kind[:-1] & kind[1:])
        paired = mixed(names[pair] * np.uint64(0x9E3779B97F4A7C15) + names[pair + 1])
        alone_low, alone_high = np.where(kind, before, low), np.where(kind, high, after)
        alone_low[pair], alone_high[pair] = low[pair], high[pair + 1]
        names = names.copy()
        names[pair] = paired
        stay = np.ones(len(names), dtype=bool)
        stay[pair + 1] = False
        names, low, high, text = names[stay], alone_low[stay], alone_high[stay], text[stay]
    return names, low, high


class _Block:
    """The documents of one block, ordered by ``doc_id``, with their names and windows."""

    def __init__(self, packed: bytes, owners: int):
        self.docs = pa.ipc.open_stream(packed).read_next_batch()
        self.owners = owners
        self.words, self.bounds = word_hashes(self.docs.column("text"))
        names, self.low, self.high = named(self.words, self.bounds)
        self.names, self.inverse, self.counts = np.unique(names, return_inverse=True, return_counts=True)

    def by_owner(self, keys: np.ndarray) -> list[np.ndarray]:
        """Positions of the keys that each owner looks after."""
        owner = (mixed(keys) % np.uint64(self.owners)).astype(np.int64)
        return np.split(np.argsort(owner, kind="stable"), np.cumsum(np.bincount(owner, minlength=self.owners))[:-1])

    def answered(self, keys: np.ndarray, answers: list[dict]) -> np.ndarray:
        """One flag per key from the owners' packed answers."""
        flags, parts = np.zeros(len(keys), dtype=bool), self.by_owner(keys)
        for answer in answers or []:
            at = parts[answer["owner"]]
            flags[at] = np.unpackbits(np.frombuffer(answer["flags"], np.uint8), count=len(at)).astype(bool)
        return flags

    def find_windows(self, answers: list[dict]) -> None:
        """Keep the windows in which every settled name occurs twice or more."""
        shared = (self.answered(self.names, answers) | (self.counts > 1))[self.inverse]
        n = len(self.words)
        lonely = ~shared & (self.low >= 0) & (self.high - self.low <= WINDOW_WORDS)
        holding = np.zeros(n + 2, dtype=np.int64)  # lonely names inside the window that starts here
        np.add.at(holding, np.maximum(self.high[lonely] - WINDOW_WORDS, 0), 1)
        np.add.at(holding, self.low[lonely] + 1, -1)
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        starts = np.flatnonzero((np.cumsum(holding)[:n] == 0) & (np.arange(n) + WINDOW_WORDS <= ends))
        hashes = np.zeros(len(starts), dtype=np.uint64)
        for k, factor in enumerate(powers(0xC2B2AE3D27D4EB4F, WINDOW_WORDS + 1)[1:]):
            hashes += self.words[starts + k] * factor
        self.starts = starts
        self.windows, self.first, self.window_of = np.unique(mixed(hashes), return_index=True, return_inverse=True)

    def doc_ids(self) -> np.ndarray:
        return self.docs.column("doc_id").fill_null(-(1 << 63)).to_numpy()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for whole in batches:
        for docs in slices(whole, "text", BLOCK_BYTES):
            docs = docs.sort_by([("doc_id", "ascending")])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, docs.schema, options=options) as stream:
                stream.write_batch(docs)
            yield pa.record_batch([pa.array([number], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "docs"])
            number += 1


def _each_block(batches: Iterator[pa.RecordBatch], owners: int, use: Callable[[int, _Block, dict], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            yield use(row["block"], _Block(row["docs"], owners), row)


def _name_questions(number: int, block: _Block, row: dict) -> pa.RecordBatch:
    # 32 bits beside the owner are enough here: a chance match only lets a window through to verification.
    parts = [(block.names[at] >> np.uint64(32)).astype(np.uint32).tobytes() for at in block.by_owner(block.names)]
    return pa.record_batch([pa.array(range(len(parts)), pa.int64()), pa.array([number] * len(parts), pa.int64()), pa.array(parts, pa.binary())], ["owner", "block", "keys"])


def _window_questions(number: int, block: _Block, row: dict) -> pa.RecordBatch:
    block.find_windows(row["names"])
    doc = np.searchsorted(block.bounds, block.starts[block.first], side="right") - 1
    ids, keys, docs = block.doc_ids(), [], []
    for at in block.by_owner(block.windows):
        keys.append(block.windows[at].tobytes())
        docs.append(ids[doc[at]].tobytes())
    columns = [pa.array(range(len(keys)), pa.int64()), pa.array([number] * len(keys), pa.int64()), pa.array(keys, pa.binary()), pa.array(docs, pa.binary())]
    return pa.record_batch(columns, ["owner", "block", "keys", "docs"])


def _answers(questions: pa.Table, flags: np.ndarray, sizes: list[int]) -> pa.Table:
    packed = [np.packbits(part).tobytes() for part in np.split(flags, np.cumsum(sizes)[:-1])]
    return pa.table({"block": questions["block"], "owner": questions["owner"], "flags": pa.array(packed, pa.binary())})


def _keys(questions: pa.Table, column: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(key.as_py(), kind) for key in questions[column]]


def _held_by_others(questions: pa.Table) -> pa.Table:
    """For each name that a block asks about, whether another block has it."""
    keys = _keys(questions, "keys", np.uint32)
    _, inverse, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    return _answers(questions, (counts > 1)[inverse], [len(k) for k in keys])


def _start_earlier(questions: pa.Table) -> pa.Table:
    """For each window that a block asks about, whether it starts in an earlier document of another block."""
    keys = _keys(questions, "keys", np.uint64)
    sizes, window = [len(k) for k in keys], np.concatenate(keys)
    doc = np.concatenate(_keys(questions, "docs", np.int64))
    order = np.lexsort((np.repeat(questions["block"].to_numpy(), sizes), doc, window))
    repeated = np.zeros(len(window), dtype=bool)
    repeated[order[1:]] = window[order[1:]] == window[order[:-1]]
    return _answers(questions, repeated, sizes)


def _cleaned(number: int, block: _Block, row: dict) -> pa.RecordBatch:
    block.find_windows(row["names"])
    n = len(block.words)
    again = np.ones(len(block.starts), dtype=bool)
    again[block.first] = block.answered(block.windows, row["windows"])
    edges = np.zeros(n + 1, dtype=np.int64)
    edges[block.starts[again]] += 1
    edges[block.starts[again] + WINDOW_WORDS] -= 1
    # two windows may end where others begin, so starts and ends are added up apart
    covered = np.cumsum(edges)[:n] > 0
    texts, removed = [], []
    for text, a, b in zip(block.docs.column("text"), block.bounds[:-1], block.bounds[1:]):
        words, gone = (text.as_py() or "").encode().split(), covered[a:b]
        removed.append(int(gone.sum()))
        texts.append(b" ".join(compress(words, (~gone).tolist()) if removed[-1] else words))
    columns = [block.docs.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.diff(block.bounds), pa.int64()), pa.array(removed, pa.int64())]
    return pa.record_batch(columns, ["doc_id", "text", "n_words", "n_removed"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: every text without the words of repeated passages.

    A word goes if one of the windows of 20 words that cover it also starts
    earlier: in a document with a smaller ``doc_id``, or before it in the same
    one.  Words that stay are joined by single spaces.  A null text has no
    words; a null ``doc_id`` comes first; documents that share a ``doc_id`` are
    in some fixed order.  Other columns are ignored; an empty table gives none.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = cut_lineage(texts.mapInArrow(_blocks, "block bigint, docs binary"))
    owners = max(1, -(-blocks.count() // BLOCKS_PER_OWNER))

    def each(table: DataFrame, use: Callable, schema: str) -> DataFrame:
        return table.mapInArrow(lambda batches: _each_block(batches, owners, use), schema)

    def answers(questions: DataFrame, answer: Callable, name: str) -> DataFrame:
        found = questions.groupBy("owner").applyInArrow(answer, "block bigint, owner bigint, flags binary")
        return cut_lineage(found.groupBy("block").agg(F.collect_list(F.struct("owner", "flags")).alias(name)))

    asked = each(blocks, _name_questions, "owner bigint, block bigint, keys binary")
    known = blocks.join(answers(asked, _held_by_others, "names"), "block")
    asked = each(known, _window_questions, "owner bigint, block bigint, keys binary, docs binary")
    known = known.join(answers(asked, _start_earlier, "windows"), "block")
    return each(known, _cleaned, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def repeated_passage_report(spark, tables_dir: str) -> DataFrame:
    """Every document's number of words and of removed words, and the digest of what stays."""
    found = without_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
