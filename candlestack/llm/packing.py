"""Pack tokenised documents into training sequences of fixed length.

Documents become pieces of at most one sequence each: only longer documents are
cut, and then all pieces but the first are full.  Pieces are placed by best
fit: each goes to the open sequence with the least free room that still holds
it.  Open sequences are kept in a bitset keyed by free room, so the best fit is
one bit operation, and their number is bounded: beyond it the fullest closes
first.  Tokenising and packing are two steps, so packing shuffles a few numbers
per piece and never the texts.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.text import cut_lineage

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 16_384
# Pieces that one task packs; a task leaves at most one sequence partly filled for want of pieces.
TASK_PIECES = 32_768
END_OF_TEXT = 0

# How byte-level BPE splits a text before merging; possessive forms keep long runs linear.
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


@lru_cache(maxsize=2)
def encoding(tokenizer_json: bytes) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE tokenizer file, its special tokens included."""
    spec = json.loads(tokenizer_json)
    if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
        raise ValueError("the tokenizer file must hold a byte-level BPE model without a normalizer")
    # Bytes that print as themselves stand for themselves, the others for the code points from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in set(printable))
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_json: bytes, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder = encoding(tokenizer_json)
    special = encoder.special_tokens_set
    for batch in batches:
        rows: list[tuple] = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = text.as_py() or ""
            found = any(token in text for token in special)
            ids = encoder.encode(text, allowed_special="all") if found else encoder.encode_ordinary(text)
            ids.append(END_OF_TEXT)
            data = memoryview(np.frombuffer(array("I", ids), dtype=np.uint32).astype("<u4", copy=False)).cast("B")
            start, end = 0, len(ids) % capacity or capacity
            piece = 0
            while start < len(ids):
                rows.append((doc_id, piece, start, end - start, crc32(data[4 * start : 4 * end])))
                start, end, piece = end, end + capacity, piece + 1
        columns = list(zip(*rows)) or [()] * 5
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"])


class OpenSequences:
    """A bounded number of partly filled sequences, found by their free room."""

    def __init__(self, capacity: int, most: int):
        self._capacity, self._most = capacity, most
        self._rooms = 0  # bit r is set while a sequence with r free tokens is open
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._open = self.started = 0

    def _take(self, room: int) -> int:
        sequence = self._by_room[room].pop()
        if not self._by_room[room]:
            self._rooms ^= 1 << room
        self._open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset of a piece."""
        fitting = self._rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self._capacity, self.started
            self.started += 1
        if left := room - length:
            self._by_room[left].append(sequence)
            self._rooms |= 1 << left
            self._open += 1
            if self._open > self._most:
                self._take((self._rooms & -self._rooms).bit_length() - 1)
        return sequence, self._capacity - room


def _placed(batches: Iterator[pa.RecordBatch], capacity: int, most: int) -> Iterator[pa.RecordBatch]:
    sequences = OpenSequences(capacity, most)
    first = TaskContext.get().partitionId() << 40
    for batch in batches:
        places = [sequences.place(length) for length in batch.column("length").to_pylist()]
        batch = batch.append_column("sequence_id", pa.array([first + s for s, _ in places], pa.int64()))
        yield batch.append_column("offset", pa.array([o for _, o in places], pa.int64()))


def packed(
    docs: DataFrame, tokenizer_json: bytes, capacity: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES
) -> DataFrame:
    """Where every piece of every document lies: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids and one end token.  ``start`` counts the ids
    before the piece, ``offset`` those before it in its sequence, without gaps.
    Longer pieces are placed first.  A null text counts as empty and takes one
    end token; repeated rows are packed one by one; a null ``doc_id`` stays
    null.  An empty table gives no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary file
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    pieces = cut_lineage(texts.mapInArrow(lambda batches: _pieces(batches, model.value, capacity), schema))
    tasks = max(1, -(-pieces.count() // TASK_PIECES))
    dealt = pieces.repartition(tasks, F.xxhash64("doc_id", "piece"))
    ordered = dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32")
    return ordered.mapInArrow(lambda batches: _placed(batches, capacity, open_sequences), f"{schema}, sequence_id bigint, offset bigint")


def default_tokenizer() -> bytes:
    """The byte-level BPE file of the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()


def packing_plan(spark, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packed(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer())
