"""Near duplicates by similarity sketches, banding and exact verification.

A document stands for the set of its five-word shingles.

1. *Sketch.*  Every shingle is thrown into a random bin of the set's sketch, and
   each bin keeps the smallest value.  Rounds repeat until no bin is empty; from
   a certain round on, a round's shingles all go to one given bin, so every bin
   is filled however small the set.
2. *Bands.*  Sets that agree in all bins of a band share a bucket.  Each bucket
   links its members to one of them, its pivot, never to one another.  Buckets
   that share members make up a family.
3. *Differences.*  Each family has a centre.  Every member is kept as the
   shingles in which it differs from the centre, which gives the exact
   similarity of any two members.
4. *Links.*  Members are compared with the centre and their pivots.  What is
   left are pairs from different components of which one is not linked to the
   centre.  Such a pair can only be similar if it shares about half of the
   differences of the other one, so it shares one of that document's rarer
   differences: a join on these finds all remaining pairs.

Groups of thousands of copies thus cost a few comparisons per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.llm.components import components
from candlestack.llm.text import cut_lineage, mixed, one_of_each, powers, row_key, slices, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 85  # per cent of the union that two sets have in common
# Two sets of this similarity agree in a band with probability 0.52, and in none of 24 with 2e-8.
BANDS, BAND_BINS = 24, 4
BINS = BANDS * BAND_BINS

_EMPTY = np.uint64((1 << 64) - 1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in order; fewer than five words make one shingle, none an empty set."""
    words, bounds = word_hashes(texts, fold_case=True)
    factors = powers(0xC2B2AE3D27D4EB4F, SHINGLE_WORDS + 1)[1:]
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    rolled = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(factors):
        rolled += words[k : k + n] * factor
    rolled = mixed(rolled)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[a : b - SHINGLE_WORDS + 1]))
        else:
            short = (words[a:b] * factors[: b - a]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mixed(short + np.uint64(b - a)) if b > a else words[:0])
    return sets


def sketches(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` values per set; equal values have about the sets' similarity as their share.

    An empty set has an empty row of the largest value.
    """
    out = np.full((len(sets), bins), _EMPTY)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    shingles = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owners = np.repeat(np.arange(len(sets)), sizes)
    for turn in range(2 * bins):
        if not len(shingles):
            break
        thrown = mixed(shingles + np.uint64((turn + 1) * 0xA0761D6478BD642F % (1 << 64)))
        to = ((thrown >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64) if turn < bins else turn - bins
        # the turn comes first, so a bin that an earlier turn has filled stays as it is
        value = (np.uint64(turn) << np.uint64(48)) | (mixed(thrown) >> np.uint64(16))
        np.minimum.at(out.reshape(-1), owners * bins + to, value)
        still = (out == _EMPTY).any(axis=1)[owners]
        shingles, owners = shingles[still], owners[still]
    return out


def _name(shingles: np.ndarray) -> int | None:
    """A 64-bit name of a set; None for the empty one."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) if len(shingles) else None


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = powers(0x9FB21C651E98DF25, BAND_BINS + 1)[1:]
    for whole in batches:
        for batch in slices(whole, "text"):
            sets = shingle_sets(batch.column("text"))
            bands = (sketches(sets).reshape(-1, BANDS, BAND_BINS) * factors).sum(axis=2, dtype=np.uint64)
            bands = mixed(bands + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)
            offsets = pa.array(np.arange(0, len(sets) * BANDS + 1, BANDS, dtype=np.int32))
            columns = [
                batch.column("doc_id"),
                batch.column("key"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_name(s) for s in sets], pa.int64()),
                pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1))),
            ]
            yield pa.record_batch(columns, ["doc_id", "key", "n_shingles", "node", "bands"])


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles that only one of a member and its family's centre has."""
    centre, centre_set = None, np.zeros(0, np.uint64)
    for whole in batches:
        for batch in slices(whole, "text"):
            sets = shingle_sets(batch.column("text"))
            rows = []
            for i, (node, family, own) in enumerate(zip(batch.column("node").to_pylist(), batch.column("family").to_pylist(), sets)):
                if batch.column("centre")[i].as_py() != centre:
                    centre = batch.column("centre")[i].as_py()
                    centre_set = shingle_sets(batch.column("centre_text").slice(i, 1))[0]
                # a row whose key also belongs to another text is not the set that was sketched
                if _name(own) == node and _name(centre_set) == centre:
                    rows.append((node, family, len(own), np.setxor1d(own, centre_set, assume_unique=True).astype(np.int64), len(centre_set)))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64())
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types)], ["node", "family", "n", "differs", "n_centre"])


def _similar(pairs: DataFrame, members: DataFrame, similarity: int) -> DataFrame:
    """The pairs ``a, b`` of one family whose sets are similar, judged by their differences from the centre."""
    side = lambda x: members.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("differs").alias(f"d_{x}"))
    apart = F.size("d_a") + F.size("d_b") - 2 * F.size(F.array_intersect("d_a", "d_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(_within(apart, F.col("n_a") + F.col("n_b"), similarity)).select("a", "b")


def _within(apart, total, similarity: int):
    """Whether sets with ``total`` elements, ``apart`` of them unshared, have ``similarity`` per cent in common."""
    return (100 + similarity) * apart <= (100 - similarity) * total


def _left_over(members: DataFrame, merged: DataFrame, similarity: int) -> DataFrame:
    """All pairs ``a, b`` that may be similar though they are in different components.

    ``a``'s differences are ordered from the rarest in the family.  If the first
    one that ``b`` shares is at position i, they share at most the rest, which
    must be enough for the similarity.
    """
    known = members.join(merged, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed_families = known.groupBy("family").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi").select("family")
    each = known.join(mixed_families, "family").select(
        "family", "node", "component", "n", F.size("differs").alias("size"),
        _within(F.size("differs"), F.col("n") + F.col("n_centre"), similarity).alias("central"), F.explode("differs").alias("shingle"),
    )
    each = cut_lineage(each)
    counts = each.groupBy("family", "shingle").agg(
        F.count(F.lit(1)).alias("members"), F.min("component").alias("lo"), F.max("component").alias("hi")
    )
    ranked = each.join(counts, ["family", "shingle"]).withColumn(
        "place", F.row_number().over(Window.partitionBy("node").orderBy("members", "shingle")) - 1
    ).where("lo <> hi").drop("members", "lo", "hi")
    b = ranked.where("not central").select("family", "shingle", *(F.col(c).alias(f"{c}_b") for c in ("node", "component", "n", "size")))
    needed = (100 + similarity) * (F.col("size") + F.col("size_b")) - (100 - similarity) * (F.col("n") + F.col("n_b"))
    enough = 2 * (100 + similarity) * (F.col("size") - F.col("place")) >= needed
    found = ranked.join(b, ["family", "shingle"]).where((F.col("component") != F.col("component_b")) & enough)
    return found.select(F.col("node").alias("a"), F.col("node_b").alias("b")).distinct()


def _placed(docs: DataFrame, similarity: int) -> DataFrame:
    """``doc_id, key, n_shingles, component`` for every row; texts without words have no component."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), row_key().alias("key"))
    rows = cut_lineage(texts.mapInArrow(_sketched, "doc_id bigint, key bigint, n_shingles bigint, node bigint, bands array<bigint>"))
    sets = rows.where("node is not null").groupBy("node").agg(F.min("key").alias("key"), F.any_value("bands").alias("bands"))
    held = sets.select("node", F.explode("bands").alias("bucket"))
    sizes = held.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = cut_lineage(held.join(sizes, "bucket"))
    # The more others a set agrees with, the nearer it is to the middle of its family.
    rank = F.struct("score", "node")
    scores = shared.groupBy("node").agg(F.sum("size").alias("score"))
    pivots = shared.join(scores, "node").groupBy("bucket").agg(F.max(rank)["node"].alias("b"))
    stars = cut_lineage(shared.join(pivots, "bucket").where("node <> b").select(F.col("node").alias("a"), "b").distinct())
    families = cut_lineage(components(stars).withColumnRenamed("component", "family"))
    centres = families.join(scores, "node").groupBy("family").agg(F.max(rank)["node"].alias("centre"))

    wanted = families.join(sets.select("node", "key"), "node").join(texts.select("key", "text"), "key").select("node", "family", "text")
    middle = centres.join(wanted.select(F.col("node").alias("centre"), F.col("text").alias("centre_text")), "centre").dropDuplicates(["family"])
    members = cut_lineage(
        wanted.join(middle, "family").select("node", "family", "text", "centre", "centre_text")
        .mapInArrow(_differences, "node bigint, family bigint, n bigint, differs array<bigint>, n_centre bigint")
        .dropDuplicates(["node"])
    )
    central = members.join(centres, "family").where(_within(F.size("differs"), F.col("n") + F.col("n_centre"), similarity))
    links = cut_lineage(central.select(F.col("node").alias("a"), F.col("centre").alias("b")).unionByName(_similar(stars, members, similarity)))
    merged = cut_lineage(components(links))
    more = _similar(_left_over(members, merged, similarity), members, similarity)
    merged = components(links.unionByName(more))

    return rows.select("doc_id", "key", "n_shingles", "node").join(merged, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_copies(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Groups of nearly equal documents: ``doc_id, n_shingles, component_id, kept`` for every row.

    Two documents are linked when their shingle sets have ``similarity`` per cent
    of their union in common; ``component_id`` is the smallest ``doc_id`` that
    links lead to, and that document is kept.  ``similarity`` is at least 80.
    Texts without words, null ones included, are linked with nothing.  Rows
    without ``doc_id`` are linked like others but name no group that has an id.
    Repeated rows are in one group, and those with its smallest ``doc_id`` are
    all kept.
    Columns other than ``doc_id`` and ``text`` are ignored; an empty table gives
    no rows.
    """
    placed = _placed(docs, similarity)
    least = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    component_id = F.coalesce("least", "doc_id")
    return placed.join(least, "component", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept")
    )


def without_near_copies(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with exactly one row of each group of nearly equal texts, one with the smallest ``doc_id``; all columns stay."""
    placed = _placed(docs, similarity).where("component is not null")
    return one_of_each(docs, placed.select("key", F.col("component").alias("group"), F.bitwise_not("doc_id").alias("rank")))


def near_copy_report(spark, tables_dir: str) -> DataFrame:
    """Every document with its shingle count, its group of near copies and whether it stays."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
