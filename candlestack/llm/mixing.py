"""Mix sources to target weights by repeating or leaving out whole documents.

Every document of a source is wanted ``target / source size`` times.  The
whole part is taken as it is; the fractional parts are rounded by *pivotal*
sampling: two documents exchange words at random until one of them is taken or
left, and the other goes on to meet the next.  An exchange keeps the pair's
expected words, so a source misses its target by part of one document.  Buckets
of documents are rounded in parallel, and what each leaves open (one document
per source) is rounded again in a tree of ever fewer buckets.  At its root
single documents are changed where that brings a source nearer to its target.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.llm.text import cut_lineage, word_count

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
BUCKET_ROWS = 16_384
FAN_IN = 64


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source, source_no, source_size, target`` for a table of ``source, size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the size of all rows.  No target exceeds ``most`` times its source's size:
    sources are settled from the scarcest to the richest for their weight, and
    what a scarce source cannot use is shared by the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").cast("bigint").alias("source_size"))
    # one row per source from here on
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, map(float, weights))), (place % len(weights)).cast("int"))
    limit = F.lit(float(most)) * F.col("source_size")
    scarcity = Window.orderBy("scarcity", "place")
    here_on = scarcity.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = scarcity.rowsBetween(Window.unboundedPreceding, -1)
    shared = (
        totals.withColumn("place", place)
        .withColumn("weight", weight)
        .withColumn("scarcity", limit / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(here_on))
        .withColumn("open", F.col("level") <= F.col("scarcity"))
        # the first source whose share is within its limit sets the level for all that follow
        .withColumn("level", F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(scarcity.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    target = F.when(F.col("level").isNull(), limit).otherwise(F.least(limit, F.col("level") * F.col("weight")))
    return shared.select("source", F.col("place").alias("source_no"), "source_size", target.alias("target"))


def _rounded(rows: pd.DataFrame, seed: int, last: bool) -> pd.DataFrame:
    """Settle ``extra`` (0 or 1) for all rows of a bucket but one per source, with ``last`` for that one too."""
    rows = rows.sort_values(["source_no", "doc_id", "row", "share"], ignore_index=True)
    random = Random(f"{seed} {rows['level'].iloc[0]} {rows['bucket'].iloc[0]}")
    sources, sizes, shares = (rows[c].tolist() for c in ("source_no", "size", "share"))
    extra: list[int | None] = [None] * len(rows)
    a = 0  # the document of this source that is still open
    for b in range(1, len(rows)):
        if sources[b] != sources[a]:
            a = b
            continue
        p, q = shares[a] * sizes[a], shares[b] * sizes[b]  # wanted words
        to_a, to_b = min(sizes[a] - p, q), min(p, sizes[b] - q)
        if random.random() * (to_a + to_b) < to_b:
            settled, extra_value = (a, 1) if sizes[a] - p <= q else (b, 0)
            p, q = p + to_a, q - to_a
        else:
            settled, extra_value = (a, 0) if p <= sizes[b] - q else (b, 1)
            p, q = p - to_b, q + to_b
        extra[settled] = extra_value
        shares[a], shares[b] = p / sizes[a], q / sizes[b]
        a = b if settled == a else a
    if last:
        extra = [int(share >= 0.5) if x is None else x for x, share in zip(extra, shares)]
        extra = _closer(rows, np.array(extra))
    return rows.assign(share=shares, extra=pd.array(extra, dtype="Int64"))


def _closer(rows: pd.DataFrame, extra: np.ndarray) -> np.ndarray:
    """Change single documents while that brings a source's words nearer to what its rows want."""
    sizes, wanted = rows["size"].to_numpy(), (rows["size"] * rows["share"]).to_numpy()
    for at in rows.groupby("source_no").indices.values():
        while True:
            gap = (wanted[at] - extra[at] * sizes[at]).sum()
            steps = np.where(extra[at] == 0, sizes[at], -sizes[at])
            best = np.abs(gap - steps).argmin()
            if abs(gap - steps[best]) > abs(gap) - 1:
                break
            extra[at[best]] ^= 1
    return extra


def _rounding(seed: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda rows: _rounded(rows, seed, last)


def _row() -> Column:
    """A 64-bit name of a row's id, source and text together."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), F.col("text").cast("string"))


def mixed(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0
) -> DataFrame:
    """How often each document enters the mix: ``row, doc_id, source, size, source_size, target, copies, taken``.

    ``row`` is a hash of the row's id, source and text.  ``size`` is the text's word count (0 for null), ``taken`` is ``copies`` times
    ``size``, and no document has more than ``most`` copies.  The same rows give
    the same copies again, however they are spread over tasks.  A null source is
    a source of its own, repeated rows are mixed one by one, and documents
    without words have no copies.  An empty table gives no rows.
    """
    sizes = cut_lineage(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
        word_count(F.col("text").cast("string")).alias("size"), _row().alias("row"),
    ))
    buckets = -(-sizes.count() // BUCKET_ROWS)
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "of_source")
    wanted = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sizes.join(targets, sizes["source"].eqNullSafe(targets["of_source"])).drop("of_source")
        .withColumn("whole", F.floor(wanted)).withColumn("share", wanted - F.col("whole"))
        .withColumn("bucket", F.pmod("row", F.lit(max(1, buckets))))
        .withColumn("level", F.lit(0)).withColumn("extra", F.when(F.col("share") == 0, F.lit(0)).cast("bigint"))
    )
    rows = cut_lineage(rows)
    settled, level = rows.where("extra is not null"), 0
    while True:
        open_rows = rows.where("extra is null")
        last = buckets <= 1
        rows = cut_lineage(open_rows.groupBy("bucket").applyInPandas(_rounding(seed, last), rows.schema))
        settled = settled.unionByName(rows.where("extra is not null"))
        if last:
            break
        level, buckets = level + 1, -(-buckets // FAN_IN)
        rows = rows.withColumns({"bucket": F.floor(F.col("bucket") / FAN_IN), "level": F.lit(level)})
    copies = F.col("whole") + F.col("extra")
    return settled.select("row", "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as :func:`mixed` says; all columns stay.

    Rows with the same id, source and text share their copies, and any of them may
    stand for the others.
    """
    copies = mixed(docs, weights, most, seed).groupBy("row").agg(F.count(F.lit(1)).alias("rows"), F.sum("copies").alias("copies"))
    copies = cut_lineage(copies.where("copies > 0"))
    named = docs.select(F.struct(*docs.columns).alias("document"), _row().alias("row"))
    taken = named.join(copies.where("rows = 1"), "row")
    repeated = copies.where("rows > 1")
    if not repeated.isEmpty():
        taken = taken.unionByName(named.join(repeated, "row").dropDuplicates(["row"]))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select("document.*")


def mixture_report(spark, tables_dir: str) -> DataFrame:
    """The words that the mix takes from every document, with its source's size and target."""
    found = mixed(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "size", "source_size", "target", "taken")
