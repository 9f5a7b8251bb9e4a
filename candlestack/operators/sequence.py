"""Consecutive numbering of rows without making a whole group one window.

``row_number()`` over ``partitionBy(group)`` puts every row of a group into one
task.  Here the caller also names a *bucket*: a coarser, order-preserving
function of the ordering columns (a day of bar times, a block of line
numbers, a code prefix) that keeps every (group, bucket) window small.  Rows
are counted per bucket, the counts of earlier buckets give each bucket its
offset, and rows are numbered within their bucket.  Everything is
deterministic, so recomputing a lost partition gives the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_sequence(
    df: DataFrame,
    order_by: Sequence[str | Column],
    out_col: str,
    partition_by: Sequence[str] = (),
    start: int | str = 1,
    bucket: Column | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``out_col`` = start, start + 1, ... in ``order_by`` order within ``partition_by``.

    ``bucket`` must never decrease along ``order_by`` within a group; without
    one the whole group is a single window, which suits small groups only.
    ``start`` is a number or the name of a column that is constant within a
    group (for example the largest line number already stored).  ``order_by``
    should be a total order within a group for the numbering to be unique.
    With ``distinct``, copies of a row are dropped first, in the same shuffle.
    """
    # As fields of a struct, null groups and buckets equal each other, so that rows whose group or bucket is
    # null are numbered too, and the window and the join share one shuffle and sort.
    bucket_key = F.struct(*[F.col(c) for c in partition_by], (bucket if bucket is not None else F.lit(0)).alias("_seq_bucket"))
    rows = df.withColumn("_seq_key", bucket_key)
    if distinct:
        rows = rows.repartition("_seq_key").distinct()
    counts = rows.groupBy("_seq_key").agg(F.count(F.lit(1)).alias("_seq_cnt"))
    groups = [F.col("_seq_key")[c] for c in partition_by]
    earlier = Window.partitionBy(*groups).orderBy(F.col("_seq_key")["_seq_bucket"]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_seq_key", F.coalesce(F.sum("_seq_cnt").over(earlier), F.lit(0)).alias("_seq_before"))
    within = Window.partitionBy("_seq_key").orderBy(*_cols(order_by))
    first = F.lit(start) if isinstance(start, int) else F.col(start)
    return (
        rows.withColumn("_seq_rank", F.row_number().over(within))
        .join(offsets, "_seq_key")
        .withColumn(out_col, (F.col("_seq_before") + F.col("_seq_rank") - 1 + first).cast("bigint"))
        .drop("_seq_key", "_seq_rank", "_seq_before")
    )


# Lines per bucket when numbering in line order.
LINE_BLOCK = 1 << 20


def line_block(col: str = "line_no") -> Column:
    """Buckets of ``LINE_BLOCK`` consecutive line numbers."""
    return F.floor(F.col(col) / LINE_BLOCK)
