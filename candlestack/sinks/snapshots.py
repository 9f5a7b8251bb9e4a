"""Dated, compressed copies of whole tables with a manifest written last.

A snapshot is a folder named ``yyyyMMdd_HHmmss`` holding one zstd-compressed
Parquet copy per table and a manifest of row counts.  The manifest is written
only after every copy succeeded, so a snapshot without one is incomplete and
is never restored.  Every write refuses an existing path, so a snapshot name is
never overwritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

MANIFEST = "_manifest"


def snapshot_name(as_of: dt.datetime) -> str:
    """Folder name of a snapshot taken at ``as_of``: ``yyyyMMdd_HHmmss``."""
    return as_of.strftime("%Y%m%d_%H%M%S")


def snapshot_tables(tables: dict[str, DataFrame], root: str, as_of: dt.datetime) -> DataFrame:
    """Copy every table under ``{root}/{yyyyMMdd_HHmmss}`` and write the manifest last.

    Row counts are taken from the written copies, so the manifest describes
    what was actually stored.  Returns the manifest.
    """
    if not tables:
        raise ValueError("no tables to snapshot")
    folder = f"{root.rstrip('/')}/{snapshot_name(as_of)}"
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        target = f"{folder}/{name}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(target)
        counts.append((name, spark.read.parquet(target).count()))
    manifest = spark.createDataFrame(counts, "table_name string, row_count bigint")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of a snapshot; an incomplete snapshot (no manifest) is an error."""
    try:
        return spark.read.schema("table_name string, row_count bigint").parquet(f"{folder}/{MANIFEST}")
    except AnalysisException as exc:
        raise ValueError(f"snapshot {folder} has no manifest and is incomplete") from exc


def restore_snapshot(spark: SparkSession, folder: str, target_root: str) -> DataFrame:
    """Restore every table of a complete snapshot to ``{target_root}/{table}``.

    Returns, per table, the manifest's row count and the count of the restored copy.
    """
    manifest = read_manifest(spark, folder).collect()
    restored = []
    for row in manifest:
        source = spark.read.parquet(f"{folder}/{row['table_name']}")
        target = f"{target_root.rstrip('/')}/{row['table_name']}"
        source.write.mode("errorifexists").parquet(target)
        restored.append((row["table_name"], row["row_count"], spark.read.parquet(target).count()))
    return spark.createDataFrame(restored, "table_name string, manifest_rows bigint, restored_rows bigint")
