"""A table of per-key versions written by a streaming aggregate in update mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ChangelogTable:
    """Each micro-batch's updated rows under ``{path}/mb={n}``; the latest per key wins.

    An aggregate in update mode emits the full new value of every key it
    changed, so the current state is the row of each key from its latest
    micro-batch.  Writing a micro-batch overwrites only its own folder,
    which makes a replayed micro-batch harmless.
    """

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's updated rows into its own folder."""
        batch.write.mode("overwrite").parquet(f"{self.path}/mb={batch_id}")

    def batch(self, spark: SparkSession, batch_id: int, schema: str) -> DataFrame:
        """The rows that one micro-batch updated."""
        return spark.read.schema(schema).parquet(f"{self.path}/mb={batch_id}")

    def current(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """One row per key: its value from the latest micro-batch that changed it."""
        reader = spark.read
        if schema is not None:
            reader = reader.schema(f"{schema}, mb bigint")
        rows = reader.parquet(self.path)
        values = [c for c in rows.columns if c not in self.keys and c != "mb"]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "mb").alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
