"""Streaming ingest of vendor responses: each delivered bar stored exactly once.

The stream reads responses in arrival order.  A response whose content
(run, symbol and arrays) was already delivered is a repeat and adds nothing;
the first delivery is the earliest received, then the lowest ``batch_id``.
Per micro-batch the handler writes the content keys it accepted and the bars
it added into folders named by the micro-batch id, and compares only with keys
of earlier micro-batches, so a replayed micro-batch reproduces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from candlestack.operators.incremental import UNNESTED_COLUMNS, batch_status, content_digest, explode_batches
from candlestack.operators.sequence import with_sequence
from candlestack.schemas import MINUTE_BAR_COLUMNS
from candlestack.sinks.store import MinuteStore, read_if_written

def read_batch_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Vendor responses arriving as Parquet files in ``path``, oldest file first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def store_added_bars(store: MinuteStore, added: DataFrame, name: str) -> None:
    """Append added bars to the stored minute table, once for each ``name``.

    Repeating this step after a failure stores nothing twice, and a bar that
    another response repeats is stored again, as it was delivered again.  New lines
    continue after each symbol's largest stored line number, in (bar time,
    response, position) order.
    """
    tops = store.read().groupBy("symbol").agg((F.max("line_no") + 1).alias("_start"))
    based = added.join(tops, "symbol", "left").withColumn("_start", F.coalesce(F.col("_start"), F.lit(2)))
    numbered = with_sequence(
        based,
        ["bar_ts", "batch_id", "pos"],
        "line_no",
        partition_by=["symbol"],
        start="_start",
        bucket=F.to_date("bar_ts"),
    )
    lines = numbered.withColumns({"ts": F.col("ts_nanos").cast("string"), "load_run": F.col("run_id")})
    if not added.isEmpty():
        store.write(added=lines.select(*MINUTE_BAR_COLUMNS), name=name)


class IngestSink:
    """foreachBatch handler writing accepted content keys and added bars per micro-batch.

    With a ``store``, the added bars are also appended to the stored minute
    table (see :func:`store_added_bars`).
    """

    def __init__(self, out_path: str, store: MinuteStore | None = None):
        self.keys_path = f"{out_path.rstrip('/')}/accepted"
        self.bars_path = f"{out_path.rstrip('/')}/bars"
        self.store = store

    def _earlier_keys(self, spark: SparkSession, batch_id: int) -> DataFrame:
        seen = read_if_written(spark, self.keys_path, "key string, mb bigint")
        return seen.filter(F.col("mb") < batch_id).select("key")

    def __call__(self, batches: DataFrame, batch_id: int) -> None:
        spark = batches.sparkSession
        ok = batches.filter(batch_status() == "ok").withColumn("_key", content_digest())
        first = Window.partitionBy("_key").orderBy("received_at", "batch_id")
        winners = ok.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") == 1).drop("_r")
        earlier = self._earlier_keys(spark, batch_id)
        winners = winners.join(earlier.withColumnRenamed("key", "_key"), "_key", "left_anti")
        winners.select(F.col("_key").alias("key")).write.mode("overwrite").parquet(
            f"{self.keys_path}/mb={batch_id}"
        )
        bars = explode_batches(winners.drop("_key"))
        ranges = winners.select("batch_id", "requested_start", "requested_end")
        added = bars.join(ranges, "batch_id").filter(
            F.to_date("bar_ts").between(F.col("requested_start"), F.col("requested_end"))
        )
        added.select(*UNNESTED_COLUMNS).write.mode("overwrite").parquet(f"{self.bars_path}/mb={batch_id}")
        if self.store is not None:
            written = spark.read.parquet(f"{self.bars_path}/mb={batch_id}")
            kept = written.select("batch_id", "pos")
            delivered = explode_batches(winners.drop("_key"))
            store_added_bars(self.store, delivered.join(kept, ["batch_id", "pos"], "left_semi"), f"{self.bars_path}/mb={batch_id}")


def stream_ingest_batches(
    batches: DataFrame,
    out_path: str,
    checkpoint: str,
    once: bool = True,
    store: MinuteStore | None = None,
) -> StreamingQuery:
    """Start the ingest stream; ``once`` processes what is available and stops."""
    sink = IngestSink(out_path, store)
    writer = batches.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def added_bars(spark: SparkSession, out_path: str) -> DataFrame:
    """Every bar the ingest stream added so far."""
    return spark.read.parquet(f"{out_path.rstrip('/')}/bars").select(*UNNESTED_COLUMNS)
