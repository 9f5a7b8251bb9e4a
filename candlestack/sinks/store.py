"""The stored minute table: an optional base table and one folder of new lines per write.

A write puts its lines into a folder of its own and then adds one row to the
table's records.  Lines count only once that row exists.  It is one small file
that appears whole, so a stopped write changes nothing, whatever it had already
written.  Stored files are never rewritten: lines that a later write replaces
are left out when the table is read.  One writer at a time is assumed.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from candlestack.functions import parse_bar_timestamp
from candlestack.operators.joins import broadcast_if_small
from candlestack.operators.sequence import line_block
from candlestack.schemas import MINUTE_BAR_COLUMNS, MINUTE_BAR_SCHEMA

# Upper bound on rows per written file; bigger symbols are split over several files.
MAX_ROWS_PER_FILE = 5_000_000

RECORD = "write bigint, name string, base string, whole boolean, kinds array<string>"
RELOAD = "symbol string, marked bigint"
LINES = StructType([*MINUTE_BAR_SCHEMA.fields, StructField("write", LongType()), StructField("kind", StringType())])


def _replaced_keys() -> dict[str, dict[str, Column]]:
    """For each kind of lines that replace earlier ones, what they replace."""
    symbol = F.col("symbol")
    return {"history": {"symbol": symbol}, "rewritten": {"symbol": symbol}, "days": {"symbol": symbol, "day": F.to_date(parse_bar_timestamp("ts"))}}


def _layout(lines: DataFrame, part: Column) -> DataFrame:
    """Each (symbol, part) in one task and in line order, so that a file holds consecutive lines of one symbol."""
    return lines.repartition("symbol", part).select(*MINUTE_BAR_COLUMNS).sortWithinPartitions("symbol", "line_no")


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class MinuteStore:
    """A stored minute table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _records(self) -> list[Row]:
        """One small row for each finished write, in order."""
        return sorted(read_if_written(self.spark, f"{self.path}/records", RECORD).collect(), key=lambda r: r["write"])

    def _record(self, write: int, name: str | None = None, base: str | None = None, whole: bool = False, kinds: tuple[str, ...] = ()) -> None:
        row = self.spark.createDataFrame([(write, name, base, whole, list(kinds))], RECORD)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/records")

    def _marks(self) -> DataFrame:
        return read_if_written(self.spark, f"{self.path}/reloads", RELOAD)

    def _next(self, records: list[Row]) -> int:
        """A number above those of all writes and marks; a stopped write's number is not used again."""
        marked = self._marks().agg(F.max("marked")).first()[0] or 0
        return max(time.time_ns(), marked + 1, *(r["write"] + 1 for r in records))

    def _lines(self, records: list[Row], kind: str | None = None) -> DataFrame:
        """Lines of some writes, with the number of the write."""
        parts = [
            self.spark.read.schema(MINUTE_BAR_SCHEMA).parquet(r["base"]).select(*MINUTE_BAR_COLUMNS, F.lit(r["write"]).alias("write"))
            for r in records if r["base"] and kind is None
        ]
        folders = [f"{self.path}/lines/write={r['write']}/kind={k}" for r in records for k in r["kinds"] if kind in (None, k)]
        if folders:
            written = self.spark.read.schema(LINES).option("basePath", f"{self.path}/lines").parquet(*folders)
            parts.append(written.select(*MINUTE_BAR_COLUMNS, "write"))
        return reduce(DataFrame.unionAll, parts) if parts else self.spark.createDataFrame([], LINES).drop("kind")

    def read(self) -> DataFrame:
        """The stored rows, with ``symbol`` read back as text (codes keep leading zeros)."""
        records = self._records()
        first = max((i for i, r in enumerate(records) if r["whole"]), default=0)
        records = records[first:]
        lines = self._lines(records)
        for kind, keys in _replaced_keys().items():
            later = [r for r in records[1:] if kind in r["kinds"]]
            if later:
                named = [value.alias(f"_{key}") for key, value in keys.items()]
                newest = self._lines(later, kind).groupBy(*named).agg(F.max("write").alias("_newest"))
                newest, _ = broadcast_if_small(newest)
                same = [value == F.col(f"_{key}") for key, value in keys.items()]
                kept = F.col("_newest").isNull() | (F.col("write") >= F.col("_newest"))
                lines = lines.join(newest, same, "left").where(kept).select(*MINUTE_BAR_COLUMNS, "write")
        return lines.select(*MINUTE_BAR_COLUMNS)

    def write(
        self, added: DataFrame | None = None, history: DataFrame | None = None, days: DataFrame | None = None, name: str | None = None
    ) -> None:
        """Store new lines in one step: all of them become visible together, or none.

        ``added`` lines come beside the stored ones, ``history`` is from now on all
        that its symbols have, and ``days`` all that its symbols have on the days it
        covers.  A ``name`` is stored at most once: repeating a finished write does
        nothing.
        """
        self._write({"added": added, "history": history, "days": days}, line_block(), name=name)

    def _write(self, lines: dict[str, DataFrame | None], part: Column, whole: bool = False, name: str | None = None) -> None:
        records = self._records()
        if name is not None and any(r["name"] == name for r in records):
            return
        write, lines = self._next(records), {kind: rows for kind, rows in lines.items() if rows is not None}
        for kind, rows in lines.items():
            files = _layout(rows, part).write.mode("errorifexists").option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
            files.partitionBy("symbol").parquet(f"{self.path}/lines/write={write}/kind={kind}")
        self._record(write, name, whole=whole, kinds=tuple(lines))

    def adopt(self, table: str) -> "MinuteStore":
        """Start a new store on an existing Parquet table, which is read in place and never changed."""
        if self._records():
            raise ValueError(f"{self.path} already holds a store")
        self._record(self._next([]), base=table, whole=True)
        return self

    def create(self, lines: DataFrame) -> "MinuteStore":
        """Write a new store from ``lines``; an existing store at the path is an error."""
        if self._records():
            raise ValueError(f"{self.path} already holds a store")
        self._write({"added": lines}, line_block(), whole=True)
        return self

    def append(self, lines: DataFrame) -> None:
        """Add lines after the stored ones without rewriting existing files."""
        self.write(added=lines)

    def replace_symbols(self, lines: DataFrame) -> None:
        """Make ``lines`` the whole history of the symbols they contain; others are untouched."""
        self.write(history=lines)

    def rewrite(self, lines: DataFrame) -> None:
        """Store ``lines`` in place of all that their symbols had; unlike a new history, this answers no reload mark."""
        self._write({"rewritten": lines}, line_block())

    def compact(self, symbols: DataFrame | None = None) -> None:
        """Rewrite the chosen symbols (default all) into as few files as the size limit allows.

        Only symbols with more lines than a file may have are split.  The earlier
        files stay in effect until all new ones are written, and stay on disk.
        """
        rows = self.read()
        if symbols is not None:
            rows = rows.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
        sizes = rows.groupBy("symbol").agg(F.min("line_no").alias("_first"))
        part = F.floor((F.col("line_no") - F.col("_first")) / MAX_ROWS_PER_FILE)
        self._write({"rewritten": rows.join(sizes, "symbol", "left")}, part, whole=symbols is None)

    def mark_reloads(self, symbols: DataFrame) -> None:
        """Note that the whole history of these symbols has to be fetched again."""
        marks = symbols.select("symbol").distinct().withColumn("marked", F.lit(self._next(self._records())))
        marks.write.mode("append").parquet(f"{self.path}/reloads")

    def reloads(self) -> DataFrame:
        """Symbols that wait for a reload: those without a new ``history`` since they were marked.

        Nothing is cleared by hand, so a mark can't outlive the new history, nor get
        lost before it is stored.
        """
        marks = self._marks().groupBy("symbol").agg(F.max("marked").alias("marked"))
        later = [r for r in self._records() if "history" in r["kinds"]]
        stored = self._lines(later, "history").groupBy("symbol").agg(F.max("write").alias("write"))
        return marks.join(stored, "symbol", "left").where("write is null or write < marked").select("symbol")

    def symbols(self) -> DataFrame:
        """Distinct stored symbols."""
        return self.read().select("symbol").distinct()


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: a durable cut in the lineage.

    A lost executor re-reads the staged rows instead of recomputing them.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lines_of_run(store: MinuteStore, run_id: int) -> DataFrame:
    """Stored lines written by one fetch run."""
    return store.read().filter(F.col("load_run") == run_id)
