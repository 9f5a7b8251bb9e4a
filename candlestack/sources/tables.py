"""Read the project's Parquet tables from one folder, with their declared schemas.

Declaring the schema skips schema inference (a footer read per table on every
call) and makes a wrongly typed file an error instead of a silent change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("minute_bars", "fetch_batches", "minute_files", "listings", "category_docs", "fetch_runs")

# Declared schema of each stored table.
TABLE_SCHEMAS = {
    "minute_bars": "symbol string, line_no bigint, ts string, open double, high double, low double, "
    "close double, volume bigint, amount double, load_run bigint",
    "fetch_batches": "batch_id bigint, run_id bigint, symbol string, requested_start date, requested_end date, "
    "received_at timestamp_ntz, ts array<bigint>, open array<double>, high array<double>, low array<double>, "
    "close array<double>, volume array<bigint>, amount array<double>",
    "minute_files": "file_name string, line_no bigint, line string",
    "listings": "listing_id bigint, exchange string, kind string, code string, name string, category string, "
    "listing_seq bigint, update_date string, reference double",
    "category_docs": "doc_id bigint, file_name string, saved_at timestamp_ntz, body string",
    "fetch_runs": "run_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz, status string, bytes_used bigint",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``{tables_dir}/{name}.parquet`` as a DataFrame; known tables are read with their schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
