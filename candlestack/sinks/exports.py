"""Text exports: the code-to-name document and minute CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.operators.sequence import line_block, with_sequence
from candlestack.sinks.daily import DAILY_CSV_HEADER

# Header line of an exported minute file, in the vendor's column order.
MINUTE_CSV_HEADER = "ts,Open,High,Low,Close,Volume,Amount"


def export_symbol_map(symbol_map: DataFrame, path: str) -> DataFrame:
    """Write one JSON object from code to name, keys sorted by code, non-ASCII kept.

    Entries are formatted in parallel; the document is one file, so its lines
    are sorted and written by a single task (its size is bounded by the number
    of listed instruments).  Returns the entries read back from the document.
    """
    numbered = with_sequence(symbol_map.select("code", "name"), ["code"], "_pos", bucket=F.substring("code", 1, 2))
    total = symbol_map.count()
    entry = F.regexp_replace(F.to_json(F.create_map(F.col("code"), F.col("name"))), r"^\{|\}$", "")
    lines = numbered.select(
        F.col("_pos").alias("_key"),
        F.concat(F.lit("  "), entry, F.when(F.col("_pos") < total, F.lit(",")).otherwise(F.lit(""))).alias("value"),
    )
    spark = symbol_map.sparkSession
    frame = spark.createDataFrame([(0, "{"), (total + 1, "}")], "_key bigint, value string")
    (
        lines.unionByName(frame)
        .repartition(1)
        .sortWithinPartitions("_key")
        .select("value")
        .write.mode("overwrite")
        .text(path)
    )
    return read_symbol_map(spark, path)


def read_symbol_map(spark, path: str) -> DataFrame:
    """Entries of a code-to-name document written by :func:`export_symbol_map`."""
    text = spark.read.text(path)
    entries = text.filter(F.trim("value").startswith('"'))
    body = F.regexp_replace(F.trim("value"), r",$", "")
    parsed = F.from_json(F.concat(F.lit("{"), body, F.lit("}")), "map<string,string>", {"mode": "FAILFAST"})
    return entries.select(F.explode(parsed).alias("code", "name"))


def plain_decimal(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, never in exponent form: 10.3, 11.0.

    Spark prints doubles with Java's shortest representation, switching to
    ``d.dddE±n`` outside [1e-3, 1e7); that form is expanded here by moving the
    decimal point.  Null and NaN give null.
    """
    s = F.nanvl(x, F.lit(None).cast("double")).cast("string")
    neg = s.startswith("-")
    body = F.when(neg, s.substr(F.lit(2), F.length(s))).otherwise(s)
    mant = F.substring_index(body, "E", 1)
    exp = F.substring_index(body, "E", -1).cast("int")
    int_part = F.substring_index(mant, ".", 1)
    digits = F.concat(int_part, F.substring_index(mant, ".", -1))
    point = F.length(int_part) + exp
    n = F.length(digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0"))
    inside = F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, n))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    expanded = F.when(point >= n, whole).when(point > 0, inside).otherwise(small)
    # Drop zeros the mantissa carried past the last significant digit (1.0E-4 -> 0.0001).
    trimmed = F.regexp_replace(expanded, r"(\.[0-9]*?[0-9])0+$", "$1")
    plain = F.when(body.contains("E"), trimmed).otherwise(body)
    return F.when(s.isNotNull(), F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), plain))


def _fields(*columns: str) -> Column:
    """Comma-separated decimals of double columns, nulls empty; their long expression is built only once."""
    return F.array_join(F.transform(F.array(*columns), plain_decimal), ",", "")


def minute_csv_lines(bars: DataFrame) -> DataFrame:
    """Lines of one ``{symbol}_min.csv`` text per symbol, numbered from 1 (the header)."""
    # Copies of a line are identical rows; distinct over the exported columns keeps one.
    exported = bars.select("symbol", "line_no", "ts", "open", "high", "low", "close", "volume", "amount")
    numbered = with_sequence(
        exported, ["line_no"], "_out_line", partition_by=["symbol"], start=2, bucket=line_block(), distinct=True
    )
    data = numbered.select(
        F.concat(F.col("symbol"), F.lit("_min.csv")).alias("file_name"),
        F.col("_out_line").alias("line_no"),
        F.concat_ws(
            ",",
            F.coalesce(F.col("ts"), F.lit("")),
            _fields("open", "high", "low", "close"),
            F.coalesce(F.col("volume").cast("string"), F.lit("")),
            _fields("amount"),
        ).alias("line"),
    )
    headers = bars.select("symbol").distinct().select(
        F.concat(F.col("symbol"), F.lit("_min.csv")).alias("file_name"),
        F.lit(1).cast("bigint").alias("line_no"),
        F.lit(MINUTE_CSV_HEADER).alias("line"),
    )
    return data.unionByName(headers)


def daily_csv_lines(daily: DataFrame) -> DataFrame:
    """Lines of one ``{symbol}_day.csv`` text per symbol: header, then days in date order.

    Dates are ``YYYY-MM-DD``, doubles in plain shortest form, nulls empty.
    """
    numbered = with_sequence(
        daily, ["trade_date"], "_out_line", partition_by=["symbol"], start=2, bucket=F.year("trade_date")
    )
    averages = [f"{k}{n}" for k in ("sma", "ema") for n in (5, 10, 20, 60)]
    data = numbered.select(
        F.concat(F.col("symbol"), F.lit("_day.csv")).alias("file_name"),
        F.col("_out_line").alias("line_no"),
        F.concat_ws(
            ",",
            F.col("trade_date").cast("string"),
            _fields("open", "high", "low", "close"),
            F.coalesce(F.col("volume").cast("string"), F.lit("")),
            _fields(*averages),
        ).alias("line"),
    )
    headers = daily.select("symbol").distinct().select(
        F.concat(F.col("symbol"), F.lit("_day.csv")).alias("file_name"),
        F.lit(1).cast("bigint").alias("line_no"),
        F.lit(",".join(DAILY_CSV_HEADER)).alias("line"),
    )
    return data.unionByName(headers)


def write_text_files(lines: DataFrame, path: str) -> None:
    """Write each file's lines, in order, as one text file under ``file_name=...``.

    A file is one output file, so each is written by one task (one symbol's
    history for a minute file).
    """
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", F.col("line").alias("value"))
        .write.mode("errorifexists")
        .partitionBy("file_name")
        .text(path)
    )
