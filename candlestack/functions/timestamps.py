"""Bar-time expressions.

Stored bar times are text in one of three notations: epoch nanoseconds
(``1704186060000000000``), the same number in float notation
(``1.70418606e+18``) or a date-time (``2024-01-02 09:01:00``).  All results are
``TIMESTAMP_NTZ`` so that no session time zone can shift a bar.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: digits, an optional fraction and an optional exponent.
NUMBER_PATTERN = r"^[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
# Digits only, the vendor's usual epoch-nanosecond notation.
DIGITS_PATTERN = r"^[0-9]+\z"
# A date, optionally followed by a time of day with an optional fraction.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"
# Date-time with a time of day, as classified by the format audit.
FULL_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"

# The first bar day the vendor offers, also the default fetch start.
DEFAULT_START = _dt.date(2018, 12, 7)

def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a naive timestamp literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nanos_to_timestamp(nanos: Column | str) -> Column:
    """Epoch nanoseconds (BIGINT) to a naive timestamp, truncated to microseconds."""
    n = _as_column(nanos)
    # Integer division truncates toward zero, which is the floor for the usual non-negative values.
    floor_micros = F.when(
        n >= 0, F.call_function("div", n, F.lit(1000))
    ).otherwise(F.floor(n.cast("decimal(20,0)") / F.lit(1000)).cast("bigint"))
    return F.timestamp_add("MICROSECOND", floor_micros, epoch_ntz())


def _other_notation(t: Column) -> Column:
    """Read trimmed bar-time text that is no plain digit string."""
    dec = t.try_cast("decimal(38,9)")
    in_range = dec.try_cast("bigint").isNotNull()
    micros = F.floor(dec / F.lit(1000)).try_cast("bigint")
    numeric = F.timestamp_add("MICROSECOND", micros, epoch_ntz())
    return (
        F.when(t.rlike(NUMBER_PATTERN), F.when(in_range, numeric))
        .when(t.rlike(DATETIME_PATTERN), t.try_cast("timestamp_ntz"))
    )


def parse_bar_timestamp(col: Column | str) -> Column:
    """Read bar-time text as one naive timestamp; unreadable text gives null.

    A decimal number counts nanoseconds since 1970-01-01 00:00:00 (a fraction of
    a nanosecond is dropped, values beyond signed 64 bits give null).  Other
    text must look like ``YYYY-MM-DD[ HH:MM:SS[.f]]``; impossible dates give
    null.  The numeric reading is tried first so that ``17041`` is never read
    as a year.

    The vendor's notations take a fast path each: digit strings and
    ``d.ddde+18``, as today's nanoseconds look in float notation, an integer
    cast, and complete date-times a plain cast.  The regular expressions and
    decimal arithmetic run only for the rest.
    """
    t = F.trim(_as_column(col))
    char = lambda at: F.substring(t, at, 1)
    digit = lambda at: char(at).between("0", "9")
    # A cast ignores tabs and line breaks around a number, so both ends must be digits.  A failing cast is
    # slow, so text with other characters that are common in bar times is kept from it.
    plain = digit(1) & digit(-1) & ~(t.contains(".") | t.contains("e") | t.contains("E") | t.contains("-"))
    size = F.length(t)
    # At most 18 decimals, so that the padded digits are the whole number.
    scientific = t.endswith("e+18") & digit(1) & (char(2) == ".") & digit(-5) & (size <= 24)
    digits = F.when(plain, t).when(scientific, F.rpad(F.concat(char(1), F.substring(t, F.lit(3), size - 6)), 19, "0"))
    nanos = F.call_function("div", digits.try_cast("bigint"), F.lit(1000))
    # With the separators in these places, only digits can make the cast succeed.
    separators = {5: "-", 8: "-", 11: " ", 14: ":", 17: ":"}
    complete = reduce(and_, (char(at) == c for at, c in separators.items()), (size == 19) & digit(1) & digit(-2) & digit(-1))
    # Inside transform() the long expression stays out of the code compiled for every row, which Java
    # would not optimise beyond 8,000 bytes.
    general = F.transform(F.array(t), _other_notation)[0]
    return F.coalesce(F.timestamp_add("MICROSECOND", nanos, epoch_ntz()), F.when(complete, t.try_cast("timestamp_ntz")), general)


def epoch_nanos(ts: Column | str) -> Column:
    """Nanoseconds since 1970-01-01 of a naive timestamp, as BIGINT."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), _as_column(ts)) * F.lit(1000)


def format_bar_locator(ts: Column | str) -> Column:
    """``2024-01-02 09:01 (TS=1704186060000000000)``: minute time and epoch nanoseconds."""
    ts = _as_column(ts)
    minute = F.substring(ts.cast("string"), 1, 16)
    return F.concat(minute, F.lit(" (TS="), epoch_nanos(ts).cast("string"), F.lit(")"))


def resume_point(last_ts: Column | str, default_start: _dt.date = DEFAULT_START) -> Column:
    """08:00 on the calendar day after ``last_ts``; midnight of ``default_start`` if null."""
    next_day = F.date_add(F.to_date(_as_column(last_ts)), 1).cast("timestamp_ntz")
    resume = F.timestamp_add("HOUR", F.lit(8), next_day)
    default = F.lit(default_start.isoformat()).cast("date").cast("timestamp_ntz")
    return F.coalesce(resume, default)


def timestamp_format(col: Column | str) -> Column:
    """How a bar time is written: null, digits, float, datetime or other."""
    raw = _as_column(col)
    t = F.trim(raw)
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(t.rlike(DIGITS_PATTERN), F.lit("digits"))
        .when(t.rlike(NUMBER_PATTERN), F.lit("float"))
        .when(t.rlike(FULL_DATETIME_PATTERN), F.lit("datetime"))
        .otherwise(F.lit("other"))
    )
