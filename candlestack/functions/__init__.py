"""Scalar column expressions: timestamp parsing, rounding, locators, file names."""

from candlestack.functions.timestamps import (
    epoch_ntz,
    epoch_nanos,
    format_bar_locator,
    nanos_to_timestamp,
    parse_bar_timestamp,
    resume_point,
    timestamp_format,
)
from candlestack.functions.rounding import round_indicator
from candlestack.functions.paths import symbol_from_path

__all__ = [
    "epoch_ntz",
    "epoch_nanos",
    "nanos_to_timestamp",
    "resume_point",
    "timestamp_format",
    "symbol_from_path",
]
