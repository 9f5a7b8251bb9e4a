"""The category document: ``{exchange: {category code: category name}}`` as JSON5 text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORY_DOC_NAME = "stock_category.json5"
_DOC_TYPE = "map<string,map<string,string>>"

# A string literal or comment (kept as it is), or a comma right before a closing
# bracket (dropped): JSON5 allows trailing commas, Spark's JSON reader does not.
_TRAILING_COMMA = r"""("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|//[^\n]*|/\*[\s\S]*?\*/)|,(\s*[}\]])"""


def json5_to_json(body: Column) -> Column:
    """Remove JSON5 trailing commas outside strings and comments."""
    return F.regexp_replace(body, _TRAILING_COMMA, "$1$2")


def parse_category_doc(docs: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per (exchange, category, category_name) of each document row.

    Comments and unquoted keys are accepted; a body that does not parse
    raises an error instead of yielding nothing.
    """
    parsed = F.from_json(
        json5_to_json(F.col(body_col)),
        _DOC_TYPE,
        {"allowComments": "true", "allowUnquotedFieldNames": "true", "allowSingleQuotes": "true", "mode": "FAILFAST"},
    )
    by_exchange = docs.select(F.explode(parsed).alias("exchange", "_cats"))
    return by_exchange.select("exchange", F.explode("_cats").alias("category", "category_name"))


def scan_category_doc(category_docs: DataFrame, file_name: str = CATEGORY_DOC_NAME) -> DataFrame:
    """Rows of the current category document; empty when there is none."""
    return parse_category_doc(category_docs.filter(F.col("file_name") == file_name))
