"""Choosing the instruments to track from the vendor's listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.operators.sequence import with_sequence

# Category name that marks option categories, excluded from tracking.
OPTION_CATEGORY_NAMES = ("期權",)
# Indexes that are tracked; the market index is the only one with bars.
TRACKED_INDEX_CODES = ("001",)
NUMERIC_CODE = r"^[0-9]+\z"

UNION_COLUMNS = ("listing_id", "exchange", "kind", "code", "name", "category", "source_rank")


def filter_numeric_codes(listings: DataFrame) -> DataFrame:
    """Stock listings whose code is one or more ASCII digits."""
    return listings.filter((F.col("kind") == "stock") & F.col("code").rlike(NUMERIC_CODE))


def excluded_categories(categories: DataFrame, names: Sequence[str] = OPTION_CATEGORY_NAMES) -> DataFrame:
    """(exchange, category) pairs whose name is exactly one of ``names``."""
    return categories.filter(F.col("category_name").isin(list(names))).select("exchange", "category").distinct()


def exclude_categories(
    listings: DataFrame, categories: DataFrame, names: Sequence[str] = OPTION_CATEGORY_NAMES
) -> DataFrame:
    """Stock listings whose category is not excluded on their own exchange.

    The excluded pairs come from one small document, so they are broadcast.
    Null, empty and unknown categories are kept.
    """
    stocks = listings.filter(F.col("kind") == "stock")
    return stocks.join(F.broadcast(excluded_categories(categories, names)), ["exchange", "category"], "left_anti")


def union_listings(listings: DataFrame, index_codes: Sequence[str] = TRACKED_INDEX_CODES) -> DataFrame:
    """TSE stocks (rank 0), OTC stocks (1) and the tracked indexes (2); duplicates stay.

    Written as one pass with a rank column instead of three scans and a union.
    """
    stock = F.col("kind") == "stock"
    rank = (
        F.when(stock & (F.col("exchange") == "TSE"), F.lit(0))
        .when(stock & (F.col("exchange") == "OTC"), F.lit(1))
        .when((F.col("kind") == "index") & F.col("code").isin(list(index_codes)), F.lit(2))
    )
    return listings.withColumn("source_rank", rank.cast("int")).filter(F.col("source_rank").isNotNull())


def universe_rows(
    listings: DataFrame,
    categories: DataFrame,
    names: Sequence[str] = OPTION_CATEGORY_NAMES,
    index_codes: Sequence[str] = TRACKED_INDEX_CODES,
) -> DataFrame:
    """The rows of :func:`build_universe` without their position (and with ``listing_seq``)."""
    flagged = union_listings(listings, index_codes).join(
        F.broadcast(excluded_categories(categories, names).withColumn("_excluded", F.lit(True))),
        ["exchange", "category"],
        "left",
    )
    keep = (F.col("source_rank") == 2) | (F.col("code").rlike(NUMERIC_CODE) & F.col("_excluded").isNull())
    return flagged.filter(keep).select(*UNION_COLUMNS, "listing_seq")


def build_universe(
    listings: DataFrame,
    categories: DataFrame,
    names: Sequence[str] = OPTION_CATEGORY_NAMES,
    index_codes: Sequence[str] = TRACKED_INDEX_CODES,
) -> DataFrame:
    """Numeric-code stocks outside excluded categories, plus the tracked indexes.

    The indexes bypass both tests.  ``position`` orders the rows by code as
    text, then source rank, then listing order.
    """
    kept = universe_rows(listings, categories, names, index_codes)
    return order_by_code(kept).select(*UNION_COLUMNS, "position")


def order_by_code(universe: DataFrame) -> DataFrame:
    """Add ``position`` from 1 in (code as text, source_rank, listing_seq) order."""
    # A code prefix never decreases in code order, so it buckets the numbering.
    return with_sequence(
        universe,
        ["code", "source_rank", "listing_seq", "listing_id"],
        "position",
        bucket=F.substring("code", 1, 2),
    )


def symbol_name_map(listings: DataFrame, index_codes: Sequence[str] = TRACKED_INDEX_CODES) -> DataFrame:
    """One name per code over all listed stocks and tracked indexes.

    On a clash the higher source rank wins (index over OTC over TSE), then
    the later listing.
    """
    rows = union_listings(listings, index_codes)
    winner = F.struct("source_rank", "listing_seq", "listing_id")
    return rows.groupBy("code").agg(F.max_by("name", winner).alias("name"))


def tracked_codes(universe: DataFrame) -> DataFrame:
    """Distinct codes of the universe as ``symbol``."""
    return universe.select(F.col("code").alias("symbol")).distinct()
