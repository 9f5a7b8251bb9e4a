"""Filter page captures by dated allow and block lists.

List entries come and go.  Their dated changes become validity intervals, and
every capture is judged by the entries that were active when it was fetched.
Everything runs as Spark joins and column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``entry, action, valid_from, valid_to`` from dated list changes.

    ``changes`` has ``entry``, ``action`` (``allow``, ``block`` or ``remove``)
    and ``changed_at``.  Each change holds until the entry's next one; the last
    has no end.  Of changes at the same time ``remove`` goes first and ``allow``
    last, so ``allow`` wins.  Changes with a null are ignored.
    """
    order = F.when(F.col("action") == "remove", 0).when(F.col("action") == "block", 1).otherwise(2)
    timeline = Window.partitionBy("entry").orderBy("changed_at", order)
    known = changes.where("entry is not null and changed_at is not null and action in ('allow', 'block', 'remove')")
    ended = known.select(F.lower("entry").alias("entry"), "action", "changed_at").distinct().select(
        "entry", "action", F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(timeline).alias("valid_to")
    )
    return ended.where("action <> 'remove' and (valid_to is null or valid_from < valid_to)")


def url_keys(url: Column) -> Column:
    """The entries that would match a URL: its host, every parent domain, and the host with each leading part of the path.

    Letter case, scheme, user, port, query and fragment do not count.
    """
    place = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.regexp_extract(place, r"^(?:[^/@]*@)?([^/]*)", 1), r"\.?(:\d*)?$", "")
    labels = F.split(host, r"\.")
    parts = F.filter(F.split(F.regexp_replace(place, r"^[^/]*", ""), "/"), lambda part: part != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(parts, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 1, i + 1), "/")))
    return F.when(F.length(host) > 0, F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def judged(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``page_id, url, fetched_at, blocked, decided_by, n_active`` for every capture.

    The longest active entry that matches decides; without one, or without a URL
    or fetch time, a capture is not blocked.  ``n_active`` counts the matching
    active entries.  Captures with the same URL and fetch time are judged once, so
    a very frequent one costs no more than any other.  Repeated captures get a
    line each; columns other than ``page_id``, ``url`` and ``fetched_at`` are
    ignored; an empty table gives no rows.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    distinct = captures.where("url is not null and fetched_at is not null").select("url", "fetched_at").distinct()
    keys = distinct.select("url", "fetched_at", F.explode(url_keys(F.col("url"))).alias("entry"))
    active = (F.col("valid_from") <= F.col("fetched_at")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    verdicts = (
        keys.join(validity_intervals(changes), "entry").where(active)
        .groupBy("url", "fetched_at")
        .agg(F.max(F.struct(F.length("entry").alias("length"), "entry", "action")).alias("top"), F.count(F.lit(1)).alias("n_active"))
    )
    return captures.join(verdicts, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.coalesce(F.col("top.action") == "block", F.lit(False)).alias("blocked"),
        F.col("top.entry").alias("decided_by"), F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active"),
    )
