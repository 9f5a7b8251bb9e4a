"""Document quality rules kept as a ledger of failure bits.

:func:`rule_ledger` measures every document once and stores the measurements
with one bit per failed rule.  Which rules reject a document is a *policy*: a
named, versioned set of rules.  Applying another policy, or asking what each
rule adds, only combines the stored bits.  Everything runs as Spark column
expressions inside the scan's task: no shuffle and no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.llm.text import SPACE, WORD

WINDOW = 8

# Rules in bit order; each is true where a document fails.  Shares are compared as whole numbers.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 5 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "capitals": "100 * n_capitals > 60 * n_letters",
    "word_length": "word_chars > 25 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document under one version of the policy."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << i for i, rule in enumerate(RULES) if rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_passages"))
STRICT = Policy("strict", 1, tuple(RULES))


def _words(text: Column) -> Column:
    """The text's words; an empty array for a null or blank text."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE)).otherwise(F.array().cast("array<string>"))


def _repeated_words(windows: Column, distinct: Column) -> Column:
    """Words covered by windows whose hash occurs at least twice in the array.

    Windows are sorted by hash, those with an equal neighbour keep their
    positions, and each position in turn covers the words up to the next one,
    at most a whole window.
    """
    ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # let-binding: a one-element array makes the sorted array a variable that is computed once
    def repeated(ranked: Column) -> Column:
        same = lambda i, j: F.get(ranked, i)["h"] == F.get(ranked, j)["h"]
        flagged = F.filter(ranked, lambda x, k: F.coalesce(same(k, k - 1), F.lit(False)) | F.coalesce(same(k, k + 1), F.lit(False)))
        return F.array_sort(F.transform(flagged, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, k: F.coalesce(F.least(F.get(at, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap)

    let = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    return F.when(F.size(windows) == distinct, F.lit(0).cast("bigint")).otherwise(let(let(ranked, repeated), covered))


def measured(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The ``key`` column and the measurements that the rules use, for every row of ``docs``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(WORD)))
    words = docs.select(
        key,
        _words(text).alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        F.regexp_count(text, F.lit(r"\p{L}")).cast("bigint").alias("n_letters"),
    )
    hashed = words.select(
        key, "n_symbols", "n_capitals", "n_letters",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    in_window = lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW)))
    windows = hashed.withColumn(
        "windows",
        F.when(F.col("n_words") >= WINDOW, F.transform(F.slice("hashes", 1, F.size("hashes") - (WINDOW - 1)), lambda _, i: in_window(i)))
        .otherwise(F.array().cast("array<bigint>")),
    ).drop("hashes")
    counted = windows.withColumn("n_windows", F.size(F.array_distinct("windows")))
    return counted.withColumn("n_repeat_words", _repeated_words(F.col("windows"), F.col("n_windows"))).drop("windows", "n_windows")


def rule_ledger(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The measurements of every document and ``failed``: bit i is set where rule i of ``RULES`` fails.

    ``docs`` needs the ``key`` column, which may be a struct, and ``text``; other
    columns are ignored.  A null text counts as empty: it has no words and fails
    ``few_words``.  Repeated rows and rows without ``doc_id`` get a line each; an
    empty table gives none.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    # A generator keeps later filters above the measurements, which Spark would otherwise repeat inside each of them.
    return measured(docs, key).withColumn("failed", failed.cast("bigint")).select(F.inline(F.array(F.struct("*"))))


def passes(policy: Policy) -> Column:
    """True on ledger lines that no rule of the policy rejects."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: ``rule, rejected, only_this_rule``.

    ``only_this_rule`` counts the documents that would be kept without the rule.
    """
    bits = {rule: 1 << i for i, rule in enumerate(RULES) if rule in policy.rules}
    hit = F.col("failed").bitwiseAND(F.lit(policy.mask))
    by_bits = ledger.groupBy(hit.alias("hit")).agg(F.count(F.lit(1)).alias("n"))
    rule = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(b).cast("bigint").alias("bit")) for r, b in bits.items())))
    return (
        by_bits.select("hit", "n", rule.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("hit").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("rejected"),
            F.coalesce(F.sum(F.when(F.col("hit") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("only_this_rule"),
        )
    )


def without_rejected(docs: DataFrame, policy: Policy) -> DataFrame:
    """``docs`` without the rows that the policy rejects; all columns stay.

    Rows are judged one by one beside their other columns, so no join is needed.
    """
    row = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return rule_ledger(row, "row").where(passes(policy)).select("row.*")


def quality_report(spark, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document under the strict policy."""
    ledger = rule_ledger(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return ledger.withColumns({"base_failed": ~passes(BASE), "kept": passes(STRICT)})
