"""Turn raw documents into packed training sequences.

Each stage works on the table its predecessor left.  All but the last return
documents with their columns; the last returns the place of every piece of text
in the training sequences.

Null texts count as empty and are rejected by the quality rules.  Repeated rows are
copies of each other, so one stays; of near copies any member of the group may stay.
Rows without ``doc_id`` or source, and further columns, pass through every stage but the
last.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestack.llm.exact_copies import without_exact_copies
from candlestack.llm.mixing import mix
from candlestack.llm.near_copies import without_near_copies
from candlestack.llm.packing import default_tokenizer, packed
from candlestack.llm.quality import STRICT, without_rejected
from candlestack.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the strict quality policy rejects."""
    return without_rejected(docs, STRICT)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of texts that have 80 per cent or more in common."""
    return without_near_copies(docs, similarity=80)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target shares."""
    return mix(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return packed(docs, default_tokenizer())


STAGES = [
    ("quality_rules", keep_good),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared working folder and read again."""
    work_dir = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
