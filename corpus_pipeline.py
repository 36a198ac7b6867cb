"""From raw documents to training batches.

Documents pass the quality rules, lose their exact and near duplicates, are
mixed to the target weights of their sources and are packed into batches. Each
stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame: documents
with all their columns, and in the end one row per packed sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm.exact_dedup import drop_exact_duplicates
from tickwise.llm.jobs import TOKENIZER, table
from tickwise.llm.mixing import take_mix
from tickwise.llm.near_dedup import drop_near_duplicates
from tickwise.llm.packing import pack
from tickwise.llm.quality_rules import keep_good_documents
from tickwise.llm.storage import stored
from tickwise.llm.tokens import tokenizer_file


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_good_documents(docs, table(spark, tables_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return take_mix(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table; each result is stored before the next stage reads it."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
