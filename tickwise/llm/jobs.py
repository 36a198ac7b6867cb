"""Ready-made jobs over the ``documents``, ``labels`` and ``conversations`` tables of a folder.

Each takes ``(spark, tables_dir)`` and runs one operator over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.decontaminate import benchmark_overlaps
from tickwise.llm.exact_dedup import exact_duplicates
from tickwise.llm.licences import find_licences
from tickwise.llm.merkle import build_manifest, check_records, record_digest
from tickwise.llm.mixing import mix_sources
from tickwise.llm.near_dedup import near_duplicates
from tickwise.llm.packing import pack
from tickwise.llm.quality_model import score_quality
from tickwise.llm.quality_rules import quality_verdicts
from tickwise.llm.ranked_search import build_index, search
from tickwise.llm.secrets import find_secrets, secret_summary
from tickwise.llm.text import whole_text
from tickwise.llm.token_files import token_digests, write_token_files
from tickwise.llm.tokens import tokenizer_file

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def token_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read back each one's place, length and checksum."""
    return token_digests(write_token_files(table(spark, tables_dir, "documents"), tokenizer_file(TOKENIZER)))


def equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal documents, with the digest of each text."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.sha2(whole_text(F.col("text")), 256).alias("text_sha256")
    )
    found = exact_duplicates(docs, carry=["text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score; a third of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), held_out)


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"), width=3, percent=85)


def length_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as padded batches of similar length."""
    return pack(table(spark, tables_dir, "documents"), tokenizer_file(TOKENIZER))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in each document."""
    return secret_summary(find_secrets(table(spark, tables_dir, "documents")))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return quality_verdicts(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    mixed = mix_sources(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def licence_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in each document."""
    return find_licences(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's terms inside passages of the benchmark, and the items that these come from."""
    found = benchmark_overlaps(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's proof against the digest of the whole table, where a seventh of the copies checked is altered."""
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    original = record_digest(["doc_id", "source", "lang", "n_chars", "text"])
    changed = record_digest(["doc_id", "source", "lang", F.col("n_chars") + 1, "text"])
    manifest = build_manifest(
        table(spark, tables_dir, "documents"), "doc_id", "lang", original, F.when(altered, changed).otherwise(original)
    )
    return check_records(manifest)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(build_index(table(spark, tables_dir, "documents")), table(spark, tables_dir, "benchmark"))
