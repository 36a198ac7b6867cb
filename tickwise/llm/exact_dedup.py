"""Exact duplicates by progressive refinement.

Most texts are told apart without reading them in full: first by their length,
then by a hash of their beginning. Only texts that agree in both with another
one are read again and hashed as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import stored, without_rows
from tickwise.llm.text import text_hash, whole_text

PREFIX_CHARS = 256


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """Group equal texts and name the row of each group that stays.

    Returns one row per input row: ``id_col``, the ``carry`` columns,
    ``keep_id`` (the largest id of the group), ``group_size`` and ``kept``.

    A null text equals an empty one. Rows that repeat an id with the same text
    count in ``group_size`` and are all marked kept if their id is; rows
    without an id are kept only where no row of their group has one. An empty
    table gives an empty result. Other columns of ``docs`` are not looked at.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.struct(*[F.col(c) for c in carry]).alias("carried") if carry else F.lit(None).cast("int").alias("carried"),
        whole_text(F.col(text_col)).alias("text"),
    )
    outline = stored(
        rows.select(
            "id",
            "carried",
            F.octet_length("text").alias("bytes"),
            F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix"),
        ),
        "exact-outline",
    )
    shared_lengths = outline.groupBy("bytes").count().where("count > 1").select("bytes")
    same_start = (
        outline.join(shared_lengths, "bytes", "left_semi")
        .groupBy("bytes", "prefix")
        .count()
        .where("count > 1")
        .select("bytes", "prefix")
    )
    suspects = stored(outline.join(same_start, ["bytes", "prefix"], "left_semi").select("id").distinct(), "exact-suspects")
    suspect = F.col("id").eqNullSafe(F.col("suspect_id"))
    suspects = suspects.withColumnRenamed("id", "suspect_id")

    single = outline.join(suspects, suspect, "left_anti").select(
        "id", "carried", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    hashed = stored(
        rows.join(suspects, suspect, "left_semi").select("id", "carried", F.sha2("text", 256).alias("digest")),
        "exact-digests",
    )
    groups = hashed.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    grouped = hashed.join(groups, "digest").select("id", "carried", "keep_id", "group_size")
    return single.unionByName(grouped).select(
        F.col("id").alias(id_col),
        *[F.col("carried")[c].alias(c) for c in carry],
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    The row with the largest id stays; rows without an id go if any other has
    one. Of rows that repeat both id and text, one stays. Rows that share an
    id but not the text are judged apart, so no text is lost.
    """
    hashed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), text_hash(F.col(text_col)).alias("text_hash"))
    groups = stored(exact_duplicates(hashed, "id", "text", carry=["text_hash"]), "exact-groups")
    repeated = groups.where("kept").groupBy("id", "text_hash").count().where("count > 1").select("id", "text_hash")
    repeated = stored(repeated, "exact-repeated-rows")
    left = without_rows(docs, groups.where("not kept").select("id", "text_hash").unionByName(repeated), id_col, text_col)
    if repeated.isEmpty():
        return left
    row = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_hash(F.col(text_col)).alias("text_hash"))
    again = repeated.toDF("again_id", "again_hash")
    twins = row.join(again, F.col("id").eqNullSafe(F.col("again_id")) & (F.col("text_hash") == F.col("again_hash")), "left_semi")
    return left.unionByName(twins.dropDuplicates(["id", "text_hash"]).select("row.*"))
