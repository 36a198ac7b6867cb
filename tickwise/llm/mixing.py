"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. A source whose budget exceeds its size is
first taken whole as often as it fits; the rest of the budget is filled by
Efraimidis-Spirakis sampling: every document draws an exponential key, scaled
by its quality weight, and documents are taken in key order until their summed
sizes reach the budget. The draws are hashes of the ids, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.storage import small_side, stored
from tickwise.llm.text import text_hash, whole_text, word_count

#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
#: Documents of a source whose keys are sorted together.
SLOT_DOCS = 10_000


def text_weight(text: Column) -> Column:
    """A document's sampling weight, from 0.1 to 1: lower with many symbols."""
    share = F.regexp_count(whole_text(text), F.lit(r"[#*$%&|<>]")) / F.greatest(F.length(whole_text(text)), F.lit(1))
    return F.greatest(F.lit(0.1), 1 - 5 * share)


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Divide the words of the mix among the sources.

    ``sizes`` has one row per source: ``source``, ``source_size``. Sources get
    words in proportion to their weights, but at most ``max_epochs`` times
    their size; what they cannot take is shared by weight among the others.
    Adds ``source_no`` and ``target``.

    The level that the open sources share is found in one pass: ordered by
    limit per weight, the first source that its share does not fill sets it.
    The windows run over one row per source, never over documents.
    """
    ranked = sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") - 1) % len(weights) + 1)
    limited = ranked.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_epochs))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    shared = (
        limited.withColumn("total", F.sum("source_size").over(everything) * total_share)
        .withColumn("full_before", F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("full_before")) / F.col("open_weight"))
    )
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "source_no", "level"))).over(everything)
    target = F.least(F.col("limit"), F.coalesce(level["level"] * F.col("weight"), F.col("limit")))
    return shared.withColumn("target", target).select("source", "source_no", "source_size", "n_docs", "target")


def _draw(weight: Column, id_col: str, text_col: str, seed: int) -> Column:
    """A row's exponential key: the lower, the earlier the row is taken."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), text_hash(F.col(text_col))), 11) + 0.5) / float(2**53)
    return -F.log(draw) / weight


def _mixed(docs: DataFrame, id_col: str, text_col: str, source_col: str, weight: Column, seed: int) -> DataFrame:
    """The columns of :func:`mix_sources`, with ``id``, ``source``, ``key``, ``epochs`` and ``more`` (one copy beyond these)."""
    drawn = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            _draw(weight, id_col, text_col, seed).alias("key"),
            F.round(F.log2(weight) * 4).cast("int").alias("step"),
        ),
        "mix-draws",
    )
    # Weights in steps of a quarter octave: few rows for each source.
    steps = drawn.groupBy("source", "step").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    sizes = steps.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum("n").alias("n_docs"), F.collect_list(F.struct("step", "n")).alias("steps")
    )
    targets = source_targets(sizes.drop("steps")).join(sizes.select(F.col("source").alias("of"), "steps"), F.col("source").eqNullSafe(F.col("of")))
    targets = stored(targets.drop("of"), "mix-targets").withColumnRenamed("source", "target_source")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    # The share of a source's keys below this one follows from its weights. It cuts the source into even slots in key order.
    below = F.aggregate(
        "steps", F.lit(0.0), lambda total, s: total + s["n"] * (1 - F.exp(-F.col("key") * F.pow(F.lit(2.0), s["step"] / 4)))
    )
    slot = F.floor(below / F.col("n_docs") * F.ceil(F.col("n_docs") / SLOT_DOCS))
    placed = drawn.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).select(
        "id", "source", "source_no", "size", "key", "source_size", "target", epochs.alias("epochs"), slot.alias("slot")
    )
    slots = placed.groupBy("source_no", "slot").agg(F.sum("size").alias("slot_size"))
    before = slots.select(
        "source_no",
        "slot",
        (F.sum("slot_size").over(Window.partitionBy("source_no").orderBy("slot")) - F.col("slot_size")).alias("slots_before"),
    )
    in_slot = Window.partitionBy("source_no", "slot").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    reached = placed.join(before, ["source_no", "slot"]).withColumn("reached", F.col("slots_before") + F.sum("size").over(in_slot))
    # A document is in while its middle lies within the budget, so a source ends within half a document of it.
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    return reached.withColumn("more", F.col("reached") - F.col("size") / 2 < rest)


def _copies() -> Column:
    return F.least(F.lit(MAX_EPOCHS), F.col("epochs") + F.col("more").cast("int")).cast("int")


def _weight(weight: Column | None, text_col: str) -> Column:
    return F.coalesce(text_weight(F.col(text_col)) if weight is None else weight, F.lit(1.0))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weight: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: the id, ``size`` (words), ``source_size``,
    ``target`` (the source's words in the mix), ``copies`` and ``taken``
    (``size * copies``). No document is taken more than ``MAX_EPOCHS`` times.

    Null texts have size 0; a null source is a source of its own, last in
    order. Documents without words cost nothing and share their neighbours'
    fate. ``weight`` must be positive; null counts as 1. Rows that share or
    lack an id are drawn each for itself, equal rows one after the other. An
    empty table gives an empty result.
    """
    mixed = _mixed(docs, id_col, text_col, source_col, _weight(weight, text_col), seed)
    return mixed.withColumn("copies", _copies()).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def take_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weight: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix takes it, all columns unchanged.

    A source is taken up to the key of the last document that its budget
    reaches, so each row is judged by its own key and texts are not shuffled.
    Only rows that repeat id, text and source share a key; they are taken
    alike.
    """
    weight = _weight(weight, text_col)
    cuts = _mixed(docs, id_col, text_col, source_col, weight, seed).groupBy(F.col("source").alias("cut_source")).agg(
        F.first("epochs").alias("epochs"), F.max(F.when(F.col("more"), F.col("key"))).alias("last_key")
    )
    keyed = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("of"), _draw(weight, id_col, text_col, seed).alias("key"))
    # One row for each source.
    joined = keyed.join(small_side(cuts, "mix-cuts"), F.col("of").eqNullSafe(F.col("cut_source")))
    copies = joined.withColumn("more", F.coalesce(F.col("key") <= F.col("last_key"), F.lit(False))).select("row", _copies().alias("copies"))
    return copies.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
