"""Benchmark passages in training text, found by shared word windows and cut out.

Every window of ten terms of a benchmark item is normalised and put into a hash
set. The set is broadcast; all windows of all documents are looked up in it by
hash, and each hit is verified on the words themselves. A benchmark too large
for one broadcast is looked up in blocks, one scan of the documents for each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import stored
from tickwise.llm.text import BETWEEN_TERMS, TERM, ascii_lower, terms, whole_text

WIDTH = 10
#: Windows in one broadcast, about 200 bytes each.
BROADCAST_WINDOWS = 500_000


def window_hash(hashes: Column, start: Column, width: int | Column) -> Column:
    """Hash of the window of ``width`` terms from ``start`` (0-based), shorter at the end of the text."""
    return F.xxhash64(F.slice(hashes, start + 1, width))


def term_hashes(words: Column) -> Column:
    """A hash of each term. Terms that differ only in case may share one; hits are compared in full."""
    return F.transform(words, lambda w: F.xxhash64(F.lower(w)))


def benchmark_windows(benchmark: DataFrame, width: int = WIDTH, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every distinct window of the items: ``hash``, ``width``, ``window`` (its terms) and ``items``.

    An item of fewer terms than ``width`` is one window. ``items`` holds the
    ids as strings, an empty one for a missing id.
    """
    item = benchmark.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), terms(ascii_lower(F.col(text_col))).alias("words")
    ).where(F.size("words") > 0)
    span = F.least(F.size("words"), F.lit(width))
    starts = item.select("item", "words", span.alias("width"), F.explode(F.sequence(F.lit(0), F.size("words") - span)).alias("start"))
    windows = starts.select(
        "item",
        "width",
        F.array_join(F.slice("words", F.col("start") + 1, F.col("width")), " ").alias("window"),
        window_hash(term_hashes(F.slice("words", F.col("start") + 1, F.col("width"))), F.lit(0), F.col("width")).alias("hash"),
    )
    return windows.groupBy("hash", "width", "window").agg(F.sort_array(F.collect_set("item")).alias("items"))


def _scan(docs: DataFrame, windows: DataFrame, widths: list[int]) -> DataFrame:
    """Windows of the documents that are in ``windows``, and one row without a window for each document.

    All window hashes of a document form one array: first those of the first
    width, one for each term, then those of the next width, and so on. One
    entry more stands for the document itself.
    """
    hashed = docs.select("*", term_hashes(F.col("words")).alias("hashes"))
    of_width = lambda width: F.transform("hashes", lambda _, i: window_hash(F.col("hashes"), i, width))
    entries = F.concat(*[of_width(width) for width in widths], F.array(F.lit(0).cast("long")))
    # The outer form keeps the optimizer from computing the array twice to test whether it is empty.
    every = hashed.select("id", "text_hash", "words", F.posexplode_outer(entries).alias("at", "hash"))
    n_words = F.size("words")
    start = F.col("at") % F.greatest(n_words, F.lit(1))
    same = ascii_lower(F.array_join(F.slice("words", start + 1, F.col("width")), " ")) == F.col("window")
    itself = F.col("at") == n_words * len(widths)
    # At most BROADCAST_WINDOWS rows.
    return (
        every.join(F.broadcast(windows), "hash", "left")
        .where(itself | (F.col("window").isNotNull() & same))
        .select(
            "id",
            "text_hash",
            n_words.cast("long").alias("n_words"),
            F.when(~itself, F.struct(start.alias("start"), "width")).alias("hit"),
            F.when(~itself, F.col("items")).alias("items"),
        )
    )


def _with_spans(docs: DataFrame, benchmark: DataFrame, width: int, id_col: str, text_col: str, item_col: str) -> DataFrame:
    """``id``, ``text_hash``, ``n_words``, ``spans``, ``n_hit`` and ``items`` of every row."""
    windows = stored(benchmark_windows(benchmark, width, item_col, text_col), "benchmark-windows")
    # At most ``width`` rows.
    widths = sorted(r["width"] for r in windows.select("width").distinct().collect())
    blocks = max(1, math.ceil(windows.count() / BROADCAST_WINDOWS))
    rows = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(whole_text(F.col(text_col))).alias("text_hash"), terms(F.col(text_col)).alias("words")
    )
    scans = [
        stored(_scan(rows, windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block), widths), "benchmark-hits")
        for block in range(blocks)
    ]
    hits = scans[0]
    for scan in scans[1:]:
        hits = hits.unionByName(scan)
    # Rows of one id and text have equal hits, which count once. A group is bounded by its text.
    found = hits.where(F.col("hit").isNotNull()).groupBy("id", "text_hash").agg(
        F.collect_set("hit").alias("hits"), F.collect_set("items").alias("items")
    )
    inside = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["width"] - 1)))
    found = found.select(
        F.col("id").alias("found_id"),
        F.col("text_hash").alias("found_hash"),
        F.sort_array(F.array_distinct(inside)).alias("places"),
        F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"),
    )
    begins = F.filter("places", lambda p, k: F.coalesce(F.get("places", k - 1) != p - 1, F.lit(True)))
    ends = F.filter("places", lambda p, k: F.coalesce(F.get("places", k + 1) != p + 1, F.lit(True)))
    found = found.select(
        "found_id",
        "found_hash",
        "items",
        F.size("places").cast("long").alias("n_hit"),
        F.zip_with(begins, ends, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end"))).alias("spans"),
    )
    key = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return scans[0].where(F.col("hit").isNull()).drop("hit", "items").join(found, key, "left").select(
        "id",
        "text_hash",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
    )


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """What each document shares with the benchmark.

    Returns one row per input row: the id, ``n_words`` (terms), ``n_hit``
    (terms inside any shared window), ``items`` (ids of the items with shared
    windows, sorted as strings) and ``spans`` (``start`` and ``end`` of each
    run of hit terms, counted in terms, the end exclusive).

    Terms are runs of letters and digits; A-Z count as a-z. Null and empty
    texts have no terms and share nothing; so do items without terms. Repeated
    rows are judged alike, and repeated items count once. An empty table of
    documents gives an empty result.
    """
    found = _with_spans(docs, benchmark, width, id_col, text_col, item_col)
    return found.select(F.col("id").alias(id_col), "n_words", "n_hit", "items", "spans")


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the terms that ``spans`` name and what follows each up to the next term."""
    pieces = F.regexp_extract_all(text, F.lit(f"{TERM}(?:{BETWEEN_TERMS})?"), 0)
    begins = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.size(pieces)))
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    kept = F.flatten(F.zip_with(ends, begins, lambda a, b: F.slice(pieces, a + 1, b - a)))
    return F.concat(F.regexp_extract(text, f"^(?:{BETWEEN_TERMS})?", 0), F.array_join(kept, ""))


def remove_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    whole_documents: bool = False,
    width: int = WIDTH,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """``docs`` without the benchmark's passages, or without the documents that hold any.

    All other columns and all clean texts stay unchanged. See
    :func:`benchmark_overlaps` for odd rows.
    """
    found = (
        _with_spans(docs, benchmark, width, id_col, text_col, item_col)
        .where("n_hit > 0")
        .groupBy(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash"))
        .agg(F.first("spans").alias("spans"))
    )
    row = docs.select(F.struct("*").alias("row"))
    text = F.col("row")[text_col]
    key = F.col("row")[id_col].eqNullSafe(F.col("hit_id")) & (F.xxhash64(whole_text(text)) == F.col("hit_hash"))
    if whole_documents:
        return row.join(found, key, "left_anti").select("row.*")
    cleaned = F.when(F.col("spans").isNotNull(), without_spans(text, F.col("spans"))).otherwise(text)
    return row.join(found, key, "left").select(F.col("row").withField(text_col, cleaned).alias("row")).select("row.*")
