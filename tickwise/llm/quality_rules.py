"""Quality rules whose cut-offs are certified on labelled documents.

Fixed base rules refuse texts that are too short or mostly repeat themselves.
Further texts are refused by a fault score, which adds up their shares of
symbols, repeated lines, repeated words, capitals and exclamation marks. Its
cut-off is not guessed: in each stratum (language), a cut-off is used only if
labelled good documents prove, by an exact binomial bound, that it rejects
fewer good documents than allowed. Cut-offs are tested from the loosest down
until one fails. In such a fixed sequence each test may use the stratum's
whole error probability, so about 230 good documents certify a cut-off.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.storage import small_side, stored, without_rows
from tickwise.llm.text import WORD, text_hash, whole_text, words

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5

#: Shares that add up to the fault score, and how high each is in a text that is plainly faulty.
FAULTS = {
    "n_symbols / word_chars": 0.02,
    "n_dup_lines / n_lines": 0.3,
    "n_repeat_words / n_words": 0.3,
    "n_capitals / word_chars": 0.3,
    "n_exclamations / n_words": 0.1,
}
#: Steps of the score for each plain fault; every step is a cut-off to test.
STEPS = 20
#: Good documents that the score may refuse in a stratum, and the chance that any stratum's bound is wrong.
MAX_FALSE_REJECTION = 0.02
ERROR = 0.05
#: The error is divided by the number of strata, and by this at least, so that a few more strata change no cut-off.
SHARES = 5


def text_statistics(text: Column, rows: DataFrame) -> DataFrame:
    """Add word and line statistics of ``text`` to ``rows``.

    ``n_repeat_words`` counts the words that lie in a three-word window which
    occurs at least twice in the text. Windows are compared by 64-bit hashes.
    """
    first = rows.withColumn("text", whole_text(text))
    counted = first.select(
        *rows.columns,
        words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n", -1), lambda x: x.rlike(WORD)).alias("lines"),
        *[
            F.regexp_count("text", F.lit(pattern)).cast("long").alias(name)
            for name, pattern in (("n_symbols", SYMBOLS), ("n_capitals", r"\p{Lu}"), ("n_exclamations", "!"))
        ],
    )
    windows = counted.select(
        *rows.columns,
        "n_symbols",
        "n_capitals",
        "n_exclamations",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size("words") > 3,
            F.transform(
                F.slice("words", F.lit(1), F.size("words") - 2),
                lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)),
            ),
        ).alias("windows"),
    )
    ordered = windows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    ).drop("windows")
    starts = ordered.withColumn(
        "starts",
        F.sort_array(
            F.transform(
                F.filter(
                    "ordered",
                    lambda x, k: (x["h"] == F.get("ordered", k - 1)["h"]) | (x["h"] == F.get("ordered", k + 1)["h"]),
                ),
                lambda x: x["i"],
            )
        ),
    ).drop("ordered")
    covered = F.aggregate(
        F.transform("starts", lambda p, k: F.least(F.lit(3), F.get("starts", k + 1) - p)),
        F.lit(0),
        lambda total, n: total + n,
    )
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial(n, p), summed term by term; k must be small beside n."""
    start = n * F.lit(math.log1p(-p))
    summed = F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>")),
        F.struct(start.alias("log_term"), F.exp(start).alias("total")),
        lambda acc, j: F.struct(
            (acc["log_term"] + F.log((n - j + 1) / j) + F.lit(math.log(p / (1 - p)))).alias("log_term"),
            (acc["total"] + F.exp(acc["log_term"] + F.log((n - j + 1) / j) + F.lit(math.log(p / (1 - p))))).alias("total"),
        ),
    )
    return summed["total"]


def fault_score() -> Column:
    """The fault score in whole steps; a share counts as 0 where its divisor is 0, and as 1 at most."""
    score = F.lit(0.0)
    for share, plain in FAULTS.items():
        value = F.coalesce(F.expr(share.replace(" / ", " / nullif(") + ", 0)"), F.lit(0.0))
        score = score + F.least(value, F.lit(1.0)) / plain
    return F.floor(score * STEPS).cast("int")


def certified_cutoffs(good: DataFrame) -> DataFrame:
    """Per stratum, the lowest score that good documents certify as a cut-off.

    ``good`` holds ``stratum`` and ``score``, one row per labelled good
    document. Returns ``stratum`` and ``cutoff`` for the strata that have one.
    """
    # One row per stratum, with at most one level for each step of the score.
    levels = good.groupBy("stratum", "score").count().groupBy("stratum").agg(
        F.sum("count").alias("n"), F.collect_list(F.struct("score", "count")).alias("levels")
    ).withColumn("strata", F.count(F.lit(1)).over(Window.partitionBy()))
    loosest = math.ceil(STEPS * sum(1 / plain for plain in FAULTS.values()))
    tried = levels.select("stratum", "strata", "n", "levels", F.explode(F.sequence(F.lit(1), F.lit(loosest))).alias("cutoff")).select(
        "stratum",
        "strata",
        "n",
        "cutoff",
        F.aggregate(
            F.filter("levels", lambda x: x["score"] >= F.col("cutoff")), F.lit(0).cast("long"), lambda acc, x: acc + x["count"]
        ).alias("refused"),
    )
    safe = F.when(
        F.col("refused") < F.col("n") * MAX_FALSE_REJECTION,
        binomial_tail(F.col("refused"), F.col("n"), MAX_FALSE_REJECTION) <= F.lit(ERROR) / F.greatest(F.col("strata"), F.lit(SHARES)),
    )
    # A lower cut-off refuses no fewer documents, so all above the lowest safe one are safe: the sequence reaches it.
    return tried.where(safe).groupBy("stratum").agg(F.min("cutoff").alias("cutoff"))


def _verdicts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, stratum_col: str) -> DataFrame:
    """The columns of :func:`quality_verdicts`, with ``id`` and ``text_hash`` in place of the id column."""
    # A missing stratum counts as an empty name.
    stratum = F.coalesce(F.col(stratum_col).cast("string"), F.lit(""))
    base = docs.select(
        F.col(id_col).alias("id"), stratum.alias("stratum"), text_hash(F.col(text_col)).alias("text_hash"), F.col(text_col).alias("source_text")
    )
    measured = text_statistics(F.col("source_text"), base).drop("source_text")
    measured = stored(measured, "quality-statistics")
    base_failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEAT_SHARE * F.col("n_words"))
    judged = measured.select("*", fault_score().alias("score"), base_failed.alias("base_failed"))
    good_ids = labels.where("quality = 1").select(F.col(id_col).alias("id")).distinct()
    cutoffs = certified_cutoffs(judged.where(~F.col("base_failed")).join(good_ids, "id", "left_semi"))
    refused = F.coalesce(F.col("score") >= F.col("cutoff"), F.lit(False))
    return judged.join(small_side(cutoffs, "quality-cutoffs"), "stratum", "left").select(
        "id",
        "text_hash",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~(F.col("base_failed") | refused)).alias("kept"),
    )


def quality_verdicts(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang"
) -> DataFrame:
    """Judge every document by the base rules and its stratum's certified cut-off.

    ``labels`` holds ``id_col`` and ``quality`` (1: good); other values and
    nulls are not used. Returns one row per input row: the id, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail the base rules. The strata are
    those of the documents, so the promise holds in each of them; a missing
    stratum counts as an empty name. With no or few labels no cut-off is
    certified and the base rules alone decide. Repeated rows are judged alike.
    """
    return _verdicts(docs, labels, id_col, text_col, stratum_col).drop("text_hash").withColumnRenamed("id", id_col)


def keep_good_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang"
) -> DataFrame:
    """The rows of ``docs`` that the rules keep, all columns unchanged.

    Rows that share or lack an id are judged each by its own text.
    """
    refused = _verdicts(docs, labels, id_col, text_col, stratum_col).where(~F.col("kept"))
    return without_rows(docs, refused, id_col, text_col)
