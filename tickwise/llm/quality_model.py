"""A quality classifier over statistics of documents.

Random Fourier features turn the statistics into inputs on which a linear model
acts like one with a Gaussian kernel. Ridge regression is fitted from normal
equations that are summed per partition, so the driver sees a few small
matrices however many documents are labelled. Isotonic regression on labelled
documents that the fit has not seen turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.calibration import isotonic_steps
from tickwise.llm.storage import ship_package, stored

#: Bytes whose shares are statistics; every other byte counts as a letter.
BYTE_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:?",
    "shout": b"!",
    "symbol": b"#*$%&<>@^~=+_",
    "bar": b"|",
    "space": b" \t",
    "line": b"\n",
    "other_ascii": b"\"'()-/[]{}\\`",
}
STATISTICS = ("log_bytes", "log_words", "word_bytes", "distinct_words", "distinct_triples", *BYTE_KINDS)
FEATURES = 256
WIDTH = 2.0
RIDGE = 1e-3
SUMMING_TASKS = 32
SCORE_BINS = 200


def _measure(batches: Iterator) -> Iterator:
    import pyarrow as pa

    from tickwise.llm.shingles import shingle_sets, text_batches, word_hashes

    kinds = np.zeros(256, np.int64)
    for k, members in enumerate(BYTE_KINDS.values(), 1):
        kinds[list(members)] = k
    n_kinds = len(BYTE_KINDS) + 1
    for batch in batches:
        for first, last, data, offsets in text_batches(batch.column(1)):
            n, size = last - first, np.diff(offsets)
            owner = np.repeat(np.arange(n) * n_kinds, size)
            shares = np.bincount(owner + kinds[data], minlength=n * n_kinds).reshape(n, n_kinds) / np.maximum(size, 1)[:, None]
            words = np.diff(word_hashes(data, offsets)[1])
            single, triple = (np.diff(shingle_sets(data, offsets, width)[1]) for width in (1, 3))
            columns = [
                np.log1p(size),
                np.log1p(words),
                size / np.maximum(words, 1),
                single / np.maximum(words, 1),
                triple / np.maximum(words - 2, 1),
                *shares[:, 1:].T,
            ]
            values = pa.array(np.column_stack(columns).astype(np.float64).reshape(-1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, n),
                    pa.ListArray.from_arrays(np.arange(0, len(values) + 1, len(columns), dtype=np.int32), values),
                ],
                ["id", "statistics"],
            )


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``statistics`` (in the order of ``STATISTICS``) of each row's whole text; null counts as empty."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_measure, f"id {rows.schema['id'].dataType.simpleString()}, statistics array<double>")


@dataclass
class QualityModel:
    """A fitted classifier; ``score`` maps statistics to probabilities."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        inner = np.clip((statistics - self.mean) / self.scale, -8, 8) @ self.directions + self.phases
        return np.column_stack([np.cos(inner) * np.sqrt(2 / FEATURES), np.ones(len(inner))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, -1, 2)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.knots, self.levels)


def _matrix(column) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def fit(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Fit a model on ``statistics`` and ``label`` (0 or 1), calibrated on the fifth of rows with ``calibrate``.

    Without labelled rows every score is 0.5.
    """
    rng = np.random.default_rng(seed)
    k = len(STATISTICS)
    fitted = labelled.where("not calibrate")
    at = [F.col("statistics")[i] for i in range(k)]
    moments = fitted.agg(*[F.avg(c) for c in at], *[F.stddev_pop(c) for c in at]).first()
    mean, scale = (np.array([x or 0.0 for x in part]) for part in (moments[:k], moments[k:]))
    model = QualityModel(
        mean,
        np.maximum(scale, 1e-6),
        rng.normal(size=(k, FEATURES)) / (WIDTH * np.sqrt(k) / 2),
        rng.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1),
        np.array([0.0]),
        np.array([0.5]),
    )

    def sums(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                x = model.features(_matrix(batch.column("statistics")))
                total += x.T @ np.column_stack([x, np.asarray(batch.column("label"), dtype=float)])
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    parts = fitted.select("statistics", "label").repartition(SUMMING_TASKS).mapInArrow(sums, "total binary").collect()
    total = sum((np.frombuffer(p["total"]) for p in parts), np.zeros((FEATURES + 1) * (FEATURES + 2))).reshape(FEATURES + 1, -1)
    n = total[-1, -2]
    if not n:
        return model
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * n / FEATURES * np.eye(FEATURES + 1), total[:, -1])

    def bins(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            if batch.num_rows:
                raw = model.raw(_matrix(batch.column("statistics")))
                at = np.floor((raw + 1) / 3 * SCORE_BINS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(raw), batch.column("label")], ["bin", "raw", "label"])

    binned = labelled.where("calibrate").select("statistics", F.col("label").cast("double").alias("label"))
    # At most SCORE_BINS + 1 rows.
    found = (
        binned.mapInArrow(bins, "bin bigint, raw double, label double")
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("raw").alias("raw"), F.avg("label").alias("label"))
        .orderBy("bin")
        .collect()
    )
    if found:
        model.knots = np.array([r["raw"] for r in found])
        model.levels = isotonic_steps(np.array([r["n"] for r in found]), np.array([r["label"] for r in found]))
    else:
        model.knots = model.levels = np.array([0.0, 1.0])
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every document's quality, learning only from labelled rows that are not held out.

    ``labels`` has ``id_col`` and ``quality`` (0 or 1; other values are not
    used). ``held_out`` is an expression on ``id_col`` alone. Returns one row
    per input row: the id, ``held_out``, ``score`` (0 to 1, higher is better)
    and ``predicted``.

    Null and empty texts are scored like any other. Repeated rows get equal
    scores. Without usable labels every score is 0.5. An empty table gives an
    empty result.
    """
    measured = stored(document_statistics(docs, id_col, text_col), "quality-measures")
    usable = labels.where("quality in (0, 1)").select(F.col(id_col), F.col("quality").alias("label")).where(~held_out)
    labelled = measured.join(usable.withColumnRenamed(id_col, "id"), "id").select(
        "statistics", "label", (F.pmod(F.xxhash64("id"), F.lit(5)) == 0).alias("calibrate")
    )
    model = fit(stored(labelled, "quality-labelled"))

    def score(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            values = model.score(_matrix(batch.column(1))) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["id", "score"])

    scored = measured.mapInArrow(score, f"id {measured.schema['id'].dataType.simpleString()}, score double")
    return scored.withColumnRenamed("id", id_col).select(
        id_col, held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
