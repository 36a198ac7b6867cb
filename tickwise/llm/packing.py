"""Packing texts into batches of similar length.

Sequences are padded to the length of their bucket. Dynamic programming over
the corpus's whole length histogram finds the bucket lengths that waste least;
inside a bucket, sequences form batches that fill a token budget.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.storage import ship_package, small_side, stored
from tickwise.llm.token_files import END_ID

#: Longer texts are cut into pieces of this length, which also bounds the histogram.
MAX_LENGTH = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536
#: Token ids that are handed to the JVM at once.
SENT_TOKENS = 500_000


def best_lengths(histogram: Mapping[int, int], buckets: int = BUCKETS) -> list[int]:
    """At most ``buckets`` lengths, the largest included, that minimise the padding in all."""
    lengths = np.array(sorted(histogram), dtype=np.float64)
    if not len(lengths):
        return []
    counts = np.array([histogram[int(n)] for n in lengths], dtype=np.float64)
    rows = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)])
    # waste[i, j]: padding if lengths i to j share a bucket.
    waste = lengths[None, :] * (rows[None, 1:] - rows[:-1, None]) - (tokens[None, 1:] - tokens[:-1, None])
    waste[np.tril_indices(len(lengths), -1)] = np.inf
    best, cuts = waste[0], []
    for _ in range(min(buckets, len(lengths)) - 1):
        total = np.concatenate([[0.0], best[:-1]])[:, None] + waste
        cuts.append(total.argmin(axis=0))
        best = total.min(axis=0)
    chosen, last = [], len(lengths) - 1
    for cut in reversed(cuts):
        chosen.append(int(lengths[last]))
        last = int(cut[last]) - 1
        if last < 0:
            return sorted(chosen)
    return sorted([*chosen, int(lengths[last])])


def _counter(definition: str):
    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        from tickwise.llm.tokens import encoder, slices

        for batch in batches:
            for part in slices(batch):
                _, begin = encoder(definition).encode(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(begin) + 1)], ["id", "n_tokens"])

    return count


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``n_tokens`` of each row, an end id included. ``tokenizer`` is the text of a tokenizer file."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_counter(tokenizer), f"id {rows.schema['id'].dataType.simpleString()}, n_tokens bigint")


def _cutter(definition: str, max_length: int):
    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        from tickwise.llm.storage import free_memory
        from tickwise.llm.tokens import encoder, slices

        task, seen = TaskContext.get().partitionId(), np.zeros(max_length + 1, np.int64)
        for batch in batches:
            free_memory()
            for part in slices(batch):
                ids, begin = encoder(definition).encode(part.column(1))
                ids = np.insert(ids.astype(np.int32), begin[1:], END_ID)
                begin = begin + np.arange(len(begin))
                pieces = -(-np.diff(begin) // max_length)
                row = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                offsets = np.append(begin[row] + piece * max_length, len(ids)).astype(np.int32)
                columns = [part.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32))]
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                length = np.diff(offsets).astype(np.int64)
                order = np.argsort(length, kind="stable")
                first = np.searchsorted(length[order], length[order])
                nth = np.empty(len(length), np.int64)
                nth[order] = seen[length[order]] + np.arange(len(length)) - first
                seen += np.bincount(length, minlength=max_length + 1)
                place = [pa.array(np.full(len(length), task)), pa.array(nth)]
                names = ["id", "piece", "length", "task", "nth", "tokens"]
                cut_up = pa.RecordBatch.from_arrays([*columns, pa.array(length), *place, tokens], names)
                first = 0
                while first < len(length):
                    last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SENT_TOKENS, side="right")) - 1)
                    yield cut_up.slice(first, last - first)
                    first = last
        free_memory()

    return cut


def token_pieces(docs: DataFrame, tokenizer: str, max_length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``piece``, ``length`` and ``tokens``: each text's ids and an end id, cut into pieces of ``max_length``.

    ``nth`` numbers the pieces of one length that one ``task`` cut.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_cutter(tokenizer, max_length), f"id {id_type}, piece int, length bigint, task bigint, nth bigint, tokens array<int>")


def pack(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Assign every token of every text to a batch.

    Returns one row per sequence: the id, ``piece`` and ``start`` (texts longer
    than ``max_length`` are cut), ``n_tokens``, ``bucket_length`` (what the
    sequence is padded to), ``batch`` (numbered within the bucket), ``place`` in
    the batch and ``tokens``, the sequence's token ids without padding. A batch holds as many sequences as fit into
    ``batch_tokens``; only the last batch of a bucket may hold fewer.

    Batches hold neighbours of the table, shorter ones first; shuffle the
    documents beforehand, or the batches before training.

    Null and empty texts are sequences of one end id. Repeated rows are packed
    each for itself. An empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer, max_length, id_col, text_col), "pack-pieces")
    # At most max_length rows.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    lengths = best_lengths(histogram, buckets)

    bucket_length = F.lit(None).cast("long")
    for length in reversed(lengths):
        bucket_length = F.when(F.col("length") <= length, F.lit(length).cast("long")).otherwise(bucket_length)
    # Sequences are numbered by task and length. What comes before each task's ones is summed up in two steps, so
    # that no window has more rows than there are tasks or lengths, and no token ids are shuffled.
    counts = stored(pieces.groupBy("task", "length").count(), "pack-counts").withColumn("bucket_length", bucket_length)
    by_task = counts.groupBy("bucket_length", "task").agg(F.sum("count").alias("n"))
    earlier_tasks = F.sum("n").over(Window.partitionBy("bucket_length").orderBy("task")) - F.col("n")
    earlier_lengths = F.sum("count").over(Window.partitionBy("bucket_length", "task").orderBy("length")) - F.col("count")
    before = counts.withColumn("shorter", earlier_lengths).join(
        by_task.select("bucket_length", "task", earlier_tasks.alias("before")), ["bucket_length", "task"]
    )
    before = small_side(before.select("task", "length", "bucket_length", (F.col("before") + F.col("shorter")).alias("before")), "pack-places")
    numbered = pieces.join(before, ["task", "length"]).withColumn("number", F.col("before") + F.col("nth"))
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
    return numbered.select(
        F.col("id").alias(id_col),
        "piece",
        (F.col("piece").cast("long") * max_length).alias("start"),
        F.col("length").alias("n_tokens"),
        "bucket_length",
        F.floor(F.col("number") / per_batch).alias("batch"),
        (F.col("number") % per_batch).alias("place"),
        "tokens",
    )
