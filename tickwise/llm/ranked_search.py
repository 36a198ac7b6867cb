"""Ranked full-text search over bit-sliced Bloom signatures.

The index holds documents in blocks. A document's signature is a Bloom filter
of its terms, and of "term, at least 2 times", "at least 3 times" and so on. A
block stores its signatures by bit position: one bitmap over its documents for
each. Anding a term's bitmaps tells which documents may hold the term, and at
most how often, so weighted sums of them bound each document's score from
above. A search

1. takes the documents with the highest bounds and scores them exactly, which
   gives a score that the best ones reach at least;
2. scores exactly every document whose bound reaches that score.

No other document can be among the best, so the result is that of scoring all.

Scores are BM25 (k1 = 1.2, b = 0.25) in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.storage import ship_package, stored
from tickwise.llm.text import whole_text

TOP = 20
#: Documents with the highest bounds that are scored first, for each query.
PROBES = 60
#: Queries whose terms are sent to the tasks together.
QUERIES_AT_ONCE = 1000
#: Counts that have signature entries of their own.
LEVELS = (1, 2, 3, 5, 9, 17)
#: Signature bits for each entry, and bits that an entry sets: it is found by chance in 1 of 1,000 documents.
BITS_PER_ENTRY = 16
BITS_SET = 6
#: A longer signature is cut to this; its document then has a loose bound and is scored exactly more often.
MAX_BITS = 2**22
#: Bits of all signatures of a block.
BLOCK_BITS = 2**23
#: Terms of a query that are looked up together.
TERMS_AT_ONCE = 256

INDEX = (
    "n_docs bigint, n_terms bigint, bits int, keys array<bigint>, lengths array<bigint>, most array<bigint>, "
    "slices binary, terms array<bigint>, found_in array<bigint>"
)


def separators() -> np.ndarray:
    """For each byte value, whether it parts terms: ASCII characters other than letters and digits do."""
    return np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def impact(count, scale):
    """What ``count`` occurrences of a term are worth, from 0 to a million; never less for a higher count."""
    return (1_000_000_000 * count) // (1000 * count + 12 * scale)


def length_scale(length, n_docs: int, n_terms: int):
    """A document's length against the mean one, in percent, of which a quarter counts."""
    return 100 - 25 + (25 * length * n_docs) // n_terms


def entries(terms: np.ndarray, level: int) -> np.ndarray:
    """Hashes of the signature entries "at least LEVELS[level] times"."""
    from tickwise.llm.shingles import mix

    return mix(terms + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))


def places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bit positions that each entry sets, one row of BITS_SET for each."""
    low, high = hashes & np.uint64(2**32 - 1), (hashes >> np.uint64(32)) | np.uint64(1)
    steps = np.arange(BITS_SET, dtype=np.uint64)
    return ((low[..., None] + high[..., None] * steps) & np.uint64(bits - 1)).astype(np.int64)


def counted_terms(words: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct term hashes of each text in order, their counts, and where each text's begin."""
    words = words.copy()
    for a, b in zip(begin, begin[1:]):
        words[a:b].sort()
    new = np.ones(len(words), dtype=bool)
    new[1:] = words[1:] != words[:-1]
    new[begin[:-1][np.diff(begin) > 0]] = True
    first = np.flatnonzero(new)
    return words[first], np.diff(np.append(first, len(words))), np.searchsorted(first, begin)


def _block(bits: int, docs: list[tuple]):
    """One row of the index from (key, length, terms, counts) of its documents."""
    import pyarrow as pa

    sizes = [len(terms) for _, _, terms, _ in docs]
    terms, counts = np.concatenate([d[2] for d in docs]), np.concatenate([d[3] for d in docs])
    owner = np.repeat(np.arange(len(docs)), sizes)
    table = np.zeros((bits, -(-len(docs) // 8) * 8), dtype=bool)
    for level, least in enumerate(LEVELS):
        often = counts >= least
        for place in places(entries(terms[often], level), bits).T:
            table[place, owner[often]] = True
    distinct, found_in = np.unique(terms, return_counts=True)
    lengths = [d[1] for d in docs]
    row = {
        "n_docs": len(docs),
        "n_terms": sum(lengths),
        "bits": bits,
        "keys": [d[0] for d in docs],
        "lengths": lengths,
        "most": [int(d[3].max()) for d in docs],
        "slices": np.packbits(table, axis=1).tobytes(),
        "terms": distinct.view(np.int64),
        "found_in": found_in,
    }
    types = {"bits": pa.int32(), "slices": pa.binary()} | {
        name: pa.list_(pa.int64()) for name in ("keys", "lengths", "most", "terms", "found_in")
    }
    return pa.RecordBatch.from_arrays([pa.array([v], types.get(k, pa.int64())) for k, v in row.items()], list(row))


def _index(batches: Iterator) -> Iterator:
    """Documents with signatures of one length wait until they fill a block."""
    from tickwise.llm.ranked_search import BITS_PER_ENTRY, BLOCK_BITS, LEVELS, MAX_BITS, _block, counted_terms, separators
    from tickwise.llm.shingles import text_batches, word_hashes
    from tickwise.llm.storage import free_memory

    waiting: dict[int, list] = {}
    parting = separators()
    for batch in batches:
        free_memory()
        keys = batch.column(0).to_pylist()
        for first, last, data, offsets in text_batches(batch.column(1)):
            terms, counts, begin = counted_terms(*word_hashes(data, offsets, parting))
            n_entries = np.concatenate([[0], np.cumsum(sum((counts >= least).astype(np.int64) for least in LEVELS))])
            for key, a, b in zip(keys[first:last], begin, begin[1:]):
                if a == b:
                    continue
                needed = max(512, BITS_PER_ENTRY * int(n_entries[b] - n_entries[a]))
                bits = min(MAX_BITS, 2 ** (needed - 1).bit_length())
                docs = waiting.setdefault(bits, [])
                docs.append((key, int(counts[a:b].sum()), terms[a:b].copy(), counts[a:b].copy()))
                if len(docs) * bits >= BLOCK_BITS:
                    yield _block(bits, waiting.pop(bits))
    for bits, docs in waiting.items():
        yield _block(bits, docs)
    free_memory()


@dataclass
class SearchIndex:
    """Blocks of signatures, the documents they stand for, and the corpus's counts."""

    blocks: DataFrame
    docs: DataFrame
    n_docs: int
    n_terms: int


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> SearchIndex:
    """Index every document.

    Null texts and texts without terms are in no block and are never found.
    Each row is a document of its own, also if it repeats or lacks an id.
    """
    ship_package(docs.sparkSession)
    text = whole_text(F.col(text_col))
    keyed = docs.select(F.xxhash64(F.col(id_col), text).alias("key"), F.col(id_col).alias("id"), text.alias("text"))
    blocks = stored(keyed.select("key", "text").mapInArrow(_index, INDEX), "search-index")
    total = blocks.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    return SearchIndex(blocks, keyed, total["docs"] or 0, total["terms"] or 0)


def query_terms(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashes and counts of each query's terms."""
    import pyarrow as pa

    from tickwise.llm.shingles import text_batches, word_hashes

    found = []
    for _, _, data, offsets in text_batches(pa.array(texts, pa.string())):
        terms, counts, begin = counted_terms(*word_hashes(data, offsets, separators()))
        found += [(terms[a:b], counts[a:b]) for a, b in zip(begin, begin[1:])]
    return found


def term_weights(index: SearchIndex, terms: np.ndarray) -> np.ndarray:
    """The weight of each of the sorted distinct ``terms``: rare ones count more."""
    spark = index.docs.sparkSession
    wanted = stored(spark.createDataFrame([(int(t),) for t in terms.view(np.int64)], "term bigint"), "search-terms")
    held = index.blocks.select(F.explode(F.arrays_zip("terms", "found_in")).alias("e")).select("e.terms", "e.found_in")
    # At most one row for each term of the queries at hand.
    found_in = {
        r["term"]: r["n"]
        for r in held.join(wanted, F.col("terms") == F.col("term")).groupBy("term").agg(F.sum("found_in").alias("n")).collect()
    }
    weigh = lambda n: math.floor(1000 * math.log((2 * index.n_docs + 2) / (2 * n + 1)))
    return np.array([weigh(found_in.get(int(t), 0)) for t in terms.view(np.int64)], dtype=np.int64)


def _bounds(queries: list[tuple[np.ndarray, np.ndarray]], n_docs: int, n_terms: int, probes: int = 0, least: list[int] | None = None):
    """(query, key, bound) of each block's ``probes`` highest bounds, or of all bounds that reach ``least``."""

    def search(batches: Iterator) -> Iterator:
        import pyarrow as pa

        from tickwise.llm.ranked_search import LEVELS, TERMS_AT_ONCE, entries, impact, length_scale, places

        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                size, bits = row["n_docs"], row["bits"]
                slices = np.frombuffer(row["slices"], np.uint8).reshape(bits, -1)
                keys, most = np.array(row["keys"], np.int64), np.array(row["most"], np.int64)
                scale = length_scale(np.array(row["lengths"], np.int64), n_docs, n_terms)
                # worth[k]: bound on a term's impact in each document if its first k levels are there.
                highest = [np.minimum(most, above - 1) for above in LEVELS[1:]] + [most]
                worth = np.stack([np.zeros(size, np.int64), *[impact(count, scale) for count in highest]])
                for number, (terms, weights) in enumerate(queries):
                    bound = np.zeros(size, np.int64)
                    for a in range(0, len(terms), TERMS_AT_ONCE):
                        part = terms[a : a + TERMS_AT_ONCE]
                        hashes = np.stack([entries(part, level) for level in range(len(LEVELS))])
                        there = np.bitwise_and.reduce(slices[places(hashes, bits)], axis=2)
                        there = np.bitwise_and.accumulate(there, axis=0)
                        level = np.unpackbits(there, axis=2, count=size).sum(axis=0, dtype=np.uint8)
                        bound += weights[a : a + TERMS_AT_ONCE] @ worth[level, np.arange(size)]
                    if least is None:
                        chosen = np.argpartition(-bound, probes)[:probes] if size > probes else np.arange(size)
                        chosen = chosen[bound[chosen] > 0]
                    else:
                        chosen = np.flatnonzero(bound >= max(1, least[number]))
                    if len(chosen):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(chosen), number, np.int32)), pa.array(keys[chosen]), pa.array(bound[chosen])],
                            ["query", "key", "bound"],
                        )

    return search


def _scorer(queries: list[tuple[np.ndarray, np.ndarray]], n_docs: int, n_terms: int):
    """Exact scores of each document for the queries listed beside it."""

    def score(batches: Iterator) -> Iterator:
        import pyarrow as pa

        from tickwise.llm.ranked_search import counted_terms, impact, length_scale, separators
        from tickwise.llm.shingles import text_batches, word_hashes

        for batch in batches:
            asked = batch.column(2).to_pylist()
            for first, last, data, offsets in text_batches(batch.column(1)):
                terms, counts, begin = counted_terms(*word_hashes(data, offsets, separators()))
                rows, numbers, scores = [], [], []
                for i, a, b in zip(range(first, last), begin, begin[1:]):
                    if a == b:
                        continue
                    held, often = terms[a:b], counts[a:b]
                    scale = length_scale(int(often.sum()), n_docs, n_terms)
                    for number in asked[i]:
                        wanted, weights = queries[number]
                        at = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
                        count = np.where(held[at] == wanted, often[at], 0)
                        rows.append(i)
                        numbers.append(number)
                        scores.append(int(weights @ impact(count, scale)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers, pa.int32()), batch.column(0).take(pa.array(rows, pa.int64())), pa.array(scores, pa.int64())],
                    ["query", "id", "score"],
                )

    return score


def _exact_scores(index: SearchIndex, candidates: DataFrame, queries: list) -> DataFrame:
    """``query``, ``id`` and ``score`` of the candidate (query, key) pairs."""
    asked = stored(candidates.groupBy("key").agg(F.collect_set("query").alias("queries")), "search-candidates")
    rows = index.docs.join(asked, "key").select("id", "text", "queries")
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_scorer(queries, index.n_docs, index.n_terms), f"query int, id {id_type}, score bigint")


def search(
    index: SearchIndex, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", query_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """The ``top`` highest-scoring documents of each query, best first.

    Returns the query's id, ``rank`` (from 1), the document's id and
    ``score``. Only scores above 0 count, so a query may have fewer rows;
    null, empty and unknown texts have none. Documents with equal scores are
    ranked by id, missing ids last. A term that a query repeats counts each
    time. Repeated query rows count once; rows that repeat an id with another
    text are queries of their own.
    """
    spark = queries.sparkSession
    asked = queries.select(F.col(query_col).alias("name"), F.col(text_col).alias("text")).where("text is not null").distinct()
    asked = stored(asked, "search-queries")
    name_type, doc_type = asked.schema["name"].dataType.simpleString(), index.docs.schema["id"].dataType.simpleString()
    parts = math.ceil(asked.count() / QUERIES_AT_ONCE) if index.n_docs else 0
    results = spark.createDataFrame([], f"{query_col} {name_type}, rank int, {id_col} {doc_type}, score bigint")
    by_score = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    by_bound = Window.partitionBy("query").orderBy(F.col("bound").desc(), "key")
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).collect()
        counted = query_terms([r["text"] for r in rows])
        distinct = np.unique(np.concatenate([terms for terms, _ in counted])) if counted else np.zeros(0, np.uint64)
        if not len(distinct):
            continue
        weights = term_weights(index, distinct)
        weighted = [(terms, counts * weights[np.searchsorted(distinct, terms)]) for terms, counts in counted]
        bounds = lambda **which: index.blocks.select("n_docs", "bits", "keys", "lengths", "most", "slices").mapInArrow(
            _bounds(weighted, index.n_docs, index.n_terms, **which), "query int, key bigint, bound bigint"
        )
        probes = bounds(probes=max(PROBES, top)).withColumn("place", F.row_number().over(by_bound))
        probes = stored(probes.where(F.col("place") <= max(PROBES, top)), "search-probes")
        probed = _exact_scores(index, probes, weighted).withColumn("place", F.row_number().over(by_score))
        least = [0] * len(rows)
        for r in probed.where((F.col("place") == top) & (F.col("score") > 0)).collect():
            least[r["query"]] = r["score"]
        scored = _exact_scores(index, bounds(least=least), weighted).where("score > 0")
        best = stored(scored.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top), "search-results")
        names = spark.createDataFrame([(i, r["name"]) for i, r in enumerate(rows)], f"query int, name {name_type}")
        results = results.unionByName(
            best.join(names, "query").select(F.col("name").alias(query_col), "rank", F.col("id").alias(id_col), "score")
        )
    return results
