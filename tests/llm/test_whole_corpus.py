"""Benchmark passages, dataset proofs and ranked search against plain Python, on built rows and whole small tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.llm import brute_force
from tickwise.llm import decontaminate, merkle, ranked_search
from tickwise.llm.text import terms

# The extra columns carry names that the operators use themselves.
DOCS = "doc_id long, text string, id string, row string, key string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], DOCS)


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def odd_documents():
    """Made-up documents: shared passages, copies, missing ids and texts, and one long text."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdéÉXY9") for _ in range(rng.randrange(1, 5)))
    text = lambda n: "".join(word() + rng.choice([" ", ", ", "\n", ".", "  "]) for _ in range(n))
    passage = text(14)
    rows = [(i, text(rng.randrange(1, 60))) for i in range(120)]
    rows += [(200 + i, text(5) + passage.upper() + text(4)) for i in range(6)] + [(300, text(3000) + passage), (301, passage), (301, passage)]
    rows += [(None, passage), (None, None), (None, "other"), (400, None), (401, ""), (402, "-- ..."), (7, "the same id"), (7, passage)]
    asked = [(1, passage), (2, text(4)), (3, "a"), (4, None), (5, ""), (6, passage), (6, passage), (None, "other"), (8, "nowhere found"), (9, "a a b")]
    return rows, asked


def test_terms_are_maximal_runs(spark):
    text = "  It's É.É x_9 y--Z\x7f"
    got = spark.createDataFrame([(text,)], "t string").select(terms(F.col("t"))).first()[0]
    assert [t.translate(brute_force.LOWER) for t in got] == brute_force.terms(text)


@pytest.mark.parametrize("at_once", [500_000, 20])
def test_overlaps_match_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", at_once)
    docs, asked = odd_documents()
    found = decontaminate.benchmark_overlaps(frame(spark, docs), items(spark, asked)).collect()
    order = lambda rows: sorted(rows, key=str)
    assert order((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found) == order(brute_force.overlaps(docs, asked))
    assert all(sum(s["end"] - s["start"] for s in r["spans"]) == r["n_hit"] for r in found)


def test_passages_are_cut_out(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = frame(spark, [(1, f"-- Before, {passage.upper()}; after."), (2, "clean, text"), (3, passage), (None, None)])
    asked = items(spark, [(1, passage)])
    left = decontaminate.remove_benchmark_text(docs, asked)
    assert left.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {1: "-- Before, after.", 2: "clean, text", 3: "", None: None}
    assert {r["doc_id"] for r in decontaminate.remove_benchmark_text(docs, asked, whole_documents=True).collect()} == {2, None}
    assert decontaminate.benchmark_overlaps(docs.limit(0), asked).count() == 0
    assert decontaminate.benchmark_overlaps(docs, asked.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 8, 13, 16, 21])
def test_log_places(n):
    """A proof read from the log leads from each leaf to the top node that plain pairing gives."""
    leaves = [brute_force.sha(str(i)) for i in range(n)]
    height = merkle.levels_above(n)
    log = merkle.grow(leaves, height)
    top, paths = brute_force.tree(leaves)
    assert log[-1] == top and log[merkle.place(height, 0, n)] == top
    for i, leaf in enumerate(leaves):
        path = merkle.siblings(log, n, height, i)
        assert path == paths[i] and merkle.fold(leaf, path) == top


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_proofs_match_brute_force(spark, levels):
    rows = [(i if i % 9 else None, ["en", None, "fr", "de"][min(i % 7, 3)], f"text {i % 40}") for i in range(200)] + [(3, "en", None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    altered = F.col("doc_id") % 5 == 0
    leaf = merkle.record_digest(["doc_id", "lang", "text"])
    manifest = merkle.build_manifest(docs, "doc_id", "lang", leaf, F.when(altered, F.sha2("text", 256)).otherwise(leaf), levels)
    found = merkle.check_records(manifest).collect()
    groups = {}
    for doc, lang, text in rows:
        groups.setdefault(lang, []).append((doc is not None, doc or 0, brute_force.record([doc, lang, text])))
    trees = [brute_force.tree([leaf for _, _, leaf in sorted(groups[g])]) for g in sorted(groups, key=lambda g: (g is not None, g or ""))]
    root, over = brute_force.tree([top for top, _ in trees])
    proofs = sorted(brute_force.sha("".join(d for _, d in path + above)) for (_, paths), above in zip(trees, over) for path in paths)
    assert {r["root"] for r in found} == {root} and sorted(r["proof_sha256"] for r in found) == proofs
    assert {r["subroot"] for r in found} == {top for top, _ in trees}
    assert all(r["verified"] == (r["doc_id"] is None or r["doc_id"] % 5 != 0) for r in found)
    empty = merkle.build_manifest(docs.limit(0), "doc_id", "lang", leaf)
    assert merkle.check_records(empty).count() == 0 and empty.root == brute_force.sha("")


def test_search_matches_brute_force(spark, monkeypatch):
    docs, asked = odd_documents()
    index = ranked_search.build_index(frame(spark, docs))
    want = sorted(brute_force.best_matches(docs, dict.fromkeys(asked), 5), key=str)
    for at_once in (1000, 3):
        monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
        got = ranked_search.search(index, items(spark, asked), top=5).collect()
        assert sorted(map(tuple, got), key=str) == want
    assert ranked_search.search(ranked_search.build_index(frame(spark, [])), items(spark, asked)).count() == 0
    assert ranked_search.search(index, items(spark, [])).count() == 0


def test_whole_tables_match_brute_force(spark):
    folder = data_dir("odd")
    docs, asked = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    texts = [(r["doc_id"], r["text"]) for r in docs.collect()]
    questions = [(r["item_id"], r["text"]) for r in asked.collect()]
    found = decontaminate.benchmark_overlaps(docs, asked).select("doc_id", "n_words", "n_hit", "items").collect()
    assert sorted(map(tuple, found), key=str) == sorted(brute_force.overlaps(texts, questions), key=str)
    best = ranked_search.search(ranked_search.build_index(docs), asked).collect()
    assert sorted(map(tuple, best), key=str) == sorted(brute_force.best_matches(texts, questions), key=str)
