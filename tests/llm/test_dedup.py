"""Exact and near duplicates against brute force on built rows."""

from __future__ import annotations

import hashlib
import random
import re

from tickwise.llm.components import connected_components
from tickwise.llm.exact_dedup import PREFIX_CHARS, drop_exact_duplicates, exact_duplicates
from tickwise.llm.near_dedup import drop_near_duplicates, near_duplicates

DOCS = "doc_id long, text string, keep_id string, row string"


def docs(spark, texts):
    # The extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], DOCS)


def test_exact_groups(spark):
    start = "s" * PREFIX_CHARS
    texts = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, ""), (6, start + "a"), (7, start + "b"), (8, start + "a"), (8, start + "a"), (None, "a")]
    got = sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(docs(spark, texts)).collect())
    assert got == [
        (0, 2, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 8, 3, False),
        (7, 7, 1, True),
        (8, 8, 3, True),
        (8, 8, 3, True),
    ]
    left = drop_exact_duplicates(docs(spark, texts))
    assert left.columns == ["doc_id", "text", "keep_id", "row"]
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 3, 5, 7, 8]


def test_no_text_is_lost_with_repeated_or_missing_ids(spark):
    texts = [(None, "a"), (None, "only here"), (1, "a"), (8, "x"), (8, "only in 8"), (9, "x"), (9, "x"), (None, "twice"), (None, "twice")]
    left = drop_exact_duplicates(docs(spark, texts)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left) == [(0, "only here"), (0, "twice"), (1, "a"), (8, "only in 8"), (9, "x")]


def test_empty_tables(spark):
    assert exact_duplicates(docs(spark, [])).count() == 0
    assert near_duplicates(docs(spark, [])).count() == 0
    assert drop_near_duplicates(docs(spark, [])).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(5, 5)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {k: 7 for k in range(7, 40)}


def brute_force(texts, width, percent):
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    word = lambda: hashlib.md5(str(rng.randrange(5000)).encode()).hexdigest()[: rng.randrange(1, 8)]
    texts = [(0, None), (1, ""), (2, " \t\n"), (3, "One two"), (4, "one  TWO"), (5, "one"), (6, "one two three")]
    for family in range(6):
        base = [word() for _ in range(120)]
        for copy in range(25):
            words = list(base)
            for _ in range(rng.choice([0, 1, 2, 4, 8])):
                words[rng.randrange(120)] = word()
            texts.append((100 * family + copy + 10, " ".join(words)))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs(spark, texts), width=3, percent=85).collect()}
    assert got == brute_force(texts, 3, 85)
    kept = {r["doc_id"] for r in drop_near_duplicates(docs(spark, texts)).collect()}
    assert kept == {i for i, (_, component) in brute_force(texts, 5, 80).items() if i == component}
