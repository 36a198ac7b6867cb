"""Plain Python versions of the text operators, for small tables. They work on (id, ...) tuples in memory."""

from __future__ import annotations

import hashlib
import math
import re

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def overlaps(docs, items, width=10):
    """id, number of terms, hit terms and item ids for each (id, text)."""
    windows = {}
    for item, text in items:
        words = terms(text)
        span = min(width, len(words))
        for k in range(len(words) - span + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + span]), set()).add("" if item is None else str(item))
    widths = {len(w) for w in windows}
    found = []
    for doc, text in docs:
        words = terms(text)
        hit, names = set(), set()
        for k in range(len(words)):
            for span in widths:
                window = tuple(words[k : k + span])
                if len(window) == span and window in windows:
                    hit |= set(range(k, k + span))
                    names |= windows[window]
        found.append((doc, len(words), len(hit), sorted(names)))
    return found


def best_matches(docs, items, top=20):
    """(item, rank, document, score) by scoring every document for every item."""
    counts = []
    for doc, text in docs:
        words = terms(text)
        if words:
            tally = {}
            for w in words:
                tally[w] = tally.get(w, 0) + 1
            counts.append((doc, len(words), tally))
    n_docs, n_terms = len(counts), sum(n for _, n, _ in counts)
    held = {}
    for _, _, tally in counts:
        for w in tally:
            held[w] = held.get(w, 0) + 1
    result = []
    for item, text in items:
        scored = []
        for doc, n, tally in counts:
            m = 75 + (25 * n * n_docs) // n_terms
            score = 0
            for w in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(w, 0) + 1)))
                tf = tally.get(w, 0)
                score += weight * ((1_000_000_000 * tf) // (1000 * tf + 12 * m))
            if score > 0:
                scored.append((-score, doc is None, doc))
        result += [(item, rank + 1, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored, key=lambda x: x[:2] + (x[2] or 0,))[:top])]
    return result


def record(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The top digest of a tree, and for each leaf its siblings as (left, digest), missing ones left out."""
    paths = [[] for _ in leaves]
    spans, nodes = [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        next_spans, next_nodes = [], []
        for k in range(0, len(nodes), 2):
            pair = nodes[k : k + 2]
            for i in spans[k]:
                paths[i].append((False, pair[1] if len(pair) > 1 else ""))
            for i in spans[k + 1] if len(pair) > 1 else []:
                paths[i].append((True, pair[0]))
            next_nodes.append(sha("".join(pair)))
            next_spans.append([i for span in spans[k : k + 2] for i in span])
        spans, nodes = next_spans, next_nodes
    return nodes[0], paths


def fold(leaf, path):
    for left, other in path:
        leaf = sha(other + leaf) if left else sha(leaf + other)
    return leaf
