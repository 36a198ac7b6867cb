"""Passwords, keys and tokens in texts.

Three patterns find plain cases: assigned values, access key ids and long
hexadecimal runs. All other long runs of key-like characters are candidates. A
small convolutional network reads each candidate's characters with those
around it, learns from the plain cases and from composed paths, identifiers and UUIDs
which runs are secrets, and adds the candidates that it is sure of.
"""

from __future__ import annotations

import random
import re
import uuid
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.calibration import binomial_lower_bound
from tickwise.llm.storage import ship_package, stored

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
#: Runs that may be secrets: 20 characters or more, with digits and letters.
LONG_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "model")
#: Cheap tests that a text must pass before a pattern is tried on it.
HINTS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
    "access": r"AKIA[A-Z0-9]{14}",
    "hex": r"[0-9a-f]{16}",
    "model": r"[A-Za-z0-9+/_=-]{20}",
}

BEFORE, INSIDE, AFTER = 24, 48, 24
SNIPPET = BEFORE + INSIDE + AFTER
CHARACTERS = ("abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "0123456789", "+/", "_-", "=:", "\"'", ".,", " \n\t")
FILTERS, REACH = 24, 5
#: Findings that the network learns from at most; the choice is by hash.
TRAINING_ROWS = 6000
#: Composed harmless runs that it learns from at most; there are no more of them than secrets.
HARMLESS_ROWS = 2000
MIN_RECALL = 0.9
SPANS = "array<struct<kind:string,start:int,end:int,snippet:string>>"


def find_spans(text: str, tried: set[str]) -> list[tuple[str, int, int, str]]:
    """Pattern matches and other candidates in a text: kind, start, end, characters around it."""
    spans = []
    if "assign" in tried:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "access" in tried:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    if "hex" in tried:
        spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if "model" in tried:
        # Both are in order of their starts, so one walk over the matches finds all overlaps.
        plain = sorted((start, end) for _, start, end in spans)
        at, reach = 0, 0
        for m in LONG_RUN.finditer(text):
            while at < len(plain) and plain[at][0] < m.end():
                reach = max(reach, plain[at][1])
                at += 1
            if reach <= m.start():
                spans.append(("model", *m.span()))

    def around(start: int, end: int) -> str:
        value = text[start : min(end, start + INSIDE)].ljust(INSIDE, "\0")
        return text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0") + value + text[end : end + AFTER].ljust(AFTER, "\0")

    return [(k, a, b, around(a, b)) for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))]


def harmless_runs(count: int, seed: int = 7) -> list[str]:
    """Snippets of candidates that are no secrets: paths, addresses, identifiers and UUIDs.

    They stand alone: words around them would teach that a run among words is harmless.
    """
    rng = random.Random(seed)
    ends = ("", "", "n", "r", "s", "t", "l", "ng", "st")

    def word() -> str:
        return "".join(rng.choice("bcdfghjklmnprstvwz") + rng.choice("aeiou") + rng.choice(ends) for _ in range(rng.randint(1, 3)))

    def number() -> str:
        return str(rng.randrange(10 ** rng.randint(1, 4)))

    def parts(least: int) -> list[str]:
        found = [word() for _ in range(rng.randint(least, least + 3))]
        found.insert(rng.randint(1, len(found)), number())
        return found

    def run() -> str:
        kind = rng.randrange(6)
        if kind == 0:
            return str(uuid.UUID(int=rng.getrandbits(128), version=4))
        if kind == 1:
            return "/".join(["", *parts(2), "-".join(parts(1))])
        if kind == 2:
            return f"https://{word()}.org/" + "/".join([*parts(2), "-".join(parts(1))])
        if kind == 3:
            return "".join(p.capitalize() for p in parts(4))
        joined = "_-"[kind - 4].join(parts(3))
        return joined.upper() if rng.random() < 0.3 else joined

    snippets: list[str] = []
    while len(snippets) < count:
        snippets += [s for _, _, _, s in find_spans(run(), {"model"})]
    return snippets[:count]


def _scan(batches: Iterator) -> Iterator:
    import pyarrow as pa
    import pyarrow.compute as pc

    from tickwise.llm.secrets import HINTS, find_spans

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("snippet", pa.string())]))
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "")
        hits = {k: pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False) for k, pattern in HINTS.items()}
        found: list[list] = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(np.any(list(hits.values()), axis=0)):
            spans = find_spans(texts[int(i)].as_py(), {k for k, hit in hits.items() if hit[i]})
            found[i] = [dict(zip(("kind", "start", "end", "snippet"), s)) for s in spans]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "spans"])


def encode_snippets(snippets: list[str]) -> np.ndarray:
    """One-hot character kinds and the part of the snippet, for each character."""
    table = np.full(0x10000, len(CHARACTERS), np.int64)
    for k, members in enumerate(CHARACTERS):
        table[[ord(c) for c in members]] = k
    table[0] = len(CHARACTERS) + 1
    codes = np.array([[min(ord(c), 0xFFFF) for c in s] for s in snippets], np.int64).reshape(-1, SNIPPET)
    part = np.repeat([0, 1, 2], [BEFORE, INSIDE, AFTER])
    eye = np.eye(len(CHARACTERS) + 2, dtype=np.float32)
    return np.concatenate([eye[table[codes]], np.broadcast_to(np.eye(3, dtype=np.float32)[part], (len(codes), SNIPPET, 3))], axis=2)


class SecretNetwork:
    """One convolution, its largest and mean answers, and a logistic output."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        inputs = REACH * (len(CHARACTERS) + 5)
        self.parts = [
            rng.normal(0, inputs**-0.5, (inputs, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32),
            np.zeros(2 * FILTERS, np.float32),
            np.zeros(1, np.float32),
        ]
        self.slope, self.offset, self.threshold = 1.0, 0.0, 2.0

    def _forward(self, x: np.ndarray):
        windows = np.lib.stride_tricks.sliding_window_view(x, REACH, axis=1).reshape(len(x), x.shape[1] - REACH + 1, -1)
        hidden = np.maximum(windows @ self.parts[0] + self.parts[1], 0)
        top = hidden.argmax(axis=1)
        pooled = np.concatenate([np.take_along_axis(hidden, top[:, None], 1)[:, 0], hidden.mean(axis=1)], axis=1)
        return windows, hidden, top, pooled, pooled @ self.parts[2] + self.parts[3]

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 12, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        mean, square, step = [np.zeros_like(p) for p in self.parts], [np.zeros_like(p) for p in self.parts], 0
        for _ in range(epochs):
            for at in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
                windows, hidden, top, pooled, out = self._forward(x[at])
                error = ((1 / (1 + np.exp(-out)) - y[at]) / len(at)).astype(np.float32)
                back = error[:, None] * self.parts[2]
                to_hidden = np.repeat(back[:, None, FILTERS:] / hidden.shape[1], hidden.shape[1], axis=1)
                rows, filters = np.indices(top.shape)
                to_hidden[rows, top, filters] += back[:, :FILTERS]
                to_hidden *= hidden > 0
                slopes = [
                    windows.reshape(-1, windows.shape[2]).T @ to_hidden.reshape(-1, FILTERS),
                    to_hidden.sum(axis=(0, 1)),
                    pooled.T @ error,
                    error.sum(keepdims=True),
                ]
                step += 1
                for p, g, m, s in zip(self.parts, slopes, mean, square):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Fit probabilities on unseen findings, then the highest threshold whose recall is proven high enough."""
        out = self._forward(x)[-1].astype(float)
        a, b = 1.0, 0.0
        for _ in range(300):
            error = 1 / (1 + np.exp(-(a * out + b))) - y
            a, b = max(0.05, a - 0.1 * (error * out).mean()), b - 0.1 * error.mean()
        self.slope, self.offset = a, b
        secret = np.sort(self.score(x)[y == 1])
        safe = [t for i, t in enumerate(secret) if binomial_lower_bound(len(secret) - i, len(secret)) >= MIN_RECALL]
        # Too few findings prove nothing; then only even odds or better count.
        self.threshold = safe[-1] if safe else 0.5

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self._forward(x)[-1] + self.offset)))


def train(findings: list[tuple[str, int]]) -> SecretNetwork | None:
    """Train on (snippet, label) pairs; None if one of the labels is missing.

    Every finding is seen a second time with the characters around it blanked,
    keyword included, so that the value itself has to tell.
    """
    labels = np.array([y for _, y in findings], np.float32)
    if not 0 < labels.sum() < len(labels):
        return None
    bare = ["\0" * BEFORE + s[BEFORE : BEFORE + INSIDE] + "\0" * AFTER for s, _ in findings]
    # An assigned value without its keyword and quotes.
    value = [ASSIGN.match(s[BEFORE : BEFORE + INSIDE]) for s, _ in findings]
    bare = [("\0" * BEFORE + m[2].ljust(INSIDE, "\0") + "\0" * AFTER) if m else b for m, b in zip(value, bare)]
    unseen = np.arange(len(findings)) % 4 == 0
    x = np.concatenate([encode_snippets([s for s, _ in findings]), encode_snippets(bare)])
    y, learnt = np.tile(labels, 2), np.tile(~unseen, 2)
    network = SecretNetwork()
    network.fit(x[learnt], y[learnt])
    # Candidates have no keyword, so recall has to be proven without one.
    network.calibrate(x[len(labels) :][unseen], labels[unseen])
    return network


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every whole text.

    Returns one row per input row: the id and ``spans`` (kind, start, end in
    code points, end exclusive), ordered by start and then kind. Kinds
    ``assign``, ``access`` and ``hex`` are pattern matches and are always
    there; kind ``model`` is added by the network.

    The network learns from at most ``TRAINING_ROWS`` pattern matches:
    assigned values and access keys are secrets, runs of decimal digits (card
    and phone numbers) are not, nor are composed paths, identifiers and UUIDs.
    If the corpus has no plain secrets, nothing is added. Null and empty texts have no spans; repeated rows have equal ones.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    scanned = stored(rows.mapInArrow(_scan, f"id {id_type}, spans {SPANS}"), "secret-candidates")
    found = scanned.where("size(spans) > 0").select(F.explode("spans").alias("s")).select("s.*")
    value = F.regexp_replace(F.substring("snippet", BEFORE + 1, INSIDE), "\0", "")
    label = F.when(F.col("kind").isin("assign", "access"), 1).when((F.col("kind") == "hex") & value.rlike("^[0-9]+$"), 0)
    labelled = found.select("snippet", label.alias("label")).where("label is not null").distinct()
    sample = labelled.orderBy(F.xxhash64("snippet"), "snippet").limit(TRAINING_ROWS).collect()
    findings = [(r["snippet"], r["label"]) for r in sample]
    network = train(findings + [(s, 0) for s in harmless_runs(min(HARMLESS_ROWS, sum(y for _, y in findings)))])

    def judge(batches: Iterator) -> Iterator:
        import pyarrow as pa

        from tickwise.llm.secrets import encode_snippets

        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = batch.column(1).to_pylist()
            asked = [s for row in spans for s in row if s["kind"] == "model"]
            for first in range(0, len(asked), 1000):
                part = asked[first : first + 1000]
                scores = network.score(encode_snippets([s["snippet"] for s in part])) if network else np.zeros(len(part))
                for s, score in zip(part, scores):
                    s["sure"] = network is not None and score >= network.threshold
            kept = [[{k: s[k] for k in ("kind", "start", "end")} for s in row if s.get("sure", True)] for row in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, kind)], ["id", "spans"])

    judged = scanned.mapInArrow(judge, f"id {id_type}, spans array<struct<kind:string,start:int,end:int>>")
    return judged.withColumnRenamed("id", id_col)


def secret_summary(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts of pattern matches, a digest of them, and all spans as text."""
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        id_col,
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(as_text(F.filter("spans", lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )
