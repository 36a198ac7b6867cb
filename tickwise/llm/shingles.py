"""Word and shingle hashes of many texts at once, and sketches of their sets.

All functions work on numpy arrays over a whole batch. Words are runs of bytes
other than ASCII white space, or other than the given separators; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

SPACES = (9, 10, 11, 12, 13, 32)
#: Bytes of text that are hashed together; a longer text is a batch of its own.
BATCH_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


BYTE_VALUES = _byte_values()
IS_SPACE = np.isin(np.arange(256), SPACES)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def text_batches(texts):
    """Cut an Arrow string array into runs of texts of about ``BATCH_BYTES``.

    Yields (first, last, bytes, offsets); null texts are empty.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BATCH_BYTES, side="right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words begin (one entry more than texts).

    A word's hash is a polynomial over its bytes, read off running sums.
    ``separators`` tells for each byte value whether it parts words.
    """
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    powers = np.full(len(data), BASE, dtype=np.uint64)
    powers[:1] = 1
    np.multiply.accumulate(powers, out=powers)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers, out=total[1:])
    del powers
    # Divide by the power at the word's start, so that its place does not matter.
    back = np.full(len(data) + 1, BASE_INVERSE, dtype=np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    hashes = mix((total[end + 1] - total[start]) * back[start])
    return hashes, np.searchsorted(start, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and where each text's set begins.

    A text of fewer than ``width`` words has one shingle, all its words; a
    text without words has none.
    """
    words, first = word_hashes(data, offsets)
    count = np.diff(first)
    shingles = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        reach = len(words) - k
        if reach > 0:
            shingles[:reach] = mix(shingles[:reach] + words[k:] + np.uint64(k + 1))
    per_text = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    sets, begin = [], np.zeros(len(count) + 1, dtype=np.int64)
    for i in range(len(count)):
        a = first[i]
        if 0 < count[i] < width:
            short = np.zeros(1, dtype=np.uint64)
            for k in range(count[i]):
                short = mix(short + words[a + k] + np.uint64(k + 1))
            found = short
        else:
            found = np.unique(shingles[a : a + per_text[i]])
        sets.append(found)
        begin[i + 1] = begin[i] + len(found)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), begin


def sketches(elements: np.ndarray, begin: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Fast similarity sketches of sets: one row of ``size`` values for each set.

    In round r every element of a set is hashed into a bin with a value; values
    of an earlier round are always smaller, and each bin keeps its least. A set
    is done when its bins are full, which most reach after a few rounds. From
    round ``size`` on, round ``size + b`` puts all elements into bin b, so every
    bin of a non-empty set fills. Two sets agree in a bin with a probability
    equal to their Jaccard similarity, with the concentration of independent hashes.
    """
    sets = len(begin) - 1
    empty = np.uint64(2**64 - 1)
    out = np.full(sets * size, empty, dtype=np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(begin))
    live = elements
    for r in range(2 * size):
        if not len(live):
            break
        h = mix(live + np.uint64((seed + r + 1) * 0x9E3779B97F4A7C15 % 2**64))
        value = (h & np.uint64(2**40 - 1)) | np.uint64(r << 40)
        if r < size:
            at = owner * size + (((h >> np.uint64(40)) * np.uint64(size)) >> np.uint64(24)).astype(np.int64)
        else:
            at = owner * size + (r - size)
        np.minimum.at(out, at, value)
        if r < 4 or r % 4 == 0 or r >= size:
            open_sets = (out.reshape(sets, size) == empty).any(axis=1)
            left = open_sets[owner]
            live, owner = live[left], owner[left]
    return out.reshape(sets, size)
