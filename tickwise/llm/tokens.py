"""Token ids of many texts at once, with any tokenizer file of the tokenizers library.

Tokenizers that drop white space give a text the ids of its words, one after
the other. For the common kind that lower-cases words and splits them into
letters and punctuation, each distinct word is encoded once per Python worker
and looked up from then on.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np

#: The split pattern of tokenizers whose words are looked up.
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words that are plainly letters and then punctuation; all others go to the tokenizer whole.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")
#: Words that a worker remembers, about 40 bytes each.
KNOWN_WORDS = 1_500_000
SLICE_BYTES = 8_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others take the code points from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


def take_runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs of ``flat`` that ``index`` names; also where each begins (one entry more than runs)."""
    reach = np.concatenate([[0], np.cumsum(lengths[index])]).astype(np.int64)
    return flat[np.repeat(starts[index] - reach[:-1], lengths[index]) + np.arange(reach[-1])], reach


class TextEncoder:
    """Encodes Arrow string arrays; ``definition`` is the text of a tokenizer file."""

    def __init__(self, definition: str):
        import json

        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.by_word = PIECE_PATTERN in json.dumps(json.loads(definition)["pre_tokenizer"]).replace("\\\\", "\\")
        self.letters = byte_letters()
        self._forget()

    def _forget(self) -> None:
        import pyarrow as pa

        self.known, self.lengths, self.flat = pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self._learn(pa.array(["", ".", ","]))

    def _piece(self, piece: str) -> list[int]:
        spelled = piece if piece.isascii() else "".join(self.letters[b] for b in piece.encode())
        return [t.id for t in self.model.tokenize(spelled)]

    def _word(self, word: str) -> list[int]:
        plain = PLAIN_WORD.fullmatch(word)
        if plain:
            return self._piece(plain[1].lower()) + (self._piece(plain[2]) if plain[2] else [])
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, words) -> None:
        import pyarrow as pa

        ids = [
            [t.id for t in self.model.tokenize(w)] if w.isascii() and w.isalpha() and w.islower() else self._word(w)
            for w in words.to_pylist()
        ]
        self.known = pa.concat_arrays([self.known, words])
        self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, ids), np.int64, len(ids))])
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(ids), np.uint32)])

    def _look_up(self, words) -> np.ndarray:
        """Places of the words among the known ones, after learning the new ones."""
        import pyarrow.compute as pc

        if len(self.known) > KNOWN_WORDS:
            self._forget()
        places = pc.index_in(words, self.known)
        new = words.filter(places.is_null()).unique()
        learnt = pc.add(pc.index_in(words, new), len(self.known))
        self._learn(new)
        return pc.coalesce(places, learnt).to_numpy(zero_copy_only=False)

    def encode(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's ids begin (one entry more than texts)."""
        import pyarrow as pa
        import pyarrow.compute as pc

        texts = pc.fill_null(texts, "")
        if not self.by_word:
            ids = [e.ids for e in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
            begin = np.cumsum([0, *map(len, ids)])
            return np.fromiter(chain.from_iterable(ids), np.uint32, begin[-1]), begin
        words = pc.ascii_split_whitespace(texts)
        found = words.flatten().dictionary_encode()
        # Special tokens are matched before letters are lowered.
        distinct = found.dictionary
        distinct = pc.if_else(pc.match_substring(distinct, "<|"), distinct, pc.ascii_lower(distinct))
        # One full stop or comma after a letter is a piece of its own.
        stems = pc.utf8_slice_codeunits(distinct, 0, -1)
        stop, comma = pc.ends_with(distinct, "."), pc.ends_with(distinct, ",")
        cut = pc.and_(pc.or_(stop, comma), pc.match_substring_regex(stems, r"\p{L}$"))
        places = self._look_up(pc.if_else(cut, stems, distinct))
        ends = pc.if_else(cut, pc.if_else(stop, 1, 2), 0).to_numpy(zero_copy_only=False)
        starts = np.cumsum(self.lengths) - self.lengths
        both = np.stack([places, ends], axis=1).reshape(-1)
        flat, reach = take_runs(self.flat, starts, self.lengths, both)
        begin = reach[::2]
        index = found.indices.to_numpy(zero_copy_only=False)
        ids, reach = take_runs(flat, begin[:-1], np.diff(begin), index)
        offsets = words.offsets.to_numpy()
        return ids, reach[offsets - offsets[0]]


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """The worker's encoder for a tokenizer; its known words last from task to task."""
    return TextEncoder(definition)


def slices(batch, slice_bytes: int = SLICE_BYTES) -> Iterator:
    """Cut a record batch of (id, text) into runs of rows of about ``slice_bytes`` of text."""
    import pyarrow.compute as pc

    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(size):
        before = size[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(size, before + slice_bytes, side="right")))
        yield batch.slice(first, last - first)
        first = last
