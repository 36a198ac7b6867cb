"""Token ids in compressed files from which single documents can be read.

A file holds one independent zstandard frame per document, in ascending order
of ids; then a frame with the document ids; then a seek table in the
Zstandard Seekable Format: for each frame its compressed size, its size and a
checksum. A reader takes the table from the end of the file, and after that
reads and decompresses only the documents asked for.

Tasks write to names of their own and report them in the manifest table, so
files of failed or repeated attempts are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.storage import new_folder, ship_package, stored

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
END_ID = 2
#: Stands for a missing document id in files.
NO_ID = -(2**63)


def file_system(path: str):
    """The Arrow file system of a path or URI, and the path in it."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(path)


def checksum(data: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes one file: ``add`` each document, then ``close``."""

    def __init__(self, path: str, id_bytes: int):
        import zstandard

        system, place = file_system(path)
        system.create_dir(place.rpartition("/")[0], recursive=True)
        self.out = system.open_output_stream(place)
        self.kind = np.dtype(f"<u{id_bytes}")
        self.compressor = zstandard.ZstdCompressor(level=3, write_content_size=True)
        self.frames: list[tuple[int, int, int]] = []
        self.docs: list[int] = []

    def _frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.out.write(packed)
        self.frames.append((len(packed), len(data), checksum(data)))

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append(NO_ID if doc_id is None else doc_id)
        self._frame(ids.astype(self.kind).tobytes())

    def close(self) -> None:
        self._frame(bytes([self.kind.itemsize]) + np.array(self.docs, "<i8").tobytes())
        table = b"".join(struct.pack("<III", *f) for f in self.frames)
        table += struct.pack("<IBI", len(self.frames), CHECKSUMS, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


def read_token_file(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """(document id, token ids) of a file, of all documents or only the wanted ones."""
    import zstandard

    system, place = file_system(path)
    unpack = zstandard.ZstdDecompressor().decompress
    with system.open_input_file(place) as file:
        size = file.size()
        n_frames, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table = np.frombuffer(file.read_at(12 * n_frames, size - 9 - 12 * n_frames), "<u4").reshape(n_frames, 3)
        ends = np.cumsum(table[:, 0], dtype=np.int64)

        def frame(k: int, packed: bytes) -> bytes:
            data = unpack(packed)
            if checksum(data) != table[k, 2]:
                raise ValueError(f"frame {k} of {path} is damaged")
            return data

        at = lambda k: (int(table[k, 0]), int(ends[k] - table[k, 0]))
        index = frame(n_frames - 1, file.read_at(*at(n_frames - 1)))
        kind = f"<u{index[0]}"
        file.seek(0)
        for k, doc in enumerate(np.frombuffer(index, "<i8", offset=1).tolist()):
            if wanted is None or doc in wanted:
                packed = file.read(at(k)[0]) if wanted is None else file.read_at(*at(k))
                yield (None if doc == NO_ID else doc), np.frombuffer(frame(k, packed), kind)


def _writer(folder: str, definition: str, end_id: int):
    def write(batches: Iterator) -> Iterator:
        import pyarrow as pa

        from tickwise.llm.token_files import TokenFileWriter
        from tickwise.llm.tokens import encoder, slices

        encode = encoder(definition)
        id_bytes = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 2**16 else 4
        file, n_tokens = None, 0
        for batch in batches:
            for part in slices(batch):
                ids, begin = encode.encode(part.column(1))
                for doc, a, b in zip(part.column(0).to_pylist(), begin, begin[1:]):
                    if file is None:
                        path = f"{folder}/{uuid.uuid4().hex}.tokens"
                        file, first = TokenFileWriter(path, id_bytes), doc
                    file.add(doc, np.append(ids[a:b], np.uint32(end_id)))
                    n_tokens += int(b - a) + 1
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict(
                {"path": [path], "first_id": pa.array([first], pa.int64()), "n_docs": [len(file.docs)], "n_tokens": [n_tokens]}
            )

    return write


def write_token_files(
    docs: DataFrame,
    tokenizer: str,
    folder: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
) -> DataFrame:
    """Encode all texts, add ``end_id`` to each, and write them in ascending order of ids.

    ``tokenizer`` is the text of a tokenizer file; ``folder`` defaults to a new
    one in the cluster's shared folder. Returns the manifest, one row per file:
    ``path``, ``first_id``, ``n_docs``, ``n_tokens`` and ``start``, the number of
    token ids in all files before it.

    Null and empty texts have the end id alone. Rows without an id come first;
    rows that repeat an id follow each other, shorter texts first. An empty
    table gives an empty manifest. Ids are integers.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", F.octet_length("text"))
    written = stored(
        ordered.mapInArrow(
            _writer(folder or new_folder(docs.sparkSession, "tokens"), tokenizer, end_id),
            "path string, first_id bigint, n_docs bigint, n_tokens bigint",
        ),
        "token-manifest",
    )
    # One row per file.
    earlier = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def _digests(batches: Iterator) -> Iterator:
    import pyarrow as pa

    from tickwise.llm.token_files import read_token_file

    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            rows = []
            for doc, ids in read_token_file(path):
                rows.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                start += len(ids)
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )


def token_digests(manifest: DataFrame) -> DataFrame:
    """Read all files back: each document's place, length and checksum.

    Returns ``doc_id``, ``start`` (token ids before it in the corpus),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit integers).
    """
    files = manifest.select("path", "start")
    # A task for each file: without a number, adaptive execution would merge the short list into one task.
    spread = files.repartitionByRange(max(1, files.count()), "start")
    return spread.mapInArrow(_digests, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
