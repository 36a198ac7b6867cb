"""Near-duplicates: similarity sketches, banding and exact verification.

1. Each text becomes a set of hashed word shingles and a sketch of that set.
   Texts with equal sets form a class, which its smallest id represents.
2. Bands of sketch values are buckets. Representatives that share a bucket may
   be similar; the number of bands makes it all but certain that similar ones do.
3. In each bucket every member is compared with one central member. Components
   of the links found so far are built.
4. Buckets that are not yet one component are searched again: members outside
   the central member's component are compared with all members of other components.
   Large groups of copies are settled in step 3, so few members are left here.

Every link is confirmed on the full shingle sets. Fingerprints of 1,024 bits
rule out hopeless pairs before their sets are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.storage import ship_package, stored

#: Sketch values in a band, and the chance that a pair at the threshold shares no band.
BAND_ROWS = 5
MISS = 1e-6
FINGERPRINT_WORDS = 16
FINGERPRINT_BITS = 64 * FINGERPRINT_WORDS


def band_count(similarity: float) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - similarity**BAND_ROWS))


def most_different_bits(similarity: float) -> int:
    """Differing fingerprint bits that a similar pair stays under, by 4.5 standard deviations."""
    p = (1 - similarity) / 2
    return math.ceil(FINGERPRINT_BITS * p + 4.5 * math.sqrt(FINGERPRINT_BITS * p * (1 - p)))


def _outlines(width: int, bands: int):
    def outline(batches: Iterator) -> Iterator:
        import hashlib

        import numpy as np
        import pyarrow as pa

        from tickwise.llm.shingles import mix, shingle_sets, sketches, text_batches
        from tickwise.llm.storage import free_memory

        for batch in batches:
            free_memory()
            for first, last, data, offsets in text_batches(batch.column(1)):
                elements, begin = shingle_sets(data, offsets, width)
                sketch = sketches(elements, begin, bands * BAND_ROWS).reshape(last - first, bands, BAND_ROWS)
                keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (last - first, 1))
                for k in range(BAND_ROWS):
                    keys = mix(keys + sketch[:, :, k])
                sets = [hashlib.blake2b(elements[a:b].tobytes(), digest_size=16).digest() for a, b in zip(begin, begin[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(np.diff(begin)),
                        pa.array(sets, pa.binary()),
                        pa.ListArray.from_arrays(
                            np.arange(0, keys.size + 1, bands, dtype=np.int32), pa.array(keys.reshape(-1).view(np.int64))
                        ),
                    ],
                    ["id", "n_shingles", "set_id", "bands"],
                )
        free_memory()

    return outline


def _full_sets(width: int):
    def full_set(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        from tickwise.llm.shingles import shingle_sets, sketches, text_batches
        from tickwise.llm.storage import free_memory

        for batch in batches:
            free_memory()
            for first, last, data, offsets in text_batches(batch.column(1)):
                elements, begin = shingle_sets(data, offsets, width)
                bits = (sketches(elements, begin, FINGERPRINT_BITS, seed=2**20) & np.uint64(1)).astype(np.uint8)
                prints = np.packbits(bits, axis=1).reshape(-1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(np.diff(begin)),
                        pa.ListArray.from_arrays(
                            np.arange(0, len(prints) + 1, FINGERPRINT_WORDS, dtype=np.int32), pa.array(prints)
                        ),
                        pa.ListArray.from_arrays(begin.astype(np.int32), pa.array(elements.view(np.int64))),
                    ],
                    ["id", "n", "print", "shingles"],
                )
        free_memory()

    return full_set


def _alike(a: str, b: str, similarity: float) -> Column:
    """Whether two rows' set sizes and fingerprints leave room for the similarity."""
    different = sum((F.bit_count(F.col(f"{a}.print")[i].bitwiseXOR(F.col(f"{b}.print")[i])) for i in range(1, FINGERPRINT_WORDS)),
                    F.bit_count(F.col(f"{a}.print")[0].bitwiseXOR(F.col(f"{b}.print")[0])))
    sizes = F.least(F.col(f"{a}.n"), F.col(f"{b}.n")) >= similarity * F.greatest(F.col(f"{a}.n"), F.col(f"{b}.n")) - 1e-9
    return sizes & (different <= most_different_bits(similarity))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    one = pairs.join(sets.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("shingles").alias("sa")), "a")
    two = one.join(sets.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("shingles").alias("sb")), "b")
    common = F.size(F.array_intersect("sa", "sb"))
    return two.where(100 * common >= percent * (F.col("na") + F.col("nb") - common)).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group texts that share at least ``percent`` of their ``width``-word shingles, in chains.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id that can be reached over links, itself included) and
    ``kept`` (the id is that one).

    A-Z count as a-z. Texts with fewer words than ``width`` have one shingle,
    the whole sequence; null, empty and wordless texts have none and link with
    nothing. Rows that repeat an id are one document of the union of their
    links. Rows without an id are kept and have no component. An empty table
    gives an empty result. Other columns of ``docs`` are not looked at.
    """
    ship_package(docs.sparkSession)
    similarity = percent / 100
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    outlines = stored(
        texts.mapInArrow(
            _outlines(width, band_count(similarity)),
            f"id {id_type}, n_shingles bigint, set_id binary, bands array<bigint>",
        ),
        "near-outlines",
    )
    named = outlines.where("n_shingles > 0 and id is not null")
    classes = named.groupBy("set_id").agg(F.min(F.struct("id", "bands")).alias("least"))
    classes = stored(classes.select("set_id", "least.id", "least.bands"), "near-classes")

    keys = classes.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("key")
    crowded = stored(keys.join(shared, "key", "left_semi"), "near-buckets")
    involved = stored(crowded.groupBy("id").agg(F.count(F.lit(1)).alias("hits")), "near-involved")
    sets = stored(
        texts.join(involved, "id", "left_semi").mapInArrow(
            _full_sets(width), f"id {id_type}, n bigint, print array<bigint>, shingles array<bigint>"
        ),
        "near-sets",
    )
    prints = sets.select("id", "n", "print")

    # The member that shares most buckets stands in the middle of its group.
    centres = crowded.join(involved, "id").groupBy("key").agg(F.max(F.struct("hits", "id")).alias("top")).select("key", F.col("top.id").alias("centre"))
    centres = stored(centres, "near-centres")
    spokes = crowded.join(centres, "key").where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    near = (
        spokes.join(prints.alias("x"), F.col("a") == F.col("x.id"))
        .join(prints.alias("y"), F.col("b") == F.col("y.id"))
        .where(_alike("x", "y", similarity))
        .select("a", "b")
    )
    links = stored(_confirmed(near, sets, percent), "near-links")
    parts = stored(connected_components(links), "near-parts")

    member = crowded.join(parts, "id", "left").select("key", "id", F.coalesce("component", "id").alias("part"))
    main = centres.join(parts.withColumnRenamed("id", "centre"), "centre", "left").select("key", F.coalesce("component", "centre").alias("main"))
    placed = stored(member.join(main, "key"), "near-members")
    open_keys = placed.where("part != main").select("key").distinct()
    searched = (
        placed.join(open_keys, "key", "left_semi")
        .join(prints, "id")
        .join(classes.select("id", "bands"), "id")
        .select("*", (F.array_position("bands", F.col("key")) - 1).cast("int").alias("before"))
    )
    searched = stored(searched, "near-open")
    stray, other = searched.where("part != main").alias("x"), searched.alias("y")
    # A pair is looked at once: in the first bucket that both share, and from one side if both are strays.
    first_shared = ~F.arrays_overlap(F.slice("x.bands", F.lit(1), F.col("x.before")), F.slice("y.bands", F.lit(1), F.col("x.before")))
    once = (F.col("y.part") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))
    more = stray.join(
        other,
        (F.col("x.key") == F.col("y.key")) & (F.col("x.part") != F.col("y.part")) & once & _alike("x", "y", similarity) & first_shared,
    ).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    late = stored(_confirmed(more, sets, percent), "near-late-links")
    if not late.isEmpty():
        centre_links = parts.select(F.col("id").alias("a"), F.col("component").alias("b"))
        parts = stored(connected_components(centre_links.unionByName(late)), "near-parts")

    components = classes.join(parts, "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return outlines.drop("bands").join(components, "set_id", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns unchanged.

    The document with the smallest id stays; texts without words all stay.
    """
    dropped = near_duplicates(docs, id_col, text_col).where(~F.col("kept")).select(F.col(id_col).alias("dropped_id")).distinct()
    row = docs.select(F.struct("*").alias("row"))
    return row.join(dropped, F.col("row")[id_col].eqNullSafe(F.col("dropped_id")), "left_anti").select("row.*")
