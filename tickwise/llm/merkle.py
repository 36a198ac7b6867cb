"""A Merkle tree over a dataset: one digest that stands for every record, and short proofs for each.

Records are leaves, ordered inside their group. Builders work on aligned
sections of 4,096 neighbours and append every node to their section's log as
soon as it is complete, that is in postorder. A node's place in such a log
follows from the sizes of the subtrees before it, so no addresses are stored: a
proof reads the sibling of each node on the way up from its computed place.
The top nodes of the sections are the leaves of the next round, until each
group has one node; the groups' nodes then form a tree of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.storage import ship_package, stored

#: Levels that one builder completes, and leaves in its section.
SECTION_LEVELS = 12

SIBLINGS = "array<struct<left:boolean,digest:string>>"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record_digest(fields: Sequence[str | Column]) -> Column:
    """Digest of a record: each value as its length in UTF-8 bytes, a colon and the value; ``-`` if it is null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels_above(n_leaves: int) -> int:
    """Levels between the leaves and the single top node."""
    return (n_leaves - 1).bit_length()


def grow(leaves: Sequence[str], height: int) -> list[str]:
    """All nodes of a subtree in the order in which they are completed.

    Every two neighbours have a parent; a last one without a neighbour has a
    parent of its own.
    """
    log: list[str] = []
    waiting: list[str | None] = [None] * height

    def complete(level: int, node: str) -> None:
        log.append(node)
        while level < height and waiting[level] is not None:
            node, waiting[level] = digest(waiting[level], node), None
            level += 1
            log.append(node)
        if level < height:
            waiting[level] = node

    for leaf in leaves:
        complete(0, leaf)
    for level in range(height):
        if waiting[level] is not None:
            node, waiting[level] = digest(waiting[level]), None
            complete(level + 1, node)
    return log


def place(level: int, index: int, n_leaves: int) -> int:
    """Where the log of a subtree of ``n_leaves`` holds the node number ``index`` of ``level``.

    The ``first`` leaves before the node's own have 2 * first - popcount(first)
    complete nodes; the node itself comes last in its subtree.
    """
    first = index << level
    own = min(1 << level, n_leaves - first)
    return 2 * first - first.bit_count() + sum(-(-own >> k) for k in range(level + 1)) - 1


def siblings(log: Sequence[str], n_leaves: int, height: int, leaf: int) -> list[tuple[bool, str]]:
    """The sibling of each node from ``leaf`` up: whether it is the left one, and its digest."""
    found = []
    for level in range(height):
        other = (leaf >> level) ^ 1
        if other << level < n_leaves:
            found.append((other < leaf >> level, log[place(level, other, n_leaves)]))
        else:
            found.append((False, ""))
    return found


def fold(leaf: str, path: Sequence[tuple[bool, str]]) -> str:
    """The top digest that a leaf and its siblings lead to. An empty digest stands for no sibling."""
    for left, other in path:
        leaf = digest(other, leaf) if left else digest(leaf, other)
    return leaf


def section_height(size: int, round_no: int, levels: int) -> int:
    """Levels that a section of a tree with ``size`` leaves completes in a round."""
    return max(0, min(levels, levels_above(size) - levels * round_no))


def _build(round_no: int, levels: int):
    def build(key, table):
        import pyarrow as pa

        from tickwise.llm.merkle import grow, section_height

        ordered = table.sort_by("at")
        log = grow(ordered["digest"].to_pylist(), section_height(ordered["size"][0].as_py(), round_no, levels))
        columns = [[key[0].as_py()], [key[1].as_py()], [ordered["size"][0].as_py()], [len(ordered)], [log], [log[-1]]]
        return pa.table(columns, names=["tree", "section", "size", "n_leaves", "log", "digest"])

    return build


def _sections(leaves: DataFrame, largest: int, levels: int) -> list[DataFrame]:
    """The logs of all trees, round by round. ``leaves``: ``tree``, ``size``, ``at`` and ``digest``."""
    rounds: list[DataFrame] = []
    while not rounds or levels_above(largest) > levels * len(rounds):
        grouped = leaves.withColumn("section", F.shiftright("at", levels)).groupBy("tree", "section")
        types = "tree bigint, section bigint, size bigint, n_leaves bigint, log array<string>, digest string"
        rounds.append(stored(grouped.applyInArrow(_build(len(rounds), levels), types), "merkle-log"))
        leaves = rounds[-1].select("tree", "size", F.col("section").alias("at"), "digest")
    return rounds


def _paths(round_no: int, levels: int):
    """The siblings above each leaf of a section: those in the section, then the section's own."""

    def climb(batches):
        import pyarrow as pa

        from tickwise.llm.merkle import section_height, siblings

        kind = pa.list_(pa.struct([("left", pa.bool_()), ("digest", pa.string())]))
        for batch in batches:
            for row in batch.to_pylist():
                height, above = section_height(row["size"], round_no, levels), row["path"] or []
                found = [
                    [{"left": a, "digest": d} for a, d in siblings(row["log"], row["n_leaves"], height, i)] + above
                    for i in range(row["n_leaves"])
                ]
                at = [(row["section"] << levels) + i for i in range(row["n_leaves"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * len(at), pa.int64()), pa.array(at, pa.int64()), pa.array(found, kind)], ["tree", "at", "path"]
                )

    return climb


def _paths_above(rounds: list[DataFrame], top: DataFrame, levels: int) -> DataFrame:
    """Siblings above each section of the first round. ``top`` holds those above each whole tree."""
    path = top.select("tree", F.lit(0).cast("long").alias("at"), "path")
    for round_no in range(len(rounds) - 1, 0, -1):
        sections = rounds[round_no].join(path.withColumnRenamed("at", "section"), ["tree", "section"])
        path = stored(sections.mapInArrow(_paths(round_no, levels), f"tree bigint, at bigint, path {SIBLINGS}"), "merkle-paths")
    return path.withColumnRenamed("at", "section")


@dataclass
class Manifest:
    """A dataset's tree. ``groups`` has each group's top digest, ``root`` is the dataset's."""

    leaves: DataFrame
    groups: DataFrame
    rounds: list[DataFrame]
    group_rounds: list[DataFrame]
    root: str
    levels: int = SECTION_LEVELS


def build_manifest(
    records: DataFrame, id_col: str, group_col: str, leaf: Column, claimed: Column | None = None, levels: int = SECTION_LEVELS
) -> Manifest:
    """Build the tree over all records.

    ``leaf`` is each record's digest (see :func:`record_digest`). ``claimed``
    is the digest of a copy of the record that is to be checked against the
    tree; by default that is the leaf. A builder completes ``levels`` levels.

    Leaves ascend by id inside their group, missing ids first; records that
    share an id are ordered by their digest. A null group is one of its own
    and comes first. An empty table has no groups, and the digest of nothing
    as its root.
    """
    ship_package(records.sparkSession)
    rows = stored(
        records.select(
            F.col(id_col).alias("id"),
            F.col(group_col).alias("part"),
            leaf.alias("leaf"),
            (leaf if claimed is None else claimed).alias("claimed"),
            # Tells equal records apart, so that many copies of one are spread over several ranges.
            F.monotonically_increasing_id().alias("copy"),
        ),
        "merkle-leaves",
    )
    order = [F.col("part").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("leaf"), F.col("copy")]
    # The generated number holds the range in its high bits and the place in the range in the low ones.
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id())
    ranged = stored(ranged.drop("copy"), "merkle-order").withColumn("range", F.shiftright("number", 33))
    # One row for each group in each range.
    runs = stored(ranged.groupBy("part", "range").agg(F.count(F.lit(1)).alias("n"), F.min("number").alias("first")), "merkle-runs")
    earlier = Window.partitionBy("part").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")
    sizes = runs.groupBy("part").agg(F.sum("n").alias("size"))
    trees = stored(sizes.withColumn("tree", F.row_number().over(Window.orderBy(F.col("part").asc_nulls_first())).cast("long") - 1), "merkle-groups")
    placed = runs.select("part", "range", before.alias("shift")).alias("r").join(
        trees.alias("t"), F.col("r.part").eqNullSafe(F.col("t.part"))
    ).select(F.col("r.part").alias("run_part"), F.col("range").alias("run_range"), "shift", "tree", "size")
    leaves = ranged.join(placed, F.col("part").eqNullSafe(F.col("run_part")) & (F.col("range") == F.col("run_range"))).select(
        "tree", "size", (F.col("number") + F.col("shift")).alias("at"), "id", "leaf", "claimed"
    )
    summary = trees.agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("largest")).first()
    if not summary["n"]:
        return Manifest(leaves, trees.select("tree", "part", F.lit("").alias("top")), [], [], digest(), levels)
    rounds = _sections(leaves.select("tree", "size", "at", F.col("leaf").alias("digest")), summary["largest"], levels)
    tops = rounds[-1].select("tree", F.col("digest").alias("top"))
    over_groups = tops.select(
        F.lit(0).cast("long").alias("tree"), F.lit(summary["n"]).cast("long").alias("size"), F.col("tree").alias("at"), F.col("top").alias("digest")
    )
    group_rounds = _sections(over_groups, summary["n"], levels)
    groups = trees.join(tops, "tree").select("tree", "part", "top")
    return Manifest(leaves, groups, rounds, group_rounds, group_rounds[-1].first()["digest"], levels)


def _check(root: str, levels: int):
    def check(key, records, sections):
        import pyarrow as pa

        from tickwise.llm.merkle import digest, fold, section_height, siblings

        section = sections.to_pylist()[0]
        height, above = section_height(section["size"], 0, levels), [(p["left"], p["digest"]) for p in section["path"]]
        proofs, folded = [], []
        for at, claimed in zip(records["at"].to_pylist(), records["claimed"].to_pylist()):
            path = siblings(section["log"], section["n_leaves"], height, at % 2**levels) + above
            proofs.append(digest(*[d for _, d in path]))
            folded.append(fold(claimed, path))
        n = len(folded)
        return pa.table(
            [records["id"], records["leaf"], pa.array([section["top"]] * n, pa.string()), pa.array([root] * n, pa.string()),
             pa.array(proofs, pa.string()), pa.array(folded, pa.string()), pa.array([f == root for f in folded], pa.bool_())],
            names=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"],
        )

    return check


def check_records(manifest: Manifest, id_col: str = "doc_id") -> DataFrame:
    """Prove every claimed digest against the tree.

    Returns one row per record: the id, ``leaf``, ``subroot`` (its group's top
    digest), ``root``, ``proof_sha256`` (digest of all its siblings, from the
    leaf up), ``folded_root`` (what the claimed digest and the siblings lead
    to) and ``verified`` (that is the root).
    """
    id_type = manifest.leaves.schema["id"].dataType.simpleString()
    types = f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    if not manifest.rounds:
        return manifest.leaves.sparkSession.createDataFrame([], types).withColumnRenamed("id", id_col)
    top = manifest.leaves.sparkSession.createDataFrame([(0, [])], f"tree bigint, path {SIBLINGS}")
    of_groups = _paths_above(manifest.group_rounds, top, manifest.levels)
    last = manifest.group_rounds[0].join(of_groups, ["tree", "section"])
    over_trees = stored(last.mapInArrow(_paths(0, manifest.levels), f"tree bigint, at bigint, path {SIBLINGS}"), "merkle-paths")
    above = _paths_above(manifest.rounds, over_trees.select(F.col("at").alias("tree"), "path"), manifest.levels)
    sections = manifest.rounds[0].drop("digest").join(above, ["tree", "section"]).join(manifest.groups.select("tree", "top"), "tree")
    records = manifest.leaves.withColumn("section", F.shiftright("at", manifest.levels))
    checked = records.groupBy("tree", "section").cogroup(sections.groupBy("tree", "section")).applyInArrow(_check(manifest.root, manifest.levels), types)
    return checked.withColumnRenamed("id", id_col)
