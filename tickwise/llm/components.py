"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Name each linked node's component: ``id`` and ``component``, its smallest id.

    ``links`` has columns ``a`` and ``b`` of one type. In each round every node
    points to the neighbour (or itself) that comes first in a random order,
    and links are redrawn between the nodes pointed to. At least a constant
    share of the nodes drops out of each round, so long chains end as fast as
    stars. Nodes and links stay in tables; the driver only learns whether any
    link is left.
    """
    left = stored(links.where("a != b").select("a", "b").distinct(), "component-links")
    steps = []
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(steps))).alias("rank"), F.col(c).alias("id"))
        to = stored(
            both.groupBy("a").agg(F.min(rank("b")).alias("first")).select(
                F.col("a").alias("id"), F.least(rank("a"), F.col("first"))["id"].alias("parent")
            ),
            "component-parents",
        )
        steps.append(to)
        redrawn = left.join(to.toDF("a", "pa"), "a").join(to.toDF("b", "pb"), "b")
        left = stored(
            redrawn.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).where("a != b").distinct(),
            "component-links",
        )
    if not steps:
        return left.select(F.col("a").alias("id"), F.col("b").alias("component"))

    def resolve(roots: DataFrame, step: DataFrame) -> DataFrame:
        known = roots.toDF("parent", "root")
        return step.join(known, "parent", "left").select("id", F.coalesce("root", "parent").alias("root"))

    roots = stored(reduce(resolve, reversed(steps)).toDF("id", "root"), "component-roots")
    names = roots.groupBy("root").agg(F.min("id").alias("least")).select("root", F.least("root", "least").alias("component"))
    return roots.join(names, "root").select("id", "component")
