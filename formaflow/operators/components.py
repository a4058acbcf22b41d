"""Connected components in a number of rounds that grows with the logarithm of their size.

Links are rewritten by alternating two steps until every node points straight
at the smallest node of its component. The large-star step links each node's
larger neighbours to the smallest one it knows, the small-star step does so
for the smaller ones. Every step is an aggregation and a join, so no group is
gathered in one place, and each round's links are written out before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formaflow.runtime import materialize, new_folder, remove_folder


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("least", "node"))
    return (both.join(least, "node").filter(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), F.col("least").alias("low")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (links.join(least, "high").filter(F.col("low") > F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(least).distinct()


def linked_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node named by a link; component is its smallest node.

    ``links`` has two columns of one orderable type. Order, repeats and links
    of a node to itself make no difference; links with a null end are ignored.
    """
    spark = links.sparkSession
    a, b = (F.col(c) for c in links.columns)
    own = links.filter(a.isNotNull() & b.isNotNull()).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    folder = new_folder(spark, "links")
    current = materialize(own.filter("high > low").distinct(), folder)
    state = None
    while True:
        seen = current.agg(F.count("high"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if seen == state or seen[0] == 0:
            break
        state, old, folder = seen, folder, new_folder(spark, "links")
        current = materialize(_small_star(_large_star(current).distinct()), folder)
        remove_folder(spark, old)
    return (current.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(current.select("low", "low").distinct()))


def connected_components(members: DataFrame, node: str, key: str) -> DataFrame:
    """(node, group_id) where group_id is the smallest node reachable through shared keys.

    ``members`` holds (node, key) memberships; a node without keys is alone.
    Each key links its members to the smallest of them, so no pairs are built.
    """
    keyed = members.select(node, key).dropna().distinct()
    least = keyed.groupBy(key).agg(F.min(node).alias("_least"))
    found = linked_components(keyed.join(least, key).select(node, "_least"))
    return (members.select(node).distinct()
            .join(found.withColumnRenamed("node", node), node, "left")
            .select(node, F.coalesce("component", node).alias("group_id")))
