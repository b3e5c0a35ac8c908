"""Connected groups in tables of links, in few passes however long the chains are.

Every pass points each node's larger neighbours, then its smaller ones, at
the smallest node that it knows of.  Chains fold up as they go, so the number
of passes grows with the logarithm of a group's size.  Passes go on until
nothing changes; then every link points from a node to the smallest node of
its group.  No pairs within a group are built, and each pass is written to
the shared scratch space, so plans stay short and a lost executor replays
one pass only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.sources.scratch import spill


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with a link to another; component is its smallest node.

    ``links`` holds undirected links in columns ``a`` and ``b``; those with
    a null end are ignored.
    """
    stars = spill(
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first()
        if mark == state:
            return stars
        state = mark
        both = stars.unionByName(stars.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("_least"))
        larger = (
            both.filter(F.col("component") > F.col("node"))
            .join(least, "node")
            .select(F.col("component").alias("node"), F.least("node", "_least").alias("component"))
            .distinct()
        )
        larger = spill(larger, "links")
        least = larger.groupBy("node").agg(F.min("component").alias("_least"))
        stars = spill(
            larger.join(least, "node")
            .select(
                F.when(F.col("component") == F.col("_least"), F.col("node")).otherwise(F.col("component")).alias("node"),
                F.col("_least").alias("component"),
            )
            .distinct(),
            "links",
        )


def connected_groups(edges: DataFrame, key: str, value: str) -> DataFrame:
    """(key, group_id, group_size) for every key whose group has two or more keys.

    Keys are linked when they share a value, directly or over other keys.
    ``edges`` holds (key, value) pairs; nulls are ignored.  ``group_id`` is
    the smallest key of the group in binary order.
    """
    pairs = edges.select(F.col(key).alias("k"), F.col(value).alias("v")).dropna().distinct()
    # A value's keys all link to the smallest of them: no pairs of keys.
    first = pairs.groupBy("v").agg(F.min("k").alias("first"))
    members = connected_components(pairs.join(first, "v"), "k", "first")
    groups = members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
    sizes = members.groupBy("component").agg((F.count(F.lit(1)) + 1).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias(key), F.col("component").alias("group_id"), "group_size"
    )
