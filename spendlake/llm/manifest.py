"""A Merkle manifest of a table: one digest for all rows, one per group, and a proof per row.

Rows are the leaves.  Within each group they are ordered by their key, and
every ``FANOUT`` consecutive nodes become one parent, up to the group's
root; the groups' roots form the tree above them in the same way.  The
children of a parent are spread into one column per slot by conditional
aggregates: all slots together give the parent's digest, and all but its own
give a node's siblings.  Proofs come from going down the tree again, so no
row is joined with more than its parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.sources.scratch import spill

FANOUT = 16
_SLOTS = [f"slot{i}" for i in range(FANOUT)]
_NO_STEPS = "array<struct<before:string,after:string>>"


def record_digest(fields: list[Column]) -> Column:
    """SHA-256 over the fields, each as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` from 0 within its ``part`` by ``order``, and the part's row count ``nodes``.

    Rows are sorted over the whole cluster and numbered within tasks; each
    task's share of a part is then shifted by the shares before it.
    """
    ordered = nodes.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
    ordered = spill(ordered.withColumn("_at", F.monotonically_increasing_id()), "manifest-order")
    ordered = ordered.withColumn("_task", F.shiftright("_at", 33))
    shares = ordered.groupBy("part", "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # At most one row per task and part.
    before = Window.partitionBy("part").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select(
        F.col("part").alias("_part"), F.col("_task").alias("_in"), (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(Window.partitionBy("part")).alias("nodes"),
    )
    same = F.equal_null("part", "_part") & (F.col("_task") == F.col("_in"))
    return ordered.join(shares, same).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_part", "_in", "_shift")


def _parents(nodes: DataFrame, carried: list[str]) -> DataFrame:
    """One row per run of ``FANOUT`` nodes: its children by slot, and its digest.

    The only node of a part has reached the part's root; it keeps its digest.
    """
    slot = F.col("place") % FANOUT
    node = F.struct("digest", *carried)
    runs = nodes.groupBy("part", F.floor(F.col("place") / FANOUT).alias("place")).agg(
        F.max("nodes").alias("children"), *[F.max(F.when(slot == i, node)).alias(c) for i, c in enumerate(_SLOTS)]
    )
    joined = F.sha2(F.concat_ws("", *[F.col(f"{c}.digest") for c in _SLOTS]), 256)
    digest = F.when(F.col("children") == 1, F.col("slot0.digest")).otherwise(joined)
    return runs.withColumns({"digest": digest, "nodes": F.ceil(F.col("children") / FANOUT)})


def _tree(leaves: DataFrame, carried: list[str]) -> list[DataFrame]:
    """The levels above numbered leaves, lowest first; the last has one node per part."""
    levels = [spill(_parents(leaves, carried), "manifest-level")]
    while levels[-1].filter("nodes > 1").limit(1).count():
        levels.append(spill(_parents(levels[-1].select("part", "place", "nodes", "digest"), []), "manifest-level"))
    return levels


def _children(parents: DataFrame, above: DataFrame, carried: list[str]) -> DataFrame:
    """Every child with the siblings before and after it, level by level up to the root.

    ``above`` holds the ``steps`` of each parent.
    """
    steps = above.select(F.col("part").alias("_part"), F.col("place").alias("_place"), *[c for c in above.columns if c not in ("part", "place", "digest")])
    met = parents.join(steps, F.equal_null("part", "_part") & (F.col("place") == F.col("_place")))
    digests = [F.col(f"{c}.digest") for c in _SLOTS]

    def child(i: int) -> Column:
        siblings = F.struct(F.concat_ws("", *digests[:i], F.lit("")).alias("before"), F.concat_ws("", *digests[i + 1 :], F.lit("")).alias("after"))
        return F.when(F.col(_SLOTS[i]).isNotNull(), F.struct(F.lit(i).alias("slot"), F.col(_SLOTS[i]).alias("node"), siblings.alias("siblings")))

    # A part's only node has no siblings and isn't hashed again.
    rows = met.withColumn("_child", F.explode(F.array_compact(F.array(*[child(i) for i in range(FANOUT)]))))
    own = F.when(F.col("children") > 1, F.array("_child.siblings")).otherwise(F.array().cast(_NO_STEPS))
    kept = [c for c in steps.columns if c not in ("_part", "_place", "steps")]
    return rows.select(
        "part", (F.col("place") * FANOUT + F.col("_child.slot")).alias("place"), "_child.node.digest",
        F.concat(own, F.col("steps")).alias("steps"), *kept, *[F.col(f"_child.node.{c}") for c in carried],
    )


def merkle_manifest(
    table: DataFrame, key: str, group: str, fields: list[str], received: dict[str, str] | None = None
) -> DataFrame:
    """Leaf, group root and root of every row of ``table``, and whether the copy received of it is sound.

    ``fields`` are the columns that a leaf covers, in order.  ``received``
    names, for any of them, the column that holds the value found in a copy
    of the table.  Returns ``key``, ``group``, leaf, subroot, root,
    proof_sha256 (over the row's siblings from its own run up to the root),
    folded_root (recomputed from the received values and the siblings) and
    verified, true if it equals the root.

    Rows are ordered by ``key``, groups by name, null first; rows that share
    a key follow each other by leaf, so repeated rows are leaves of their
    own.  Nulls and '' give different leaves.  Other columns of the table are
    ignored.  An empty table gives no rows.
    """
    values = [F.col(c) for c in fields]
    found = [F.col((received or {}).get(c, c)) for c in fields]
    same = F.lit(True)
    for a, b in zip(values, found):
        same &= F.equal_null(a, b)
    leaves = table.select(F.col(group).alias("part"), F.col(key).alias("key"), record_digest(values).alias("digest"), F.when(~same, record_digest(found)).alias("copy"))
    # Written first, since sorting reads its input twice.
    carried = ["key", "copy"]
    levels = _tree(_numbered(spill(leaves, "manifest-leaves"), ["key", "digest"]), carried)

    tops = levels[-1].select(F.lit(0).alias("part"), F.col("part").alias("name"), "digest")
    crown = _tree(_numbered(tops, ["name"]), ["name"])
    above = crown[-1].select("part", "place", F.array().cast(_NO_STEPS).alias("steps"), F.col("digest").alias("root"))
    for level in reversed(crown[1:]):
        above = _children(level, above, [])
    above = _children(crown[0], above, ["name"]).select(
        F.col("name").alias("part"), F.lit(0).cast("bigint").alias("place"), "steps", "root", F.col("digest").alias("subroot")
    )
    for level in reversed(levels[1:]):
        above = _children(level, above, [])
    rows = _children(levels[0], above, carried)
    siblings = F.concat_ws("", F.flatten(F.transform("steps", lambda s: F.array(s["before"], s["after"]))))
    folded = F.aggregate("steps", F.coalesce("copy", "digest"), lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))
    return rows.select(
        F.col("key").alias(key), F.col("part").alias(group), F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_manifest(docs: DataFrame, received_text: str = "text") -> DataFrame:
    """The manifest of a documents table by source, checked against the texts in ``received_text``."""
    return merkle_manifest(docs, "doc_id", "source", ["doc_id", "source", "lang", "n_chars", "text"], {"text": received_text})
