"""Fixity audit of web archives: find where two replicas differ by comparing hash trees.

Records are hashed, and the records of each stretch of offsets form a leaf node.
Nodes of neighbouring stretches are hashed together, level by level, up to one
root per archive.  Replicas with equal roots are equal.  Below unequal roots only
the branches that differ are followed, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.storage import stored

#: Bytes of an archive under one leaf node, children per node, and levels above the leaves.
LEAF_BYTES = 1 << 22
CHILDREN = 64
LEVELS = 4


def record_hashes(records: DataFrame) -> DataFrame:
    """(archive, offset, digest) per place of (archive, offset, record); several records at a place count as a set."""
    record = F.col("record").cast("binary")
    known = F.when(record.isNull(), F.lit("null")).otherwise(F.sha2(record, 256))
    return (
        records.select("archive", "offset", known.alias("digest"))
        .groupBy("archive", "offset")
        .agg(F.array_join(F.array_sort(F.collect_set("digest")), "+").alias("digest"))
    )


def _leaf() -> Column:
    return F.floor(F.coalesce("offset", F.lit(-1)) / LEAF_BYTES)


def _tree(hashes: DataFrame) -> list[DataFrame]:
    """(archive, node, digest) per level, leaves first.  A node hashes its children in order.

    Each level is stored, so that the next ones and the comparison read it
    instead of hashing all below it again.
    """
    children = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda child: F.concat_ws(":", child["place"].cast("string"), child["digest"]))
    digest = F.sha2(F.array_join(children, ","), 256).alias("digest")
    leaves = hashes.select("archive", _leaf().alias("node"), F.col("offset").alias("place"), "digest")
    levels = [stored(leaves.groupBy("archive", "node").agg(digest), "hash-tree")]
    for _ in range(LEVELS):
        below = levels[-1].select("archive", F.floor(F.col("node") / CHILDREN).alias("node"), F.col("node").alias("place"), "digest")
        levels.append(stored(below.groupBy("archive", "node").agg(digest), "hash-tree"))
    return levels


def _unequal(one: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that only one side has, with both digests."""
    left, right = one.alias("left"), other.alias("right")
    same = F.lit(True)
    for key in keys:
        same &= F.col(f"left.{key}").eqNullSafe(F.col(f"right.{key}"))
    return (
        left.join(right, same, "full")
        .where(~F.col("left.digest").eqNullSafe(F.col("right.digest")))
        .select(
            *(F.when(F.col("left.digest").isNull(), F.col(f"right.{key}")).otherwise(F.col(f"left.{key}")).alias(key) for key in keys),
            F.col("left.digest").alias("expected"),
            F.col("right.digest").alias("found"),
        )
    )


def _under(rows: DataFrame, node: Column, branches: DataFrame) -> DataFrame:
    """The rows that belong to one of the differing branches."""
    of = branches.select(F.col("archive").alias("_archive"), F.col("node").alias("_node"))
    return rows.join(of, F.col("archive").eqNullSafe(F.col("_archive")) & (node == F.col("_node")), "left_semi")


def damaged_records(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Where a replica differs: archive, offset, state (changed, missing or extra) and both digests.

    Both sides have rows of (archive, offset, record).  Equal replicas and two
    empty tables give no rows.  Repeated rows count once; a NULL record differs
    from an empty one; NULL archives and offsets are compared like any others.
    """
    hashes = [stored(record_hashes(side), "record-hashes") for side in (records, replica)]
    trees = [_tree(side) for side in hashes]
    branches = stored(_unequal(trees[0][-1], trees[1][-1], ["archive", "node"]), "differing-branches")
    for level in range(LEVELS - 1, -1, -1):
        above = F.floor(F.col("node") / CHILDREN)
        below = [_under(tree[level], above, branches) for tree in trees]
        branches = stored(_unequal(*below, ["archive", "node"]), "differing-branches")
    damaged = _unequal(*(_under(side, _leaf(), branches) for side in hashes), ["archive", "offset"])
    state = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    return damaged.select("archive", "offset", state.alias("state"), "expected", "found")
