"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped edges.

Documents with equal shingle sets form a class, whose smallest id stands for it.
Classes that agree in a band of their signatures share a bucket.  In each bucket
one class is the centre and only it is paired with the others, so the number of
pairs is that of the bucket's members.  The centre is the member that meets the
most others over all its buckets, which is the text that copies derive from.
Pairs are confirmed on the full shingle sets.  Buckets whose members are not all
connected are then compared further, large ones by the rare shingles of their texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructType

from tallyhouse.executors import ship_by_value
from tallyhouse.llm import signatures
from tallyhouse.llm.storage import stored
from tallyhouse.llm.text import text_key
from tallyhouse.sources.tables import read_table

MIN_PERCENT = 75
BAND_ROWS = 4
#: Buckets of up to this many classes are compared pair by pair where their centre leaves them apart.
SMALL_BUCKET = 16

ship_by_value(__name__)
ship_by_value(signatures.__name__)


_SIGNED = (
    StructType().add("n_shingles", LongType()).add("fingerprint", BinaryType()).add("bands", ArrayType(LongType()))
)


@F.pandas_udf(_SIGNED)
def _signed(texts: pd.Series) -> pd.DataFrame:
    """Size, fingerprint and band keys of each text's shingle set."""
    rows = []
    for text in texts:
        hashes = signatures.shingle_hashes(text)
        bands = signatures.band_keys(signatures.signature(hashes), BAND_ROWS).view(np.int64) if len(hashes) else None
        rows.append((len(hashes), signatures.fingerprint(hashes), bands))
    return pd.DataFrame(rows, columns=_SIGNED.names)


@F.pandas_udf(BooleanType())
def _linked(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether two texts' full shingle sets are similar enough."""
    linked = []
    for one, other in zip(left, right):
        a, b = signatures.shingle_hashes(one), signatures.shingle_hashes(other)
        shared = len(np.intersect1d(a, b, assume_unique=True))
        linked.append(100 * shared >= MIN_PERCENT * (len(a) + len(b) - shared))
    return pd.Series(linked, dtype=bool)


@F.pandas_udf(ArrayType(LongType()))
def _shingles(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: signatures.shingle_hashes(text).view(np.int64))


def _bucket_members(classes: DataFrame) -> DataFrame:
    """(bucket, size, node, weight) for buckets of several classes; the weight counts a node's meetings with others."""
    places = classes.select("node", F.explode("bands").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(places.join(shared, "bucket"), "bucket-members")
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    return stored(members.join(weights, "node"), "weighted-members")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (node, component) after joining the components that ``links`` (centre, node) connect.

    Each component moves to its smallest neighbour until no link joins two of
    them.  Components are ordered by weight, so a star collapses in one step.
    """
    ends = labels.select(F.col("node").alias("centre"), F.col("component").alias("other"))
    while True:
        across = links.join(labels, "node").join(ends, "centre").where("component != other").select("component", "other")
        moves = stored(
            across.unionByName(across.select(F.col("other").alias("component"), F.col("component").alias("other")))
            .groupBy("component")
            .agg(F.min("other").alias("smallest"))
            .where("smallest < component"),
            "component-moves",
        )
        if moves.isEmpty():
            return labels
        labels = stored(
            labels.join(moves, "component", "left").select("node", F.coalesce("smallest", "component").alias("component")),
            "components",
        )
        ends = labels.select(F.col("node").alias("centre"), F.col("component").alias("other"))


def _confirmed(pairs: DataFrame, labels: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of different components whose texts are similar enough."""
    owners = labels.select(F.col("node").alias("centre"), F.col("component").alias("centre_component"))
    centres = texts.select(F.col("node").alias("centre"), F.col("text").alias("centre_text"))
    apart = pairs.distinct().join(labels, "node").join(owners, "centre").where("component != centre_component")
    return stored(
        apart.select("centre", "node").join(texts, "node").join(centres, "centre").where(_linked("text", "centre_text")).select("centre", "node"),
        "confirmed-links",
    )


def _pairs_by_rare_shingles(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """(centre, node): among all pairs of different components, at least those that are similar enough.

    Each text's shingles are ranked from the rarest on.  What two texts share can
    only follow the first shingle that both hold, so in similar texts that one
    comes early: pairs meet there, and only if enough shingles follow in both.
    The largest component at a shingle never meets itself there, so a large family
    costs its size times the number of other texts.
    """
    held = stored(texts.select("node", F.explode(_shingles("text")).alias("shingle")), "open-shingles")
    spread = held.groupBy("shingle").agg(F.count("*").alias("spread"))
    of_text = Window.partitionBy("node")
    ranked = (
        held.join(spread, "shingle")
        .withColumn("rank", F.row_number().over(of_text.orderBy("spread", "shingle")))
        .withColumn("shingles", F.count("*").over(of_text))
        .withColumn("rest", F.col("shingles") - F.col("rank") + 1)
        .where((F.col("spread") > 1) & (100 * F.col("rest") >= MIN_PERCENT * F.col("shingles")))
    )
    placed = stored(ranked.join(labels, "node").select("shingle", "node", "component", "shingles", "rest"), "rare-shingles")
    largest = (
        placed.groupBy("shingle", "component")
        .agg(F.count("*").alias("members"))
        .groupBy("shingle")
        .agg(F.max(F.struct("members", "component")).alias("largest"), F.count("*").alias("components"))
        .where("components > 1")
    )
    early = stored(
        placed.join(largest, "shingle").withColumn("in_largest", F.col("component") == F.col("largest.component")).drop("largest", "components"),
        "meeting-shingles",
    )
    shorter = early.where((100 + MIN_PERCENT) * F.col("rest") >= 2 * MIN_PERCENT * F.col("shingles")).select(
        "shingle", *(F.col(name).alias(f"other_{name}") for name in ("node", "component", "shingles", "rest", "in_largest"))
    )
    enough = (100 + MIN_PERCENT) * F.least("rest", "other_rest") >= MIN_PERCENT * (F.col("shingles") + F.col("other_shingles"))
    in_order = F.struct("other_shingles", "other_node") < F.struct(F.col("shingles").alias("other_shingles"), F.col("node").alias("other_node"))
    meetings = early.where("not in_largest").join(shorter, "shingle").unionByName(
        early.where("in_largest").join(shorter.where("not other_in_largest"), "shingle")
    )
    apart = F.col("component") != F.col("other_component")
    return meetings.where(in_order & apart & enough).select(F.col("other_node").alias("centre"), "node")


def _components(members: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, component) for all bucket members.

    First each bucket's centre is paired with its other members.  Where that
    leaves a bucket in several components, small buckets pair all members that
    are still apart, and large ones go on with their next centres for as long as
    these find links.
    """
    order = F.struct((-F.col("weight")).alias("weight"), F.col("node").alias("node"))
    labels = stored(members.select("node", order.alias("component")).distinct(), "components")
    placed = members.select("bucket", "size", "node", order.alias("order"))
    centres = placed.groupBy("bucket").agg(F.min("order").alias("last"))
    star = lambda centres: placed.join(centres, "bucket").select(F.col("last.node").alias("centre"), "node")
    labels = _merged(labels, _confirmed(star(centres), labels, texts))

    now = placed.where(F.col("size") <= SMALL_BUCKET).join(labels, "node").select("bucket", "node", "component")
    others = now.select("bucket", F.col("node").alias("centre"), F.col("component").alias("other"))
    apart = now.join(others, "bucket").where("component < other").select("centre", "node")
    labels = _merged(labels, _confirmed(apart, labels, texts))

    large = placed.where(F.col("size") > SMALL_BUCKET)
    while True:
        centres = stored(
            large.join(labels, "node")
            .join(centres, "bucket")
            .groupBy("bucket")
            .agg(
                F.min(F.when(F.col("order") > F.col("last"), F.col("order"))).alias("last"),
                F.min("component").alias("low"),
                F.max("component").alias("high"),
            )
            .where("low != high and last is not null")
            .select("bucket", "last"),
            "bucket-centres",
        )
        links = _confirmed(star(centres), labels, texts)
        if links.isEmpty():
            break
        labels = _merged(labels, links)

    split = large.join(labels, "node").groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    unsettled = stored(large.join(split, "bucket", "left_semi").select("node").distinct(), "unsettled-nodes")
    if unsettled.isEmpty():
        return labels
    pairs = _pairs_by_rare_shingles(texts.join(unsettled, "node", "left_semi"), labels)
    return _merged(labels, _confirmed(pairs, labels, texts))


def duplicate_components(docs: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): doc_id, text_key, n_shingles, component_id and kept.

    Texts are linked when their sets of five-word shingles overlap by 75 per cent
    or more of their union; component_id is the smallest id reachable over links.
    NULL, empty and wordless texts have no shingles and stay alone.  NULL ids
    sort last: such a row is kept only where no other id is in its component.
    Rows that share id and text share the verdict.
    """
    docs = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    signed = stored(docs.select("doc_id", "text_key", _signed("text").alias("signed")).select("doc_id", "text_key", "signed.*"), "signed-documents")
    filled = signed.where("n_shingles > 0").withColumnRenamed("fingerprint", "node")
    classes = filled.groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.first("bands").alias("bands"))
    members = _bucket_members(classes)
    crowded = (
        classes.select("node", F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"))
        .join(members.select("node").distinct(), "node")
    )
    texts = stored(
        docs.join(crowded, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
        .select("node", "text")
        .dropDuplicates(["node"]),
        "candidate-texts",
    )
    labels = _components(members, texts).select(F.col("node").alias("fingerprint"), "component")
    alone = F.struct(F.lit(0).cast("long").alias("weight"), F.col("fingerprint").alias("node"))
    placed = signed.drop("bands").join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", alone))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    component_id = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return placed.join(smallest, "component").select(
        "doc_id",
        "text_key",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The kept document of each component; all columns stay."""
    kept = duplicate_components(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = F.col("doc.doc_id").eqNullSafe(F.col("_id")) & (text_key(F.col("doc.text")) == F.col("_key"))
    return docs.select(F.struct("*").alias("doc")).join(kept, same, "left_semi").select("doc.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its set size, its component and whether it is the one that stays."""
    return duplicate_components(read_table(spark, data_dir, "documents")).drop("text_key")
