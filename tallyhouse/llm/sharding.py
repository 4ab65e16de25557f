"""Documents dealt to shards by a consistent-hash ring with bounded loads.

Every shard owns many nodes on a ring of places.  A document belongs at the place
its id is hashed to, and to the shard of the next node clockwise.  A shard that is
full takes no more; its further documents go on clockwise to the next shard with
room.  Shards therefore end equally full, and one more shard moves little besides
the documents that it takes.

All documents between two nodes take the same way around the ring, so only their
number matters for who gets how many.  That is settled on a table with one row per
node; documents then find their shard by their rank between the nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.storage import stored
from tallyhouse.llm.text import text_key
from tallyhouse.sources.tables import read_table

SHARDS = 24
#: Nodes of each shard.  More of them make the shares of the ring more equal, so that fewer documents go on.
NODES = 128
#: Places on the ring.  The documents of one place are ranked in one task.
PLACES = 1 << 16


def _place(*key: Column | str) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(PLACES)).cast("int")


def ring(spark: SparkSession, shards: int) -> DataFrame:
    """One row per node, clockwise: ``arc``, the ``places`` it takes in order, and the shards from there on (``route``)."""
    nodes = spark.range(shards * NODES).select((F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("node"))
    found = nodes.groupBy(_place("shard", "node").alias("place")).agg(F.min("shard").alias("shard"))
    whole = found.agg(F.array_sort(F.collect_list(F.struct("place", "shard"))).alias("nodes"))
    arcs = whole.select("nodes", F.posexplode("nodes").alias("arc", "node"))
    before = F.get("nodes.place", F.col("arc") - 1)
    across = F.concat(
        F.filter(F.sequence(F.element_at("nodes.place", -1), F.lit(PLACES)), lambda place: (place > F.element_at("nodes.place", -1)) & (place < PLACES)),
        F.sequence(F.lit(0), F.col("node.place")),
    )
    owners = F.col("nodes.shard")
    route = F.array_distinct(F.concat(F.slice(owners, F.col("arc") + 1, F.size("nodes")), F.slice(owners, F.lit(1), F.col("arc"))))
    return arcs.select("arc", F.when(before.isNull(), across).otherwise(F.sequence(before + 1, F.col("node.place"))).alias("places"), route.alias("route"))


def _dealt(arcs: Column, limits: Column) -> Column:
    """Who gets how many: each arc's rows go along its route, to every shard as many as it has room for.

    A piece holds an arc's rows from ``first`` on, which stand in the shard from ``start`` on.
    """
    piece = "array<struct<arc:int,shard:int,first:bigint,start:bigint,rows:bigint>>"

    def offer(arc: Column, now: Column, shard: Column) -> Column:
        room = F.get(now["room"], shard)
        taken = F.least(now["left"], room)
        new = F.struct(
            arc["arc"].alias("arc"),
            shard.alias("shard"),
            (arc["rows"] - now["left"]).alias("first"),
            (F.get(limits, shard) - room).alias("start"),
            taken.alias("rows"),
        )
        return F.struct(
            (now["left"] - taken).alias("left"),
            F.transform(now["room"], lambda free, at: F.when(at == shard, free - taken).otherwise(free)).alias("room"),
            F.when(taken > 0, F.concat(now["pieces"], F.array(new).cast(piece))).otherwise(now["pieces"]).alias("pieces"),
        )

    def deal(state: Column, arc: Column) -> Column:
        waiting = F.struct(arc["rows"].alias("left"), state["room"].alias("room"), state["pieces"].alias("pieces"))
        return F.reduce(arc["route"], waiting, lambda now, shard: offer(arc, now, shard))

    nothing = F.struct(F.lit(0).cast("bigint").alias("left"), limits.alias("room"), F.array().cast(piece).alias("pieces"))
    return F.reduce(arcs, nothing, deal)["pieces"]


def ring_shares(places: DataFrame, shards: int, slack: float) -> DataFrame:
    """Per place of the ring: how many rows its arc holds before it, and the arc's pieces.  ``places`` has place and rows."""
    arcs = stored(ring(places.sparkSession, shards), "hash-ring")
    cells = arcs.select("arc", F.posexplode("places").alias("order", "place")).join(places, "place", "left").fillna(0, "rows")
    before = Window.partitionBy("arc").orderBy("order")
    cells = stored(cells.withColumn("before", F.sum("rows").over(before) - F.col("rows")), "ring-places")
    filled = cells.groupBy("arc").agg(F.sum("rows").alias("rows")).where("rows > 0").join(arcs.drop("places"), "arc")
    total = F.col("total") + F.floor(F.col("total") * slack)
    limits = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.floor((total + shards - 1 - shard) / shards))
    pieces = (
        filled.agg(F.array_sort(F.collect_list(F.struct("arc", "rows", "route"))).alias("arcs"), F.sum("rows").alias("total"))
        .select("arcs", limits.alias("limits"))
        .select(F.explode(_dealt(F.col("arcs"), F.col("limits"))).alias("piece"))
        .groupBy("piece.arc")
        .agg(F.collect_list("piece").alias("pieces"))
    )
    return cells.where("rows > 0").join(pieces, "arc").select("place", "before", "pieces")


def shard_documents(docs: DataFrame, shards: int = SHARDS, slack: float = 0.0) -> DataFrame:
    """The documents with their ``shard`` and their ``slot`` in it, both from 0 on and without gaps.

    ``docs`` have ``doc_id``, ``text`` and any other columns; present columns named
    shard or slot are replaced.  A shard takes up to its equal share of all rows,
    plus the given slack.  Without slack, shards differ by one row at most; with
    it, more documents stay at their first shard.  NULL ids and NULL or empty
    texts are placed like others, repeated rows each have a slot, and without
    documents there are no rows.
    """
    placed = docs.withColumns({"shard": _place("doc_id"), "slot": F.xxhash64("doc_id")})
    rows = placed.groupBy(F.col("shard").alias("place")).agg(F.count("*").alias("rows"))
    shares = stored(ring_shares(rows, shards, slack), "ring-shares")
    within = Window.partitionBy("shard").orderBy("slot", "doc_id", text_key(F.col("text")))
    ranked = placed.select(F.struct("*").alias("doc"), F.col("shard").alias("place"), (F.row_number().over(within) - 1).alias("rank"))
    rank = F.col("before") + F.col("rank")
    piece = F.get(F.filter("pieces", lambda one: (one["first"] <= rank) & (rank < one["first"] + one["rows"])), F.lit(0))
    found = ranked.join(shares, "place").select("doc", rank.alias("at"), piece.alias("piece"))
    columns = {name: F.col("doc")[name] for name in placed.columns}
    columns |= {"shard": F.col("piece.shard"), "slot": F.col("piece.start") + F.col("at") - F.col("piece.first")}
    return found.select(*(column.alias(name) for name, column in columns.items()))


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, slack: float = 0.0) -> None:
    """Write the documents as Parquet, one folder per shard whose files hold them in the order of their slots."""
    placed = shard_documents(docs, shards, slack).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    placed.write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        text_key(F.col("text")).alias("text"),
    )
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
