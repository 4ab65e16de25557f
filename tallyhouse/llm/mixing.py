"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the source's
target words over its words.  Documents are put in order of size, the expected
copies are summed up along that order, one offset per source is added, and a
document is emitted once for each whole number that its stretch crosses.  With
neighbours of like size, the words taken stay near the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.text import text_key, word_count
from tallyhouse.sources.tables import read_table

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
#: Size classes per doubling of a document's size, and the stretches that each class is dealt over.
CLASSES = 8
STRETCHES = 1000


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words and target words per source, from rows of (source, words).

    Sources in code point order, NULL last, take the weights in turn.  A target
    stops at twice the source's words and the excess goes to the others by
    weight, which ends at one common level of words per weight.
    """
    ranked = sizes.groupBy("source").agg(F.sum("words").alias("source_size")).select(
        "*", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("place")
    )
    weights = F.array(*(F.lit(float(weight)) for weight in WEIGHTS))
    by_limit = Window.orderBy("full_at", "place")
    levels = (
        ranked.withColumn("weight", F.get(weights, (F.col("place") - 1) % len(WEIGHTS)))
        .withColumn("most", (MAX_COPIES * F.col("source_size")).cast("double"))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("total", TOTAL_SHARE * F.sum("source_size").over(Window.partitionBy()))
        .withColumn("filled", F.sum("most").over(by_limit) - F.col("most"))
        .withColumn("open", F.sum("weight").over(Window.partitionBy()) - F.sum("weight").over(by_limit) + F.col("weight"))
        .withColumn("level", (F.col("total") - F.col("filled")) / F.col("open"))
        .withColumn(
            "reached",
            F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level"))).over(Window.partitionBy()),
        )
    )
    target = F.least("most", F.col("weight") * F.coalesce("reached.level", "full_at"))
    return levels.select("source", "source_size", target.alias("target"))


def with_copies(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Rows of (doc_id, source, text) with size, source_size, target and their number of copies.

    Sizes count words; NULL and empty texts have size 0.  NULL sources form one
    source.  Rows are placed by size and a hash of their id, so reruns agree;
    equal rows are interchangeable and each is counted.
    """
    cell = ["source", "class", "stretch"]
    sized = (
        docs.withColumn("size", word_count(F.col("text")))
        .withColumn("class", -F.floor(CLASSES * F.log2(F.col("size") + 1)))
        .withColumn("rank", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("stretch", F.pmod("rank", F.lit(STRETCHES)))
    )
    cells = sized.groupBy(*cell).agg(F.count("*").alias("rows"), F.sum("size").alias("words"))
    targets = source_targets(cells.select("source", "words")).withColumnRenamed("source", "of_source")
    before = Window.partitionBy("source").orderBy("class", "stretch")
    starts = (
        cells.withColumn("start", F.sum("rows").over(before) - F.col("rows"))
        .join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .select(*(F.col(name).alias(f"cell_{name}") for name in cell), "start", "source_size", "target")
    )
    same_cell = F.col("source").eqNullSafe(F.col("cell_source"))
    for name in cell[1:]:
        same_cell &= F.col(name) == F.col(f"cell_{name}")
    within = Window.partitionBy(*cell).orderBy("size", "rank", "doc_id", text_key(F.col("text")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(rate * F.col("position") + offset) - F.floor(rate * (F.col("position") - 1) + offset)
    return (
        sized.join(starts, same_cell)
        .withColumn("position", F.col("start") + F.row_number().over(within))
        .withColumn("copies", copies)
        .drop("class", "stretch", "rank", "position", "start", *(f"cell_{name}" for name in cell))
    )


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document once per copy, with all its columns and the number of the ``copy``."""
    rows = docs.select("doc_id", "source", "text", F.struct(*(name for name in docs.columns if name != "copy")).alias("doc"))
    return (
        with_copies(rows, seed)
        .where("copies > 0")
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
        .select("doc.*", "copy")
    )


def words_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return with_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
