"""Benchmark items found inside documents by containment MinHash.

An item is far shorter than most documents that hold it, so comparing whole-text
signatures would miss it.  Items are partitioned by size; each size class sets
how many of an item's smallest shingle hashes form its signature.  A document
that holds one of these is a candidate, and all shingles of the item are then
looked for in the whole document.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.storage import stored
from tallyhouse.llm.text import lower_ascii, text_key, words
from tallyhouse.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.75
#: The first size class holds items of up to this many shingles, each further one twice as many.
SMALLEST_CLASS = 16


def _exploded(rows: DataFrame, widths: Iterable[int] = (SHINGLE_WORDS,)) -> DataFrame:
    """``rows`` with an array ``words``: one row per run of so many words, with its 64-bit hash.

    Fewer words than that are one run.
    """
    at, filled = F.col("at"), rows.where(F.size("words") > 0)
    runs = [
        filled.select("*", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))).alias("at"))
        .withColumn("shingle", F.xxhash64(*(F.get("words", at + k) for k in range(width))))
        .drop("words", "at")
        for width in widths
    ]
    return reduce(DataFrame.unionAll, runs)


def _widths(items: DataFrame) -> list[int]:
    """The lengths of runs to look for: that of shingles, and those of all items with fewer words."""
    length = F.size(words(lower_ascii(F.col("text")))).alias("length")
    short = items.select(length).where(F.col("length").between(1, SHINGLE_WORDS - 1)).distinct().collect()
    return [SHINGLE_WORDS, *(row["length"] for row in short)]


def item_shingles(items: DataFrame) -> DataFrame:
    """(item, shingle, shingles): the distinct shingles of each distinct item text, and their number."""
    texts = items.select(words(lower_ascii(F.col("text"))).alias("words")).withColumn("item", F.xxhash64("words"))
    found = _exploded(texts).distinct()
    sizes = found.groupBy("item").agg(F.count("*").alias("shingles")).withColumnRenamed("item", "sized")
    return found.join(sizes, F.col("item") == F.col("sized")).drop("sized")


def item_signatures(shingles: DataFrame, containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(item, shingle): the smallest hashes of each item, as many as its size class needs.

    A text holding an item to the given share lacks at most the rest of its
    shingles.  A signature of one more than that therefore always meets the text.
    """
    size_class = F.greatest(F.ceil(F.log2(F.col("shingles") / SMALLEST_CLASS)), F.lit(0))
    largest = SMALLEST_CLASS * F.pow(F.lit(2.0), size_class)
    rank = F.row_number().over(Window.partitionBy("item").orderBy("shingle"))
    return (
        shingles.withColumn("rank", rank)
        .where(F.col("rank") <= F.floor((1 - containment) * largest) + 1)
        .select("item", "shingle")
    )


def contaminated_documents(docs: DataFrame, items: DataFrame, containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row per document and item it holds: doc_id, text_key, item_id, shingles, containment.

    Shingles are five words with A-Z in lower case.  An item of fewer words is
    looked for as a run of just these words, anywhere in a document.  NULL and
    empty texts hold nothing and are held nowhere.  Items with equal texts are
    each reported; rows that repeat a document count once.
    """
    docs = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    shingles, widths = stored(item_shingles(items), "item-shingles"), _widths(items)
    texts = docs.select("doc_id", "text_key", words(lower_ascii(F.col("text"))).alias("words"))
    candidates = stored(
        _exploded(texts, widths).join(item_signatures(shingles, containment), "shingle").select("doc_id", "text_key").distinct(),
        "leak-candidates",
    ).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    suspected = docs.join(
        candidates, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left_semi"
    )
    held = (
        _exploded(suspected.select("doc_id", "text_key", words(lower_ascii(F.col("text"))).alias("words")), widths)
        .join(shingles, "shingle")
        .distinct()
        .groupBy("doc_id", "text_key", "item", "shingles")
        .agg(F.count("*").alias("held"))
        .where(F.col("held") >= containment * F.col("shingles"))
    )
    named = items.select("item_id", F.xxhash64(words(lower_ascii(F.col("text")))).alias("item")).distinct()
    return held.join(named, "item").select(
        "doc_id", "text_key", "item_id", "shingles", (F.col("held") / F.col("shingles")).alias("containment")
    )


def without_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay."""
    leaks = contaminated_documents(docs, items).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    rows = docs.select(F.struct("*").alias("doc"))
    clean = F.col("doc.doc_id").eqNullSafe(F.col("_id")) & (text_key(F.col("doc.text")) == F.col("_key"))
    return rows.join(leaks, clean, "left_anti").select("doc.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that is held."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return contaminated_documents(docs, items).drop("text_key")
