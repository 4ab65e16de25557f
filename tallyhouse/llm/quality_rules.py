"""Quality rules: text statistics, and lines that are common on their host.

Lines are hashed and counted over the distinct texts of each host.  Lines found in
too many of them are navigation, notices and banners; they are removed, and a
document with too little left is rejected.  Near copies of a document share its
paragraphs, which are no notices.  A long line is therefore counted by the distinct
lines before and after it: both differ from page to page around a notice, and at
least one is alike in near copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.text import text_key, with_computed, with_text, word_count, words
from tallyhouse.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEATED_SHARE = 20  # per cent of a text's words
REPEAT_WORDS = 5
#: A common line occurs in this share of its host's texts, and in this many.
COMMON_SHARE = 0.01
COMMON_TEXTS = 10
#: Lines with more characters are counted by the lines around them.
LONG_LINE_CHARS = 160
#: A document is depleted when common lines leave less than this share of its words.
MIN_WORDS_LEFT = 0.2


def _filled_lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _normal(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line, F.lit(" \t\r"))))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts per row of (doc_id, source, text)."""
    windows = F.transform(
        F.sequence(F.lit(1), F.size("words") - (REPEAT_WORDS - 1)),
        lambda at: F.xxhash64(F.slice("words", at, REPEAT_WORDS)),
    )
    beside = lambda at: F.get("ordered", at)["window"]
    repeated = F.filter(
        "ordered",
        lambda item, at: F.coalesce(beside(at - 1) == item["window"], F.lit(False))
        | F.coalesce(beside(at + 1) == item["window"], F.lit(False)),
    )
    new_words = F.zip_with(
        "starts", F.slice("starts", 2, F.greatest(F.size("starts") - 1, F.lit(0))),
        lambda here, after: F.least(F.coalesce(after - here, F.lit(REPEAT_WORDS)), F.lit(REPEAT_WORDS)),
    )
    counted = (
        with_computed(docs.select("doc_id", "source", "text"), words=words(F.col("text")), lines=_filled_lines(F.col("text")))
        .select(
            "doc_id",
            "source",
            text_key(F.col("text")).alias("text_key"),
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            "words",
        )
    )
    counted = with_computed(counted, windows=F.when(F.size("words") >= REPEAT_WORDS, windows)).drop("words")
    ordered = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at")))),
    )
    return (
        with_computed(with_computed(counted, ordered=ordered), starts=F.array_sort(F.transform(repeated, lambda item: item["at"])))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(new_words, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words")),
        )
        .drop("windows", "ordered", "starts")
    )


def _placed_lines(text: Column) -> Column:
    """Place, hash, words and length of each line with a word."""
    placed = F.transform(
        F.split(text, "\n"), lambda line, at: F.struct(at.alias("at"), _normal(line).alias("line"), word_count(line).alias("words"), F.length(line).alias("chars"))
    )
    return F.filter(placed, lambda item: item["words"] > 0)


def common_lines(docs: DataFrame) -> DataFrame:
    """(host, line): hashes of the lines that too many distinct texts of a host hold."""
    texts = docs.select("source", F.xxhash64("text").alias("content"), "text")
    sizes = texts.select("source", "content").distinct().groupBy(F.col("source").alias("host")).agg(F.count("*").alias("texts"))
    lines = with_computed(texts, lines=_placed_lines(F.col("text"))).select("source", "content", "lines", F.posexplode("lines").alias("place", "held"))
    is_long = F.col("held.chars") > LONG_LINE_CHARS
    beside = lambda step: F.coalesce(F.get("lines", F.col("place") + step)["line"], "content")
    places = F.when(is_long, F.array(beside(-1), beside(1))).otherwise(F.array("content"))
    found = (
        lines.select("source", "held.line", is_long.alias("is_long"), F.posexplode(places).alias("side", "place"))
        .distinct()
        .groupBy("source", "line", "is_long", "side")
        .agg(F.count("*").alias("found"))
        .where(F.col("found") >= COMMON_TEXTS)
        .groupBy("source", "line", "is_long")
        .agg(F.min("found").alias("found"), F.count("*").alias("sides"))
        .where(F.col("sides") == F.when(F.col("is_long"), 2).otherwise(1))
    )
    return (
        found.join(sizes, F.col("source").eqNullSafe(F.col("host")))
        .where(F.col("found") >= COMMON_SHARE * F.col("texts"))
        .select("host", "line")
    )


def _common_in_documents(docs: DataFrame) -> DataFrame:
    """Per document with common lines: their places and how many words they hold."""
    common = common_lines(docs).withColumnRenamed("line", "common_line")
    return (
        docs.select("doc_id", "source", text_key(F.col("text")).alias("text_key"), F.explode(_placed_lines(F.col("text"))).alias("held"))
        .join(common, (F.col("held.line") == F.col("common_line")) & F.col("source").eqNullSafe(F.col("host")))
        .groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_key").alias("_key"))
        .agg(F.collect_set(F.struct("held.at", "held.words")).alias("common"))
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics and verdict per document, with the hashes of its common lines.

    NULL texts count as empty, which fails the word minimum.  A NULL source is a
    host of its own.  Rows repeating id, source and text get the same verdict,
    and exact copies of a text count once towards a line's frequency.
    """
    docs = docs.select("doc_id", "source", "text")
    statistics = text_statistics(docs)
    common = _common_in_documents(docs)
    joined = statistics.join(
        common,
        F.col("doc_id").eqNullSafe(F.col("_id"))
        & F.col("source").eqNullSafe(F.col("_source"))
        & (F.col("text_key") == F.col("_key")),
        "left",
    )
    held = F.coalesce(F.aggregate("common", F.lit(0).cast("long"), lambda total, item: total + item["words"]), F.lit(0))
    left = F.col("n_words") - held
    return joined.select(
        "doc_id",
        "source",
        "text_key",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (left >= MIN_WORDS_LEFT * F.col("n_words"))).alias("kept"),
        left.alias("n_words_left"),
        F.coalesce(F.size("common"), F.lit(0)).alias("n_common_lines"),
        F.col("common")["at"].alias("common_places"),
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The kept documents, without the lines that are common on their host; all columns stay."""
    judged = judge_documents(docs).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_key").alias("_key"), "common_places"
    ).distinct()
    joined = docs.select(F.struct("*").alias("doc")).join(
        judged,
        F.col("doc.doc_id").eqNullSafe(F.col("_id"))
        & F.col("doc.source").eqNullSafe(F.col("_source"))
        & (text_key(F.col("doc.text")) == F.col("_key")),
    )
    text = F.when(F.col("common_places").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.filter(F.split("doc.text", "\n"), lambda line, at: ~F.array_contains("common_places", at)), "\n")
    )
    return with_text(joined, docs, text)


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge_documents(read_table(spark, data_dir, "documents")).drop("source", "text_key", "common_places")
