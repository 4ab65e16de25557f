"""Removal of passages that an earlier document already holds.

Texts are cut into lines, and long text lines further at certain words, so that
a passage is cut alike wherever it stands in a line.  Every three neighbouring
lines form a window.  Windows found more than once in the whole corpus are
repeats; all but their first occurrence (by document id, then position) go.
Overlapping and adjoining windows merge to passages.  Passages of three whole text
lines go whatever their length, as menus, lists and code have short lines; within a
text line, short passages are common turns of phrase and stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.text import text_key, with_computed, with_text
from tallyhouse.sources.tables import read_table

#: Besides line breaks, a line ends after a word with a punctuation mark or an n at its end: about every fifth word.
LINE_END = r"(?<=\n)(?!\n)|(?<=[.!?,;:n] )"
WINDOW_LINES = 3
MIN_PASSAGE_CHARS = 160


def _lines(text):
    return F.split(text, LINE_END, -1)


def _start(place: Column) -> Column:
    return place.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")


def _windows(docs: DataFrame) -> DataFrame:
    """One row per window: its hash, place and document.  Shorter texts are one window.

    The place joins the key of the text and the window's first line in one number.
    There are many rows, so they hold no more than they need, and what neighbours
    have in common comes last, where it compresses best in the shuffle.
    """
    lines = [F.trim(F.get("lines", F.col("start") + k), F.lit(" \t\r\n")) for k in range(WINDOW_LINES)]
    return (
        docs.where("text != ''")
        .select("doc_id", text_key(F.col("text")).alias("text_key"), _lines(F.col("text")).alias("lines"))
        .select("*", F.explode(F.sequence(F.lit(0), F.greatest(F.size("lines") - WINDOW_LINES, F.lit(0)))).alias("start"))
        .select(F.xxhash64(*lines).alias("window"), (F.shiftleft(F.col("text_key").cast("bigint"), 32) + F.col("start")).alias("place"), "doc_id")
    )


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Per document with repeats: the first lines of its windows that occur earlier in the corpus.

    Windows are shuffled once.  Equal ones then stand in the order of their
    documents, and all but the first are repeats.
    """
    in_order = Window.partitionBy("window").orderBy("doc_id", "place")
    return (
        _windows(docs)
        .withColumn("occurrence", F.rank().over(in_order))
        .where("occurrence > 1")
        .groupBy("doc_id", F.shiftright("place", 32).cast("int").alias("text_key"))
        .agg(F.array_sort(F.collect_set(_start(F.col("place")))).alias("starts"))
    )


def _passages(starts: Column, lines: Column) -> Column:
    """The first line of each merged run of windows, and the line after it; short runs within text lines are left out."""
    follows = lambda at: F.get(starts, at) + WINDOW_LINES
    firsts = F.filter(starts, lambda start, at: F.coalesce(follows(at - 1) < start, F.lit(True)))
    lasts = F.filter(starts, lambda start, at: F.coalesce(start + WINDOW_LINES < F.get(starts, at + 1), F.lit(True)))
    runs = F.zip_with(firsts, lasts, lambda first, last: F.struct(first.alias("first"), (last + WINDOW_LINES).alias("after")))
    covered = lambda run: F.slice(lines, run["first"] + 1, run["after"] - run["first"])
    long = lambda run: F.length(F.array_join(covered(run), "")) >= MIN_PASSAGE_CHARS
    whole = lambda run: F.size(F.filter(covered(run), lambda line: F.endswith(line, F.lit("\n")))) >= WINDOW_LINES
    return F.filter(runs, lambda run: long(run) | whole(run))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without passages that occur earlier in the corpus.

    All columns stay; ``n_chars``, where present, follows the new text.  A text
    that an earlier one holds completely becomes empty.  NULL and empty texts stay
    as they are, and so do passages of less than three text lines and 160 characters.  A NULL id sorts first;
    rows that repeat both id and text are one document and stay alike.
    """
    repeats = repeated_windows(docs.select("doc_id", "text")).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "starts"
    )
    row = docs.select(F.struct("*").alias("doc"))
    joined = row.join(
        repeats,
        F.col("doc.doc_id").eqNullSafe(F.col("_id")) & (text_key(F.col("doc.text")) == F.col("_key")),
        "left",
    )
    joined = with_computed(joined, lines=F.when(F.col("starts").isNotNull(), _lines(F.col("doc.text"))))
    joined = with_computed(joined, passages=_passages(F.col("starts"), F.col("lines")))
    covered = lambda at: F.exists("passages", lambda run: (at >= run["first"]) & (at < run["after"]))
    text = F.when(F.coalesce(F.size("passages"), F.lit(0)) <= 0, F.col("doc.text")).otherwise(
        F.array_join(F.filter("lines", lambda line, at: ~covered(at)), "")
    )
    return with_text(joined, docs, text)


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's id and its text without passages that earlier documents hold."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
