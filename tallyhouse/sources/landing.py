"""Landing CSV files: scanning, positional binding, typing and quarantine.

Landing text arrives as one row per physical line (``source_file``,
``line_no``, ``line``), the way a text scan of the landing folder delivers
it.  Parsing, binding and typing are built-in column expressions, so a load
is a single map-only pass over the lines: no shuffle, no Python.

A line is rejected when a non-empty field fails its type or a text field
exceeds 255 characters; its reason is the first failing column by position.
Empty or missing fields are NULL and are left to the data tests.  Blank lines
and header lines (starting ``Region,Country,``) yield nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.csv import is_blank, is_header, parsed_fields, split_raw, strip_carriage_return, unquote_field
from ..functions.typing import field_fails, first_failure, typed_value
from ..operators.lookup import sized_lookup
from ..schemas import RAW_COLUMNS, RAW_SCHEMA

LINE_COLUMNS = ["source_file", "line_no"]


def read_landing_text(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of every file below a landing folder, numbered from 1 per file.

    Large files are read in blocks by several tasks.  A first pass counts each
    block's lines; a line's number is its place in its block after the lines of
    the blocks before.  Only a newline ends a line, so carriage returns stay.
    """
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    lines = text.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    before = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("source_file", "block")
        .agg(F.min("place").alias("first_place"), F.count(F.lit(1)).alias("lines"))
        .withColumn("lines_before", F.coalesce(F.sum("lines").over(before), F.lit(0)))
        .drop("lines")
    )
    return lines.join(blocks, ["source_file", "block"]).select(
        "source_file", (F.col("lines_before") + F.col("place") - F.col("first_place") + 1).alias("line_no"), "line"
    )


def with_text(lines: DataFrame) -> DataFrame:
    """Add ``text``: the line without a trailing carriage return."""
    return lines.withColumn("text", strip_carriage_return("line"))


def records(lines: DataFrame) -> DataFrame:
    """Non-blank lines (header lines included) with their raw, still quoted, fields."""
    return with_text(lines).where(~is_blank(F.col("text"))).withColumn("fields", split_raw(F.col("text")))


def read_csv_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line as a record: field_count and all fields as text (empty -> NULL)."""
    return records(lines).select(
        *LINE_COLUMNS,
        F.size("fields").cast("int").alias("field_count"),
        F.transform("fields", unquote_field).alias("fields"),
    )


def bind_positional(df: DataFrame) -> DataFrame:
    """Parse ``text`` once per row into the 11 raw columns, as text.

    The parse runs inside a generator (``inline`` of a one-element array), so
    the bound fields are plain attributes: filters on values derived from them
    (such as the reject reason) are evaluated on the parsed columns instead of
    re-parsing the line for every field they mention.
    """
    keep = [c for c in df.columns if c not in RAW_COLUMNS]
    return df.select(*keep, F.inline(F.array(parsed_fields(F.col("text")))))


def map_columns(lines: DataFrame) -> DataFrame:
    """Fields 0..10 of every non-blank line bound by position to the raw column names, as text."""
    recs = with_text(lines).where(~is_blank(F.col("text")))
    return bind_positional(recs).select(*LINE_COLUMNS, *RAW_COLUMNS)


def header_files(lines: DataFrame) -> DataFrame:
    """Files whose first line is a header line."""
    first = with_text(lines).where((F.col("line_no") == 1) & is_header(F.col("text")))
    return first.select("source_file").distinct()


def read_csv_with_header(lines: DataFrame) -> DataFrame:
    """Lines of header-bearing files, first line dropped unread, fields bound by position."""
    files = header_files(lines)
    body = lines.where(F.col("line_no") != 1).join(sized_lookup(files), "source_file", "left_semi")
    return map_columns(body)


def data_records(lines: DataFrame) -> DataFrame:
    """Non-blank, non-header lines with their positional text fields."""
    text = with_text(lines)
    return bind_positional(text.where(~is_blank(F.col("text")) & ~is_header(F.col("text"))))


def type_fields(bound: DataFrame) -> DataFrame:
    """Typed raw columns plus ``reject_reason`` (NULL when the line is accepted)."""
    typed = {name: typed_value(name, F.col(name)) for name in RAW_COLUMNS}
    fails = {name: field_fails(F.col(name), typed[name]) for name in RAW_COLUMNS}
    keep = [c for c in bound.columns if c not in RAW_COLUMNS]
    return bound.select(
        *keep,
        *[typed[name].cast(RAW_SCHEMA[name].dataType).alias(name) for name in RAW_COLUMNS],
        first_failure(fails).alias("reject_reason"),
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every data line of the landing text, typed, with its reject reason."""
    return type_fields(data_records(lines))


def accepted(typed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return typed.where(F.col("reject_reason").isNull()).select(*RAW_COLUMNS, *(extra or []))


def rejected(typed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rejected lines: their keys, the line text without carriage return, and the reason."""
    cols = keys if keys is not None else LINE_COLUMNS
    return typed.where(F.col("reject_reason").isNotNull()).select(
        *cols, F.col("text").alias("line"), F.col("reject_reason").alias("reason")
    )


def load_typed(lines: DataFrame) -> DataFrame:
    """Accepted typed rows in raw column order."""
    return accepted(typed_lines(lines))


def load_rejects(lines: DataFrame) -> DataFrame:
    return rejected(typed_lines(lines))


def load_audit_by_file(lines: DataFrame) -> DataFrame:
    """Per file: lines read, header lines, blank lines, accepted and rejected, in one pass."""
    text = with_text(lines)
    blank = is_blank(F.col("text"))
    header = ~blank & is_header(F.col("text"))
    data = ~blank & ~header
    flagged = text.select(
        "source_file",
        "text",
        blank.alias("blank"),
        header.alias("header"),
        data.alias("data"),
    )
    typed = type_fields(bind_positional(flagged))
    return typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("header")).alias("header_lines"),
        F.count_if(F.col("blank")).alias("blank_lines"),
        F.count_if(F.col("data") & F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("data") & F.col("reject_reason").isNotNull()).alias("rejected"),
    )


def duplicate_load_files(lines: DataFrame) -> DataFrame:
    """Files with lines delivered more than once, and how often the whole file came.

    Lines are the same when file, number and text are equal.  Counting equal
    lines first keeps a file that was delivered many times from reaching one task.
    """
    times = lines.groupBy("source_file", "line_no", "line").agg(F.count(F.lit(1)).alias("times"))
    return (
        times.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("distinct_lines"),
            F.count_if(F.col("times") > 1).alias("repeated_lines"),
            (F.sum("times") - F.count(F.lit(1))).alias("surplus_rows"),
            F.min("times").alias("full_deliveries"),
        )
        .where("repeated_lines > 0")
    )
