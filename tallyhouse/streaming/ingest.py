"""Continuous loads of landing lines and zipped landing files.

Landing files are read as a file stream (each file once, in modification
time order; the checkpoint records which files each micro-batch took).  Every
micro-batch is typed with the same JVM-side code as a batch load, then its
accepted rows and rejected lines are written to per-batch folders of the raw
and quarantine tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..executors import ship_by_value
from ..schemas import RAW_COLUMNS
from ..sources import archives, landing
from ..sources.batches import write_batch

LANDING_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

ARCHIVE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

ship_by_value(__name__)


def landing_line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Landing lines arriving as Parquet files in a folder."""
    reader = spark.readStream.schema(LANDING_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_landing_to_raw(
    lines: DataFrame, raw_table: str, quarantine_table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Type each micro-batch of landing lines; accepted rows to the raw table, rejects to quarantine."""

    def load(batch: DataFrame, batch_id: int) -> None:
        typed = landing.typed_lines(batch).persist()
        try:
            write_batch(landing.accepted(typed, landing.LINE_COLUMNS), raw_table, batch_id)
            write_batch(landing.rejected(typed), quarantine_table, batch_id)
        finally:
            typed.unpersist()

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_reject_counts(lines: DataFrame, counts_table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count of rejected lines per (source_file, reason), kept in streaming state.

    The counts are a streaming aggregation (partial counts per task, state
    per key); every micro-batch rewrites the small current result.
    """
    counts = (
        landing.typed_lines(lines)
        .where(F.col("reject_reason").isNotNull())
        .groupBy("source_file", F.col("reject_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("rejected"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_table)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def archive_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Zip files arriving in a folder, each taken exactly once, oldest first; their content is read later, by member."""
    reader = spark.readStream.format("binaryFile").schema(ARCHIVE_FILE_SCHEMA).option("pathGlobFilter", "*.zip").option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder).drop("content")


def start_archive_ingest(
    files: DataFrame,
    raw_table: str,
    quarantine_table: str,
    unreadable_table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Open each micro-batch's archives; accepted rows, rejects and unreadable archives per batch.

    ``files`` come from ``archive_stream``, or carry their ``content``.
    """
    read_lines = archives.archive_member_lines if "content" in files.columns else archives.archive_file_lines


    def load(batch: DataFrame, batch_id: int) -> None:
        member_lines = read_lines(batch).persist()
        try:
            typed = archives.typed_member_lines(member_lines)
            write_batch(landing.accepted(typed, archives.ARCHIVE_KEYS), raw_table, batch_id)
            write_batch(landing.rejected(typed, archives.ARCHIVE_KEYS), quarantine_table, batch_id)
            write_batch(archives.unreadable_archives(member_lines), unreadable_table, batch_id)
        finally:
            member_lines.unpersist()

    writer = files.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


ACCEPTED_LINE_COLUMNS = [*RAW_COLUMNS, "source_file", "line_no"]
