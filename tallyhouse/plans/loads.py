"""Load jobs: landing text and zipped archives into the raw table.

A load parses and types the landing lines once; the typed lines are persisted
so that the accepted rows (appended to the raw table) and the rejected lines
(written to the quarantine table) come from one scan.  Persisted blocks that
an executor loses are recomputed from the landing input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import RAW_COLUMNS
from ..sources import archives, landing
from ..sources.tables import read_table
from ..sources.warehouse import Warehouse

QUARANTINE_TABLE = "rejected_lines"
UNREADABLE_TABLE = "unreadable_archives"
UNREADABLE_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("error", T.StringType())])

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("member", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


@dataclass
class LoadResult:
    """Accepted rows (with their line keys), rejected lines and unreadable archives of one load."""

    accepted: DataFrame
    rejected: DataFrame
    unreadable: DataFrame | None = None


def _persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _quarantine(warehouse: Warehouse, rejects: DataFrame) -> None:
    warehouse.create_if_missing("raw", QUARANTINE_TABLE, QUARANTINE_SCHEMA)
    warehouse.append(rejects.select(*QUARANTINE_SCHEMA.fieldNames()), "raw", QUARANTINE_TABLE)


def load_landing_lines(warehouse: Warehouse, lines: DataFrame) -> LoadResult:
    """Type landing lines, append accepted rows to the raw table and quarantine the rest."""
    typed = _persisted(landing.typed_lines(lines))
    loaded_at = F.current_timestamp()
    try:
        accepted_rows = landing.accepted(typed, landing.LINE_COLUMNS).withColumn("loaded_at", loaded_at)
        warehouse.append_raw(accepted_rows)
        _quarantine(warehouse, landing.rejected(typed).withColumn("member", F.lit(None).cast("string")))
    finally:
        typed.unpersist()
    return LoadResult(warehouse.raw(), warehouse.table("raw", QUARANTINE_TABLE))


def load_archives(warehouse: Warehouse, member_lines: DataFrame) -> LoadResult:
    """Type the lines of zipped landing files, append accepted rows, quarantine bad lines, list unreadable archives.

    The lines are those of ``archives.archive_file_lines`` or ``archive_member_lines``.
    """
    member_lines = _persisted(member_lines)
    try:
        typed = archives.typed_member_lines(member_lines)
        keys = archives.ARCHIVE_KEYS
        accepted_rows = landing.accepted(typed, keys).withColumnRenamed("path", "source_file")
        warehouse.append_raw(accepted_rows.withColumn("loaded_at", F.current_timestamp()))
        _quarantine(warehouse, landing.rejected(typed, keys).withColumnRenamed("path", "source_file"))
        warehouse.create_if_missing("raw", UNREADABLE_TABLE, UNREADABLE_SCHEMA)
        warehouse.append(archives.unreadable_archives(member_lines), "raw", UNREADABLE_TABLE)
    finally:
        member_lines.unpersist()
    return LoadResult(warehouse.raw(), warehouse.table("raw", QUARANTINE_TABLE), warehouse.table("raw", UNREADABLE_TABLE))


# Jobs over a data folder ------------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_csv_lines(_lines(spark, data_dir))


def read_csv_with_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_csv_with_header(_lines(spark, data_dir))


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.map_columns(_lines(spark, data_dir))


def load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.load_typed(_lines(spark, data_dir))


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.load_rejects(_lines(spark, data_dir))


def load_audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.load_audit_by_file(_lines(spark, data_dir))


def load_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole load job: type, append accepted rows to a fresh raw table, quarantine the rest."""
    result = load_landing_lines(Warehouse(spark, suffix=_suffix()), _lines(spark, data_dir))
    return result.accepted.select(*RAW_COLUMNS, "source_file", "line_no")


def read_zipped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.read_zipped_csv(archives.archive_member_lines(read_table(spark, data_dir, "landing_archives")))


def load_zipped_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    result = load_archives(
        Warehouse(spark, suffix=_suffix()), archives.archive_member_lines(read_table(spark, data_dir, "landing_archives"))
    )
    return result.accepted.select(*RAW_COLUMNS, F.col("source_file").alias("path"), "member", "line_no")


def load_audit_by_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts per member of all delivered archives, with damaged archives and members marked."""
    own, partners = (read_table(spark, data_dir, name).select("path", "content") for name in ("landing_archives", "partner_archives"))
    return archives.audit_archives(archives.archive_member_lines(own.unionByName(partners)))


def duplicate_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.duplicate_load_files(_lines(spark, data_dir))


def _suffix() -> str:
    from ..storage import new_version

    return "_" + new_version()[:10]
