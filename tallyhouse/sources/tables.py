"""Reading the delivered tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``sales_records`` (the raw table as loaded), ``landing_lines`` (landing CSV
text, one row per physical line), ``landing_archives`` (zipped landing
files), ``orders_target`` (an existing orders fact table) and
``order_accounts`` (the customer account of each order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import RAW_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11 declared raw columns of the raw sales table; load metadata is not part of it."""
    return read_table(spark, data_dir, "sales_records").select(*RAW_COLUMNS)
