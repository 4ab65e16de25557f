"""Exactly-once micro-batch sinks.

Each micro-batch writes its output to a folder named after its batch id, with
overwrite.  The streaming checkpoint commits a batch only after the write;
after a failure or a stop the uncommitted batch is replayed with the same id
and the same input, so its folder is rewritten, never duplicated.  Readers
see the table as the union of all batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """All committed batch folders of a table (the batch_id column is dropped)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(table)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            if schema is None:
                raise
            return spark.createDataFrame([], schema)
        raise
    return df.drop("batch_id")
