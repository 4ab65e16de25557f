"""Intermediate tables that are written once and read several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.storage import new_run_folder


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to a new folder of the session's shared storage and read back.

    The work behind them is done once, a lost executor loses none of it, and
    Spark plans what follows by the table's real size.
    """
    folder = new_run_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
