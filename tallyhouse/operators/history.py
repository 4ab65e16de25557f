"""Every version of each order, with the time in which it was the clean row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import RAW_COLUMNS
from .dedup import TIE_BREAK_COLUMNS, keep_first, ordering_key, record_of


def order_versions(records: DataFrame) -> DataFrame:
    """One row per order and version: the raw columns, ``valid_from`` and ``valid_to`` (NULL for the present one).

    ``records`` have the raw columns and ``loaded_at``.  An order's clean row at a
    moment is the first of all its records loaded until then.  Only the first record
    of an order and load is kept before the loads are put in order, so an order that
    was sent thousands of times is as long as its number of loads.
    """
    return _versions(_first_of_load(records))


def later_versions(present: DataFrame, records: DataFrame) -> DataFrame:
    """The present versions, closed where later loads replaced them, and all versions that these loads added."""
    known = present.select(*RAW_COLUMNS, F.col("valid_from").alias("loaded_at"))
    return _versions(known.unionByName(_first_of_load(records)))


def _first_of_load(records: DataFrame) -> DataFrame:
    return keep_first(records.select(*RAW_COLUMNS, "loaded_at"), ["order_id", "loaded_at"], ["order_date", *TIE_BREAK_COLUMNS])


def _versions(firsts: DataFrame) -> DataFrame:
    """Versions from a few records per order and load; those of the same load count together."""
    loads = Window.partitionBy("order_id").orderBy("loaded_at")
    until_then = loads.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        firsts.select("order_id", "loaded_at", F.min(ordering_key()).over(until_then).alias("record"))
        .withColumn("before", F.lag("record").over(loads))
        .where(~F.col("record").eqNullSafe(F.col("before")))
        .withColumn("valid_to", F.lead("loaded_at").over(loads))
        .select(record_of(F.col("record"), F.col("order_id")).alias("row"), F.col("loaded_at").alias("valid_from"), "valid_to")
        .select("row.*", "valid_from", "valid_to")
    )
