"""Jobs that keep the history of the clean orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.history import later_versions, order_versions
from ..sources.tables import read_table
from ..sources.warehouse import Warehouse
from .loads import _suffix
from .refresh import NEW_LOADS_FROM

CLOSED, PRESENT, HISTORY = "closed_order_versions", "present_order_versions", "order_history"
#: The versions that the last extension found, before they are dealt out to the tables above.
FOUND = "found_order_versions"


def extend_history(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Take raw records, loaded after all earlier ones, into the stored history; returns the whole history.

    Closed versions are only ever appended to.  Present ones are a table of their
    own, which is replaced last; a run that breaks off can be repeated, as versions
    that were closed already are not appended again.
    """
    if warehouse.exists("raw", PRESENT):
        versions = later_versions(warehouse.table("raw", PRESENT), records)
    else:
        versions = order_versions(records)
    versions = warehouse.replace(versions, "raw", FOUND)  # worked out once for both tables
    warehouse.create_if_missing("raw", CLOSED, versions.schema)
    known = warehouse.table("raw", CLOSED).select(F.col("order_id").alias("known_id"), F.col("valid_from").alias("known_from"))
    is_known = F.col("order_id").eqNullSafe(F.col("known_id")) & (F.col("valid_from") == F.col("known_from"))
    warehouse.append(versions.where("valid_to is not null").join(known, is_known, "left_anti"), "raw", CLOSED)
    warehouse.replace(versions.where("valid_to is null"), "raw", PRESENT)
    parts = [f"SELECT * FROM {warehouse.name('raw', name)}" for name in (CLOSED, PRESENT)]
    return warehouse.publish_view("raw", HISTORY, " UNION ALL ".join(parts))


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of all delivered orders: first that of the earlier loads, then the newest taken in."""
    warehouse = Warehouse(spark, suffix=_suffix())
    raw = read_table(spark, data_dir, "sales_records")
    new = F.col("loaded_at") >= F.lit(NEW_LOADS_FROM).cast("date")
    extend_history(warehouse, raw.where(~new))
    return extend_history(warehouse, raw.where(new))
