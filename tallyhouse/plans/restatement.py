"""Jobs that restate, back out and compare figures of a stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics, dashboard, restatement
from ..operators.dedup import earliest_orders
from ..operators.normalize import dim_product, fact_orders
from ..schemas import RAW_COLUMNS
from ..sources.tables import read_table, table_path
from ..sources.warehouse import RAW_TABLE, Warehouse
from .layers import sales_layers
from .loads import _suffix
from .pipeline import CLEAN_TABLE

#: Loads of this period are backed out, its end excluded.
FAULTY_LOADS = ("2016-07-01", "2016-08-01")
#: The channel snapshot holds what was loaded before this day.
SNAPSHOT_DAY = "2018-01-01"
SNAPSHOT_TABLE = "performance_by_channel_snapshot"


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's orders and revenue at its close beside today's figures."""
    layers = sales_layers(spark, data_dir)
    raw = read_table(spark, data_dir, "sales_records")
    return restatement.month_close_restatement(raw, layers.clean, layers.product, layers.lookup_rows)


def double_counted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which item types and countries the reports count several times."""
    return restatement.double_counted_revenue(sales_layers(spark, data_dir).clean)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table behind all dashboard tiles, stored in the analytics layer."""
    layers = sales_layers(spark, data_dir)
    measures = dashboard.order_measures(layers.orders, layers.product, layers.country, layers.lookup_rows)
    return Warehouse(spark, suffix=_suffix()).replace(dashboard.dashboard_cube(measures), "analytics", "dashboard_cube")


def remove_loads(warehouse: Warehouse, start: str, end: str) -> DataFrame:
    """Remove the records loaded from ``start`` to before ``end`` and correct the orders they decided.

    Needs the stored clean table.  The raw table is replaced last: a run that
    breaks off can be repeated, and a repeated run changes nothing.
    """
    raw, clean = warehouse.raw(), warehouse.table("raw", CLEAN_TABLE)
    faulty = (F.col("loaded_at") >= F.lit(start).cast("date")) & (F.col("loaded_at") < F.lit(end).cast("date"))
    changes = warehouse.replace(restatement.backed_out_orders(raw, clean, faulty), "raw", "backed_out_orders")
    corrected = warehouse.replace(restatement.apply_changes(clean, changes), "raw", CLEAN_TABLE)
    warehouse.replace(fact_orders(corrected), "normalized", "orders")
    warehouse.replace(raw.where(~F.coalesce(faulty, F.lit(False))), "raw", RAW_TABLE)
    return changes


def back_out_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back out a faulty month of loads; returns the corrected and removed orders."""
    warehouse = Warehouse(spark, suffix=_suffix())
    warehouse.declare_raw_source(table_path(data_dir, "sales_records"))
    warehouse.replace(earliest_orders(warehouse.raw().select(*RAW_COLUMNS)), "raw", CLEAN_TABLE)
    return remove_loads(warehouse, *FAULTY_LOADS)


def channel_report(raw: DataFrame) -> DataFrame:
    """The channel report over raw records, money in whole cents."""
    clean = earliest_orders(raw)
    report = analytics.performance_by_channel(fact_orders(clean), dim_product(clean))
    return report.withColumns({name: F.round(name, 2) for name in ("total_revenue", "total_profit")})


def differences_from_snapshot(warehouse: Warehouse, report: DataFrame) -> DataFrame:
    """Distinct rows that only the stored snapshot or only the report holds, with their side.

    The first report becomes the snapshot; later ones leave it as it is.
    """
    if not warehouse.exists("analytics", SNAPSHOT_TABLE):
        warehouse.replace(report, "analytics", SNAPSHOT_TABLE)
    snapshot = warehouse.table("analytics", SNAPSHOT_TABLE)
    only = lambda side, rows, others: rows.subtract(others).select(F.lit(side).alias("side"), "*")
    return only("snapshot", snapshot, report).unionByName(only("current", report, snapshot))


def channel_snapshot_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel report of all loads against the stored report of the loads up to a day."""
    warehouse = Warehouse(spark, suffix=_suffix())
    raw = read_table(spark, data_dir, "sales_records")
    differences_from_snapshot(warehouse, channel_report(raw.where(F.col("loaded_at") < F.lit(SNAPSHOT_DAY).cast("date"))))
    current = warehouse.replace(channel_report(raw), "analytics", "performance_by_channel")
    return differences_from_snapshot(warehouse, current)
