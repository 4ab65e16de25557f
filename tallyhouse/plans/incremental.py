"""Incremental loads of the orders fact table.

The dormant incremental model appends the clean orders dated strictly after
the target's latest order date.  These jobs run it, report what it can never
load, merge instead of appending, and replay it over the history of raw
loads.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import normalize, reconcile
from ..operators.dedup import TIE_BREAK_COLUMNS, earliest_orders, keep_first
from ..operators.history import order_versions
from ..operators.lookup import sized_lookup
from ..schemas import ORDERS_COLUMNS, RAW_COLUMNS
from ..sources.tables import read_table
from ..sources.warehouse import Warehouse
from .loads import _suffix
from .layers import sales_layers

TARGET_TABLE = "orders"


def append_increment(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Append the fact rows dated after the stored target's latest date; returns what was appended.

    The new rows are computed from the target as it was before the append
    and written once, so the append never reads its own output.
    """
    target = warehouse.table("normalized", TARGET_TABLE)
    increment = normalize.orders_incremental(fact, target)
    staged = warehouse.replace(increment, "normalized", "orders_increment")
    warehouse.append(staged, "normalized", TARGET_TABLE)
    return staged


def _target_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """A warehouse whose orders table starts as a copy of the delivered existing fact table."""
    warehouse = Warehouse(spark, suffix=_suffix())
    warehouse.replace(read_table(spark, data_dir, "orders_target").select(*ORDERS_COLUMNS), "normalized", TARGET_TABLE)
    return warehouse


def orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows an incremental run appends to the existing fact table."""
    warehouse = _target_warehouse(spark, data_dir)
    return append_increment(warehouse, sales_layers(spark, data_dir).orders)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the increment to the existing fact table, then check order counts."""
    warehouse = _target_warehouse(spark, data_dir)
    layers = sales_layers(spark, data_dir)
    append_increment(warehouse, layers.orders)
    target = warehouse.table("normalized", TARGET_TABLE)
    warehouse.replace(
        reconcile.incremental_model_correctness(layers.clean, target), "analytics", "incremental_model_correctness"
    )
    return target


def incremental_missed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.incremental_missed_orders(
        sales_layers(spark, data_dir).orders, read_table(spark, data_dir, "orders_target")
    )


def upsert_orders_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rebuilt fact rows into the existing fact table and store the result in its place."""
    warehouse = _target_warehouse(spark, data_dir)
    target = warehouse.table("normalized", TARGET_TABLE)
    merged = normalize.upsert_orders(sales_layers(spark, data_dir).orders, target)
    return warehouse.replace(merged, "normalized", TARGET_TABLE)


def replay_increments(raw: DataFrame) -> DataFrame:
    """The fact table the incremental model would have built over the raw loads in arrival order.

    Loads are the distinct ``loaded_at`` values.  Until a dated row has been
    loaded, every load appends all clean orders so far: each version of an order is
    appended once for every such load in which it was the clean row.

    After that, with m the target's latest date before a load, the load appends the
    clean orders dated after m.  An order's clean date is NULL until its first load
    with a dated row and can only fall after that, while m only rises; so an order
    is appended at most once, at the first load that brings it a dated row, with
    that load's earliest dated record, and only if that date exceeds the maximum of
    the same first dates of all orders that got theirs in earlier loads.  That
    turns the replay into one keep-first over the raw rows, a per-load maximum
    and a running maximum over loads, instead of one rebuild per load.
    """
    dated = raw.where(F.col("order_date").isNotNull())
    first_dated_load = dated.agg(F.min("loaded_at")).scalar()

    early = raw.where(first_dated_load.isNull() | (F.col("loaded_at") <= first_dated_load))
    # One row per early load, numbered in order; normally there is just one.
    loads = early.select("loaded_at").distinct().withColumn("number", F.row_number().over(Window.orderBy("loaded_at")))
    start = loads.select(F.col("loaded_at").alias("valid_from"), F.col("number").alias("first"))
    end = loads.select(F.col("loaded_at").alias("valid_to"), F.col("number").alias("next"))
    repeats = F.sequence(F.col("first"), F.coalesce("next", loads.agg(F.max("number")).scalar() + 1) - 1)
    versions = order_versions(early).join(start, "valid_from").join(end, "valid_to", "left")
    repeated = versions.select(*RAW_COLUMNS, F.explode(repeats)).select(*RAW_COLUMNS)

    # Later loads: candidates are each order's earliest dated record of its first dated load.
    candidates = keep_first(
        dated.select(*RAW_COLUMNS, "loaded_at"), ["order_id"], ["loaded_at", "order_date", *TIE_BREAK_COLUMNS]
    )
    per_load = candidates.groupBy("loaded_at").agg(F.max("order_date").alias("load_max"))
    # One row per load, ordered by load time: the running maximum needs the
    # loads in one sequence, and its size grows with the number of loads only.
    earlier = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_load.select("loaded_at", F.max("load_max").over(earlier).alias("mark"))
    later = candidates.where(F.col("loaded_at") > first_dated_load)
    appended = later.join(sized_lookup(marks), "loaded_at").where(F.col("order_date") > F.col("mark"))
    return normalize.fact_orders(repeated.unionByName(appended.select(*RAW_COLUMNS))).select(*ORDERS_COLUMNS)


def replay_incremental_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "sales_records").select(*RAW_COLUMNS, "loaded_at")
    return replay_increments(raw)
