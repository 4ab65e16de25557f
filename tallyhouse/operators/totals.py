"""Sums of the clean orders at the finest level that any lookup or report needs.

One row per order date, priority, channel flag, region, country, item type and
price pair.  There are only so many of these, however many orders arrive, and all
lookups and reports can be derived from them without another look at the orders.

All sums are of whole numbers.  An order that leaves the clean table, because a
load corrected or removed it, is therefore taken off exactly, and totals kept
current change by change equal those summed anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import channel_flag
from ..functions.measures import days_between

TOTAL_KEYS = ["order_date", "order_priority", "is_online", "region", "country", "item_type", "unit_cost", "unit_price"]
SUMS = ["clean_rows", "orders", "units", "known_units", "ship_days", "shipped"]


def order_totals(clean: DataFrame) -> DataFrame:
    """Totals of clean rows.  ``orders`` leaves out the row without an id; sums of nothing but NULL are NULL."""
    days = days_between("order_date", "ship_date")
    return clean.withColumn("is_online", channel_flag("sales_channel")).groupBy(*TOTAL_KEYS).agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count("order_id").alias("orders"),
        F.sum("units_sold").alias("units"),
        F.count("units_sold").alias("known_units"),
        F.sum(days).cast("bigint").alias("ship_days"),
        F.count(days).alias("shipped"),
    )


def _signed(clean: DataFrame, sign: int) -> DataFrame:
    """Each clean row as a total of its own, to be added (1) or taken off (-1)."""
    days = days_between("order_date", "ship_date")
    known = lambda value: value.isNotNull().cast("int")
    values = (F.lit(1), known(F.col("order_id")), F.col("units_sold"), known(F.col("units_sold")), days, known(days))
    measures = [(sign * value).cast("bigint").alias(name) for name, value in zip(SUMS, values, strict=True)]
    return clean.withColumn("is_online", channel_flag("sales_channel")).select(*TOTAL_KEYS, *measures)


def updated_totals(totals: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """``totals`` after clean rows were added and others removed; what no clean row supports any more is gone.

    All three are summed together, so the changes are shuffled once.
    """
    stacked = reduce(DataFrame.unionByName, [totals, _signed(added, 1), _signed(removed, -1)])
    summed = stacked.groupBy(*TOTAL_KEYS).agg(*(F.sum(name).alias(name) for name in SUMS)).where("clean_rows > 0")
    return summed.withColumns(
        {"units": F.when(F.col("known_units") > 0, F.col("units")), "ship_days": F.when(F.col("shipped") > 0, F.col("ship_days"))}
    )


def item_sums(orders: DataFrame, *keys: str) -> DataFrame:
    """Order counts, units and shipping days per item type and ``keys``, from fact rows or from order totals.

    Reports join lookups to these sums, not to the orders, so a lookup that is too
    large to broadcast makes Spark shuffle one row per key instead of every order.
    """
    if "clean_rows" in orders.columns:
        orders = orders.withColumnRenamed("item_type", "product_id")
        measures = [F.sum(name).alias(name) for name in ("orders", "units", "ship_days", "shipped")]
    else:
        days = days_between("order_date", "ship_date")
        measures = [
            F.count("source_order_id").alias("orders"),
            F.sum("units_sold").alias("units"),
            F.sum(days).alias("ship_days"),
            F.count(days).alias("shipped"),
        ]
    return orders.groupBy("product_id", *keys).agg(*measures)
