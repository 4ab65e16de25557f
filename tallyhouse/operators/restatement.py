"""What changed in the figures: late and corrected loads, backed-out loads, and values counted several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import RAW_COLUMNS
from .analytics import Sizes, product_factors
from .dedup import TIE_BREAK_COLUMNS, earliest_orders
from .lookup import lookup_join


def orders_known_at_close(raw: DataFrame) -> DataFrame:
    """(order_id, month, item_type, units_sold): the orders dated in each month, as known at its close.

    At a month's close only records loaded before the next month's first day
    exist, and the earliest-dated of them decides the order.  Records are first
    folded per order and month, so an order with very many records stays small.
    """
    dated = raw.where(F.col("order_date").isNotNull()).withColumn("month", F.trunc("order_date", "month"))
    nulls_last = [part for c in TIE_BREAK_COLUMNS for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    known = F.col("loaded_at") < F.add_months("month", 1)
    per_month = dated.groupBy("order_id", "month").agg(
        F.min(F.when(known, F.struct("order_date", *nulls_last))).alias("record"),
        F.min("loaded_at").alias("first_load"),
    )
    earlier_months = Window.partitionBy("order_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    decided_earlier = F.coalesce(F.min("first_load").over(earlier_months) < F.add_months("month", 1), F.lit(False))
    return (
        per_month.withColumn("decided_earlier", decided_earlier)
        .where(F.col("record").isNotNull() & ~F.col("decided_earlier"))
        .select("order_id", "month", "record.item_type", "record.units_sold")
    )


def month_close_restatement(raw: DataFrame, clean: DataFrame, product: DataFrame, sizes: Sizes = None) -> DataFrame:
    """Per month: orders and revenue as known at its close, and as known today, both at today's prices."""
    closed = orders_known_at_close(raw).withColumn("closed", F.lit(True))
    current = clean.where(F.col("order_date").isNotNull()).select(
        "order_id", F.trunc("order_date", "month").alias("month"), "item_type", "units_sold", F.lit(False).alias("closed")
    )
    rows = (sizes or {}).get("product")
    priced = lookup_join(closed.unionByName(current), product_factors(product), "item_type", known_rows=rows)
    side = lambda closed: F.col("closed") == F.lit(closed)
    orders = lambda closed: F.count(F.when(side(closed), F.col("order_id")))
    revenue = lambda closed: F.coalesce(F.sum(F.when(side(closed), F.col("units_sold") * F.col("price_sum"))), F.lit(0.0))
    return priced.groupBy("month").agg(
        orders(True).alias("closed_orders"),
        revenue(True).alias("closed_revenue"),
        orders(False).alias("current_orders"),
        revenue(False).alias("current_revenue"),
    )


def double_counted_revenue(clean: DataFrame) -> DataFrame:
    """Item types and countries with several lookup rows: their revenue once, and as reports count it.

    Clean rows are folded per lookup row first, so no value's rows meet in one task.
    """
    own_revenue = F.sum(F.col("units_sold") * F.col("unit_price")).alias("revenue")
    products = (
        clean.where(F.col("item_type").isNotNull())
        .groupBy("item_type", "unit_cost", "unit_price")
        .agg(F.sum("units_sold").alias("units"), own_revenue)
        .groupBy(F.lit("product").alias("lookup"), F.col("item_type").alias("value"))
        .agg(
            F.count(F.lit(1)).alias("lookup_rows"),
            F.sum("revenue").alias("revenue_once"),
            (F.sum("units") * F.sum("unit_price")).alias("revenue_reported"),
        )
    )
    countries = (
        clean.where(F.col("country").isNotNull())
        .groupBy("country", "region")
        .agg(own_revenue)
        .groupBy(F.lit("country").alias("lookup"), F.col("country").alias("value"))
        .agg(F.count("region").alias("lookup_rows"), F.sum("revenue").alias("revenue_once"))
        .withColumn("revenue_reported", F.col("revenue_once") * F.col("lookup_rows"))
    )
    return products.unionByName(countries).where("lookup_rows > 1")


def backed_out_orders(raw: DataFrame, clean: DataFrame, faulty: Column) -> DataFrame:
    """The orders whose clean row changes once the ``faulty`` raw records are gone.

    ``change`` is 'removed' with the former clean row where no record is left,
    else 'changed' with the new one.  Only orders with a faulty record are
    deduplicated again.  NULL order ids are one order.
    """
    faulty = F.coalesce(faulty, F.lit(False))
    touched = raw.where(faulty).select(F.col("order_id").alias("touched_id")).distinct()
    is_touched = F.col("order_id").eqNullSafe(F.col("touched_id"))
    former = clean.join(touched, is_touched, "left_semi").select(F.struct(*RAW_COLUMNS).alias("former"))
    left = earliest_orders(raw.where(~faulty).join(touched, is_touched, "left_semi")).select(F.struct(*RAW_COLUMNS).alias("new"))
    return (
        former.join(left, F.col("former.order_id").eqNullSafe(F.col("new.order_id")), "left")
        .where(~F.col("former").eqNullSafe(F.col("new")))
        .select(F.when(F.col("new").isNull(), "removed").otherwise("changed").alias("change"), F.coalesce("new", "former").alias("row"))
        .select("change", "row.*")
    )


def apply_changes(clean: DataFrame, changes: DataFrame) -> DataFrame:
    """The clean table after ``backed_out_orders``: removed orders gone, changed ones replaced."""
    ids = changes.select(F.col("order_id").alias("changed_id"))
    untouched = clean.join(ids, F.col("order_id").eqNullSafe(F.col("changed_id")), "left_anti")
    return untouched.unionByName(changes.where("change = 'changed'").select(*RAW_COLUMNS))
