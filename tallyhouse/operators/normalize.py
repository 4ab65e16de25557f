"""Lookup tables and the orders fact table built from the clean table.

The lookups are distinct value sets of the clean rows, NULL counting as a
value.  They are deliberately not resolved: an item type sold at two prices
gives two product rows and a country filed under two regions gives two
country rows; the data tests report both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import channel_flag, surrogate_key
from ..schemas import ORDERS_COLUMNS


def dim_region(clean: DataFrame) -> DataFrame:
    return clean.select("region").distinct()


def dim_country(clean: DataFrame) -> DataFrame:
    return clean.select("country", "region").distinct()


def dim_product(clean: DataFrame) -> DataFrame:
    """Distinct (item_type, unit_cost, unit_price); cost before price."""
    return clean.select("item_type", "unit_cost", "unit_price").distinct()


def dim_order_priority(clean: DataFrame) -> DataFrame:
    return clean.select("order_priority").distinct()


def fact_orders(clean: DataFrame) -> DataFrame:
    """One row per clean order: hash key, channel flag, renamed columns; no region or prices."""
    return clean.select(
        surrogate_key("order_id", "order_date").alias("id"),
        F.col("order_id").alias("source_order_id"),
        "country",
        channel_flag("sales_channel").alias("is_online"),
        "order_priority",
        F.col("item_type").alias("product_id"),
        "units_sold",
        "order_date",
        "ship_date",
    )


def latest_order_date(target: DataFrame) -> Column:
    """The largest non-NULL order_date of a fact table (NULL if none), as a scalar subquery."""
    return target.agg(F.max("order_date")).scalar()


def orders_incremental(fact: DataFrame, target: DataFrame) -> DataFrame:
    """Fact rows dated strictly after the target's latest order_date.

    With no dated target row every fact row loads.  Otherwise rows on or
    before the mark, and rows without a date, are never loaded: the strict
    filter loses late and same-day orders (see ``incremental_missed_orders``).
    The mark is an uncorrelated scalar subquery that Spark evaluates once and
    inlines into the filter.
    """
    mark = latest_order_date(target)
    return fact.where(mark.isNull() | (F.col("order_date") > mark)).select(*ORDERS_COLUMNS)


def incremental_missed_orders(fact: DataFrame, target: DataFrame) -> DataFrame:
    """Fact rows absent from the target and dated on or before its latest date (or undated)."""
    mark = latest_order_date(target)
    known = target.select(F.col("source_order_id").alias("known_id")).where(F.col("known_id").isNotNull())
    absent = fact.join(known, fact["source_order_id"] == known["known_id"], "left_anti")
    return absent.where(
        mark.isNotNull() & (F.col("order_date").isNull() | (F.col("order_date") <= mark))
    ).select(*ORDERS_COLUMNS)


def upsert_orders(fact: DataFrame, target: DataFrame) -> DataFrame:
    """Merge fact rows into a target by order id, keeping each order's earliest-dated version.

    A fact order absent from the target is inserted.  A present one replaces
    all target rows of that order when the target holds no date for it or the
    fact row is dated earlier than the target's earliest date; otherwise the
    target rows stay.  Fact rows without an order id are ignored, and target
    orders absent from the fact rows stay.
    """
    incoming = fact.where(F.col("source_order_id").isNotNull())
    per_order = target.where(F.col("source_order_id").isNotNull()).groupBy("source_order_id").agg(
        F.min("order_date").alias("target_first_date")
    ).withColumn("in_target", F.lit(True))
    decided = incoming.join(per_order, "source_order_id", "left")
    winners = decided.where(
        F.col("in_target").isNull()
        | F.col("target_first_date").isNull()
        | (F.col("order_date") < F.col("target_first_date"))
    ).select(*ORDERS_COLUMNS)
    replaced = winners.where(F.col("source_order_id").isNotNull()).select(
        F.col("source_order_id").alias("replaced_id")
    )
    kept = target.join(replaced, target["source_order_id"] == replaced["replaced_id"], "left_anti")
    return kept.select(*ORDERS_COLUMNS).unionByName(winners)
