"""The price of each item type over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_periods(clean: DataFrame) -> DataFrame:
    """One row per item type and period in which its price stayed the same.

    The price of a date is the (cost, price) pair of most orders of that date, ties
    to the lower pair.  A period lasts until the day before the next one; the last
    is open.  ``off_price_orders`` counts the orders sold at another pair.  Orders
    without an item type, date, cost or price are left out.

    Orders are counted per date and pair first, so that an item type is as long as
    the calendar, however many orders it has.
    """
    per_pair = (
        clean.dropna(subset=["item_type", "order_date", "unit_cost", "unit_price"])
        .groupBy("item_type", "order_date", "unit_cost", "unit_price")
        .agg(F.count("*").alias("orders"))
    )
    daily = per_pair.groupBy("item_type", "order_date").agg(
        F.sum("orders").alias("orders"),
        F.min(F.struct((-F.col("orders")).alias("fewer"), "unit_cost", "unit_price")).alias("best"),
    )
    price = F.struct("best.unit_cost", "best.unit_price")
    dates = Window.partitionBy("item_type").orderBy("order_date")
    periods = Window.partitionBy("item_type").orderBy("valid_from")
    return (
        daily.withColumn("price", price)
        .withColumn("starts", ~F.col("price").eqNullSafe(F.lag("price").over(dates)))
        .withColumn("period", F.count_if("starts").over(dates))
        .groupBy("item_type", "period", "price")
        .agg(
            F.min("order_date").alias("valid_from"),
            F.sum("orders").alias("orders"),
            F.sum(F.col("orders") + F.col("best.fewer")).alias("off_price_orders"),
        )
        .withColumn("valid_to", F.date_sub(F.lead("valid_from").over(periods), 1))
        .select("item_type", "valid_from", "valid_to", "price.unit_cost", "price.unit_price", "orders", "off_price_orders")
    )
