"""Business-rule and reconciliation tests across the layers.

Each returns its violations; no rows means the test passes.  Totals are
one-row aggregates compared with a scalar subquery, so no cross join and no
Spark-driver round trip is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lookup import sized_lookup

# Absolute tolerance of the money reconciliations.
MONEY_TOLERANCE = 0.01


def raw_data_deduplicated(clean: DataFrame) -> DataFrame:
    """Order ids occurring in more than one row (the NULL group counts as one value)."""
    return (
        clean.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .where(F.col("record_count") > 1)
    )


def all_regions_have_countries(region: DataFrame, country: DataFrame) -> DataFrame:
    """Regions with no country row, plus one row per matching country row whose country is NULL."""
    countries = country.select(F.col("region").alias("__c_region"), F.col("country"))
    joined = region.join(countries, region["region"] == countries["__c_region"], "left")
    return joined.where(F.col("country").isNull()).select("region")


def incremental_model_correctness(clean: DataFrame, orders: DataFrame) -> DataFrame:
    """(raw_count, normalized_count) when the distinct order counts differ."""
    raw_count = clean.agg(F.countDistinct("order_id").alias("raw_count"))
    normalized = orders.agg(F.countDistinct("source_order_id")).scalar()
    return raw_count.select("raw_count", normalized.alias("normalized_count")).where(
        F.col("raw_count") != F.col("normalized_count")
    )


def no_ship_before_order(orders: DataFrame) -> DataFrame:
    """Orders shipped before they were placed; same-day shipping and NULL dates pass."""
    return orders.where(F.col("ship_date") < F.col("order_date")).select("id", "order_date", "ship_date")


def orders_price_margin(product: DataFrame) -> DataFrame:
    """Products priced below cost; equal price and cost pass."""
    return product.where(F.col("unit_price") < F.col("unit_cost")).select("item_type", "unit_price", "unit_cost")


def _totals_differ(left: DataFrame, left_name: str, right: DataFrame, right_name: str, column: str) -> DataFrame:
    left_total = left.agg(F.sum(column).alias(left_name))
    right_total = right.agg(F.sum(column)).scalar()
    return left_total.select(left_name, right_total.alias(right_name)).where(
        F.abs(F.col(left_name) - F.col(right_name)) > MONEY_TOLERANCE
    )


def channel_revenue_sum_equals_total(by_channel: DataFrame, by_date: DataFrame) -> DataFrame:
    """(channel_sum, total_sum) when the two revenue totals differ by more than 0.01."""
    return _totals_differ(by_channel, "channel_sum", by_date, "total_sum", "total_revenue")


def no_negative_ship_times(by_priority: DataFrame) -> DataFrame:
    """Priority codes whose mean shipping time is negative."""
    return by_priority.where(F.col("avg_days_to_ship") < 0).select("order_priority", "avg_days_to_ship")


def online_offline_channel_exists(by_channel: DataFrame) -> DataFrame:
    """(channel_count) unless the channel view has exactly two distinct labels."""
    return by_channel.agg(F.countDistinct("sales_channel").alias("channel_count")).where(
        F.col("channel_count") != 2
    )


def profit_correctly_calculated(by_product: DataFrame, by_date: DataFrame) -> DataFrame:
    """(product_profit, date_profit) when the two profit totals differ by more than 0.01."""
    return _totals_differ(by_product, "product_profit", by_date, "date_profit", "total_profit")


def region_country_counts_match(
    by_region: DataFrame, region: DataFrame, country: DataFrame
) -> DataFrame:
    """Regions whose distinct country count differs between the region view and the lookups."""
    analytics_counts = by_region.groupBy("region").agg(F.countDistinct("country").alias("analytics_count"))
    regions = region.select("region").distinct()
    normalized_counts = (
        country.join(sized_lookup(regions), "region")
        .groupBy("region")
        .agg(F.countDistinct("country").alias("normalized_count"))
    )
    return (
        analytics_counts.join(normalized_counts, "region")
        .where(F.col("analytics_count") != F.col("normalized_count"))
        .select("region", "analytics_count", "normalized_count")
    )


def reconciliation_report(
    clean: DataFrame,
    orders: DataFrame,
    by_channel: DataFrame,
    by_date: DataFrame,
    by_product: DataFrame,
    by_region: DataFrame,
    region: DataFrame,
    country: DataFrame,
) -> DataFrame:
    """One row per cross-layer test: passed, failures and the two compared figures."""
    raw_count = clean.agg(F.countDistinct("order_id")).scalar()
    normalized_count = orders.agg(F.countDistinct("source_order_id")).scalar()
    channel_sum = by_channel.agg(F.sum("total_revenue")).scalar()
    total_sum = by_date.agg(F.sum("total_revenue")).scalar()
    product_profit = by_product.agg(F.sum("total_profit")).scalar()
    date_profit = by_date.agg(F.sum("total_profit")).scalar()
    region_failures = region_country_counts_match(by_region, region, country).agg(F.count(F.lit(1))).scalar()
    spark = clean.sparkSession
    base = spark.range(1)
    rows = [
        ("incremental_model_correctness", (raw_count != normalized_count), raw_count, normalized_count),
        (
            "channel_revenue_sum_equals_total",
            F.abs(channel_sum - total_sum) > MONEY_TOLERANCE,
            channel_sum,
            total_sum,
        ),
        (
            "profit_correctly_calculated",
            F.abs(product_profit - date_profit) > MONEY_TOLERANCE,
            product_profit,
            date_profit,
        ),
    ]
    parts = [
        base.select(
            F.lit(name).alias("test"),
            F.when(differs, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("failures"),
            left.cast("double").alias("left_value"),
            right.cast("double").alias("right_value"),
        )
        for name, differs, left, right in rows
    ]
    parts.append(
        base.select(
            F.lit("region_country_counts_match").alias("test"),
            region_failures.cast("bigint").alias("failures"),
            F.lit(None).cast("double").alias("left_value"),
            F.lit(None).cast("double").alias("right_value"),
        )
    )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(
        "test", (F.col("failures") == 0).alias("passed"), "failures", "left_value", "right_value"
    )
