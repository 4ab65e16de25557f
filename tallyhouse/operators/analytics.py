"""The five analytics reports over the orders fact table and its lookups.

Every report prices the fact rows through the product lookup on
``product_id = item_type``.  The lookup is not unique per item type: an item
sold at two prices has two product rows, and each fact row then counts once
per price row (units, revenue and profit all multiply; the order count does
not).

Plan: the orders are first summed per item type and report group, which Spark does
inside each task before a small shuffle.  The product lookup is folded into one row
per item type (number of price rows, summed prices, summed margins) and joined to
those sums.  No order is shuffled or multiplied, whatever the size of a lookup.
The fact table holds one row per order id (``fact_orders`` builds it from the clean
table), so a plain count per group equals the distinct count; a fact table with
repeated orders would count each of them.

Each report takes the fact table or the stored order totals (see ``totals``), which
is what the published views (``REPORT_VIEWS``) read: one pass over the orders serves
all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import channel_label
from ..functions.measures import days_between, exact_money, margin_percent
from .lookup import lookup_join, sized_lookup
from .totals import item_sums


def product_factors(product: DataFrame) -> DataFrame:
    """One row per item type: its price-row count, summed prices and summed margins."""
    return (
        product.where(F.col("item_type").isNotNull())
        .groupBy("item_type")
        .agg(
            F.count(F.lit(1)).alias("price_rows"),
            F.sum("unit_price").alias("price_sum"),
            F.sum(F.col("unit_price") - F.col("unit_cost")).alias("margin_sum"),
        )
    )


def country_factors(country: DataFrame) -> DataFrame:
    """One row per country: how many lookup rows with a region it has."""
    return (
        country.where(F.col("country").isNotNull() & F.col("region").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("region_rows"))
    )


Sizes = dict[str, int] | None


def _rows(sizes: Sizes, name: str) -> int | None:
    return None if sizes is None else sizes.get(name)


def priced_sums(orders: DataFrame, product: DataFrame, *keys: str, sizes: Sizes = None) -> DataFrame:
    """Fact rows or order totals, summed per item type and ``keys``, with the measures of all their price rows.

    ``line_units``, ``revenue`` and ``profit`` equal the sums over the joined price
    rows of every order; ``price_rows`` is how many each has.  Items without a
    price row drop out.
    """
    factors = product_factors(product).withColumnRenamed("item_type", "product_id")
    return lookup_join(item_sums(orders, *keys), factors, "product_id", known_rows=_rows(sizes, "product")).withColumns(
        {
            "line_units": F.col("units") * F.col("price_rows"),
            "revenue": F.col("units") * F.col("price_sum"),
            "profit": F.col("units") * F.col("margin_sum"),
        }
    )


def regional_lookup(country: DataFrame, region: DataFrame, sizes: Sizes = None) -> DataFrame:
    """(country, region) pairs whose region is in the region lookup; NULLs drop out."""
    pairs = country.where(F.col("country").isNotNull() & F.col("region").isNotNull())
    regions = region.where(F.col("region").isNotNull()).select("region").distinct()
    return pairs.join(sized_lookup(regions, known_rows=_rows(sizes, "region")), "region").select(
        "country", "region"
    )


def performance_by_channel(orders: DataFrame, product: DataFrame, sizes: Sizes = None) -> DataFrame:
    """Orders, units, revenue and profit per channel flag; NULL and false both read Offline."""
    return (
        priced_sums(orders, product, "is_online", sizes=sizes)
        .groupBy("is_online")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("line_units").alias("total_units"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
        )
        .select(
            channel_label("is_online").alias("sales_channel"),
            "order_count",
            "total_units",
            "total_revenue",
            "total_profit",
        )
    )


def performance_by_order_priority(orders: DataFrame, product: DataFrame, sizes: Sizes = None) -> DataFrame:
    """Mean shipping days, orders, revenue and profit per priority code, fastest first."""
    return (
        priced_sums(orders, product, "order_priority", sizes=sizes)
        .groupBy("order_priority")
        .agg(
            F.sum(F.col("ship_days") * F.col("price_rows")).alias("day_sum"),
            F.sum(F.col("shipped") * F.col("price_rows")).alias("day_rows"),
            F.sum("orders").alias("order_count"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
        )
        .select(
            "order_priority",
            F.try_divide(F.col("day_sum").cast("double"), F.col("day_rows").cast("double")).alias(
                "avg_days_to_ship"
            ),
            "order_count",
            "total_revenue",
            "total_profit",
        )
        .orderBy(F.col("avg_days_to_ship").asc_nulls_last())
    )


def performance_by_region(
    orders: DataFrame, country: DataFrame, region: DataFrame, product: DataFrame, sizes: Sizes = None
) -> DataFrame:
    """Revenue, profit and orders per (region, country), highest revenue first."""
    located = lookup_join(
        priced_sums(orders, product, "country", sizes=sizes),
        regional_lookup(country, region, sizes),
        "country",
        known_rows=_rows(sizes, "country"),
    )
    return (
        located.groupBy("region", "country")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
            F.sum("orders").alias("order_count"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_first())
    )


def product_performance(orders: DataFrame, product: DataFrame, sizes: Sizes = None) -> DataFrame:
    """Units, revenue, profit and margin percentage per item type, highest profit first."""
    return (
        priced_sums(orders, product, sizes=sizes)
        .groupBy(F.col("product_id").alias("item_type"))
        .agg(
            F.sum("line_units").alias("total_units"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
        )
        .withColumn("profit_margin", margin_percent("total_profit", "total_revenue"))
        .orderBy(F.col("total_profit").desc_nulls_first())
    )


def revenue_by_date(orders: DataFrame, product: DataFrame, sizes: Sizes = None) -> DataFrame:
    """Revenue and profit per order date, oldest first; days without orders are absent."""
    return (
        priced_sums(orders, product, "order_date", sizes=sizes)
        .groupBy("order_date")
        .agg(F.sum("revenue").alias("total_revenue"), F.sum("profit").alias("total_profit"))
        .orderBy(F.col("order_date").asc_nulls_last())
    )


def product_performance_exact(orders: DataFrame, product: DataFrame, sizes: Sizes = None) -> DataFrame:
    """Product performance in exact decimal money (prices as decimal(18,2) first)."""
    exact = product.select(
        "item_type", exact_money("unit_cost").alias("unit_cost"), exact_money("unit_price").alias("unit_price")
    )
    priced = priced_sums(orders, exact, sizes=sizes)
    totals = priced.groupBy(F.col("product_id").alias("item_type")).agg(
        F.sum("line_units").alias("total_units"),
        F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.sum("profit").cast("decimal(38,2)").alias("total_profit"),
    )
    margin = F.when(
        F.col("total_revenue") != 0,
        F.round(F.col("total_profit") * F.lit(100) / F.col("total_revenue"), 6),
    ).cast("decimal(38,6)")
    return totals.withColumn("profit_margin", margin).orderBy(F.col("total_profit").desc_nulls_first())


def approx_distinct_orders_by_date(raw: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct order ids per order date, over all raw rows.

    One partial-aggregation pass; no shuffle of order ids.  ``relative_sd``
    0.01 keeps a 5% error bound five standard deviations away.
    """
    return (
        raw.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.approx_count_distinct("order_id", relative_sd).alias("approx_orders"))
    )


def approx_ship_time_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile shipping days per priority code.

    ``percentile_approx`` keeps a bounded summary per group (rank error
    1/accuracy of the group size), so no group is ever sorted in one task.
    """
    days = days_between("order_date", "ship_date")
    return (
        clean.withColumn("days", days)
        .where(F.col("days").isNotNull())
        .groupBy("order_priority")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.percentile_approx("days", 0.5, accuracy).cast("int").alias("p50_days"),
            F.percentile_approx("days", 0.9, accuracy).cast("int").alias("p90_days"),
        )
    )


# Published views.  PRICED_TOTALS is the view that the reports read: the stored
# order totals, with the sums over their item's price rows.  Placeholders name the
# relations.
PRICED_TOTALS = """
SELECT totals.*,
       price_rows,
       units * price_rows AS line_units,
       units * price_sum AS revenue,
       units * margin_sum AS profit
FROM {order_totals} AS totals
INNER JOIN (
    SELECT item_type, count(*) AS price_rows, sum(unit_price) AS price_sum, sum(unit_price - unit_cost) AS margin_sum
    FROM {product}
    GROUP BY item_type
) AS factors USING (item_type)
"""

REPORT_VIEWS = {
    "performance_by_channel": """
SELECT if(is_online, 'Online', 'Offline') AS sales_channel, order_count, total_units, total_revenue, total_profit
FROM (
    SELECT is_online, sum(orders) AS order_count, sum(line_units) AS total_units,
           sum(revenue) AS total_revenue, sum(profit) AS total_profit
    FROM {priced}
    GROUP BY is_online
)
""",
    "performance_by_order_priority": """
SELECT order_priority,
       try_divide(CAST(sum(ship_days * price_rows) AS DOUBLE), CAST(sum(shipped * price_rows) AS DOUBLE))
           AS avg_days_to_ship,
       sum(orders) AS order_count, sum(revenue) AS total_revenue, sum(profit) AS total_profit
FROM {priced}
GROUP BY order_priority
ORDER BY avg_days_to_ship NULLS LAST
""",
    "performance_by_region": """
SELECT places.region, country, sum(revenue) AS total_revenue, sum(profit) AS total_profit, sum(orders) AS order_count
FROM {priced}
INNER JOIN (SELECT country, region FROM {country} WHERE region IN (SELECT region FROM {region})) AS places USING (country)
GROUP BY places.region, country
ORDER BY total_revenue DESC NULLS FIRST
""",
    "product_performance": """
SELECT *, try_divide(total_profit, total_revenue) * 100 AS profit_margin
FROM (
    SELECT item_type, sum(line_units) AS total_units, sum(revenue) AS total_revenue, sum(profit) AS total_profit
    FROM {priced}
    GROUP BY item_type
)
ORDER BY total_profit DESC NULLS FIRST
""",
    "revenue_by_date": """
SELECT order_date, sum(revenue) AS total_revenue, sum(profit) AS total_profit
FROM {priced}
GROUP BY order_date
ORDER BY order_date NULLS LAST
""",
}
