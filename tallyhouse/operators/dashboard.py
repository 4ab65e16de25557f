"""Queries behind the sales dashboard: filters, trends, leaderboards, KPIs.

``sales_rows`` are the fact rows priced through every matching product row
and placed in every region their country is filed under (the rows of the
region report before aggregation).  Filters keep whole sales rows.

Aggregates never build those multiplied rows: ``order_measures`` sums the fact
rows per date, country and item type, and then joins the product lookup folded
into per-item sums and the country lookup folded into a region count.  Filters on
order attributes (date, country, item type) run before that.  Only spending per
customer needs each order by itself (``account_measures``).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import profit, revenue
from .analytics import Sizes, _rows, country_factors, priced_sums
from .lookup import lookup_join

SALES_COLUMNS = [
    "source_order_id",
    "order_date",
    "region",
    "country",
    "item_type",
    "is_online",
    "units_sold",
    "unit_price",
    "unit_cost",
    "revenue",
    "profit",
]

# Period start of each trend grain.
GRAINS = ("day", "week", "month", "year")


def sales_rows(orders: DataFrame, product: DataFrame, country: DataFrame, sizes: Sizes = None) -> DataFrame:
    """One row per (fact row, product row, country row) match; NULL countries and regions drop out."""
    located = country.where(F.col("country").isNotNull() & F.col("region").isNotNull())
    priced = lookup_join(
        orders,
        product.withColumnRenamed("item_type", "product_id"),
        "product_id",
        known_rows=_rows(sizes, "product"),
    )
    placed = lookup_join(priced, located, "country", known_rows=_rows(sizes, "country"))
    return placed.select(
        "source_order_id",
        "order_date",
        "region",
        "country",
        F.col("product_id").alias("item_type"),
        "is_online",
        "units_sold",
        "unit_price",
        "unit_cost",
        revenue().alias("revenue"),
        profit().alias("profit"),
    )


def date_range(column: str, start: date | str | None, end: date | str | None) -> Column:
    """Inclusive range; an omitted end is open; NULL dates never match."""
    c = F.col(column)
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (c <= F.lit(end).cast("date"))
    return cond


def filter_date_range(sales: DataFrame, start: date | str | None = None, end: date | str | None = None) -> DataFrame:
    return sales.where(date_range("order_date", start, end))


def filter_geography(sales: DataFrame, countries: Sequence[str]) -> DataFrame:
    return sales.where(F.col("country").isin(list(countries)))


def filter_category(sales: DataFrame, item_types: Sequence[str]) -> DataFrame:
    return sales.where(F.col("item_type").isin(list(item_types)))


def order_filter(
    start: date | str | None = None,
    end: date | str | None = None,
    countries: Sequence[str] | None = None,
    item_types: Sequence[str] | None = None,
) -> Column:
    """A predicate on fact columns equal to the dashboard filters on sales rows."""
    cond = F.lit(True)
    if start is not None or end is not None:
        cond = cond & date_range("order_date", start, end)
    if countries is not None:
        cond = cond & F.col("country").isin(list(countries))
    if item_types is not None:
        cond = cond & F.col("product_id").isin(list(item_types))
    return cond


def order_measures(
    orders: DataFrame,
    product: DataFrame,
    country: DataFrame,
    sizes: Sizes = None,
    where: Column | None = None,
) -> DataFrame:
    """Revenue, profit and number of orders per date, country and item type, over all their sales rows.

    Takes fact rows or order totals.  Orders with k price rows and r region rows
    stand for k * r sales rows each.
    """
    facts = orders if where is None else orders.where(where)
    return _placed(priced_sums(facts, product, "order_date", "country", sizes=sizes), country, sizes)


def account_measures(
    orders: DataFrame,
    product: DataFrame,
    country: DataFrame,
    accounts: DataFrame,
    sizes: Sizes = None,
    grain: str = "year",
) -> DataFrame:
    """``order_measures`` per account and year or month instead of date: each order counts for its distinct accounts."""
    pairs = accounts.select("order_id", "account_id").distinct()
    period = F.year("order_date") if grain == "year" else period_start("order_date", grain)
    owned = orders.join(pairs, orders["source_order_id"] == pairs["order_id"]).withColumn(grain, period)
    return _placed(priced_sums(owned, product, grain, "account_id", "country", sizes=sizes), country, sizes)


def _placed(priced: DataFrame, country: DataFrame, sizes: Sizes) -> DataFrame:
    placed = lookup_join(priced, country_factors(country), "country", known_rows=_rows(sizes, "country"))
    return placed.withColumns({name: F.col(name) * F.col("region_rows") for name in ("revenue", "profit")})


def period_start(column: str, grain: str) -> Column:
    """First day of the period holding the date: itself, its Monday, month or year start."""
    c = F.col(column)
    if grain == "day":
        return c
    if grain == "week":
        return F.date_trunc("week", c).cast("date")
    if grain == "month":
        return F.trunc(c, "month")
    if grain == "year":
        return F.trunc(c, "year")
    raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def revenue_trend(measures: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue per period at a grain; NULL dates drop out."""
    return (
        measures.where(F.col("order_date").isNotNull())
        .groupBy(period_start("order_date", grain).alias("period"))
        .agg(F.sum("revenue").alias("total_revenue"))
        .orderBy("period")
    )


def revenue_by_geography(measures: DataFrame) -> DataFrame:
    """Revenue per country (counted once per region the country is filed under)."""
    return measures.groupBy("country").agg(F.sum("revenue").alias("total_revenue"))


def kpi_summary(measures: DataFrame) -> DataFrame:
    """Total revenue, distinct orders and average order value; one row even on empty input."""
    return measures.agg(
        F.sum("revenue").alias("total_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("order_count"),
    ).select(
        "total_revenue",
        "order_count",
        F.try_divide(F.col("total_revenue"), F.col("order_count").cast("double")).alias("avg_order_value"),
    )


def top_customers(measures: DataFrame, k: int = 5) -> DataFrame:
    """The k accounts with the highest spend (of ``account_measures``), ties to the smaller account id.

    ``orderBy().limit()`` plans as a top-k: each task keeps k rows.
    """
    spend = measures.groupBy("account_id").agg(F.sum("revenue").alias("total_spend"))
    return spend.orderBy(F.col("total_spend").desc_nulls_last(), F.col("account_id").asc()).limit(k)


def top_customers_by_year(measures: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-spending accounts of every order year, ranked 1..k."""
    spend = measures.where("year is not null").groupBy("year", "account_id").agg(F.sum("revenue").alias("total_spend"))
    ranking = Window.partitionBy("year").orderBy(F.col("total_spend").desc_nulls_last(), F.col("account_id").asc())
    return (
        spend.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .select(F.col("year").cast("int"), F.col("rank").cast("int"), "account_id", "total_spend")
    )


def customer_retention(measures: DataFrame) -> DataFrame:
    """How many accounts of each starting month order again in later months, and what they spend.

    Takes ``account_measures`` by month.  An account's cohort is the month of its
    first dated sales row.  Sales are summed per account and month first, so an
    account is as long as its months and not as its orders.
    """
    monthly = (
        measures.where("month is not null")
        .groupBy("account_id", "month")
        .agg(F.sum("revenue").alias("spend"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("account_id")))
    )
    cells = monthly.groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_accounts"), F.sum("spend").alias("total_spend")
    )
    # All accounts of a cohort are active in its first month.
    cohort = Window.partitionBy("cohort_month")
    started = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_accounts"))).over(cohort)
    return cells.withColumn("cohort_accounts", started).select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_accounts",
        "active_accounts",
        (F.col("active_accounts") / F.col("cohort_accounts")).alias("retention"),
        "total_spend",
    )


def revenue_trend_by_region(
    orders: DataFrame, product: DataFrame, country: DataFrame, sizes: Sizes = None
) -> DataFrame:
    """Monthly revenue and profit per region; NULL dates, countries and regions drop out."""
    located = country.where(F.col("country").isNotNull() & F.col("region").isNotNull())
    monthly = orders.where(F.col("order_date").isNotNull()).withColumn("month", F.trunc("order_date", "month"))
    priced = priced_sums(monthly, product, "month", "country", sizes=sizes)
    placed = lookup_join(priced, located, "country", known_rows=_rows(sizes, "country"))
    return placed.groupBy("region", "month").agg(
        F.sum("revenue").alias("total_revenue"), F.sum("profit").alias("total_profit")
    )


def dashboard_cube(measures: DataFrame) -> DataFrame:
    """Headline metrics per month, country and item type, with all subtotals and the grand total.

    ``levels`` names the columns a row is grouped by; the others are NULL.  The
    rows are summed at the finest level first, so only those sums are
    multiplied for the subtotals.  Without sales rows the cube is empty.
    """
    names = ["month", "country", "item_type"]
    finest = measures.groupBy(
        F.trunc("order_date", "month").alias("month"), "country", F.col("product_id").alias("item_type")
    ).agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    return (
        finest.cube(*names)
        .agg(
            F.concat_ws(",", *(F.when(F.grouping(name) == 0, name) for name in names)).alias("levels"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("orders").alias("order_count"),
        )
        .select(
            "levels", *names, "total_revenue", "order_count",
            F.try_divide(F.col("total_revenue"), F.col("order_count").cast("double")).alias("avg_order_value"),
        )
    )
