"""Dashboard jobs over a data folder, with the dashboard's default selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import dashboard as dash
from ..sources.tables import read_table
from .layers import sales_layers

# Default selections of the dashboard's date, geography and category filters.
DATE_RANGE = ("2015-01-01", "2015-12-31")
COUNTRIES = ["Marvonia", "Islands, Windward", "Tōsan"]
ITEM_TYPES = ["Coffee Beans", "Frozen Vegetables", "Pet Food"]
# Selections of the combined views.
TREND_RANGE = ("2014-01-01", "2016-12-31")
KPI_RANGE = ("2016-01-01", "2017-12-31")
FOCUS_COUNTRIES = ["Marvonia", "Hanlu", "Nkoro"]
FOCUS_ITEM_TYPES = ["Coffee Beans", "Pet Food", "Lighting"]


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = sales_layers(spark, data_dir)
    return dash.sales_rows(layers.orders, layers.product, layers.country, layers.lookup_rows)


def _measures(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    layers = sales_layers(spark, data_dir)
    where = dash.order_filter(**filters) if filters else None
    return dash.order_measures(layers.orders, layers.product, layers.country, layers.lookup_rows, where)


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.filter_date_range(_sales(spark, data_dir), *DATE_RANGE)


def filter_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.filter_geography(_sales(spark, data_dir), COUNTRIES)


def filter_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.filter_category(_sales(spark, data_dir), ITEM_TYPES)


def revenue_trend(spark: SparkSession, data_dir: str, grain: str = "month") -> DataFrame:
    return dash.revenue_trend(_measures(spark, data_dir), grain)


def revenue_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.revenue_by_geography(_measures(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash.kpi_summary(_measures(spark, data_dir))


def _spending(spark: SparkSession, data_dir: str, grain: str = "year") -> DataFrame:
    layers = sales_layers(spark, data_dir)
    accounts = read_table(spark, data_dir, "order_accounts")
    return dash.account_measures(layers.orders, layers.product, layers.country, accounts, layers.lookup_rows, grain)


def top_customers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return dash.top_customers(_spending(spark, data_dir), k)


def top_customers_by_year(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return dash.top_customers_by_year(_spending(spark, data_dir), k)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which share of each month's new accounts orders again, month by month."""
    return dash.customer_retention(_spending(spark, data_dir, "month"))


def filtered_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    start, end = TREND_RANGE
    measures = _measures(spark, data_dir, start=start, end=end, countries=FOCUS_COUNTRIES, item_types=FOCUS_ITEM_TYPES)
    return dash.revenue_trend(measures, "month")


def filtered_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    start, end = KPI_RANGE
    return dash.kpi_summary(_measures(spark, data_dir, start=start, end=end, countries=FOCUS_COUNTRIES))


def revenue_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = sales_layers(spark, data_dir)
    return dash.revenue_trend_by_region(layers.orders, layers.product, layers.country, layers.lookup_rows)
