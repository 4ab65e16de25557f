"""Jobs that clean the raw records, trace faulty ones and derive price lists from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.dedup import earliest_orders
from ..operators.prices import price_periods
from ..operators.spelling import replaced_spellings, with_standard_spellings
from ..operators.tracing import failed_orders
from ..sources.tables import read_raw_sales, read_table
from ..sources.warehouse import Warehouse
from .loads import _suffix

STANDARD_TABLE, SPELLINGS_TABLE, PRICES_TABLE = "standard_sales_data", "replaced_spellings", "product_prices"


def standardise(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Store the records in standard spelling beside the raw table, and the list of what was replaced."""
    replaced = warehouse.replace(replaced_spellings(records), "raw", SPELLINGS_TABLE)
    return warehouse.replace(with_standard_spellings(records, replaced), "raw", STANDARD_TABLE)


def standardise_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered records with regions, countries, item types, channels and priorities in standard spelling."""
    return standardise(Warehouse(spark, suffix=_suffix()), read_table(spark, data_dir, "sales_records"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item type's prices over time, stored in the normalized layer."""
    periods = price_periods(earliest_orders(read_raw_sales(spark, data_dir)))
    return Warehouse(spark, suffix=_suffix()).replace(periods, "normalized", PRICES_TABLE)


def trace_failed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean order that fails a data test, with the file to have corrected."""
    return failed_orders(read_table(spark, data_dir, "sales_records"))
