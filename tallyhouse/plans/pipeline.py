"""The warehouse pipeline: load, rebuild every layer, publish views, run the data tests.

Order is strict: the load finishes (its write blocks) before any model is
built; all six tables are rebuilt and the five views published before any
test runs; a failing test fails the run but rolls nothing back.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality
from ..operators.analytics import PRICED_TOTALS, REPORT_VIEWS
from ..operators.dedup import earliest_orders
from ..operators.normalize import fact_orders
from ..operators.totals import order_totals
from ..schemas import NORMALIZED_CONTRACTS, RAW_COLUMNS
from ..sources.tables import read_table, table_path
from ..sources.warehouse import Warehouse
from .checks import data_test_suite
from .layers import LOOKUP_BUILDERS
from .loads import _suffix, load_landing_lines

CLEAN_TABLE = "raw_sales_data_clean"
TOTALS_TABLE = "order_totals"
VIEW_NAMES = list(REPORT_VIEWS)


class DataTestsFailed(Exception):
    """At least one data test failed after the models were published."""

    def __init__(self, report: DataFrame, failed: list[str]):
        super().__init__(f"{len(failed)} data tests failed: " + ", ".join(failed[:10]))
        self.report = report
        self.failed = failed


class WarehouseLayers:
    """The stored tables of a warehouse, with the interface the data tests use."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.raw = warehouse.raw().select(*RAW_COLUMNS)
        self.clean = warehouse.table("raw", CLEAN_TABLE)
        self.region = warehouse.table("normalized", "region")
        self.country = warehouse.table("normalized", "country")
        self.product = warehouse.table("normalized", "product")
        self.order_priority = warehouse.table("normalized", "order_priority")
        self.orders = warehouse.table("normalized", "orders")
        self._rows: dict[str, int] | None = None

    @property
    def lookup_rows(self) -> dict[str, int]:
        if self._rows is None:
            counts = reduce(
                lambda a, b: a.unionByName(b),
                [getattr(self, n).agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("lookup"), "n") for n in LOOKUP_BUILDERS],
            ).collect()
            self._rows = {r["lookup"]: r["n"] for r in counts}
        return self._rows

    def lookups(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in LOOKUP_BUILDERS}


@dataclass
class BuildResult:
    """Row counts of every built relation and the data-test report of one run."""

    counts: DataFrame
    report: DataFrame
    failed: list[str]

    def raise_for_failures(self) -> None:
        if self.failed:
            raise DataTestsFailed(self.report, self.failed)


def publish_reports(warehouse: Warehouse, names: Iterable[str] = VIEW_NAMES) -> None:
    """Publish report views, and the view of priced totals that they read."""
    tables = {name: warehouse.name("normalized", name) for name in (TOTALS_TABLE, "product", "country", "region")}
    warehouse.publish_view("analytics", "priced_totals", PRICED_TOTALS.format(**tables))
    for name in names:
        sql = REPORT_VIEWS[name].format(priced=warehouse.name("analytics", "priced_totals"), **tables)
        warehouse.publish_view("analytics", name, sql)


def _store_checked(warehouse: Warehouse, name: str, rows: DataFrame) -> None:
    """Store a normalized table; one that breaks its contract is refused and leaves the former rows."""
    watched, check = quality.watch_contract(name, rows, NORMALIZED_CONTRACTS[name])
    warehouse.replace(watched, "normalized", name, check=check)


def _store_totals(warehouse: Warehouse, clean: DataFrame, lookups: Iterable[str]) -> None:
    """Store the order totals, and the lookups as the distinct values in them."""
    totals = warehouse.replace(order_totals(clean), "normalized", TOTALS_TABLE)
    for name in lookups:
        _store_checked(warehouse, name, LOOKUP_BUILDERS[name](totals))


def build_tables(warehouse: Warehouse) -> None:
    """Rebuild the clean table, order totals, lookups and fact table from the raw table."""
    clean = warehouse.replace(earliest_orders(warehouse.raw().select(*RAW_COLUMNS)), "raw", CLEAN_TABLE)
    _store_totals(warehouse, clean, LOOKUP_BUILDERS)
    _store_checked(warehouse, "orders", fact_orders(clean))


def build_models(warehouse: Warehouse) -> WarehouseLayers:
    """Rebuild all tables and publish all views."""
    build_tables(warehouse)
    publish_reports(warehouse)
    return WarehouseLayers(warehouse)


def published_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One report, published as a view over freshly built totals and lookups and read from it."""
    warehouse = Warehouse(spark, suffix=_suffix())
    warehouse.declare_raw_source(table_path(data_dir, "sales_records"))
    lookups = ("region", "country", "product") if name == "performance_by_region" else ("product",)
    _store_totals(warehouse, earliest_orders(warehouse.raw().select(*RAW_COLUMNS)), lookups)
    publish_reports(warehouse, [name])
    return warehouse.table("analytics", name)


def relation_counts(warehouse: Warehouse) -> DataFrame:
    """(layer, relation, row_count) of the six tables and five views, in one job."""
    relations = [("raw", CLEAN_TABLE)] + [("normalized", n) for n in [*LOOKUP_BUILDERS, "orders"]] + [
        ("analytics", v) for v in VIEW_NAMES
    ]
    parts = [
        warehouse.table(layer, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("relation"), "row_count"
        )
        for layer, name in relations
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def rebuild_and_test(warehouse: Warehouse, snapshot: DataFrame | None = None) -> BuildResult:
    """Rebuild every layer, publish the views, then run the whole data-test suite."""
    layers = build_models(warehouse)
    # Each view is computed once for all its tests; the results are small aggregates.
    views = {v: warehouse.table("analytics", v).persist() for v in VIEW_NAMES}
    try:
        tests, counted = data_test_suite(layers, views, snapshot)
        stored = warehouse.replace(quality.quality_report(tests, counted), "analytics", "data_test_results")
    finally:
        for view in views.values():
            view.unpersist()
    failed = [
        f"{r['relation']}.{r['test']}({r['target']})" for r in stored.where(F.col("passed") == F.lit(False)).collect()
    ]
    return BuildResult(relation_counts(warehouse), stored, failed)


# Jobs over a data folder ------------------------------------------------------


def rebuild_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly rebuild over the delivered raw table; returns the built relations' row counts.

    The run's test outcome is stored in the analytics layer
    (``data_test_results``); ``BuildResult.raise_for_failures`` fails a
    scheduled run on any failure.
    """
    warehouse = Warehouse(spark, suffix=_suffix())
    warehouse.declare_raw_source(table_path(data_dir, "sales_records"))
    return rebuild_and_test(warehouse).counts


GENERAL_TESTS = ["not_null", "unique", "accepted_values", "expression", "not_empty", "relationship", "unique_combination", "equality"]


def failed_tests(report: DataFrame) -> DataFrame:
    """(test, relation, target) of each failed test; the target is the tested column.

    Business rules span several relations, so theirs are NULL.
    """
    general = F.col("test").isin(GENERAL_TESTS)
    column = F.when(F.col("target") != "", F.substring_index("target", " ", 1))
    return report.where(~F.col("passed")).select("test", F.when(general, F.col("relation")).alias("relation"), F.when(general, column).alias("target"))


def run_tested_rebuild(warehouse: Warehouse) -> BuildResult:
    """Rebuild, publish and test every layer; raises ``DataTestsFailed`` if any test fails.

    Tables, views and the stored test outcome stay as published.
    """
    result = rebuild_and_test(warehouse)
    result.raise_for_failures()
    return result


def tested_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tests that end a tested rebuild of the delivered raw table with an error; no rows if it succeeds."""
    warehouse = Warehouse(spark, suffix=_suffix())
    warehouse.declare_raw_source(table_path(data_dir, "sales_records"))
    try:
        report = run_tested_rebuild(warehouse).report
    except DataTestsFailed as failure:
        report = failure.report
    return failed_tests(report)


def full_refresh_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing lines into a fresh raw table, then rebuild and test every layer."""
    warehouse = Warehouse(spark, suffix=_suffix())
    load_landing_lines(warehouse, read_table(spark, data_dir, "landing_lines"))
    return rebuild_and_test(warehouse).counts


def landing_to_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines to the region report in one run, through the stored layers."""
    warehouse = Warehouse(spark, suffix=_suffix())
    load_landing_lines(warehouse, read_table(spark, data_dir, "landing_lines"))
    build_models(warehouse)
    return warehouse.table("analytics", "performance_by_region")
