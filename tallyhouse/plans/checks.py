"""Jobs running the data tests and reconciliations over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics, quality, reconcile
from ..schemas import NORMALIZED_CONTRACTS, PRIORITY_CODES, RAW_COLUMNS
from ..sources.tables import read_raw_sales, read_table
from .layers import Layers, sales_layers

# Required (not-null) columns of the raw table.
RAW_REQUIRED = ["order_id", "region", "country", "item_type", "units_sold"]

# Cut-off of the existing orders fact table that the equality test compares.
TARGET_CUTOFF = "2011-12-31"


def _views(layers: Layers) -> dict[str, DataFrame]:
    sizes = layers.lookup_rows
    return {
        "performance_by_channel": analytics.performance_by_channel(layers.orders, layers.product, sizes),
        "performance_by_order_priority": analytics.performance_by_order_priority(
            layers.orders, layers.product, sizes
        ),
        "performance_by_region": analytics.performance_by_region(
            layers.orders, layers.country, layers.region, layers.product, sizes
        ),
        "product_performance": analytics.product_performance(layers.orders, layers.product, sizes),
        "revenue_by_date": analytics.revenue_by_date(layers.orders, layers.product, sizes),
    }


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = sales_layers(spark, data_dir)
    tables = {"raw_sales_data": layers.raw, **layers.lookups(), "orders": layers.orders}
    return quality.check_not_empty(tables)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(read_raw_sales(spark, data_dir), RAW_REQUIRED)


def unique_keys(layers: Layers) -> DataFrame:
    checks = [
        quality.check_unique(layers.region, "region", "region"),
        quality.check_unique(layers.country, "country", "country"),
        quality.check_unique(layers.product, "item_type", "product"),
        quality.check_unique(layers.order_priority, "order_priority", "order_priority"),
        quality.check_unique(layers.orders, "id", "orders"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_keys(sales_layers(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(sales_layers(spark, data_dir).orders, "order_priority", PRIORITY_CODES)


def orphan_fact_rows(orders: DataFrame, layers: Layers) -> DataFrame:
    sizes = layers.lookup_rows
    parts = [
        quality.check_relationship(orders, "country", layers.country, "country", parent_rows=sizes["country"]),
        quality.check_relationship(
            orders, "order_priority", layers.order_priority, "order_priority", parent_rows=sizes["order_priority"]
        ),
        quality.check_relationship(orders, "product_id", layers.product, "item_type", parent_rows=sizes["product"]),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing fact rows whose country, priority or product has no rebuilt lookup entry."""
    return orphan_fact_rows(read_table(spark, data_dir, "orders_target"), sales_layers(spark, data_dir))


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_expression(read_raw_sales(spark, data_dir), F.col("units_sold") > 0)


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique_combination(read_raw_sales(spark, data_dir), ["order_id", "order_date"])


def check_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilt fact rows up to the cut-off against the existing fact table, as sets."""
    built = sales_layers(spark, data_dir).orders.where(F.col("order_date") <= F.lit(TARGET_CUTOFF).cast("date"))
    return quality.check_equality(built, read_table(spark, data_dir, "orders_target"))


def contract_report(layers: Layers) -> DataFrame:
    tables = {**layers.lookups(), "orders": layers.orders}
    parts = [quality.enforce_contract(n, tables[n], NORMALIZED_CONTRACTS[n]) for n in NORMALIZED_CONTRACTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_report(sales_layers(spark, data_dir))


def data_test_suite(layers: Layers, views: dict[str, DataFrame] | None = None, snapshot: DataFrame | None = None):
    """Every declared data test of the warehouse plus the business-rule tests.

    Returns (tests, counted): tests whose violations are computed one by one,
    and the failure counts of all row-level tests (not-null, expression),
    fused into one scan per table.
    """
    views = views or _views(layers)
    raw = layers.raw.select(*RAW_COLUMNS)
    T = quality.DataTest
    def null(c):
        return ("not_null", c, F.col(c).isNull())

    def unmet(pred):
        return ("expression", pred, ~F.expr(pred))

    counted = [quality.row_test_counts("raw", "raw_sales_data", raw, [null(c) for c in RAW_REQUIRED] + [unmet("units_sold > 0")])]
    tests = [T("raw", "raw_sales_data", "not_empty", "", quality.check_not_empty({"raw_sales_data": raw}))]
    normalized = {**layers.lookups(), "orders": layers.orders}
    keys = {"region": "region", "country": "country", "product": "item_type", "order_priority": "order_priority", "orders": "id"}
    row_checks = {
        "product": [unmet("unit_cost >= 0"), unmet("unit_price >= 0")],
        "orders": [unmet("units_sold > 0")],
    }
    for name, df in normalized.items():
        tests.append(T("normalized", name, "not_empty", "", quality.check_not_empty({name: df})))
        tests.append(T("normalized", name, "unique", keys[name], quality.check_unique(df, keys[name])))
        counted.append(quality.row_test_counts("normalized", name, df, [null(c) for c in df.columns] + row_checks.get(name, [])))
    tests.append(T("normalized", "region", "unique_combination", "region", quality.check_unique_combination(layers.region, ["region"])))
    tests.append(T("normalized", "country", "relationship", "region -> region.region",
                   quality.check_relationship(layers.country, "region", layers.region, "region", id_column="country")))
    tests.append(T("normalized", "order_priority", "accepted_values", "order_priority",
                   quality.check_accepted_values(layers.order_priority, "order_priority", PRIORITY_CODES)))
    orders = layers.orders
    for col, parent, field in [("country", layers.country, "country"), ("order_priority", layers.order_priority, "order_priority"), ("product_id", layers.product, "item_type")]:
        tests.append(T("normalized", "orders", "relationship", f"{col} -> {field}", quality.check_relationship(orders, col, parent, field)))
    ch, pr, rg, pp, rd = (views[k] for k in ["performance_by_channel", "performance_by_order_priority", "performance_by_region", "product_performance", "revenue_by_date"])
    tests.append(T("analytics", "performance_by_channel", "equality", "snapshot",
                   None if snapshot is None else quality.check_equality(ch, snapshot)))
    view_rows = [
        ("performance_by_channel", ch, [null("sales_channel"), null("total_revenue"), unmet("total_revenue >= 0")]),
        ("performance_by_order_priority", pr, [null("order_priority"), null("avg_days_to_ship"), unmet("avg_days_to_ship >= 0")]),
        ("performance_by_region", rg, [null("region"), null("total_revenue"), unmet("total_revenue >= 0")]),
        ("product_performance", pp, [null("item_type"), unmet("profit_margin <= 100")]),
        ("revenue_by_date", rd, [null("order_date"), null("total_revenue"), unmet("total_revenue >= 0")]),
    ]
    for rel, df, checks_of_view in view_rows:
        counted.append(quality.row_test_counts("analytics", rel, df, checks_of_view))
    tests.append(T("analytics", "performance_by_channel", "accepted_values", "sales_channel", quality.check_accepted_values(ch, "sales_channel", ["Online", "Offline"])))
    tests.append(T("analytics", "performance_by_order_priority", "accepted_values", "order_priority", quality.check_accepted_values(pr, "order_priority", PRIORITY_CODES)))
    tests.append(T("analytics", "performance_by_region", "relationship", "region -> region.region", quality.check_relationship(rg, "region", layers.region, "region", id_column="country")))
    tests.append(T("analytics", "product_performance", "relationship", "item_type -> product.item_type", quality.check_relationship(pp, "item_type", layers.product, "item_type", id_column="item_type")))
    tests += [
        T("raw", "raw_sales_data_clean", "raw_data_deduplicated", "order_id", reconcile.raw_data_deduplicated(layers.clean)),
        T("normalized", "region", "all_regions_have_countries", "region", reconcile.all_regions_have_countries(layers.region, layers.country)),
        T("normalized", "orders", "incremental_model_correctness", "order_id", reconcile.incremental_model_correctness(layers.clean, orders)),
        T("normalized", "orders", "no_ship_before_order", "ship_date", reconcile.no_ship_before_order(orders)),
        T("normalized", "product", "orders_price_margin", "unit_price", reconcile.orders_price_margin(layers.product)),
        T("analytics", "performance_by_channel", "channel_revenue_sum_equals_total", "total_revenue", reconcile.channel_revenue_sum_equals_total(ch, rd)),
        T("analytics", "performance_by_order_priority", "no_negative_ship_times", "avg_days_to_ship", reconcile.no_negative_ship_times(pr)),
        T("analytics", "performance_by_channel", "online_offline_channel_exists", "sales_channel", reconcile.online_offline_channel_exists(ch)),
        T("analytics", "product_performance", "profit_correctly_calculated", "total_profit", reconcile.profit_correctly_calculated(pp, rd)),
        T("analytics", "performance_by_region", "region_country_counts_match", "country", reconcile.region_country_counts_match(rg, layers.region, layers.country)),
    ]
    return tests, counted


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    tests, counted = data_test_suite(sales_layers(spark, data_dir))
    return quality.quality_report(tests, counted)


def raw_data_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.raw_data_deduplicated(sales_layers(spark, data_dir).clean)


def all_regions_have_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = sales_layers(spark, data_dir)
    return reconcile.all_regions_have_countries(layers.region, layers.country)


def incremental_model_correctness(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = sales_layers(spark, data_dir)
    return reconcile.incremental_model_correctness(layers.clean, read_table(spark, data_dir, "orders_target"))


def no_ship_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.no_ship_before_order(sales_layers(spark, data_dir).orders)


def orders_price_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.orders_price_margin(sales_layers(spark, data_dir).product)


def channel_revenue_sum_equals_total(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _views(sales_layers(spark, data_dir))
    return reconcile.channel_revenue_sum_equals_total(v["performance_by_channel"], v["revenue_by_date"])


def no_negative_ship_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.no_negative_ship_times(_views(sales_layers(spark, data_dir))["performance_by_order_priority"])


def online_offline_channel_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.online_offline_channel_exists(_views(sales_layers(spark, data_dir))["performance_by_channel"])


def profit_correctly_calculated(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _views(sales_layers(spark, data_dir))
    return reconcile.profit_correctly_calculated(v["product_performance"], v["revenue_by_date"])


def region_country_counts_match(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = sales_layers(spark, data_dir)
    return reconcile.region_country_counts_match(_views(layers)["performance_by_region"], layers.region, layers.country)


def reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = sales_layers(spark, data_dir)
    v = _views(layers)
    return reconcile.reconciliation_report(
        layers.clean,
        read_table(spark, data_dir, "orders_target"),
        v["performance_by_channel"],
        v["revenue_by_date"],
        v["product_performance"],
        v["performance_by_region"],
        layers.region,
        layers.country,
    )
