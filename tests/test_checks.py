from datetime import date

from fixtures import GOLDEN_ROWS, raw_frame, row
from pyspark.sql import functions as F
from test_models import build

from tallyhouse.operators import analytics, quality, reconcile
from tallyhouse.schemas import NORMALIZED_CONTRACTS, RAW_COLUMNS


def test_checks_pass_on_golden_tables(spark):
    m = build(spark)
    assert quality.check_not_empty({k: v for k, v in m.items()}).count() == 0
    assert quality.check_unique(m["product"], "item_type").count() == 0
    assert reconcile.raw_data_deduplicated(m["clean"]).count() == 0
    assert reconcile.all_regions_have_countries(m["region"], m["country"]).count() == 0


def test_each_check_fails_on_its_bad_input(spark):
    m = build(spark)
    raw = raw_frame(spark)
    assert quality.check_not_empty({"empty": raw.limit(0)}).collect()[0]["row_count"] == 0
    null_country = raw.withColumn("country", F.when(F.col("order_id") == 103, None).otherwise(F.col("country")))
    assert quality.check_not_null(null_country, ["country"]).count() == 1
    assert sorted(tuple(r) for r in quality.check_unique(raw, "order_id").collect()) == [(101, 2), (102, 2)]
    assert sorted(tuple(r) for r in quality.check_unique_combination(raw, ["order_id"]).collect()) == [(101, 2), (102, 2)]
    assert reconcile.raw_data_deduplicated(raw).count() == 2
    x_priority = m["orders"].withColumn("order_priority", F.when(F.col("source_order_id") == 103, "X").otherwise(F.col("order_priority")))
    assert [tuple(r) for r in quality.check_accepted_values(x_priority, "order_priority", ["H", "M", "L", "C"]).collect()] == [("X", 1)]
    no_spain = m["country"].where("country != 'Spain'")
    orphans = quality.check_relationship(m["orders"], "country", no_spain, "country").collect()
    assert [r["value"] for r in orphans] == ["Spain"]
    zero = raw.withColumn("units_sold", F.when(F.col("order_id") == 103, 0).otherwise(F.col("units_sold")))
    assert quality.check_expression(zero, "units_sold > 0").count() == 1
    no_asia = m["country"].where("region != 'Asia'")
    assert [r["region"] for r in reconcile.all_regions_have_countries(m["region"], no_asia).collect()] == ["Asia"]
    assert [tuple(r) for r in reconcile.incremental_model_correctness(m["clean"], m["orders"].where("source_order_id != 106")).collect()] == [(6, 5)]
    early_ship = m["orders"].withColumn("ship_date", F.when(F.col("source_order_id") == 103, F.lit(date(2024, 1, 1))).otherwise(F.col("ship_date")))
    assert reconcile.no_ship_before_order(early_ship).count() == 1
    dear = m["product"].withColumn("unit_cost", F.when(F.col("item_type") == "Lamps", 41.0).otherwise(F.col("unit_cost")))
    assert [tuple(r) for r in reconcile.orders_price_margin(dear).collect()] == [("Lamps", 40.0, 41.0)]


def test_reconciliations(spark):
    m = build(spark)
    ch = analytics.performance_by_channel(m["orders"], m["product"])
    rd = analytics.revenue_by_date(m["orders"], m["product"])
    pp = analytics.product_performance(m["orders"], m["product"])
    rg = analytics.performance_by_region(m["orders"], m["country"], m["region"], m["product"])
    assert reconcile.channel_revenue_sum_equals_total(ch, rd).count() == 0
    assert [tuple(r) for r in reconcile.channel_revenue_sum_equals_total(ch.where("sales_channel = 'Online'"), rd).collect()] == [(183.0, 286.0)]
    assert [tuple(r) for r in reconcile.online_offline_channel_exists(ch.where("sales_channel = 'Online'")).collect()] == [(1,)]
    assert [tuple(r) for r in reconcile.profit_correctly_calculated(pp.where("item_type != 'Tea'"), rd).collect()] == [(75.0, 96.0)]
    assert [tuple(r) for r in reconcile.region_country_counts_match(rg.where("country != 'Spain'"), m["region"], m["country"]).collect()] == [("Europe", 1, 2)]
    report = reconcile.reconciliation_report(m["clean"], m["orders"], ch, rd, pp, rg, m["region"], m["country"]).collect()
    assert all(r["passed"] for r in report) and len(report) == 4


def test_equality_and_contracts(spark):
    m = build(spark)
    changed = m["orders"].withColumn("units_sold", F.when(F.col("source_order_id") == 103, 5).otherwise(F.col("units_sold")))
    sides = sorted(r["side"] for r in quality.check_equality(m["orders"], changed).collect())
    assert sides == ["built", "target"]
    ok = quality.enforce_contract("product", m["product"], NORMALIZED_CONTRACTS["product"]).first()
    assert ok["ok"] and ok["problem"] is None
    bad = quality.enforce_contract("product", m["product"].drop("unit_cost"), NORMALIZED_CONTRACTS["product"]).first()
    assert not bad["ok"]
    as_text = m["product"].withColumn("unit_cost", F.col("unit_cost").cast("string"))
    assert not quality.enforce_contract("product", as_text, NORMALIZED_CONTRACTS["product"]).first()["ok"]
    long_text = spark.createDataFrame([("R" * 256,)], "region string")
    assert not quality.enforce_contract("region", long_text, NORMALIZED_CONTRACTS["region"]).first()["ok"]


def test_not_null_reports_each_column(spark):
    rows = GOLDEN_ROWS + [row(None, None, "Tea", "Online", "H", date(2024, 1, 9), 120, None, 1, 4.5, 3.0)]
    got = quality.check_not_null(raw_frame(spark, rows), ["order_id", "region", "country"]).collect()
    assert sorted(r["column_name"] for r in got) == ["country", "region"]
    assert got[0].asDict().keys() == {"column_name", *RAW_COLUMNS}
