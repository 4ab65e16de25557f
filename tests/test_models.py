from datetime import date

from fixtures import GOLDEN_ROWS, raw_frame, rounded, row

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.operators import analytics, dashboard
from tallyhouse.operators.dedup import earliest_orders
from tallyhouse.operators.normalize import dim_country, dim_order_priority, dim_product, dim_region, fact_orders


def build(spark, rows=None):
    clean = earliest_orders(raw_frame(spark, rows))
    return {
        "clean": clean,
        "region": dim_region(clean),
        "country": dim_country(clean),
        "product": dim_product(clean),
        "order_priority": dim_order_priority(clean),
        "orders": fact_orders(clean),
    }


def test_golden_row_counts(spark):
    m = build(spark)
    counts = {k: v.count() for k, v in m.items()}
    assert counts == {"clean": 6, "region": 2, "country": 4, "product": 3, "order_priority": 4, "orders": 6}


def test_earliest_record_wins_and_key(spark):
    m = build(spark)
    kept = m["orders"].where("source_order_id = 101").collect()
    assert len(kept) == 1
    assert kept[0]["units_sold"] == 10
    assert kept[0]["id"] == "e1856101c752bd6d44a0198ae9848347"


def test_surrogate_key_null_part(spark):
    df = spark.createDataFrame([(None, date(2024, 1, 5))], "order_id long, order_date date")
    got = df.select(surrogate_key("order_id", "order_date").alias("k")).first()["k"]
    import hashlib

    assert got == hashlib.md5(b"_dbt_utils_surrogate_key_null_-2024-01-05").hexdigest()


def test_golden_reports(spark):
    m = build(spark)
    o, p, c, r = m["orders"], m["product"], m["country"], m["region"]
    channel = sorted(rounded(analytics.performance_by_channel(o, p).collect()))
    assert channel == sorted([("Online", 3, 21, 183.0, 55.0), ("Offline", 3, 25, 103.0, 41.0)])
    assert rounded(analytics.performance_by_order_priority(o, p).collect()) == [
        ("L", 0.0, 1, 18.0, 10.0),
        ("H", 3.5, 2, 63.0, 21.0),
        ("C", 4.5, 2, 160.0, 40.0),
        ("M", 10.0, 1, 45.0, 25.0),
    ]
    region_rows = rounded(analytics.performance_by_region(o, c, r, p).collect())
    assert region_rows[0] == ("Asia", "Japan", 138.0, 36.0, 2)
    assert sorted(region_rows) == sorted(
        [("Asia", "Japan", 138.0, 36.0, 2), ("Europe", "France", 85.0, 25.0, 2), ("Europe", "Spain", 45.0, 25.0, 1), ("Asia", "Korea, South", 18.0, 10.0, 1)]
    )
    assert rounded(analytics.product_performance(o, p).collect()) == [
        ("Lamps", 4, 160.0, 40.0, 25.0),
        ("Rice", 28, 63.0, 35.0, 55.555556),
        ("Tea", 14, 63.0, 21.0, 33.333333),
    ]
    assert rounded(analytics.revenue_by_date(o, p).collect()) == [
        (date(2024, 1, 5), 90.0, 40.0),
        (date(2024, 1, 6), 18.0, 6.0),
        (date(2024, 2, 28), 120.0, 30.0),
        (date(2024, 3, 10), 58.0, 20.0),
    ]
    kpi = rounded(dashboard.kpi_summary(dashboard.order_measures(o, p, c)).collect())
    assert kpi == [(286.0, 6, 47.666667)]


def test_tie_breaks_on_other_columns(spark):
    extra = [
        row("Europe", "Spain", "Tea", "Online", "H", date(2024, 1, 9), 110, date(2024, 1, 9), 1, 4.5, 3.0),
        row("Europe", "France", "Tea", "Online", "H", date(2024, 1, 9), 110, date(2024, 1, 9), 1, 4.5, 3.0),
    ]
    clean = earliest_orders(raw_frame(spark, GOLDEN_ROWS + extra))
    assert clean.where("order_id = 110").first()["country"] == "France"


def test_null_ids_collapse_and_null_date_loses(spark):
    extra = [
        row("Asia", "Japan", "Tea", "Online", "H", date(2024, 1, 9), None, None, 1, 4.5, 3.0),
        row("Asia", "Japan", "Tea", "Online", "H", date(2024, 1, 8), None, None, 2, 4.5, 3.0),
        row("Europe", "France", "Tea", "Online", "H", None, 101, None, 7, 4.5, 3.0),
    ]
    clean = earliest_orders(raw_frame(spark, GOLDEN_ROWS + extra))
    assert clean.where("order_id is null").count() == 1
    assert clean.where("order_id = 101").first()["order_date"] == date(2024, 1, 5)


def test_second_price_multiplies_units_not_orders(spark):
    extra = [row("Asia", "Japan", "Tea", "Online", "H", date(2024, 1, 7), 107, date(2024, 1, 8), 2, 5.0, 3.0)]
    m = build(spark, GOLDEN_ROWS + extra)
    assert m["product"].count() == 4
    tea = [r for r in analytics.product_performance(m["orders"], m["product"]).collect() if r["item_type"] == "Tea"]
    assert rounded(tea)[0][:4] == ("Tea", 32, 152.0, 56.0)
    channel = {r["sales_channel"]: r["order_count"] for r in analytics.performance_by_channel(m["orders"], m["product"]).collect()}
    assert channel["Online"] == 4


def test_unknown_channel_gives_two_offline_rows(spark):
    rows = [r if r[6] != 106 else r[:3] + ("Phone",) + r[4:] for r in GOLDEN_ROWS]
    m = build(spark, rows)
    got = sorted(rounded(analytics.performance_by_channel(m["orders"], m["product"]).collect()))
    assert got == sorted([("Online", 3, 21, 183.0, 55.0), ("Offline", 2, 24, 63.0, 31.0), ("Offline", 1, 1, 40.0, 10.0)])


def test_zero_revenue_margin_is_null(spark):
    rows = [r if r[2] != "Lamps" else r[:9] + (0.0, 0.0) for r in GOLDEN_ROWS]
    m = build(spark, rows)
    lamps = [r for r in analytics.product_performance(m["orders"], m["product"]).collect() if r["item_type"] == "Lamps"]
    assert lamps[0]["profit_margin"] is None


def test_exact_money_report(spark):
    m = build(spark)
    rows = {r["item_type"]: r for r in analytics.product_performance_exact(m["orders"], m["product"]).collect()}
    assert str(rows["Rice"]["total_revenue"]) == "63.00"
    assert str(rows["Rice"]["profit_margin"]) == "55.555556"


def test_dedup_is_idempotent_and_order_free(spark):
    raw = raw_frame(spark)
    once = earliest_orders(raw)
    twice = earliest_orders(once)
    shuffled = earliest_orders(raw.repartition(5).orderBy("unit_price"))
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(shuffled.collect())
