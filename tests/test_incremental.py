from datetime import date, datetime

from fixtures import GOLDEN_ROWS, raw_frame, row
from pyspark.sql import functions as F
from test_models import build

from tallyhouse.operators import normalize
from tallyhouse.plans.incremental import replay_increments
from tallyhouse.schemas import RAW_COLUMNS


def test_strict_filter_drops_late_orders(spark):
    m = build(spark, GOLDEN_ROWS + [
        row("Asia", "Japan", "Tea", "Online", "H", date(2024, 1, 6), 108, date(2024, 1, 7), 1, 4.5, 3.0),
        row("Asia", "Japan", "Tea", "Online", "H", date(2023, 12, 31), 109, date(2024, 1, 7), 1, 4.5, 3.0),
    ])
    target = m["orders"].where(F.col("source_order_id").isin(101, 102, 103))
    new = sorted(r["source_order_id"] for r in normalize.orders_incremental(m["orders"], target).collect())
    assert new == [104, 105, 106]
    missed = sorted(r["source_order_id"] for r in normalize.incremental_missed_orders(m["orders"], target).collect())
    assert missed == [108, 109]


def test_empty_target_loads_everything(spark):
    m = build(spark)
    assert normalize.orders_incremental(m["orders"], m["orders"].limit(0)).count() == 6


def test_upsert_keeps_earliest_version(spark):
    m = build(spark)
    target = m["orders"].withColumn("order_date", F.when(F.col("source_order_id") == 101, F.lit(date(2023, 1, 1))).otherwise(F.col("order_date")))
    target = target.where("source_order_id != 106")
    target = target.withColumn("units_sold", F.when(F.col("source_order_id") == 103, 99).otherwise(F.col("units_sold")))
    merged = {r["source_order_id"]: r for r in normalize.upsert_orders(m["orders"], target).collect()}
    assert merged[101]["order_date"] == date(2023, 1, 1)
    assert merged[106]["units_sold"] == 1
    assert merged[103]["units_sold"] == 99


def _brute_replay(rows):
    import pandas as pd

    pdf = pd.DataFrame(rows, columns=RAW_COLUMNS + ["loaded_at"])
    order = ["order_date", "region", "country", "item_type", "sales_channel", "order_priority", "ship_date", "units_sold", "unit_price", "unit_cost"]
    pdf = pdf.sort_values(order, na_position="last", kind="mergesort")
    pdf["oid"] = pdf.order_id.fillna(-1)
    out, mark = [], None
    for load in sorted(pdf.loaded_at.unique()):
        clean = pdf[pdf.loaded_at <= load].drop_duplicates("oid", keep="first")
        new = clean if mark is None else clean[clean.order_date.notna() & (clean.order_date > mark)]
        out += [(r.order_id, r.order_date) for r in new.itertuples()]
        dates = [d for _, d in out if d is not None and d == d]
        mark = max(dates) if dates else None
    return sorted((int(o), str(d)) for o, d in out)


def test_replay_matches_load_by_load_rebuild(spark):
    loads = [datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    rows = [r + (loads[i % 4],) for i, r in enumerate(GOLDEN_ROWS)] + [
        row("Asia", "Japan", "Tea", "Online", "H", date(2024, 1, 2), 101, None, 5, 4.5, 3.0) + (loads[3],),
        row("Asia", "Japan", "Tea", "Online", "H", date(2024, 3, 11), 130, None, 5, 4.5, 3.0) + (loads[1],),
    ]
    raw = spark.createDataFrame(rows, raw_frame(spark).schema.add("loaded_at", "timestamp"))
    got = sorted((r["source_order_id"], str(r["order_date"])) for r in replay_increments(raw).collect())
    assert got == _brute_replay(rows)
