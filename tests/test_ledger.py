"""The order ledger, its streams and its refresh against full rebuilds."""

import random
from datetime import date
from pathlib import Path

import pytest

from tallyhouse.operators import analytics, dashboard
from tallyhouse.operators.dedup import earliest_orders
from tallyhouse.operators.normalize import dim_country, dim_product, fact_orders
from tallyhouse.operators.totals import order_totals, updated_totals
from tallyhouse.plans import refresh
from tallyhouse.schemas import RAW_COLUMNS, RAW_SCHEMA
from tallyhouse.sources import ledger as ledgers
from tallyhouse.streaming import orders as streams


def records(seed, count=60, ids=40):
    """Made-up deliveries: repeated, corrected and late orders, one very frequent order, and NULLs anywhere."""
    rng = random.Random(seed)
    maybe = lambda value: None if rng.random() < 0.08 else value
    rows = []
    for _ in range(count):
        place = rng.choice([("Asia", "Tosan"), ("asia", "Tosan"), ("Europe", "Marvonia")])
        item = rng.choice([("Tea", 2.5, 1.25), ("Tea", 3.0, 1.25), ("Lamps", 10.0, 12.0)])
        order = rng.choice([7, rng.randrange(ids)])
        rows.append(
            (
                maybe(place[0]), maybe(place[1]), maybe(item[0]), maybe(rng.choice(["Online", "Offline", "Phone"])), maybe(rng.choice("HML")),
                maybe(date(2015, rng.randint(1, 12), 3)), maybe(order), maybe(date(2015, 12, rng.randint(4, 28))), maybe(rng.randint(-1, 9)),
                maybe(item[1]), maybe(item[2]),
            )
        )
    return rows


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def ledger(spark, tmp_path):
    return ledgers.OrderLedger(spark, f"{tmp_path}/ledger", 5)


def test_every_load_leaves_what_a_rebuild_gives(spark, ledger):
    delivered = []
    for load in range(4):
        new = records(load)
        delivered += new
        ledger.take_in(spark.createDataFrame(new, RAW_SCHEMA))
        clean = earliest_orders(spark.createDataFrame(delivered, RAW_SCHEMA))
        assert rows_of(ledger.clean()) == rows_of(clean)
        assert rows_of(ledger.totals()) == rows_of(order_totals(clean))


def test_a_load_rewrites_only_the_buckets_of_its_orders(spark, ledger):
    ledger.take_in(spark.createDataFrame(records(1), RAW_SCHEMA))
    before = ledger.bucket_folders()
    ledger.take_in(spark.createDataFrame([row for row in records(2) if row[6] == 7], RAW_SCHEMA))
    after = ledger.bucket_folders()
    assert sum(before[bucket] != after[bucket] for bucket in before) == 1


@pytest.mark.parametrize("in_memory", [True, False])
def test_stored_orders_are_merged_without_a_shuffle(spark, tmp_path, in_memory):
    first, second = (spark.createDataFrame(records(seed), RAW_SCHEMA) for seed in (1, 2))
    ledgers._merged(None, earliest_orders(first), 0, in_memory).write.parquet(f"{tmp_path}/stored")
    earliest_orders(second).write.parquet(f"{tmp_path}/new")
    merged = ledgers._merged(spark.read.parquet(f"{tmp_path}/stored"), spark.read.parquet(f"{tmp_path}/new"), 1, in_memory)
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
    assert rows_of(merged.select(*RAW_COLUMNS)) == rows_of(earliest_orders(first.unionByName(second)))


def test_stored_orders_take_little_room(spark, ledger):
    columns = {"order_id": "id", "order_date": "date'2015-03-01'", "sales_channel": "'Online'"}
    orders = spark.range(50_000).selectExpr(*(f"cast({columns.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in RAW_SCHEMA))
    ledger.take_in(orders)
    files = [path for folder in ledger.bucket_folders().values() for path in Path(folder).glob("*.parquet")]
    assert sum(path.stat().st_size for path in files) < 30 * 50_000  # the key alone is text of 32 hex digits


def test_changes_of_totals_are_shuffled_once(spark):
    old, added, removed = (spark.createDataFrame(records(seed), RAW_SCHEMA) for seed in (1, 2, 1))
    totals = updated_totals(order_totals(old), added, removed.limit(0))
    assert rows_of(totals) == rows_of(order_totals(old.unionByName(added)))
    assert rows_of(updated_totals(totals, added.limit(0), removed)) == rows_of(order_totals(added))
    stored = spark.createDataFrame(order_totals(old).collect(), order_totals(old).schema)
    plan = updated_totals(stored, added, removed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_repeated_load_changes_nothing_and_a_broken_one_is_made_good(spark, ledger, monkeypatch):
    first, second = (spark.createDataFrame(records(seed), RAW_SCHEMA) for seed in (1, 2))
    ledger.take_in(first, 0)
    with monkeypatch.context() as patch:
        patch.setattr(ledgers, "write_batch", lambda *_: (_ for _ in ()).throw(OSError("made-up failure")))
        with pytest.raises(OSError):
            ledger.take_in(second, 1)
    reopened = ledgers.OrderLedger(spark, ledger.folder, 5)
    assert reopened.last_load == 0 and rows_of(reopened.clean()) == rows_of(earliest_orders(first))
    for _ in range(2):
        reopened.take_in(second, 1)
        assert rows_of(reopened.clean()) == rows_of(earliest_orders(first.unionByName(second)))
    assert rows_of(reopened.totals()) == rows_of(order_totals(reopened.clean()))


def test_without_records_there_are_no_orders(spark, ledger):
    assert ledger.clean().count() == ledger.totals().count() == 0
    ledger.take_in(spark.createDataFrame([], RAW_SCHEMA))
    assert ledger.last_load == 0 and ledger.clean().count() == 0
    assert tuple(streams.headline_metrics(ledger.totals()).first()) == (None, 0, None)


def test_streamed_figures_equal_batch_figures_after_a_restart(spark, tmp_path):
    delivered, inbox = [], f"{tmp_path}/inbox"
    for phase in range(2):
        for seed in range(2):
            new = records(10 * phase + seed)
            delivered += new
            spark.createDataFrame(new, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        ledger = ledgers.OrderLedger(spark, f"{tmp_path}/ledger", 3)
        stream = streams.raw_record_stream(spark, inbox, files_per_batch=1)
        streams.start_clean_orders(stream, ledger, f"{tmp_path}/checkpoint", f"{tmp_path}/metrics").awaitTermination()
        clean = earliest_orders(spark.createDataFrame(delivered, RAW_SCHEMA))
        orders, product, country = fact_orders(clean), dim_product(clean), dim_country(clean)
        assert rows_of(ledger.clean()) == rows_of(clean)
        expected = dashboard.kpi_summary(dashboard.order_measures(orders, product, country)).first()
        published = spark.read.parquet(f"{tmp_path}/metrics/batch_id={ledger.last_load}").first()
        assert tuple(published) == pytest.approx(tuple(expected))
        assert rows_of(streams.daily_revenue(ledger.totals())) == rows_of(analytics.revenue_by_date(orders, product))
