"""Backing out loads and keeping a snapshot, on small tables made up for the tests."""

from datetime import date, datetime

import pytest
from fixtures import raw_frame, row
from pyspark.sql import functions as F

from tallyhouse.operators.dedup import earliest_orders
from tallyhouse.plans import pipeline, restatement
from tallyhouse.plans.loads import _suffix
from tallyhouse.sources.warehouse import Warehouse


def loaded(spark, rows):
    """Raw rows from (day of loading, order date, order id, units)."""
    frames = [
        raw_frame(spark, [row("Europe", "France", "Tea", "Online", "H", ordered, order, ordered, units, 4.5, 3.0)]).withColumn("loaded_at", F.lit(day))
        for day, ordered, order, units in rows
    ]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


GOOD, BAD = datetime(2024, 2, 20), datetime(2024, 3, 5)


def test_backed_out_loads_leave_the_tables_of_the_other_loads(spark):
    rows = [
        (GOOD, date(2024, 2, 9), 1, 10),
        (BAD, date(2024, 1, 9), 1, 99),  # decided order 1
        (BAD, date(2024, 3, 1), 2, 20),  # the only record of order 2
        (GOOD, date(2024, 2, 1), 3, 30),
        (BAD, date(2024, 2, 1), 3, 30),  # a mere repeat
        (BAD, date(2024, 2, 1), None, 5),
    ]
    warehouse = Warehouse(spark, suffix=_suffix())
    warehouse.append_raw(loaded(spark, rows))
    pipeline.build_tables(warehouse)
    changes = restatement.remove_loads(warehouse, "2024-03-01", "2024-04-01").select("change", "order_id", "units_sold").collect()
    assert sorted(map(tuple, changes), key=str) == [("changed", 1, 10), ("removed", 2, 20), ("removed", None, 5)]
    clean = lambda: sorted(warehouse.table("raw", pipeline.CLEAN_TABLE).collect(), key=str)
    assert clean() == sorted(earliest_orders(warehouse.raw()).collect(), key=str)
    assert warehouse.raw().count() == 2
    assert {r[0] for r in warehouse.table("normalized", "orders").select("source_order_id").collect()} == {1, 3}
    before = clean()
    assert restatement.remove_loads(warehouse, "2024-03-01", "2024-04-01").isEmpty()
    assert clean() == before


def test_snapshot_stays_when_the_report_changes(spark):
    warehouse = Warehouse(spark, suffix=_suffix())
    first = restatement.channel_report(loaded(spark, [(GOOD, date(2024, 2, 9), 1, 10)]))
    assert restatement.differences_from_snapshot(warehouse, first).isEmpty()
    later = restatement.channel_report(loaded(spark, [(GOOD, date(2024, 2, 9), 1, 11)]))
    for _ in range(2):
        sides = restatement.differences_from_snapshot(warehouse, later).select("side", "total_units").collect()
        assert sorted(map(tuple, sides)) == [("current", 11), ("snapshot", 10)]
