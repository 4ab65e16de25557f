"""Standard spellings against a plain Python version."""

from collections import Counter

from tallyhouse.operators.spelling import FIXED_SPELLINGS
from tallyhouse.plans.loads import _suffix
from tallyhouse.plans.records import SPELLINGS_TABLE, standardise, standardise_records
from tallyhouse.schemas import TEXT_COLUMNS
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse


def standards(rows, name):
    counts = Counter(row[name].strip() for row in rows if row[name] is not None)
    fixed = {value.lower(): value for value in FIXED_SPELLINGS.get(name, [])}
    groups = {}
    for spelling, count in counts.items():
        groups.setdefault(spelling.lower(), []).append((-count, spelling))
    return {group: fixed.get(group) or min(found)[1] or None for group, found in groups.items()}


def test_each_spelling_takes_the_standard_of_its_group(spark, data_root):
    rows = read_table(spark, f"{data_root}/odd", "sales_records").collect()
    by_column = {name: standards(rows, name) for name in TEXT_COLUMNS}
    clean = lambda row: tuple(
        by_column[name][value.strip().lower()] if name in by_column and value is not None else value
        for name, value in row.asDict().items()
    )
    found = standardise_records(spark, f"{data_root}/odd")
    assert Counter(map(tuple, found.collect())) == Counter(map(clean, rows))


def test_stray_spellings_are_listed_and_a_second_run_changes_nothing(spark):
    # Spellings made up for the test, one with an ideographic space at its end.
    spellings = ["Tea", "Tea", " tea\u3000", "TEA", " ", "", None, "Té", "b", "B"]
    channels = ["ONLINE ", "online", "Online", "offline", "Phone", "phone", "phone", None, "", "Offline"]
    records = spark.createDataFrame(
        [("r", "c", item, channel, " h", at) for at, (item, channel) in enumerate(zip(spellings, channels))],
        ", ".join(f"{name} string" for name in TEXT_COLUMNS) + ", order_id long",
    )
    warehouse = Warehouse(spark, suffix=_suffix())
    result = standardise(warehouse, records)
    rows = sorted(result.collect(), key=lambda row: row["order_id"])
    assert [row["item_type"] for row in rows] == ["Tea"] * 4 + [None] * 3 + ["Té", "B", "B"]
    assert [row["sales_channel"] for row in rows] == ["Online"] * 3 + ["Offline"] + ["phone"] * 3 + [None, None, "Offline"]
    listed = {tuple(row) for row in warehouse.table("raw", SPELLINGS_TABLE).collect()}
    assert ("order_priority", " h", "H", 10) in listed and ("item_type", "", None, 1) in listed and len(listed) == 11
    again = standardise(Warehouse(spark, suffix=_suffix()), result)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, rows), key=str)
