"""Order history and replay against looking at every load by itself."""

from datetime import datetime

from pyspark.sql import functions as F
from test_ledger import records, rows_of

from tallyhouse.operators.dedup import earliest_orders
from tallyhouse.operators.history import order_versions
from tallyhouse.operators.normalize import fact_orders
from tallyhouse.plans.history import extend_history
from tallyhouse.plans.incremental import replay_increments
from tallyhouse.plans.loads import _suffix
from tallyhouse.schemas import RAW_COLUMNS, RAW_SCHEMA
from tallyhouse.sources.warehouse import Warehouse

LOADS = [datetime(2016, 1, day) for day in (3, 4, 9)]


def loaded(spark, loads=LOADS):
    rows = [(*row, load) for seed, load in enumerate(loads) for row in records(seed, 40, 25)]
    fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in RAW_SCHEMA)
    return spark.createDataFrame(rows, f"{fields}, loaded_at timestamp_ntz")


def test_versions_valid_at_a_load_are_the_clean_table_as_of_then(spark):
    raw = loaded(spark)
    versions = order_versions(raw).persist()
    for load in LOADS:
        now = f"timestamp_ntz'{load}'"
        valid = versions.where(f"valid_from <= {now} and (valid_to > {now} or valid_to is null)")
        assert rows_of(valid.select(*RAW_COLUMNS)) == rows_of(earliest_orders(raw.where(f"loaded_at <= {now}")))
    assert versions.where("valid_to <= valid_from").count() == 0


def test_a_history_extended_load_by_load_equals_one_made_at_once(spark):
    raw, warehouse = loaded(spark), Warehouse(spark, suffix=_suffix())
    for load in [*LOADS, LOADS[-1]]:  # the last load is taken in twice, as after a failure
        history = extend_history(warehouse, raw.where(f"loaded_at = timestamp_ntz'{load}'"))
    assert rows_of(history) == rows_of(order_versions(raw))


def test_each_record_is_read_once_for_the_history(spark):
    raw, read = loaded(spark), spark.sparkContext.accumulator(0)
    counted = F.udf(lambda load: read.add(1) or load, "timestamp_ntz").asNondeterministic()
    extend_history(Warehouse(spark, suffix=_suffix()), raw.withColumn("loaded_at", counted("loaded_at")))
    assert read.value == raw.count()


def test_replay_repeats_undated_orders_until_a_load_has_dates(spark):
    undated = loaded(spark).selectExpr(*(f"cast(null as date) as {name}" if name == "order_date" else name for name in RAW_COLUMNS), "loaded_at")
    until = [fact_orders(earliest_orders(undated.where(f"loaded_at <= timestamp_ntz'{load}'"))) for load in LOADS]
    assert rows_of(replay_increments(undated)) == rows_of(until[0].unionByName(until[1]).unionByName(until[2]))
