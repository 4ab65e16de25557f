"""Failed data tests of single orders, traced to the landing file that delivered each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import PRIORITY_CODES, RAW_COLUMNS
from .dedup import TIE_BREAK_COLUMNS, keep_first


def order_tests() -> list[tuple[str, str | None, Column]]:
    """(test, target column, violation) of every test on a single order; an unknown violation passes."""
    col = F.col
    missing = {name: col(name).isNull() for name in RAW_COLUMNS}
    # The channel flag of the fact table is NULL for any other spelling.
    missing["sales_channel"] = ~F.coalesce(col("sales_channel").isin("Online", "Offline"), F.lit(False))
    return [
        *(("not_null", name, violation) for name, violation in missing.items()),
        ("accepted_values", "order_priority", ~col("order_priority").isin(PRIORITY_CODES)),
        ("expression", "units_sold", col("units_sold") <= 0),
        ("expression", "unit_price", col("unit_price") < 0),
        ("expression", "unit_cost", col("unit_cost") < 0),
        ("no_ship_before_order", None, col("ship_date") < col("order_date")),
        ("orders_price_margin", None, col("unit_price") < col("unit_cost")),
    ]


def failed_orders(records: DataFrame) -> DataFrame:
    """(source_file, loaded_at, order_id, test, target) for each clean order and test that it fails.

    Of equal records, the one loaded first is named, then that of the smallest file.
    The load columns only come last in the order that picks the clean record, so a
    single pass finds the clean orders together with their files.
    """
    delivered = keep_first(
        records.select(*RAW_COLUMNS, "source_file", "loaded_at"),
        ["order_id"],
        ["order_date", *TIE_BREAK_COLUMNS, "loaded_at", "source_file"],
    )
    failures = [
        F.when(violation, F.struct(F.lit(test).alias("test"), F.lit(target).cast("string").alias("target")))
        for test, target, violation in order_tests()
    ]
    return delivered.select(
        "source_file", "loaded_at", "order_id", F.explode(F.array_compact(F.array(*failures))).alias("failure")
    ).select("source_file", "loaded_at", "order_id", "failure.*")
