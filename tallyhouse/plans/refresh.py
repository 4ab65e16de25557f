"""Nightly refresh: stored tables brought up to date with new loads instead of being rebuilt."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.normalize import fact_orders
from ..schemas import ORDERS_COLUMNS, RAW_COLUMNS
from ..sources.ledger import STORED_SCHEMA, OrderLedger
from ..sources.tables import read_table
from ..sources.warehouse import Warehouse
from ..storage import new_run_folder
from .layers import LOOKUP_BUILDERS
from .loads import _suffix
from .pipeline import CLEAN_TABLE, TOTALS_TABLE, publish_reports

#: Records loaded from this day on are the new ones of the delivered raw table.
NEW_LOADS_FROM = "2017-10-01"

_ORDER_ROWS = "order_rows"
#: Fact columns that a list of changes shows under the raw column's name.
_SHOWN_AS = {"source_order_id": "order_id", "product_id": "item_type"}


def publish_ledger(warehouse: Warehouse, ledger: OrderLedger) -> None:
    """Show a ledger's orders, totals, lookups and reports under the warehouse's names.

    The catalog table of the order rows has one partition per bucket.  After a load
    only the partitions of rewritten buckets are pointed at their new folders.
    """
    warehouse.point_partitions("raw", _ORDER_ROWS, STORED_SCHEMA, "bucket", ledger.bucket_folders())
    warehouse.point_table("normalized", TOTALS_TABLE, ledger.totals_folder(), ledger.totals().schema)
    rows, totals = warehouse.name("raw", _ORDER_ROWS), warehouse.name("normalized", TOTALS_TABLE)
    warehouse.publish_view("raw", CLEAN_TABLE, f"SELECT {', '.join(RAW_COLUMNS)} FROM {rows}")
    columns = [f"{_SHOWN_AS[name]} AS {name}" if name in _SHOWN_AS else name for name in ORDERS_COLUMNS]
    warehouse.publish_view("normalized", "orders", f"SELECT {', '.join(columns)} FROM {rows}")
    for name, builder in LOOKUP_BUILDERS.items():
        columns = ", ".join(builder(ledger.totals()).columns)
        warehouse.publish_view("normalized", name, f"SELECT DISTINCT {columns} FROM {totals}")
    publish_reports(warehouse)


def changed_rows(ledger: OrderLedger, totals_before: DataFrame) -> DataFrame:
    """Each row that the ledger's last load added to or removed from the clean, lookup and fact tables.

    The rows of all tables share one layout: raw column names, the fact table's
    key and channel flag, ``relation`` and ``change``.
    """
    changes, parts = ledger.changes(), []
    sides = {"added": changes.select("current.*"), "removed": changes.where("former is not null").select("former.*")}
    parts += [rows.select(F.lit(CLEAN_TABLE).alias("relation"), F.lit(change).alias("change"), "*") for change, rows in sides.items()]

    facts = {change: fact_orders(rows) for change, rows in sides.items()}
    for change, other in (("added", "removed"), ("removed", "added")):
        only = facts[change].exceptAll(facts[other])
        parts.append(only.select(F.lit("orders").alias("relation"), F.lit(change).alias("change"), *(F.col(name).alias(_SHOWN_AS.get(name, name)) for name in only.columns)))

    totals = {"added": ledger.totals(), "removed": totals_before}
    for name, builder in LOOKUP_BUILDERS.items():
        for change, other in (("added", "removed"), ("removed", "added")):
            only = builder(totals[change]).subtract(builder(totals[other]))
            parts.append(only.select(F.lit(name).alias("relation"), F.lit(change).alias("change"), "*"))
    stacked = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)
    return stacked.select("relation", "change", "id", *RAW_COLUMNS, "is_online")


def refresh_after_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the newest loads into the stored tables; returns each table row that this added or removed."""
    raw = read_table(spark, data_dir, "sales_records")
    new = F.col("loaded_at") >= F.lit(NEW_LOADS_FROM).cast("date")
    warehouse, ledger = Warehouse(spark, suffix=_suffix()), OrderLedger(spark, new_run_folder(spark, "ledger"))
    ledger.take_in(raw.where(~new))
    publish_ledger(warehouse, ledger)
    before = ledger.totals()
    ledger.take_in(raw.where(new))
    publish_ledger(warehouse, ledger)
    return changed_rows(ledger, before)
