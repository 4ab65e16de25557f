"""Keep the first row of each key group under a total order.

The raw table keeps every delivered record, so an order can arrive many times
(re-loads, corrections, exact copies, one feed that re-sent one order
thousands of times).  The clean table keeps, per order id, the earliest-dated
record; remaining ties go to the smallest value of the other columns in raw
column order, NULLs last, which makes the result independent of row order and
partitioning.

Plan: a ``row_number`` window with a literal ``rn = 1`` filter.  Catalyst
inserts a partial ``WindowGroupLimit`` before the shuffle, so every map task
forwards at most one row per order id; a hot order id that holds a large
share of all rows never reaches one task in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import RAW_COLUMNS

# Columns that break ties between records of one order after order_date.
TIE_BREAK_COLUMNS = [c for c in RAW_COLUMNS if c not in ("order_date", "order_id")]


def first_row_order(order_by: Sequence[str]) -> list[Column]:
    """Ascending sort keys with NULLs last."""
    return [F.col(c).asc_nulls_last() for c in order_by]


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key tuple (NULL keys form one group): the first under order_by."""
    rank = "__first_rank"
    window = Window.partitionBy(*keys).orderBy(*first_row_order(order_by))
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) == 1).drop(rank)


def earliest_orders(raw: DataFrame) -> DataFrame:
    """The clean table: the earliest-dated record of each order id, 11 raw columns."""
    return keep_first(
        raw.select(*RAW_COLUMNS), ["order_id"], ["order_date", *TIE_BREAK_COLUMNS]
    ).select(*RAW_COLUMNS)


def ordering_key(of: str = "") -> Column:
    """A record as a struct that sorts like the clean table's order: each column's NULL flag, then its value.

    The order id is not part of it.  ``of`` is put before the column names, such as
    ``"stored."`` for a record in a struct.
    """
    parts = []
    for name in ("order_date", *TIE_BREAK_COLUMNS):
        value = F.col(f"{of}{name}")
        parts += [value.isNull().alias(f"no_{name}"), value.alias(name)]
    return F.struct(*parts)


def record_of(key: Column, order_id: Column) -> Column:
    """The record, in raw column order, that an ordering key was made from."""
    return F.struct(*(order_id.alias(name) if name == "order_id" else key[name].alias(name) for name in RAW_COLUMNS))
