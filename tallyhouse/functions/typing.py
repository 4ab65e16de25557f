"""Typing of landing text fields.

A non-empty field must convert to its raw type, and text must fit in 255
characters; otherwise the whole line is rejected and the first failing
column, by position, is its reason.  Empty or missing fields are NULL and are
left to the not-null tests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import (
    DATE_COLUMNS,
    DECIMAL_COLUMNS,
    RAW_COLUMNS,
    TEXT_COLUMNS,
    TEXT_LIMIT,
    WHOLE_NUMBER_COLUMNS,
)

# Accepted date layouts, each with the shape of text it applies to.
DATE_FORMATS = (
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"),
)

_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_date(text: Column, formats: tuple[tuple[str, str], ...] = DATE_FORMATS) -> Column:
    """The real calendar date of text in one of the layouts, else NULL.

    The layout is chosen by the text's shape first, so that only impossible
    dates (such as 2/30/2016) reach the parser's failure path.
    """
    expr = F.lit(None).cast("date")
    for fmt, shape in reversed(formats):
        expr = F.when(text.rlike(shape), F.try_to_date(text, fmt)).otherwise(expr)
    return expr


def parse_whole_number(text: Column) -> Column:
    """A 64-bit whole number; NULL for anything else, overflow included."""
    return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast("bigint"))


def parse_plain_decimal(text: Column) -> Column:
    """A plain decimal such as 4.50 or 12; no currency signs, spaces or exponents."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def typed_value(name: str, text: Column) -> Column:
    """The raw-typed value of one field, NULL when it is empty or does not convert."""
    if name in DATE_COLUMNS:
        return parse_date(text)
    if name in WHOLE_NUMBER_COLUMNS:
        return parse_whole_number(text)
    if name in DECIMAL_COLUMNS:
        return parse_plain_decimal(text)
    return F.when(F.length(text) <= TEXT_LIMIT, text)


def field_fails(text: Column, typed: Column) -> Column:
    """True when a non-empty field produced no typed value."""
    return text.isNotNull() & typed.isNull()


def first_failure(fails: dict[str, Column], order: list[str] = RAW_COLUMNS) -> Column:
    """Name of the first failing column by position, NULL when none fails."""
    expr = F.lit(None).cast("string")
    for name in reversed(order):
        expr = F.when(fails[name], F.lit(name)).otherwise(expr)
    return expr


__all__ = [
    "DATE_FORMATS",
    "TEXT_COLUMNS",
    "field_fails",
    "first_failure",
    "parse_date",
    "parse_plain_decimal",
    "parse_whole_number",
    "typed_value",
]
