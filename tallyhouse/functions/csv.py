"""CSV record parsing as column expressions.

A landing line is split into fields on commas outside double quotes.  A field
enclosed in double quotes loses the enclosing quotes, and a doubled quote
inside it stands for one quote.  Everything runs as built-in JVM expressions,
so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import RAW_COLUMNS

# A comma that is followed by an even number of double quotes up to the end
# of the line lies outside any quoted field.
_SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# Text a landing file's header line starts with.
HEADER_PREFIX = "Region,Country,"


def strip_carriage_return(line: Column | str) -> Column:
    """The line without one trailing carriage return (CRLF files)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def is_blank(text: Column) -> Column:
    """True for a line that is empty once its carriage return is removed."""
    return text == F.lit("")


def is_header(text: Column) -> Column:
    return text.startswith(HEADER_PREFIX)


def unquote_field(field: Column) -> Column:
    """Remove enclosing double quotes and undouble inner quotes; empty -> NULL."""
    quoted = field.rlike(r'(?s)^".*"$') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"$', 1), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value == F.lit(""), F.lit(None).cast("string")).otherwise(value)


def split_raw(text: Column) -> Column:
    """Raw fields of a CSV record (still quoted) as array<string>.

    Lines without a double quote take the plain comma split; only quoted
    lines need the quote-aware pattern.
    """
    return F.when(F.instr(text, '"') > 0, F.split(text, _SPLIT_OUTSIDE_QUOTES, -1)).otherwise(
        F.split(text, ",", -1)
    )


def split_fields(text: Column) -> Column:
    """All fields of a CSV record as array<string>, unquoted, empty fields NULL."""
    return F.transform(split_raw(text), unquote_field)


# Spark CSV options equal to the landing dialect: comma separated, double
# quotes enclose a field and a doubled quote inside stands for one quote, text
# is kept untrimmed, and an empty field is NULL.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def positional_schema(names: list[str] = RAW_COLUMNS) -> str:
    return ", ".join(f"`{n}` STRING" for n in names)


def parsed_fields(text: Column, names: list[str] = RAW_COLUMNS) -> Column:
    """Fields 0..n-1 of a CSV record as a struct of text; missing and empty fields NULL."""
    return F.from_csv(text, positional_schema(names), CSV_OPTIONS)


def positional_fields(raw_fields: Column | str, names: list[str] = RAW_COLUMNS) -> list[Column]:
    """Bind raw fields 0..n-1 to names, unquoted; missing fields are NULL, later ones dropped.

    Each bound field is unquoted on its own, with no lambda, so the whole
    binding stays inside whole-stage code generation.
    """
    arr = F.col(raw_fields) if isinstance(raw_fields, str) else raw_fields
    return [unquote_field(F.get(arr, i)).alias(name) for i, name in enumerate(names)]
