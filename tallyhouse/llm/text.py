"""Column expressions on whole texts that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The text's words between ASCII white space; an empty array for NULL."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text_key(text: Column) -> Column:
    """Tells rows that share a document id but not the text apart."""
    return F.hash(text)


def with_text(joined: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs``, held in ``joined`` as the struct ``doc``, with another text.

    ``n_chars``, where present, follows the text if that has changed.
    """
    columns = {name: F.col("doc")[name] for name in docs.columns} | {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(text.eqNullSafe(F.col("doc.text")), F.col("doc.n_chars")).otherwise(length)
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with columns that are computed once per row, whatever refers to them later.

    The optimizer copies ordinary columns into the filters and lambdas that use
    them; it does not do so across a generator.
    """
    return rows.select("*", F.inline(F.array(F.struct(*(column.alias(name) for name, column in columns.items())))))
