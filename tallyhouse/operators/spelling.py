"""Standard forms for stray spellings in the raw records' text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import PRIORITY_CODES, TEXT_COLUMNS
from .lookup import fits_broadcast

#: Values that a column must use where a spelling stands for one of them.
FIXED_SPELLINGS = {"sales_channel": ["Online", "Offline"], "order_priority": PRIORITY_CODES}
#: White space of any script at either end of a text.
_OUTER_SPACE = r"(?U)\A\s+|\s+\z"


def _fixed(column: Column, group: Column) -> Column:
    """The prescribed value of a spelling group, NULL where there is none."""
    cases = [
        F.when((column == name) & (group == value.lower()), F.lit(value))
        for name, values in FIXED_SPELLINGS.items()
        for value in values
    ]
    return F.coalesce(*cases)


def replaced_spellings(records: DataFrame) -> DataFrame:
    """(column_name, spelling, standard, records): every value that is not in its standard form.

    Spellings that differ only in case or outer white space belong together.  Their
    standard is the prescribed value, if one matches, or else the trimmed spelling of
    most records, ties to the smallest.  Empty text has the standard NULL.
    """
    cells = F.explode(F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(name).alias("spelling")) for name in TEXT_COLUMNS)))
    counted = (
        records.select(cells.alias("cell"))
        .select("cell.*")
        .where("spelling is not null")
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("records"))
        .withColumn("trimmed", F.regexp_replace("spelling", _OUTER_SPACE, ""))
    )
    trimmed = counted.groupBy("column_name", "trimmed").agg(F.sum("records").alias("records"))
    standards = (
        trimmed.groupBy("column_name", F.lower("trimmed").alias("group"))
        .agg(F.min(F.struct((-F.col("records")).alias("fewer"), "trimmed")).alias("commonest"))
        .select(
            F.col("column_name").alias("of_column"),
            "group",
            F.nullif(F.coalesce(_fixed(F.col("column_name"), F.col("group")), F.col("commonest.trimmed")), F.lit("")).alias("standard"),
        )
    )
    same = (F.col("column_name") == F.col("of_column")) & (F.lower("trimmed") == F.col("group"))
    return (
        counted.join(standards, same)
        .where(~F.col("spelling").eqNullSafe(F.col("standard")))
        .select("column_name", "spelling", "standard", "records")
    )


def with_standard_spellings(records: DataFrame, replaced: DataFrame) -> DataFrame:
    """The records with all replaced spellings in their standard form; other columns and repeats stay.

    Only spellings that change are joined, so records in standard form match nothing.
    The list is broadcast if its checked size allows.
    """
    small = fits_broadcast(replaced)
    columns = records.columns
    for name in TEXT_COLUMNS:
        changes = replaced.where(F.col("column_name") == name).select(
            F.col("spelling").alias("_spelling"), F.col("standard").alias("_standard")
        )
        value = F.when(F.col("_spelling").isNull(), F.col(name)).otherwise(F.col("_standard"))
        records = records.join(F.broadcast(changes) if small else changes, F.col(name) == F.col("_spelling"), "left")
        records = records.withColumn(name, value).select(*columns)
    return records
