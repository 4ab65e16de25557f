"""Reusable data tests: each returns the violating rows of a table.

No rows means the test passes.  Row-level tests of one table (not-null,
expression) are fused into a single scan; key tests aggregate once per key.
``quality_suite`` lists every declared test of the warehouse and
``quality_report`` counts each test's violations in one distributed job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import TEXT_LIMIT
from .lookup import sized_lookup


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row (relation, row_count = 0) per empty table; reads at most one row of each."""
    parts = [
        df.limit(1)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") == 0)
        .select(F.lit(name).alias("relation"), "row_count")
        for name, df in tables.items()
    ]
    return _union_all(parts)


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every row where a required column is NULL, tagged with column_name.

    One scan: each row carries the names of its NULL required columns and is
    exploded once per name, so a row NULL in two columns appears twice.
    """
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    failing = F.filter(names, lambda n: n.isNotNull())
    return (
        df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))
        .select(F.explode(failing).alias("column_name"), *df.columns)
    )


def check_unique(df: DataFrame, column: str, relation: str | None = None) -> DataFrame:
    """Each repeated non-NULL value of a column with its row count."""
    out = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )
    if relation is None:
        return out
    return out.select(
        F.lit(relation).alias("relation"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"),
        "row_count",
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Each non-NULL value outside the accepted list, with its row count (exact comparison)."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def check_relationship(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    field: str,
    id_column: str = "id",
    parent_rows: int | None = None,
) -> DataFrame:
    """Child rows whose non-NULL key matches no parent value: (id, column_name, value).

    The parent keys are deduplicated and broadcast only when their checked
    size allows; otherwise the anti join shuffles.
    """
    keys = parent.where(F.col(field).isNotNull()).select(F.col(field).alias("__parent_key")).distinct()
    orphans = child.where(F.col(column).isNotNull()).join(
        sized_lookup(keys, known_rows=parent_rows), F.col(column) == F.col("__parent_key"), "left_anti"
    )
    return orphans.select(
        F.col(id_column).alias("id"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"),
    )


def check_expression(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where the predicate is false; an unknown (NULL) result passes."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~cond)


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each key tuple occurring more than once, NULLs grouping together."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_equality(left: DataFrame, right: DataFrame, sides: tuple[str, str] = ("built", "target")) -> DataFrame:
    """Distinct rows present on one side only, compared as sets (NULL equals NULL)."""
    columns = left.columns
    right = right.select(*columns)
    only_left = left.subtract(right).select(F.lit(sides[0]).alias("side"), *columns)
    only_right = right.subtract(left).select(F.lit(sides[1]).alias("side"), *columns)
    return only_left.unionByName(only_right)


class ContractViolation(Exception):
    """A table does not match its declared contract and must not be published."""


def contract_problem(schema: T.StructType, contract: T.StructType) -> str | None:
    """The first difference in column names, order or types, or None."""
    actual = [(f.name, f.dataType) for f in schema.fields]
    expected = [(f.name, f.dataType) for f in contract.fields]
    for i, (exp_name, exp_type) in enumerate(expected):
        if i >= len(actual):
            return f"missing column {exp_name}"
        name, dtype = actual[i]
        if name != exp_name:
            return f"column {i + 1} is {name}, expected {exp_name}"
        if dtype != exp_type:
            return f"column {name} is {dtype.simpleString()}, expected {exp_type.simpleString()}"
    if len(actual) > len(expected):
        return f"unexpected column {actual[len(expected)][0]}"
    return None


def enforce_contract(relation: str, df: DataFrame, contract: T.StructType) -> DataFrame:
    """One row (relation, ok, problem) for a table checked against its contract.

    Names, order and types are compared on the schema; text length needs one
    aggregate over the table's string columns.
    """
    spark = df.sparkSession
    problem = contract_problem(df.schema, contract)
    if problem is not None:
        return spark.createDataFrame([(relation, False, problem)], "relation string, ok boolean, problem string")
    text_columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text_columns:
        return spark.createDataFrame([(relation, True, None)], "relation string, ok boolean, problem string")
    too_long = [
        F.when(F.max(F.length(c)) > TEXT_LIMIT, F.lit(f"column {c} has text over {TEXT_LIMIT} characters"))
        for c in text_columns
    ]
    first = F.coalesce(*too_long)
    return df.agg(first.alias("problem")).select(
        F.lit(relation).alias("relation"), F.col("problem").isNull().alias("ok"), "problem"
    )


def require_contract(relation: str, df: DataFrame, contract: T.StructType) -> DataFrame:
    """The table unchanged when it meets its contract; raises ContractViolation otherwise."""
    row = enforce_contract(relation, df, contract).first()
    if not row["ok"]:
        raise ContractViolation(f"{relation}: {row['problem']}")
    return df


def watch_contract(relation: str, df: DataFrame, contract: T.StructType) -> tuple[DataFrame, Callable[[DataFrame], None]]:
    """The table to write instead of ``df``, and a check to call once it is written.

    Text lengths are measured while the table is written, so that the check needs
    no pass of its own.  It raises ContractViolation where the contract is broken.
    """
    problem = contract_problem(df.schema, contract)
    texts = [field.name for field in df.schema.fields if isinstance(field.dataType, T.StringType)]
    lengths = Observation()
    if problem is None and texts:
        df = df.observe(lengths, *(F.max(F.length(name)).alias(name) for name in texts))

    def check(_: DataFrame) -> None:
        found = problem
        if found is None and texts:
            longest = lengths.get
            found = next((f"column {name} has text over {TEXT_LIMIT} characters" for name in texts if (longest[name] or 0) > TEXT_LIMIT), None)
        if found is not None:
            raise ContractViolation(f"{relation}: {found}")

    return df, check


@dataclass(frozen=True)
class DataTest:
    """One declared test: where it applies and the DataFrame of its violations."""

    layer: str
    relation: str
    test: str
    target: str
    violations: DataFrame | None


def row_test_counts(layer: str, relation: str, df: DataFrame, tests: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Failures of row-level tests on one table, from a single scan.

    Each test is (test, target, violation) where violation is true for a
    failing row; an unknown (NULL) violation passes.  Returns one row per
    test in the layout of ``quality_report``.
    """
    counts = df.agg(
        *[F.count_if(F.coalesce(violation, F.lit(False))).alias(f"failures_{i}") for i, (_, _, violation) in enumerate(tests)]
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(test).alias("test"), F.lit(target).alias("target"), F.col(f"failures_{i}").alias("failures"))
                for i, (test, target, _) in enumerate(tests)
            ]
        )
    )
    return counts.select(rows.alias("r")).select(
        F.lit(layer).alias("layer"), F.lit(relation).alias("relation"), "r.test", "r.target", "r.failures"
    )


def quality_report(tests: Sequence[DataTest], counted: Sequence[DataFrame] = ()) -> DataFrame:
    """(layer, relation, test, target, failures, passed) for every test, in one job.

    A test without violations to compute (for example an equality test with
    no snapshot) reports NULL failures: skipped, never passed.
    """
    parts = []
    spark = None
    for t in tests:
        if t.violations is None:
            continue
        spark = t.violations.sparkSession
        parts.append(
            t.violations.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(t.layer).alias("layer"),
                F.lit(t.relation).alias("relation"),
                F.lit(t.test).alias("test"),
                F.lit(t.target).alias("target"),
                "failures",
            )
        )
    skipped = [(t.layer, t.relation, t.test, t.target, None) for t in tests if t.violations is None]
    schema = "layer string, relation string, test string, target string, failures bigint"
    if skipped and spark is not None:
        parts.append(spark.createDataFrame(skipped, schema))
    parts.extend(counted)
    report = _union_all(parts)
    return report.withColumn(
        "passed", F.when(F.col("failures").isNotNull(), F.col("failures") == 0)
    )
