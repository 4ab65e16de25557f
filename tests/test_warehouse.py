"""Storage, pipeline and empty-input behaviour of a warehouse built from small tables."""

import pytest
from fixtures import raw_frame
from pyspark.sql import functions as F

from tallyhouse.operators import quality
from tallyhouse.plans import checks, dashboard, pipeline
from tallyhouse.plans.loads import _suffix
from tallyhouse.sources.warehouse import Warehouse, read_landing_csv, write_landing


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, suffix=_suffix())


def test_replace_never_appends_and_a_refused_table_keeps_its_rows(spark, warehouse):
    rows = spark.range(3)
    warehouse.replace(rows, "raw", "numbers")
    assert warehouse.replace(rows, "raw", "numbers").count() == 3

    def refuse(stored):
        raise quality.ContractViolation(f"{stored.count()} rows")

    with pytest.raises(quality.ContractViolation):
        warehouse.replace(spark.range(9), "raw", "numbers", check=refuse)
    assert warehouse.table("raw", "numbers").count() == 3


def test_landing_round_trip(spark, tmp_path):
    rows = raw_frame(spark)
    write_landing(rows, str(tmp_path / "landing"))
    assert sorted(read_landing_csv(spark, str(tmp_path / "landing")).collect(), key=str) == sorted(rows.collect(), key=str)


def test_empty_raw_table(spark, tmp_path):
    rows = raw_frame(spark).selectExpr("*", "'f' as source_file", "timestamp'2020-01-01' as loaded_at").where("false")
    rows.write.parquet(str(tmp_path / "sales_records.parquet"))
    assert checks.check_not_empty(spark, str(tmp_path)).count() == 6
    spark.createDataFrame([], "order_id long, account_id long, account_name string").write.parquet(str(tmp_path / "order_accounts.parquet"))
    assert tuple(dashboard.kpi_summary(spark, str(tmp_path)).first()) == (None, 0, None)
