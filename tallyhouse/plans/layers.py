"""The stored layers of one raw table: clean table, lookups and fact table.

The clean table is the one expensive step (a shuffle of the raw table on
order id).  It is computed once, written as Parquet to a run folder on shared
storage, and every lookup, the fact table and every report read it back:
the write cuts the lineage, so a lost executor never recomputes the
deduplication, and later scans get column pruning and exact table sizes.
The four lookups are stored by a single job into one table partitioned by
lookup name, and their row counts are read once, so that every later join
knows a lookup's size before deciding to broadcast it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import earliest_orders
from ..operators.normalize import (
    dim_country,
    dim_order_priority,
    dim_product,
    dim_region,
    fact_orders,
)
from ..sources.tables import read_raw_sales
from ..storage import new_run_folder

LOOKUP_BUILDERS = {
    "region": dim_region,
    "country": dim_country,
    "product": dim_product,
    "order_priority": dim_order_priority,
}
LOOKUP_COLUMNS = {
    "region": ["region"],
    "country": ["country", "region"],
    "product": ["item_type", "unit_cost", "unit_price"],
    "order_priority": ["order_priority"],
}


class Layers:
    """Lazily built and stored layers of a raw sales table."""

    def __init__(self, spark: SparkSession, raw: DataFrame, folder: str | None = None):
        self.spark = spark
        self.raw = raw
        self.folder = folder or new_run_folder(spark, "layers")

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @cached_property
    def clean(self) -> DataFrame:
        return self.store(earliest_orders(self.raw), "raw_sales_data_clean")

    @cached_property
    def _lookup_table(self) -> DataFrame:
        """All four lookups written by one job, one partition folder per lookup."""
        clean = self.clean
        parts = [
            builder(clean).select(F.lit(name).alias("lookup"), *[F.col(c) for c in LOOKUP_COLUMNS[name]])
            for name, builder in LOOKUP_BUILDERS.items()
        ]
        stacked = parts[0].unionByName(parts[1], allowMissingColumns=True)
        for part in parts[2:]:
            stacked = stacked.unionByName(part, allowMissingColumns=True)
        path = f"{self.folder}/lookups"
        stacked.write.mode("overwrite").partitionBy("lookup").parquet(path)
        # Without rows the folder holds no file to take a schema from.
        return self.spark.read.schema(stacked.schema).parquet(path)

    @cached_property
    def lookup_rows(self) -> dict[str, int]:
        """Row count of every stored lookup: one small aggregate over the stored table."""
        counts = self._lookup_table.groupBy("lookup").count().collect()
        found = {row["lookup"]: row["count"] for row in counts}
        return {name: found.get(name, 0) for name in LOOKUP_BUILDERS}

    def _lookup(self, name: str) -> DataFrame:
        table = self._lookup_table
        return table.where(F.col("lookup") == name).select(*LOOKUP_COLUMNS[name])

    @cached_property
    def region(self) -> DataFrame:
        return self._lookup("region")

    @cached_property
    def country(self) -> DataFrame:
        return self._lookup("country")

    @cached_property
    def product(self) -> DataFrame:
        return self._lookup("product")

    @cached_property
    def order_priority(self) -> DataFrame:
        return self._lookup("order_priority")

    @cached_property
    def orders(self) -> DataFrame:
        """The fact table as a projection of the stored clean table.

        Reports never read the hash key, so column pruning drops its MD5.
        """
        return fact_orders(self.clean)

    @cached_property
    def stored_orders(self) -> DataFrame:
        return self.store(self.orders, "orders")

    def lookups(self) -> dict[str, DataFrame]:
        return {
            "region": self.region,
            "country": self.country,
            "product": self.product,
            "order_priority": self.order_priority,
        }


def sales_layers(spark: SparkSession, data_dir: str) -> Layers:
    return Layers(spark, read_raw_sales(spark, data_dir))
