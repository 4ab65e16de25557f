"""The clean orders and the headline figures over them, kept current as records arrive.

Every micro-batch is taken in by an order ledger: it corrects the buckets of the
orders that arrived, takes the values of replaced rows off the order totals and adds
the new ones.  Figures are then summed from the totals, so no batch reads earlier
records again, and a late record that moves an order to another day moves its
revenue with it.  A batch that is replayed after a stop is taken in once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators import analytics, dashboard
from ..operators.normalize import dim_country, dim_product
from ..schemas import RAW_COLUMNS, RAW_SCHEMA
from ..sources.batches import write_batch
from ..sources.ledger import OrderLedger


def headline_metrics(totals: DataFrame) -> DataFrame:
    """Total revenue, order count and average order value, from order totals."""
    return dashboard.kpi_summary(dashboard.order_measures(totals, dim_product(totals), dim_country(totals)))


def daily_revenue(totals: DataFrame) -> DataFrame:
    """Revenue and profit per order date, from order totals."""
    return analytics.revenue_by_date(totals, dim_product(totals))


def start_clean_orders(
    raw: DataFrame, ledger: OrderLedger, checkpoint: str, metrics_table: str | None = None, available_now: bool = True
) -> StreamingQuery:
    """Take in raw records as they arrive; optionally publish the headline metrics after every batch.

    The metrics of each batch stay in the table, which thus shows how they developed.
    """

    def take_in(batch: DataFrame, batch_id: int) -> None:
        ledger.take_in(batch, batch_id)
        if metrics_table is not None:
            write_batch(headline_metrics(ledger.totals()), metrics_table, batch_id)

    writer = raw.select(*RAW_COLUMNS).writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def raw_record_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
