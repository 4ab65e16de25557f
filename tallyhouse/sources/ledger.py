"""Clean orders kept current load by load.

The clean orders lie in buckets by order id.  Taking in new records reads and
rewrites only the buckets that hold their orders; all other stored rows stay as
they are.  Only the new records are shuffled, into the same buckets; each bucket is
then merged by itself, so stored rows go from their old file to the new one directly.  Each row notes the load that last changed it and the row it replaced, so
a load's changes can be read back, and the order totals are brought up to date from
them instead of being summed again.

Every load writes folders of its own, and last of all one small file that says in
which load's folder each bucket now lies.  Readers follow that file: a load that
breaks off changes nothing for them and is simply repeated, and one that is
repeated after its end does nothing.  Buckets and totals that a ledger has written
itself are removed once a later load has replaced them and one more load has passed,
which leaves time to finish reading them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import channel_flag, surrogate_key
from ..operators.dedup import earliest_orders, ordering_key
from ..operators.totals import SUMS, TOTAL_KEYS, order_totals, updated_totals
from ..schemas import RAW_COLUMNS, RAW_SCHEMA
from ..storage import remove_folder
from .batches import read_batches, write_batch

#: Choose enough buckets that one fits in a task's memory; the number must stay the same for a folder.
BUCKETS = 16

#: Up to so many new orders of a bucket are looked up in memory (about 250 bytes each); more are sorted, which may use disk.
HASHED_ORDERS = 2_000_000

#: Buckets that are merged at the same time, each by a job of its own.
MERGED_AT_ONCE = 16

#: Clean row and fact row of an order side by side, the load that last changed it and the clean row it replaced.
STORED_SCHEMA = T.StructType(
    [
        *RAW_SCHEMA.fields,
        T.StructField("id", T.StringType()),
        T.StructField("is_online", T.BooleanType()),
        T.StructField("changed_in", T.LongType()),
        T.StructField("former", RAW_SCHEMA),
    ]
)
_ARRIVED_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])
STATE_SCHEMA = T.StructType(
    [T.StructField("load", T.LongType()), T.StructField("written", T.MapType(T.IntegerType(), T.LongType()))]
)


class OrderLedger:
    """The clean orders and their totals below one folder on shared storage."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.buckets = buckets
        self._own_loads: set[int] = set()
        self._replaced: list[str] = []  # own folders that the last load has replaced

    def _finished(self) -> tuple[int, dict[int, int]]:
        """The last finished load (-1 before the first), and the load that wrote each bucket last."""
        last = read_batches(self.spark, f"{self.folder}/loads", STATE_SCHEMA).orderBy(F.col("load").desc()).limit(1).collect()
        return (last[0]["load"], last[0]["written"]) if last else (-1, {})

    @cached_property
    def _state(self) -> tuple[int, dict[int, int]]:
        return self._finished()

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("order_id"), F.lit(self.buckets)).cast("int")

    def _path(self, bucket: int, load: int) -> str:
        return f"{self.folder}/orders/load={load}/bucket={bucket}"

    def _stored(self, buckets: dict[int, int]) -> DataFrame:
        paths = [self._path(bucket, load) for bucket, load in sorted(buckets.items())]
        return self.spark.read.schema(STORED_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], STORED_SCHEMA)

    @property
    def last_load(self) -> int:
        return self._state[0]

    def bucket_folders(self) -> dict[int, str]:
        """Where each bucket's rows lie now."""
        return {bucket: self._path(bucket, load) for bucket, load in self._state[1].items()}

    def totals_folder(self) -> str:
        return f"{self.folder}/totals/load={self.last_load}"

    def clean(self) -> DataFrame:
        """The clean table: the earliest-dated record of every order."""
        return self._stored(self._state[1]).select(*RAW_COLUMNS)

    def totals(self) -> DataFrame:
        """The order totals of the clean table."""
        none = order_totals(self.spark.createDataFrame([], RAW_SCHEMA))
        return self.spark.read.schema(none.schema).parquet(self.totals_folder()) if self.last_load >= 0 else none

    def changes(self) -> DataFrame:
        """(former, current): the clean rows that the last load changed; ``former`` is NULL for a new order."""
        load, written = self._state
        rows = self._stored({bucket: at for bucket, at in written.items() if at == load})
        return rows.where(F.col("changed_in") == load).select("former", F.struct(*RAW_COLUMNS).alias("current"))

    def take_in(self, records: DataFrame, load: int | None = None) -> None:
        """Bring orders and totals up to date with raw records.

        ``load`` numbers the loads in their order, by default one after the other.
        A load that was already taken in is left out.
        """
        last, written = self._state
        load = last + 1 if load is None else load
        if load <= last:
            return
        arrived = f"{self.folder}/arrived/load={load}"
        earliest_orders(records).withColumn("bucket", self._bucket()).write.mode("overwrite").partitionBy("bucket").parquet(arrived)
        sizes = self.spark.read.schema(_ARRIVED_SCHEMA).parquet(arrived).groupBy("bucket").count().collect()
        touched = [row["bucket"] for row in sizes]

        def merge(bucket: int, orders: int) -> None:
            new = self.spark.read.schema(RAW_SCHEMA).parquet(f"{arrived}/bucket={bucket}")
            present = self._stored({bucket: written[bucket]}) if bucket in written else None
            merged = _merged(present, new, load, orders <= HASHED_ORDERS)
            merged.write.mode("overwrite").option("compression", "zstd").parquet(self._path(bucket, load))

        in_this_job = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(MERGED_AT_ONCE) as pool:
            for merging in [pool.submit(in_this_job(merge), *row) for row in sizes]:
                merging.result()
        remove_folder(self.spark, arrived)

        changed = self._stored(dict.fromkeys(touched, load)).where(F.col("changed_in") == load)
        totals = updated_totals(self.totals(), changed.select(*RAW_COLUMNS), changed.where("former is not null").select("former.*"))
        totals.write.mode("overwrite").parquet(f"{self.folder}/totals/load={load}")
        self._finish(load, {**written, **dict.fromkeys(touched, load)})
        self._remove_replaced([self._path(bucket, written[bucket]) for bucket in touched if written.get(bucket, -1) in self._own_loads])
        self._own_loads.add(load)

    def _finish(self, load: int, written: dict[int, int]) -> None:
        """Let readers see the load, by a single file."""
        places = F.map_from_arrays(F.lit(list(written)).cast("array<int>"), F.lit(list(written.values())).cast("array<bigint>"))
        state = self.spark.range(1, numPartitions=1).select(F.lit(load).cast("bigint").alias("load"), places.alias("written"))
        write_batch(state, f"{self.folder}/loads", load)
        self._state = (load, written)

    def _remove_replaced(self, folders: list[str]) -> None:
        """Remove what the load before this one had replaced, and note what this one has."""
        for folder in self._replaced:
            remove_folder(self.spark, folder)
        self._replaced = folders


def _merged(present: DataFrame | None, new: DataFrame, load: int, in_memory: bool) -> DataFrame:
    """A bucket's stored rows with its new orders taken in: each order keeps whichever record comes first.

    Both sides are read by one task, so Spark joins them where they are, without a shuffle.
    """
    arrived = new.select(F.struct(*RAW_COLUMNS).alias("arrived"))
    if present is None:
        rows = arrived.select("arrived.*", F.lit(load).cast("bigint").alias("changed_in"), F.lit(None).cast(RAW_SCHEMA).alias("former"))
    else:
        stored = present.select(F.struct(*RAW_COLUMNS).alias("stored"), "changed_in", "former").coalesce(1)
        arrived = arrived.coalesce(1).hint("shuffle_hash" if in_memory else "merge")
        both = stored.join(arrived, F.col("stored.order_id").eqNullSafe(F.col("arrived.order_id")), "full_outer")
        earlier = F.col("stored").isNull() | (F.col("arrived").isNotNull() & (ordering_key("arrived.") < ordering_key("stored.")))
        rows = both.select(
            F.when(earlier, F.col("arrived")).otherwise(F.col("stored")).alias("row"),
            F.when(earlier, F.lit(load)).otherwise(F.col("changed_in")).alias("changed_in"),
            F.when(earlier, F.col("stored")).otherwise(F.col("former")).alias("former"),
        ).select("row.*", "changed_in", "former")
    return rows.withColumns({"id": surrogate_key("order_id", "order_date"), "is_online": channel_flag("sales_channel")})
