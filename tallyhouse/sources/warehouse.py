"""The warehouse: raw, normalized and analytics layers in the session catalog.

Each layer is a database (``sales_raw``, ``sales_normalized``,
``sales_analytics``, optionally with a suffix so that several warehouses can
share one session) whose tables are Parquet folders below a root on shared
storage.  A full rebuild writes a table's new content to a fresh version
folder and then points the catalog table at it, so a table can be rebuilt
from a plan that reads its previous content, and readers never see a
half-written table.  Appends add files to the current version.  Analytics
models are published as catalog views over the stored tables: they store no
rows and are recomputed on every read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import LAYER_DATABASES, RAW_COLUMNS, RAW_SCHEMA, RAW_TABLE_SCHEMA
from ..storage import new_run_folder, new_version

RAW_TABLE = "raw_sales_data"


def _quote(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Catalog databases and versioned Parquet tables of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str | None = None, suffix: str = ""):
        self.spark = spark
        self.root = (root or new_run_folder(spark, "warehouse")).rstrip("/")
        self.suffix = suffix
        self._shown: dict[str, dict[int, str]] = {}  # partition folders by table, as last set here

    def database(self, layer: str) -> str:
        return LAYER_DATABASES[layer] + self.suffix

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def ensure_layer(self, layer: str) -> str:
        """Create the layer's database if missing."""
        db = self.database(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION {_quote(self.root + '/' + layer)}")
        return db

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def _version_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}/v-{new_version()}"

    def _point(self, layer: str, table: str, path: str, schema: T.StructType) -> None:
        name = self.name(layer, table)
        if self.exists(layer, table):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote(path)}")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION {_quote(path)}")

    def point_table(self, layer: str, table: str, path: str, schema: T.StructType) -> None:
        """Show rows that are stored elsewhere under a table's name."""
        self.ensure_layer(layer)
        self._point(layer, table, path, schema)

    def point_partitions(self, layer: str, table: str, schema: T.StructType, key: str, folders: dict[int, str]) -> None:
        """Show folders stored elsewhere as the partitions of a table; partitions that have not moved stay untouched."""
        self.ensure_layer(layer)
        name = self.name(layer, table)
        if not self.exists(layer, table):
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            path = self._version_path(layer, table)
            self.spark.sql(f"CREATE TABLE {name} ({ddl}, `{key}` int) USING parquet PARTITIONED BY (`{key}`) LOCATION {_quote(path)}")
        known = {int(row[0].split("=")[1]) for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}
        shown = self._shown.setdefault(name, {})
        for part, folder in folders.items():
            if part not in known:
                self.spark.sql(f"ALTER TABLE {name} ADD PARTITION (`{key}` = {part}) LOCATION {_quote(folder)}")
            elif shown.get(part) != folder:
                self.spark.sql(f"ALTER TABLE {name} PARTITION (`{key}` = {part}) SET LOCATION {_quote(folder)}")
            shown[part] = folder
        self.spark.sql(f"REFRESH TABLE {name}")

    def create_if_missing(self, layer: str, table: str, schema: T.StructType) -> None:
        """Create the layer and an empty table of the schema when they do not exist."""
        self.ensure_layer(layer)
        if not self.exists(layer, table):
            path = self._version_path(layer, table)
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
            self._point(layer, table, path, schema)

    def replace(
        self, df: DataFrame, layer: str, table: str, check: Callable[[DataFrame], object] | None = None
    ) -> DataFrame:
        """Fully rebuild a table with the DataFrame's rows (never appends).

        ``check`` sees the stored rows before the table shows them; if it
        raises, readers keep the former rows.
        """
        self.ensure_layer(layer)
        path = self._version_path(layer, table)
        df.write.mode("overwrite").parquet(path)
        if check is not None:
            check(self.spark.read.schema(df.schema).parquet(path))
        self._point(layer, table, path, df.schema)
        return self.table(layer, table)

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        """Add rows to an existing table; nothing is truncated."""
        self.spark.sql(f"REFRESH TABLE {self.name(layer, table)}")
        df.write.insertInto(self.name(layer, table))

    def publish_view(self, layer: str, view: str, sql: str) -> DataFrame:
        """Publish a view by name; it stores no rows and recomputes on each read."""
        self.ensure_layer(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS {sql}")
        return self.table(layer, view)

    # The raw layer ------------------------------------------------------------

    def append_raw(self, rows: DataFrame) -> None:
        """Create the raw schema and table if missing, then append typed raw rows.

        Load metadata columns the rows carry (source_file, member, line_no,
        loaded_at) are kept; missing ones are NULL, and loaded_at defaults to
        the load time.
        """
        self.create_if_missing("raw", RAW_TABLE, RAW_TABLE_SCHEMA)
        meta = []
        for field in RAW_TABLE_SCHEMA.fields[len(RAW_COLUMNS):]:
            if field.name in rows.columns:
                meta.append(F.col(field.name).cast(field.dataType).alias(field.name))
            elif field.name == "loaded_at":
                meta.append(F.current_timestamp().cast(field.dataType).alias(field.name))
            else:
                meta.append(F.lit(None).cast(field.dataType).alias(field.name))
        self.append(rows.select(*RAW_COLUMNS, *meta), "raw", RAW_TABLE)

    def raw(self) -> DataFrame:
        return self.table("raw", RAW_TABLE)

    def declare_raw_source(self, path: str) -> DataFrame:
        """Register an existing Parquet raw table (for example a delivered one) as the raw source."""
        self.ensure_layer("raw")
        name = self.name("raw", RAW_TABLE)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION {_quote(path)}")
        return self.raw()

    def scan_table(self, layer: str = "raw", table: str = RAW_TABLE) -> DataFrame:
        """Read a declared table by name; the raw source keeps only its 11 declared columns."""
        df = self.table(layer, table)
        return df.select(*RAW_COLUMNS) if (layer, table) == ("raw", RAW_TABLE) else df

    def sql_query(self, query: str, args: dict | None = None) -> DataFrame:
        """Run a caller's parameterised SQL (``:name`` markers) over the layers, lazily."""
        return self.spark.sql(query, args=args or {})


# Landing CSV dialect of written files: RFC 4180 quoting, no header, text
# kept exactly (no trimming), NULL as an empty field, empty text as "".
LANDING_CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_landing(rows: DataFrame, folder: str) -> None:
    """Replace a landing folder with the raw rows as headerless CSV."""
    rows.select(*RAW_COLUMNS).write.mode("overwrite").options(**LANDING_CSV_OPTIONS).csv(folder)


# Read-side stand-in for a quoted empty field, so that it stays distinct from
# an unquoted empty field (NULL); mapped back to empty text after the scan.
_EMPTY_TEXT = "\u0000"


def read_landing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read headerless landing CSV back positionally with the raw types."""
    options = dict(LANDING_CSV_OPTIONS)
    options["emptyValue"] = _EMPTY_TEXT
    scanned = spark.read.schema(RAW_SCHEMA).options(**options).option("mode", "FAILFAST").csv(folder)
    return scanned.select(
        *[
            F.when(F.col(f.name) == _EMPTY_TEXT, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in RAW_SCHEMA.fields
        ]
    )
