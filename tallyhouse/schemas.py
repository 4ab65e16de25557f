"""Declared schemas of every stored relation.

Schemas are fixed: nothing is inferred from the data.  Landing fields bind to
the raw columns by position, in the order of ``RAW_COLUMNS``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw columns in landing-file position order (field 0 .. field 10).
RAW_COLUMNS = [
    "region",
    "country",
    "item_type",
    "sales_channel",
    "order_priority",
    "order_date",
    "order_id",
    "ship_date",
    "units_sold",
    "unit_price",
    "unit_cost",
]

TEXT_COLUMNS = ["region", "country", "item_type", "sales_channel", "order_priority"]
DATE_COLUMNS = ["order_date", "ship_date"]
WHOLE_NUMBER_COLUMNS = ["order_id", "units_sold"]
DECIMAL_COLUMNS = ["unit_price", "unit_cost"]

# Longest text a VARCHAR(255) column of the raw table accepts.
TEXT_LIMIT = 255

RAW_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("sales_channel", T.StringType()),
        T.StructField("order_priority", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("unit_cost", T.DoubleType()),
    ]
)

# Load metadata the raw table keeps beside the 11 declared columns: the
# landing file (or archive path), the archive member, the line number in the
# file or member, and the load time.  Models read only the declared columns.
LOAD_COLUMNS = ["source_file", "member", "line_no", "loaded_at"]

RAW_TABLE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

REGION_SCHEMA = T.StructType([T.StructField("region", T.StringType())])

COUNTRY_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("region", T.StringType())]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("item_type", T.StringType()),
        T.StructField("unit_cost", T.DoubleType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)

ORDER_PRIORITY_SCHEMA = T.StructType([T.StructField("order_priority", T.StringType())])

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("source_order_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("is_online", T.BooleanType()),
        T.StructField("order_priority", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("ship_date", T.DateType()),
    ]
)

ORDERS_COLUMNS = [f.name for f in ORDERS_SCHEMA.fields]

# The enforced contracts of the normalized layer, by relation name.
NORMALIZED_CONTRACTS = {
    "region": REGION_SCHEMA,
    "country": COUNTRY_SCHEMA,
    "product": PRODUCT_SCHEMA,
    "order_priority": ORDER_PRIORITY_SCHEMA,
    "orders": ORDERS_SCHEMA,
}

# Accepted priority codes of the order_priority lookup.
PRIORITY_CODES = ["H", "M", "L", "C"]

# Layer names and the database each one is stored in.
LAYER_DATABASES = {
    "raw": "sales_raw",
    "normalized": "sales_normalized",
    "analytics": "sales_analytics",
}
