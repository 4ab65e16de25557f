"""Key and flag expressions of the orders fact table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part of a surrogate key, so that NULL and the
# empty string hash differently.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-'.

    Dates render as yyyy-MM-dd (Spark's date-to-string cast), and a NULL part
    is written as ``NULL_KEY_PART``; ``concat_ws`` alone would skip it.
    """
    parts = [
        F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(NULL_KEY_PART))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))


def channel_flag(channel: Column | str) -> Column:
    """True for exactly 'Online', false for exactly 'Offline', else NULL (case-sensitive)."""
    c = F.col(channel) if isinstance(channel, str) else channel
    return F.when(c == "Online", F.lit(True)).when(c == "Offline", F.lit(False))


def channel_label(flag: Column | str) -> Column:
    """'Online' for a true flag; 'Offline' for false and for NULL."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.when(c, F.lit("Online")).otherwise(F.lit("Offline"))
