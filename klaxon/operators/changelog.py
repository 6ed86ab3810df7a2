"""Change-log operators: a keyed log becomes a table by keeping each key's latest
record; a tombstone (null value) deletes the key.

Latest-per-key is a `row_number() = 1` window. Spark plans it with a map-side
`WindowGroupLimit`, so each map task forwards at most one row per key and a hot key
costs the shuffle no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(xs):
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def named(df: DataFrame, key: str = "name") -> DataFrame:
    """Drop records whose key is null; such records address no alarm."""
    return df.where(F.col(key).isNotNull())


def latest_by_key(df: DataFrame, keys: Sequence[str], order: str | Sequence = "seq") -> DataFrame:
    """Each key's record with the greatest `order`, tombstones included.

    Exact copies of a record (same key and order) are interchangeable, so which
    copy survives does not matter."""
    order_cols = [order] if isinstance(order, (str, Column)) else list(order)
    w = Window.partitionBy(*_cols(keys)).orderBy(*[c.desc() for c in _cols(order_cols)])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_table(df: DataFrame, keys: Sequence[str], order: str = "seq", value: str = "value") -> DataFrame:
    """The table a log describes: latest record per key, then deleted keys removed.
    The tombstone filter must come after the pick, or older live records of a
    deleted key would come back."""
    return latest_by_key(df, keys, order).where(F.col(value).isNotNull())


def compact_log(df: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """Topic compaction: every key keeps only its latest record, tombstones included."""
    return latest_by_key(df, keys, order)


def is_live(value: str = "value") -> Column:
    return F.col(value).isNotNull()
