"""Readers for the keyed change logs.

Every reader takes a path and an explicit schema; nothing is inferred. Readers that
only need to know whether a record is a tombstone read the `value` struct narrowed
to one small field: Parquet keeps the struct's own null-ness in every leaf, so the
narrowed struct is null exactly when the record is a tombstone, and the scan skips
the free-text payload fields (rationale, comments, ...) that dominate the bytes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from klaxon import schemas as S

REGISTERED = "registered_log"
ACTIVE = "active_log"
OVERRIDE = "override_log"
RAW = "raw_records"
KEYED_TEXT = "keyed_text_logs"


def table_path(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet")


def narrow_schema(log_schema: T.StructType, fields: list[str] | None) -> T.StructType:
    if fields is None:
        return log_schema
    out = []
    for f in log_schema.fields:
        if f.name == "value":
            vt = f.dataType
            if isinstance(vt, T.StructType):
                vt = T.StructType([vf for vf in vt.fields if vf.name in fields])
            out.append(T.StructField("value", vt, True))
        else:
            out.append(f)
    return T.StructType(out)


def read_log(spark: SparkSession, path: str, schema: T.StructType, value_fields: list[str] | None = None) -> DataFrame:
    """Read a log with `schema`, keeping only `value_fields` of the payload struct
    (all when None). `value_fields` must name at least one field when given."""
    return spark.read.schema(narrow_schema(schema, value_fields)).parquet(path)


def registered_log(spark, path, value_fields=None) -> DataFrame:
    return read_log(spark, path, S.REGISTERED_LOG, value_fields)


def active_log(spark, path, value_fields=None) -> DataFrame:
    return read_log(spark, path, S.ACTIVE_LOG, value_fields)


def override_log(spark, path, value_fields=None) -> DataFrame:
    return read_log(spark, path, S.OVERRIDE_LOG, value_fields)


def raw_records(spark, path) -> DataFrame:
    return spark.read.schema(S.RAW_RECORDS).parquet(path)


def keyed_text_logs(spark, path) -> DataFrame:
    return spark.read.schema(S.KEYED_TEXT_LOGS).parquet(path)


# The smallest payload field of each log: enough to tell a tombstone from a live record.
PRESENCE_FIELD = {REGISTERED: ["filterable"], ACTIVE: ["msg_type"], OVERRIDE: ["oneshot"]}
# What the state jobs read of each payload.
STATE_FIELDS = {REGISTERED: ["filterable"], ACTIVE: ["msg_type"], OVERRIDE: ["msg_type", "oneshot"]}


class AlarmLogs:
    """The three typed logs of one data set, read lazily from a folder that holds
    `registered_log.parquet`, `active_log.parquet` and `override_log.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table):
        return table_path(self.folder, table)

    def registered(self, value_fields=None):
        return registered_log(self.spark, self.path(REGISTERED), value_fields)

    def active(self, value_fields=None):
        return active_log(self.spark, self.path(ACTIVE), value_fields)

    def override(self, value_fields=None):
        return override_log(self.spark, self.path(OVERRIDE), value_fields)

    def for_state(self):
        """(registered, active, override) narrowed to what state resolution reads."""
        return (
            self.registered(STATE_FIELDS[REGISTERED]),
            self.active(STATE_FIELDS[ACTIVE]),
            self.override(STATE_FIELDS[OVERRIDE]),
        )

    def raw(self):
        return raw_records(self.spark, self.path(RAW))

    def keyed_text(self):
        return keyed_text_logs(self.spark, self.path(KEYED_TEXT))
