"""Stream sources and sinks.

Rows that never change are appended by Spark's own file sink, which writes each exactly once. That
sink takes no results that change, such as a state per alarm; these are published as *upserts*: every
micro-batch appends its changed rows with its batch id, and the table is the latest row of each key. A
batch that is replayed after a failure appends rows equal to those it wrote before, so it changes
nothing. No stream reads its own output, so a batch costs the same however old the stream is."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from klaxon.operators.changelog import latest_by_key
from klaxon.session import folders

BATCH = "batch"
#: Input bytes that one micro-batch takes from a table at most; a larger file is taken alone.
BATCH_BYTES = 64 << 30
#: How often a standing query looks for new records.
INTERVAL = "200 milliseconds"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(p)


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """A Parquet table read as a stream, with an explicit schema. `path` is a folder
    that receives files, or a single Parquet file (its folder is watched for files of
    that name). Streams start from the oldest file, and a micro-batch takes at most
    `max_files` files, or `max_bytes` if that is not given."""
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", int(max_files)) if max_files else reader.option("maxBytesPerTrigger", max_bytes)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def upserts_to(folder: str) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function that appends the changed rows of each batch to `folder`."""

    def write(rows: DataFrame, batch_id: int) -> None:
        rows.withColumn(BATCH, F.lit(int(batch_id)).cast("long")).write.mode("append").parquet(folder)

    return write


def upserts(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All rows that a stream has appended to `folder`, each once, with their batch ids."""
    schema = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    if not folders(spark, folder, marker=""):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).distinct()


def upserted(spark: SparkSession, folder: str, schema: T.StructType, keys: list[str], live: Column | None = None) -> DataFrame:
    """The table that a stream keeps in `folder`: the latest row of each key, less those for
    which `live` is false, which mark deleted keys."""
    schema = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    if not folders(spark, folder, marker=""):
        return spark.createDataFrame([], schema).drop(BATCH)
    table = latest_by_key(spark.read.schema(schema).parquet(folder), keys, BATCH)
    return (table if live is None else table.where(live)).drop(BATCH)


def start(writer: DataStreamWriter, checkpoint: str, every: str | None) -> StreamingQuery:
    """Start a stream writer with a checkpoint. With an interval the query looks for new
    records that often until it is stopped; with None it processes everything available
    and has ended."""
    writer = writer.option("checkpointLocation", checkpoint)
    if every is not None:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
