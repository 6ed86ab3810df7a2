"""Spark session defaults and the shared work folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "klaxon") -> SparkSession:
    """A local session for development and tests; on a cluster use spark-submit's session."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (or set with
    `setCheckpointDir`). In local mode, where no cluster names one, a fresh
    temporary folder is set as the checkpoint directory; on a cluster the setting is
    required, since machine-local folders are not shared between executors."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="klaxon-checkpoint-"))
    return sc.getCheckpointDir()


def job_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of a job, under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "klaxon", f"{label}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows of `df`, written once to the shared checkpoint folder and read back. This cuts
    lineage and survives lost executors."""
    path = job_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def folders(spark: SparkSession, pattern: str, marker: str = "/_SUCCESS") -> list[str]:
    """The folders that match a pattern and hold a completed write, sorted; with an
    empty `marker` all that match."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern + marker)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return sorted(x.getPath().toString().removesuffix(marker) for x in found or [])
