"""What a crash or a bad record may not do. All records are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from klaxon import jobs
from klaxon.plans.tables import approx_alarm_counts
from klaxon.sources.raw import STATE_VALUE, json_value
from scenarios import rows_for, write_logs


@pytest.mark.parametrize("bad", ["{'type':'x'}", '{"type":"x"} junk', '{"type":"x"}{"type":"y"}', '{"type":"x"},{"type":"y"}', "NaN", "", " ", "null", "[]", '{"type":"x"}]', '{"type":"x"}]junk', '{"type":"x"},1]', "1"])
def test_only_one_whole_object_is_a_value(spark, bad):
    def decoded(*values):
        rows = spark.createDataFrame([(x,) for x in values], "value string")
        return [x.v and x.v.type for x in rows.select(json_value(F.col("value").cast("binary"), STATE_VALUE, "state").alias("v")).collect()]

    assert decoded('{"type":"x"}', None, ' {"more":[1], "type":"y"} ') == ["x", None, "y"]
    with pytest.raises(Exception):
        decoded(bad)


def test_history_is_ordered_across_files(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("a"), F.col("id") % 7)).alias("name"), F.col("id").alias("seq"))
    # Spark would put so few rows into one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = jobs._write(rows.repartition(9, "seq"), spark, "ordered", sort=["name", "seq"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(out.inputFiles())
    last = {}
    for file in files:
        for x in spark.read.parquet(file).collect():
            assert last.get(x.name, -1) < x.seq
            last[x.name] = x.seq
    assert len(files) > 1 and out.count() == 5000


def test_log_without_names_is_counted(spark, tmp_path):
    folder = write_logs(spark, str(tmp_path / "one"), *rows_for({"p": ["+Active"]}))
    counts = approx_alarm_counts(*[spark.read.parquet(f"{folder}/{t}_log.parquet") for t in ("registered", "active", "override")])
    assert {x.log: x.approx_names for x in counts.collect()} == {"registered": 0, "active": 1, "override": 0}
