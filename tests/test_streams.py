"""Streams over inputs that arrive in several files, one micro-batch each, with
stops and restarts, equal the batch results."""

from __future__ import annotations

import os
from unittest.mock import Mock

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from klaxon import jobs
from klaxon.plans.published import raw_effective_state, replay_state_log, state_log_records
from klaxon.schemas import SLOTS
from klaxon.sources.logs import AlarmLogs
from klaxon.sources.raw import json_value
from klaxon.streaming import jobs as stream_jobs
from klaxon.streaming.history import GROUPS, AlarmHistory, grouped_slots
from klaxon.streaming.sinks import upserts, upserts_to
from scenarios import rows_for, write_logs

PARTS = 4


def _split(spark, source: str, target: str, table: str, parts: int, seq_col="seq"):
    """Copy `table` into `parts` files by seq range, in seq order."""
    df = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    lo, hi = df.agg(F.min(seq_col), F.max(seq_col)).first()
    width = (hi - lo) // parts + 1
    out = os.path.join(target, f"{table}.parquet")
    for i in range(parts):
        piece = df.where((F.col(seq_col) >= lo + i * width) & (F.col(seq_col) < lo + (i + 1) * width))
        piece.coalesce(1).write.mode("append").parquet(out)
    return out


@pytest.fixture(scope="module")
def split_folder(spark, root, tmp_path_factory):
    source = os.path.join(root, "odd")
    target = str(tmp_path_factory.mktemp("split"))
    for t in ["registered_log", "active_log", "override_log"]:
        _split(spark, source, target, t, PARTS)
    return source, target


def _table(df, key="name", value="state"):
    return {r[key]: r[value] for r in df.collect()}


def _batches(spark, work):
    return spark.read.parquet(os.path.join(work, "states")).select("batch").distinct().count()


def test_state_stream_over_micro_batches(spark, split_folder, tmp_path):
    source, target = split_folder
    work = str(tmp_path / "w")
    stream_jobs.run_effective_state(*stream_jobs.log_streams(spark, target, max_files=1), work, every=None)
    assert _batches(spark, work) == PARTS
    assert _table(stream_jobs.state_table(spark, work)) == _table(jobs.effective_state(spark, source))


def test_resume_after_each_batch(spark, root, tmp_path):
    """Files arrive one part at a time; the stream is restarted with the same
    checkpoint after each part."""
    source = os.path.join(root, "odd")
    staged = str(tmp_path / "staged")
    work = str(tmp_path / "work")
    pieces = {}
    for t in ["registered_log", "active_log", "override_log"]:
        df = AlarmLogs(spark, source).spark.read.parquet(os.path.join(source, f"{t}.parquet"))
        pieces[t] = df.randomSplit([1.0] * 3, seed=3)
    for i in range(3):
        for t in pieces:
            pieces[t][i].write.mode("append").parquet(os.path.join(staged, f"{t}.parquet"))
        stream_jobs.run_effective_state(*stream_jobs.log_streams(spark, staged), work, every=None)
    assert _batches(spark, work) == 3
    assert _table(stream_jobs.state_table(spark, work)) == _table(jobs.effective_state(spark, source))
    stream_jobs.run_effective_state(*stream_jobs.log_streams(spark, staged), work, every=None)
    assert _batches(spark, work) == 3


def test_replayed_batch_changes_nothing(spark, tmp_path):
    write = upserts_to(str(tmp_path / "states"))
    first, second = (spark.createDataFrame(x, stream_jobs.STATE_ROWS) for x in ([("p", "Active"), ("q", "Active")], [("p", None), ("r", "Normal")]))
    write(first, 0)
    for _ in range(2):
        write(second, 1)
        assert _table(stream_jobs.state_table(spark, str(tmp_path))) == {"q": "Active", "r": "Normal"}
    assert upserts(spark, str(tmp_path / "states"), stream_jobs.STATE_ROWS).count() == 4
    assert stream_jobs.state_table(spark, str(tmp_path / "none")).count() == 0


def test_summary_and_changes_streams(spark, split_folder):
    source, _ = split_folder
    got = _table(stream_jobs.stream_state_summary(spark, source), "state", "alarms")
    assert got == _table(jobs.state_summary(spark, source), "state", "alarms")
    assert sorted(stream_jobs.stream_state_changes(spark, source).collect()) == sorted(
        jobs.state_changes(spark, source).collect())


@pytest.mark.parametrize("max_files", [1, None])
def test_history_over_micro_batches(spark, split_folder, tmp_path, max_files):
    """Over any number of micro-batches the history stream equals the batch history, its
    changes equal the batch changes, and so does the log of keyed records."""
    source, target = split_folder
    work = str(tmp_path / "c")
    stream_jobs.run_state_history(*stream_jobs.log_streams(spark, target, max_files=max_files), work, every=None)
    rows, batch = stream_jobs.history_rows(spark, work), jobs.state_history(spark, source)
    assert sorted(rows.select("name", "seq", "state").collect()) == sorted(batch.collect())
    changes = rows.where(~F.col("has_previous") | ~F.col("previous_state").eqNullSafe(F.col("state")))
    assert sorted(changes.select("name", "seq", "previous_state", "state").collect()) == sorted(
        jobs.state_changes(spark, source).collect())
    assert _rows(stream_jobs.published_history(spark, work)) == _rows(state_log_records(batch))


def _rows(df):
    return sorted(rows_of_spark(df), key=repr)


@pytest.mark.parametrize(
    "table, stream, batch",
    [
        ("override_log", stream_jobs.stream_override_rollup, jobs.override_rollup),
        ("override_log", stream_jobs.stream_compact_log, jobs.compact_override_log),
        ("raw_records", stream_jobs.stream_list_state, jobs.list_state),
        ("raw_records", stream_jobs.stream_decode_log, jobs.decode_override_records),
        ("raw_records", stream_jobs.stream_raw_effective_state, jobs.raw_effective_state),
    ],
)
def test_restarted_stream_equals_batch(spark, root, tmp_path, table, stream, batch):
    """Records arrive in any order, in two parts that share some, with a restart between them. A
    bad record after that stops the stream, and nothing of its batch is written."""
    source, staged, work = os.path.join(root, "odd"), str(tmp_path / "staged"), tmp_path / "work"
    rows = spark.read.parquet(f"{source}/{table}.parquet")
    part = F.pmod(F.xxhash64("ts"), F.lit(5))
    for arriving in (part < 3, part.isNull() | (part > 1)):
        rows.where(arriving).coalesce(1).write.mode("append").parquet(f"{staged}/{table}.parquet")
        got = stream(spark, staged, str(work))
    assert _rows(got.select(*batch(spark, source).columns)) == _rows(batch(spark, source))
    if stream is stream_jobs.stream_raw_effective_state:
        assert _rows(replay_state_log(stream_jobs.published_state_log(spark, str(work)), "batch")) == _rows(got)
    if table != "raw_records":
        return

    def completed():
        return {*work.rglob("_SUCCESS"), *work.glob("out/_spark_metadata/*")}

    before = completed()
    # Made up for the test: a value that is cut off.
    bad = rows.where("topic in ('alarm-overrides', 'alarm-states') and value is not null").dropDuplicates(["topic"])
    bad.withColumn("value", F.lit('{"type":').cast("binary")).withColumn("offset", F.col("offset") + 10**9).coalesce(1).write.mode(
        "append"
    ).parquet(f"{staged}/{table}.parquet")
    with pytest.raises(Exception):
        stream(spark, staged, str(work))
    assert completed() == before


def test_late_and_repeated_records(spark, tmp_path):
    """A late record has a row with the current state but is no change; a record that comes again
    has no second row. Removals of overrides that are not set have none."""
    steps = {"p": ["+Active", "+Active", "-Active"], "q": ["-Latched", "+Shelved:once", "+Active", "+Shelved:cont", "-Shelved", "-Shelved", "+Masked"]}
    folder = write_logs(spark, str(tmp_path / "one"), *rows_for(steps))
    staged, work = str(tmp_path / "staged"), str(tmp_path / "work")
    for part in ("seq not in (2, 7)", "seq <= 2 or seq = 7", "true"):
        for table in ("registered_log", "active_log", "override_log"):
            spark.read.parquet(f"{folder}/{table}.parquet").where(part).coalesce(1).write.mode("append").parquet(f"{staged}/{table}.parquet")
        stream_jobs.run_state_history(*stream_jobs.log_streams(spark, staged), work, every=None)
    rows = stream_jobs.history_rows(spark, work)
    assert sorted(tuple(x) for x in rows.where("name = 'p'").select("seq", F.coalesce("state", F.lit("-")), "late").collect()) == [(1, "Active", False), (2, "-", True), (3, "-", False)]
    want = [(5, "NormalOneShotShelved", False), (6, "OneShotShelved", False), (7, "Masked", True), (8, "Active", False), (10, "Masked", False)]
    assert sorted(tuple(x) for x in rows.where("name = 'q'").select("seq", "state", "late").collect()) == [(5, "Normal", False), *want[1:]]


def test_many_alarms_share_a_call():
    """A stateful processor is called for groups of alarms, whose slots it keeps between calls."""
    saved = []
    value = Mock(get=lambda: saved[-1] if saved else None, update=saved.append)
    alarms = AlarmHistory()
    alarms.init(Mock(getValueState=lambda *_: value))
    names, place = [f"n{i}" for i in range(1000)], {slot: i for i, slot in enumerate(SLOTS)}

    def call(seq, slot, kind):
        found = alarms.handleInputRows((0,), iter([pd.DataFrame({"name": names, "seq": seq, "slot": place[slot], "kind": kind})]), None)
        return {tuple(x) for x in pd.concat(found)[["seq", "state", "previous_state", "has_previous", "late"]].itertuples(index=False)}

    assert call(5, "Active", 1) == {(5, "Active", None, False, False)}
    assert call(6, "Masked", 0) == set()
    assert call(7, "Shelved", 3) == {(7, "OneShotShelved", "Active", True, False)}
    assert call(7, "Shelved", 3) == set()
    assert call(4, "Active", 0) == {(4, "OneShotShelved", "OneShotShelved", True, True)}
    assert call(8, "Active", 0) == {(8, "Normal", "OneShotShelved", True, False)}


def test_records_are_packed_by_group(spark):
    """A stateful processor gets a row for each group of alarms, not for each record, and no record is lost."""
    slots = spark.range(20000, numPartitions=1).selectExpr(
        "concat('n', id % 5000) as name", "'Active' as slot", "id as seq", "id % 2 = 0 as deleted", "cast(null as boolean) as oneshot"
    )
    rows = grouped_slots(slots).collect()
    assert len(rows) <= GROUPS
    records = pa.concat_tables(pa.ipc.open_stream(x["records"]).read_all() for x in rows).to_pylist()
    place = SLOTS.index("Active")
    assert sorted((x["seq"], x["name"], x["slot"], x["kind"] == 0) for x in records) == [(i, f"n{i % 5000}", place, i % 2 == 0) for i in range(20000)]


@pytest.mark.parametrize(
    "run, read", [(stream_jobs.run_effective_state, stream_jobs.state_table), (stream_jobs.run_state_history, stream_jobs.history_rows)]
)
def test_standing_query_takes_what_arrives(spark, tmp_path, run, read):
    """The query stays up while its input pauses: its table follows records that arrive later."""
    staged, work = str(tmp_path / "logs"), str(tmp_path / "work")
    write_logs(spark, staged, *rows_for({"p": ["+Active"]}))
    query = run(*stream_jobs.log_streams(spark, staged), work)
    try:
        query.processAllAvailable()
        assert _table(read(spark, work)) == {"p": "Active"}
        later = write_logs(spark, str(tmp_path / "later"), *rows_for({"q": ["+Active"]}, 9))
        spark.read.parquet(f"{later}/active_log.parquet").write.mode("append").parquet(f"{staged}/active_log.parquet")
        query.processAllAvailable()
        assert query.isActive
        assert _table(read(spark, work)) == {"p": "Active", "q": "Active"}
    finally:
        query.stop()


def test_records_of_another_format_and_source(spark, root, tmp_path):
    """Topic records as Spark's Kafka source gives them, with values and override keys that a given
    function decodes, in batch and as a stream."""
    raw = spark.read.parquet(os.path.join(root, "odd", "raw_records.parquet"))
    key = F.when(F.col("topic") == "alarm-overrides", F.base64("key").cast("binary")).otherwise(F.col("key"))
    packed = raw.withColumnRenamed("ts", "timestamp").withColumns({"timestampType": F.lit(0), "value": F.base64("value").cast("binary"), "key": key})

    def unpacked(value, schema, what):
        return json_value(F.unbase64(value.cast("string")), schema, what)

    want = _rows(raw_effective_state(raw))
    assert _rows(raw_effective_state(packed, unpacked)) == want
    with pytest.raises(Exception):
        raw_effective_state(packed).count()
    packed.write.parquet(str(tmp_path / "topics"))
    stream = spark.readStream.schema(packed.schema).parquet(str(tmp_path / "topics"))
    stream_jobs.run_raw_effective_state(stream, str(tmp_path / "work"), unpacked, every=None)
    assert _rows(stream_jobs.state_table(spark, str(tmp_path / "work"))) == want


def test_published_log_is_never_overwritten(spark, tmp_path):
    logs = [write_logs(spark, str(tmp_path / x), *rows_for({x: ["+Active"]})) for x in "pq"]
    target = str(tmp_path / "log")
    assert [bytes(x.key) for x in jobs.write_state_log(spark, logs[0], target).collect()] == [b"p"]
    with pytest.raises(Exception):
        jobs.write_state_log(spark, logs[1], target)
    assert [bytes(x.key) for x in spark.read.parquet(target).collect()] == [b"p"]
