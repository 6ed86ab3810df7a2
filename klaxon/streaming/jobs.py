"""Streaming jobs: the standing state query and its variants over unbounded logs.

Every stream reads its inputs from the oldest record, keeps its progress and state
in a checkpoint folder, and can be stopped at any time and restarted with the same
checkpoint. The `run_*` functions take any streams of the logs' columns and return the
running query, which goes on until it is stopped; with `every=None` they process what is
there and end. The `stream_*` functions do the latter with the tables of a folder, under a
fresh folder below the session's checkpoint directory, and return the result as a table;
given the `work` folder of an earlier run, a job goes on from where that ended.

* Keyed results (state per alarm, compacted logs, roll-ups, listings) are a
  streaming `groupBy` in update mode. The aggregate is the batch one - the latest
  record per slot via `max_by(..., seq)` - so the result is the same under any split
  into micro-batches and any arrival order, and it is partially aggregated on the
  map side. Updated rows are upserted (`sinks.upserts_to`); an alarm that stops existing
  is upserted with a null state, which deletes it.
* Record-by-record outputs (history, changes) come from a stateful operator over groups of alarms
  (`history.PackedAlarmHistory`) and are appended by Spark's file sink. The counts per state
  are a second stream, over that history.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from klaxon import schemas as S
from klaxon.operators.changelog import latest_by_key, named
from klaxon.operators.slots import override_slots, slot_criteria, slot_log
from klaxon.plans.published import state_log_records, typed_logs_from_raw
from klaxon.session import job_folder
from klaxon.sources import raw as rawsrc
from klaxon.sources.logs import ACTIVE, OVERRIDE, RAW, REGISTERED, STATE_FIELDS, narrow_schema, table_path
from klaxon.streaming import history
from klaxon.streaming.sinks import BATCH_BYTES, INTERVAL, start, stream_table, upserted, upserts, upserts_to

STATE_ROWS = T.StructType([T.StructField("name", T.StringType()), T.StructField("state", T.StringType())])
KEYED_RECORDS = T.StructType([T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])


def log_streams(spark: SparkSession, folder: str, max_files: int | None = None, max_bytes: int = BATCH_BYTES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three typed logs of `folder` as streams, narrowed to what state
    resolution reads."""
    logs = ((REGISTERED, S.REGISTERED_LOG), (ACTIVE, S.ACTIVE_LOG), (OVERRIDE, S.OVERRIDE_LOG))
    return tuple(stream_table(spark, table_path(folder, t), narrow_schema(x, STATE_FIELDS[t]), max_files, max_bytes) for t, x in logs)


def raw_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, table_path(folder, RAW), S.RAW_RECORDS, max_files)


def _checkpoint(work: str) -> str:
    return os.path.join(work, "checkpoint")


# --- keyed aggregates ------------------------------------------------------------


def effective_state_updates(registered: DataFrame, active: DataFrame, override: DataFrame) -> DataFrame:
    """(name, state) of every alarm touched, state null once it no longer exists.
    The same aggregate serves batch and stream."""
    return slot_criteria(slot_log(registered, active, override)).select("name", "state")


def run_effective_state(registered: DataFrame, active: DataFrame, override: DataFrame, work: str, every: str | None = INTERVAL) -> StreamingQuery:
    """Keep the table that `state_table` reads from `work` current."""
    updates = effective_state_updates(registered, active, override).writeStream.outputMode("update")
    return start(updates.foreachBatch(upserts_to(os.path.join(work, "states"))), _checkpoint(work), every)


def state_table(spark: SparkSession, work: str) -> DataFrame:
    """(name, state) of every existing alarm, as the state stream in `work` has it by now."""
    return upserted(spark, os.path.join(work, "states"), STATE_ROWS, ["name"], F.col("state").isNotNull())


def stream_effective_state(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Effective state of every alarm, maintained from the three logs as streams."""
    work = work or job_folder(spark, "stream_effective_state")
    run_effective_state(*log_streams(spark, folder), work, every=None)
    return state_table(spark, work)


def _kept_current(updates: DataFrame, work: str, schema: T.StructType, keys: list[str], live: Column | None = None) -> DataFrame:
    """Runs a keyed aggregate to the end of its input and returns the table it keeps in `work`."""
    table = os.path.join(work, "table")
    start(updates.writeStream.outputMode("update").foreachBatch(upserts_to(table)), _checkpoint(work), every=None)
    return upserted(updates.sparkSession, table, schema, keys, live)


ROLLUP_ROWS = T.StructType(
    [T.StructField("name", T.StringType())]
    + [T.StructField(f, T.BooleanType()) for f in S.OVERRIDE_FLAGS]
    + [T.StructField("exists", T.BooleanType())]
)


def stream_override_rollup(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Each alarm's override roll-up, maintained as override records stream in."""
    work = work or job_folder(spark, "stream_override_rollup")
    ov = stream_table(spark, table_path(folder, OVERRIDE), narrow_schema(S.OVERRIDE_LOG, STATE_FIELDS[OVERRIDE]))
    rollup = slot_criteria(override_slots(ov)).select(
        "name", *S.OVERRIDE_FLAGS, F.coalesce(F.col("ever_overridden"), F.lit(False)).alias("exists")
    )
    return _kept_current(rollup, work, ROLLUP_ROWS, ["name"], F.col("exists")).drop("exists")


def stream_compact_log(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The override log compacted continuously: each (name, type)'s latest record,
    tombstones included; an older record than the kept one changes nothing."""
    work = work or job_folder(spark, "stream_compact_log")
    ov = stream_table(spark, table_path(folder, OVERRIDE), S.OVERRIDE_LOG)
    latest = named(ov).groupBy("name", "type").agg(F.max_by(F.struct("seq", "ts", "value"), F.col("seq")).alias("r"))
    rows = latest.select("name", "type", "r.seq", "r.ts", "r.value")
    return _kept_current(rows, work, S.OVERRIDE_LOG, ["name", "type"])


LISTING_ROWS = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("state", T.StringType()), T.StructField("line", T.StringType())]
)


def stream_list_state(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The listing of alarm states, maintained while the published state log streams
    in; a null value removes the name, an undecodable value stops the job."""
    work = work or job_folder(spark, "stream_list_state")
    d = rawsrc.decode_states(raw_stream(spark, folder), dedup=False)
    latest = d.groupBy("name").agg(
        F.max_by(F.struct("state", F.concat(F.col("name"), F.lit("="), rawsrc.utf8_text(F.col("value"))).alias("line")), F.col("offset")).alias("r")
    )
    rows = latest.select("name", "r.state", F.when(F.col("r.state").isNotNull(), F.col("r.line")).alias("line"))
    return _kept_current(rows, work, LISTING_ROWS, ["name"], F.col("state").isNotNull())


def stream_raw_effective_state(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The deployed job: raw records read as a stream, decoded (failing on bad
    records), resolved to states and published each micro-batch as keyed state
    records, next to the state table."""
    work = work or job_folder(spark, "stream_raw_effective_state")
    run_raw_effective_state(raw_stream(spark, folder), work, every=None)
    return state_table(spark, work)


def run_raw_effective_state(raw: DataFrame, work: str, decoder: rawsrc.Decoder = rawsrc.json_value, every: str | None = INTERVAL) -> StreamingQuery:
    """Keep the state table and the published state log in `work` current, from any stream of
    topic records, such as that of Spark's Kafka source. `decoder` reads the values and the
    keys of overrides."""
    updates = effective_state_updates(*typed_logs_from_raw(raw, dedup=False, decoder=decoder))
    write_states, write_records = (upserts_to(os.path.join(work, x)) for x in ("states", "state_log"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_records(state_log_records(batch, seq=None), batch_id)
        write_states(batch, batch_id)
        batch.unpersist()

    return start(updates.writeStream.outputMode("update").foreachBatch(publish), _checkpoint(work), every)


def published_state_log(spark: SparkSession, work: str) -> DataFrame:
    """The keyed state records that a raw state stream has published in `work`, with batch ids."""
    return upserts(spark, os.path.join(work, "state_log"), KEYED_RECORDS)


# --- record by record ------------------------------------------------------------


def _appended(work: str, rows: DataFrame, every: str | None) -> StreamingQuery:
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", os.path.join(work, "out"))
    return start(writer, _checkpoint(work), every)


def run_state_history(registered: DataFrame, active: DataFrame, override: DataFrame, work: str, every: str | None = INTERVAL) -> StreamingQuery:
    """Append a row per record to the history that `history_rows` reads from `work`."""
    conf, provider = registered.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(provider, None)
    # The only provider that Spark's stateful processors run on; a query keeps it from its start.
    conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        slots = history.grouped_slots(slot_log(registered, active, override)).groupBy("group")
        return _appended(work, slots.transformWithStateInPandas(history.PackedAlarmHistory(), history.ROWS, "append", "none"), every)
    finally:
        conf.unset(provider) if before is None else conf.set(provider, before)


def history_rows(spark: SparkSession, work: str) -> DataFrame:
    """The history that a stream has written to `work` by now, with the columns of
    `history.ROWS`. A late record that is only another copy of an earlier one has no row."""
    rows = spark.read.schema(history.ROWS).parquet(os.path.join(work, "out"))
    late = rows.where("late").dropDuplicates(["name", "seq"])
    return rows.where("not late").unionByName(late.join(rows.where("not late"), ["name", "seq"], "left_anti"))


def stream_latest_states(spark: SparkSession, history: DataFrame) -> DataFrame:
    """The last row per alarm of a state history, deletions dropped."""
    return latest_by_key(history, ["name"], "seq").where(F.col("state").isNotNull()).select("name", "state")


def published_history(spark: SparkSession, work: str) -> DataFrame:
    """The history in `work` as keyed records, with a null value for a deleted alarm."""
    return state_log_records(history_rows(spark, work))


def _history(spark: SparkSession, folder: str, work: str) -> DataFrame:
    run_state_history(*log_streams(spark, folder, max_bytes=history.BATCH_BYTES), work, every=None)
    return history_rows(spark, work)


def stream_state_history(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """One state row per input record, appended as the logs stream in."""
    return _history(spark, folder, work or job_folder(spark, "stream_state_history")).select("name", "seq", "state")


def stream_state_changes(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Only the real state changes per alarm, appended as the logs stream in. A record
    older than the last one of its slot changes nothing, so it yields no row."""
    rows = _history(spark, folder, work or job_folder(spark, "stream_state_changes")).where("not late")
    return rows.where("not has_previous or previous_state is distinct from state").select("name", "seq", "previous_state", "state")


SUMMARY_ROWS = T.StructType([T.StructField("state", T.StringType()), T.StructField("alarms", T.LongType())])


def stream_state_summary(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The number of alarms per state, kept current while the logs stream in: a second stream
    takes the rows of the history and moves each alarm from its previous state to the new one."""
    work = work or job_folder(spark, "stream_state_summary")
    _history(spark, folder, os.path.join(work, "history"))
    rows = spark.readStream.schema(history.ROWS).parquet(os.path.join(work, "history", "out"))
    moves = F.array(F.struct(F.col("previous_state").alias("state"), F.lit(-1).alias("n")), F.struct("state", F.lit(1).alias("n")))
    counts = rows.select(F.inline(moves)).where("state is not null").groupBy("state").agg(F.sum("n").alias("alarms"))
    return _kept_current(counts, work, SUMMARY_ROWS, ["state"], F.col("alarms") > 0)


def stream_decode_log(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Raw override records decoded continuously into a typed log, appended once per
    (partition, offset) even when redelivered; a bad record stops the job before
    anything of its batch is written."""
    work = work or job_folder(spark, "stream_decode_log")
    d = rawsrc.decode_overrides(raw_stream(spark, folder), dedup=False).dropDuplicates(["partition", "offset"])
    _appended(work, d, every=None)
    return spark.read.schema(d.schema).parquet(os.path.join(work, "out"))
