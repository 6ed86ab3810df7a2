"""The job catalog: one function per job, each taking a Spark session and the folder
that holds the input tables (`registered_log.parquet`, `active_log.parquet`,
`override_log.parquet`, `raw_records.parquet`, `keyed_text_logs.parquet`).

Every job returns a DataFrame. Jobs that publish a table or a log write it under a
fresh folder below the session's checkpoint directory (`spark.checkpoint.dir`,
shared by the cluster) and return the written table, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from klaxon.operators import joins
from klaxon.operators.changelog import compact_log, named
from klaxon.plans import automation, causes, incremental, published, reports, reviews, state, tables
from klaxon.session import job_folder
from klaxon.sources import raw as rawsrc
from klaxon.sources.logs import PRESENCE_FIELD, REGISTERED, ACTIVE, OVERRIDE, AlarmLogs


def _logs(spark: SparkSession, folder: str) -> AlarmLogs:
    return AlarmLogs(spark, folder)


def _state_inputs(spark, folder):
    return _logs(spark, folder).for_state()


def _write(df: DataFrame, spark: SparkSession, label: str, sort: list[str] | None = None) -> DataFrame:
    out = job_folder(spark, label)
    if sort:
        # By range, so that a key's rows stay in order across files however many it has.
        df = df.repartitionByRange(*sort).sortWithinPartitions(*sort)
    df.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# --- state of every alarm -----------------------------------------------------


def effective_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current effective state of every alarm; writes the state table."""
    return _write(state.effective_state(*_state_inputs(spark, folder)), spark, "effective_state")


def state_history(spark: SparkSession, folder: str) -> DataFrame:
    """State after every input record; writes the history, ordered by seq per alarm."""
    history, span = _history(spark, folder)
    if span is None:
        # One window per alarm has put its rows in order already.
        return _write(history, spark, "state_history")
    # Written first, since a sort by range reads its input twice.
    return _write(_write(history, spark, "unsorted_history"), spark, "state_history", sort=["name", "seq"])


def slot_log(spark, folder):
    """The three logs as one log of slot updates, copies removed."""
    return state.distinct_slot_log(*_state_inputs(spark, folder))


def named_criteria(spark, folder):
    return state.named_criteria(*_state_inputs(spark, folder))


def state_audit(spark, folder):
    return state.state_audit(*_state_inputs(spark, folder))


def merge_criteria(spark, folder):
    return state.merged_criteria(*_state_inputs(spark, folder))


def subtract_criteria(spark, folder):
    return state.subtracted_criteria(*_state_inputs(spark, folder))


def compute_state(spark, folder):
    return state.state_by_bits(*_state_inputs(spark, folder))


def state_truth_table(spark, folder):
    return state.state_truth_table(*_state_inputs(spark, folder))


def format_criteria(spark, folder):
    return state.formatted_criteria(*_state_inputs(spark, folder))


def _midpoint(spark, folder, column):
    """The midpoint of `column`'s range over the three logs: the default replay point."""
    reg, act, ov = _logs(spark, folder).for_state()
    u = reg.select(column).unionByName(act.select(column)).unionByName(ov.select(column))
    if column == "ts":
        row = u.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
        return F.timestamp_micros(F.lit((row["lo"] + row["hi"]) // 2))
    row = u.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return (row["lo"] + row["hi"]) // 2


def state_at_seq(spark, folder, seq_bound: int | None = None):
    """States as they stood at log position `seq_bound` (default: mid-log)."""
    if seq_bound is None:
        seq_bound = _midpoint(spark, folder, "seq")
    return state.state_at_seq(*_state_inputs(spark, folder), seq_bound)


def state_at_time(spark, folder, ts_bound=None):
    """States from the records stamped no later than `ts_bound` (default: mid-range)."""
    if ts_bound is None:
        ts_bound = _midpoint(spark, folder, "ts")
    return state.state_at_time(*_state_inputs(spark, folder), ts_bound)


def _history(spark, folder):
    """The state history and the scan bucket width it was computed with."""
    inputs = _state_inputs(spark, folder)
    span = state.history_span(*inputs)
    return state.state_history(*inputs, span=span), span


def state_changes(spark, folder):
    return state.state_changes(state.history_steps(*_state_inputs(spark, folder)))


def state_transition_counts(spark, folder):
    return state.state_transition_counts(state_changes(spark, folder))


def registration_gaps(spark, folder):
    """Stretches in which an alarm existed without a registration."""
    inputs = _state_inputs(spark, folder)
    span = state.history_span(*inputs)
    return state.registration_gaps(state.history_steps(*inputs, span=span), span=span)


def override_effect(spark, folder):
    """Per override type: the existing alarms it applies to, and how many of them it
    changes the state of."""
    return state.override_effect(*_state_inputs(spark, folder))


def state_durations(spark, folder):
    """How long each alarm stayed in each state, in separate stays, history records
    and log positions, and whether it is in the state now."""
    return state.state_durations(state.history_steps(*_state_inputs(spark, folder)))


def deleted_alarms(spark, folder):
    return state.deleted_alarms(state.state_history(*_state_inputs(spark, folder)))


# --- reports -------------------------------------------------------------------


def state_summary(spark, folder):
    return reports.state_summary(*_state_inputs(spark, folder))


def alarm_board(spark, folder):
    logs = _logs(spark, folder)
    return reports.alarm_board(*logs.for_state(), logs.registered(["priority", "location", "category", "screenpath"]))


def state_by_location(spark, folder):
    logs = _logs(spark, folder)
    return reports.state_by_location(*logs.for_state(), logs.registered(["priority", "location", "category", "screenpath"]))


def unregistered_alarms(spark, folder):
    return reports.unregistered_alarms(*_state_inputs(spark, folder))


def shelved_alarms(spark, folder):
    logs = _logs(spark, folder)
    return reports.shelved_alarms(*logs.for_state(), logs.override())


def disabled_alarms(spark, folder):
    logs = _logs(spark, folder)
    return reports.disabled_alarms(*logs.for_state(), logs.override())


# --- reviews -------------------------------------------------------------------


def shelving_reuse(spark, folder):
    """One-shot shelvings still in force after their alarm cleared and came on again."""
    logs = _logs(spark, folder)
    return reviews.shelving_reuse(logs.active(PRESENCE_FIELD[ACTIVE]), logs.override())


def masking_mismatches(spark, folder):
    """Alarms whose masking does not follow their masking alarm."""
    logs = _logs(spark, folder)
    return reviews.masking_mismatches(logs.registered(["maskedby"]), *logs.for_state()[1:])


def alarm_load(spark, folder):
    """Activations in each ten minutes, by the state they came on in."""
    return reviews.alarm_load(*_state_inputs(spark, folder))


def alarm_response(spark, folder):
    """Every activation with its priority and when it was answered in each way."""
    logs = _logs(spark, folder)
    return reviews.alarm_response(logs.registered(["priority"]), *logs.for_state()[1:])


def root_causes(spark, folder):
    """Every active alarm traced through its active masking alarms to the root."""
    logs = _logs(spark, folder)
    return causes.root_causes(logs.registered(["maskedby"]), logs.active(PRESENCE_FIELD[ACTIVE]))


def consequential_alarms(spark, folder):
    """Alarms that repeatedly came on within a minute after another one."""
    logs = _logs(spark, folder)
    return causes.consequential_alarms(logs.registered(["maskedby"]), logs.active(PRESENCE_FIELD[ACTIVE]))


def alarm_floods(spark, folder):
    """Stretches in which more alarms came on than an operator can take in, and what came on first."""
    return causes.alarm_floods(_logs(spark, folder).active(PRESENCE_FIELD[ACTIVE]))


def automatic_overrides(spark, folder):
    """The overrides to set or remove that the logs call for; also publishes them as keyed records
    for the override topic."""
    logs = _logs(spark, folder)
    found = automation.automatic_overrides(logs.registered(["latching", "maskedby"]), *logs.for_state()[1:])
    found = _write(found, spark, "automatic_overrides")
    _write(automation.override_records(found), spark, "automatic_override_records")
    return found


def published_state_check(spark, folder):
    """Alarms whose published state differs from the one recomputed from the input topics."""
    return reviews.published_state_check(_logs(spark, folder).raw())


# --- single logs ---------------------------------------------------------------


def registered_table(spark, folder):
    return tables.registered_table(_logs(spark, folder).registered())


def active_table(spark, folder):
    return tables.active_table(_logs(spark, folder).active())


def override_table(spark, folder):
    return tables.override_table(_logs(spark, folder).override())


def registered_criteria(spark, folder):
    return tables.registered_criteria(_logs(spark, folder).registered(PRESENCE_FIELD[REGISTERED]))


def active_criteria(spark, folder):
    return tables.active_criteria(_logs(spark, folder).active(PRESENCE_FIELD[ACTIVE]))


def override_criteria(spark, folder):
    return tables.override_criteria(_logs(spark, folder).override(["msg_type", "oneshot"]))


def shelved_criteria(spark, folder):
    return tables.shelved_criteria(_logs(spark, folder).override(["msg_type", "oneshot"]))


def override_rollup(spark, folder):
    return tables.override_rollup(_logs(spark, folder).override(["msg_type", "oneshot"]))


def override_deltas(spark, folder):
    return tables.override_deltas(_logs(spark, folder).override(["msg_type", "oneshot"]))


def override_history(spark, folder):
    return tables.override_history(_logs(spark, folder).override(["comments"]))


def registration_versions(spark, folder):
    return tables.registration_versions(_logs(spark, folder).registered())


def override_counts(spark, folder):
    return tables.override_counts(_logs(spark, folder).override(PRESENCE_FIELD[OVERRIDE]))


def oldest_overrides(spark, folder):
    return tables.oldest_overrides(_logs(spark, folder).override(["comments"]))


def chattering_alarms(spark, folder):
    return tables.chattering_alarms(_logs(spark, folder).active(PRESENCE_FIELD[ACTIVE]))


def log_quality_report(spark, folder):
    logs = _logs(spark, folder)
    return tables.log_quality_report(
        logs.registered(PRESENCE_FIELD[REGISTERED]), logs.active(PRESENCE_FIELD[ACTIVE]), logs.override(PRESENCE_FIELD[OVERRIDE])
    )


def approx_alarm_counts(spark, folder):
    logs = _logs(spark, folder)
    return tables.approx_alarm_counts(
        logs.registered(PRESENCE_FIELD[REGISTERED]), logs.active(PRESENCE_FIELD[ACTIVE]), logs.override(PRESENCE_FIELD[OVERRIDE])
    )


def join_registered_active(spark, folder):
    logs = _logs(spark, folder)
    return joins.join_registered_active(
        tables.registered_criteria(logs.registered(PRESENCE_FIELD[REGISTERED])),
        tables.active_criteria(logs.active(PRESENCE_FIELD[ACTIVE])),
    )


def join_overrides(spark, folder):
    logs = _logs(spark, folder)
    ra = joins.join_registered_active(
        tables.registered_criteria(logs.registered(PRESENCE_FIELD[REGISTERED])),
        tables.active_criteria(logs.active(PRESENCE_FIELD[ACTIVE])),
    )
    return joins.join_overrides(ra, tables.override_rollup(logs.override(["msg_type", "oneshot"])))


def outer_join_tables(spark, folder):
    return joins.outer_join_sources(_logs(spark, folder).keyed_text(), ["a", "b", "c", "d"])


# --- compaction ------------------------------------------------------------------


def compact_registered_log(spark, folder):
    return _write(tables.compact_registered_log(_logs(spark, folder).registered()), spark, "compact_registered_log")


def compact_active_log(spark, folder):
    return _write(tables.compact_active_log(_logs(spark, folder).active()), spark, "compact_active_log")


def compact_override_log(spark, folder):
    return _write(tables.compact_override_log(_logs(spark, folder).override()), spark, "compact_override_log")


def compacted_effective_state(spark, folder):
    """Compact the three logs (written as tables), then resolve states from them."""
    logs = _logs(spark, folder)
    reg = _write(compact_log(named(logs.registered()), ["name"]), spark, "compacted_registered_log")
    act = _write(compact_log(named(logs.active()), ["name"]), spark, "compacted_active_log")
    ov = _write(compact_log(named(logs.override()), ["name", "type"]), spark, "compacted_override_log")
    return _write(state.effective_state(reg, act, ov), spark, "compacted_effective_state")


def incremental_effective_state(spark, folder, seq_bound: int | None = None):
    """Write the stored state table of the records before `seq_bound` (default: mid-log),
    merge the rest into it and write the result. Returns the final state table."""
    if seq_bound is None:
        seq_bound = _midpoint(spark, folder, "seq")
    logs = _state_inputs(spark, folder)
    earlier, later = ([d.where(x) for d in logs] for x in (F.col("seq") < seq_bound, F.col("seq") >= seq_bound))
    stored = _write(incremental.merge(*earlier), spark, "stored_state")
    return incremental.stored_states(_write(incremental.merge(*later, stored), spark, "stored_state"))


# --- raw records -------------------------------------------------------------------


def decode_registered_records(spark, folder):
    return rawsrc.decode_registrations(_logs(spark, folder).raw())


def decode_active_records(spark, folder):
    return rawsrc.decode_activations(_logs(spark, folder).raw())


def decode_override_records(spark, folder):
    return rawsrc.decode_overrides(_logs(spark, folder).raw())


def decode_state_records(spark, folder):
    return rawsrc.decode_states(_logs(spark, folder).raw()).drop("value")


def validate_overrides(spark, folder):
    return rawsrc.validate_overrides(_logs(spark, folder).raw())


def compact_raw_records(spark, folder):
    return _write(published.compact_raw_records(_logs(spark, folder).raw()), spark, "compact_raw_records")


def list_state(spark, folder):
    return published.list_state(_logs(spark, folder).raw())


def raw_effective_state(spark, folder):
    """Decode raw records, resolve states, publish the state log and write the table."""
    states = _write(published.raw_effective_state(_logs(spark, folder).raw()), spark, "raw_effective_state")
    _write(published.state_log_records(states, seq=None), spark, "raw_state_log")
    return states


def raw_state_history(spark, folder):
    return published.raw_state_history(_logs(spark, folder).raw())


def write_state_log(spark, folder, target: str | None = None):
    """Publish the state history as keyed records in the folder `target`, which must not exist
    yet; without a target, in a new folder."""
    log = published.state_log_records(state.state_history(*_state_inputs(spark, folder)))
    target = target or job_folder(spark, "state_log")
    log.write.parquet(target)
    return spark.read.parquet(target)


def undecodable_records(spark, folder):
    """Every raw record that would stop the jobs on raw records, with its fault."""
    return rawsrc.undecodable(_logs(spark, folder).raw())
