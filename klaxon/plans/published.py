"""State resolution from raw topic records, and the published state log.

The deployed form of the job reads raw keyed records, decodes them (failing on any
bad record), resolves every alarm's state with the same slot aggregate as the typed
logs, and publishes the result as keyed records: UTF-8 name key, JSON value
`{"type":"<state>"}`, null value for a deleted alarm. The listing client replays
such a log back into a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klaxon import schemas as S
from klaxon.operators.changelog import compact_log, latest_by_key
from klaxon.operators.scan import Running, choose_span, running_scan
from klaxon.operators.slots import slot_criteria, slot_log
from klaxon.plans.state import AUTO, criteria_sql, slot_history
from klaxon.sources.raw import (
    Decoder,
    decode_activations,
    decode_overrides,
    decode_registrations,
    decode_states,
    encode_name,
    encode_state,
    json_value,
    utf8_text,
)


def typed_logs_from_raw(raw: DataFrame, order: str = "offset", keep=(), dedup: bool = True, decoder: Decoder = json_value):
    """(registered, active, override) typed logs decoded from raw records, with
    `seq` taken from `order` and the `keep` columns carried along. The registration
    payload is reduced to a presence marker, which is all state resolution reads."""
    keep = list(keep)
    reg = decode_registrations(raw, dedup, decoder).select(
        "name", F.col(order).alias("seq"), "ts", *keep,
        F.when(~F.col("deleted"), F.struct(F.lit(True).alias("live"))).alias("value"),
    )
    act = decode_activations(raw, dedup, decoder).select("name", F.col(order).alias("seq"), "ts", *keep, "value")
    ov = decode_overrides(raw, dedup, decoder).select("name", "type", F.col(order).alias("seq"), "ts", *keep, "value")
    return reg, act, ov


def raw_effective_state(raw: DataFrame, decoder: Decoder = json_value) -> DataFrame:
    """(name, state) of every existing alarm, from raw registration, activation and
    override records; a key's current record is its greatest-offset record."""
    c = slot_criteria(slot_log(*typed_logs_from_raw(raw, dedup=False, decoder=decoder)))
    return c.where(F.col("exists")).select("name", "state")


def state_log_records(states: DataFrame, seq: str | None = "seq") -> DataFrame:
    """Keyed records of a state table or history: key = UTF-8 name, value = UTF-8
    `{"type":"<state>"}` or null for a deletion."""
    cols = [encode_name(F.col("name")).alias("key")]
    if seq is not None:
        cols.append(F.col(seq).alias("seq"))
    cols.append(encode_state(F.col("state")).alias("value"))
    return states.select(*cols)


def replay_state_log(records: DataFrame, order: str = "seq") -> DataFrame:
    """(name, state): the latest record per key of a published state log, deletions
    dropped."""
    cur = latest_by_key(records, ["key"], order).where(F.col("value").isNotNull())
    return cur.select(
        utf8_text(F.col("key")).alias("name"),
        F.get_json_object(utf8_text(F.col("value")), "$.type").alias("state"),
    )


def list_state(raw: DataFrame) -> DataFrame:
    """(name, state, line) for every name whose latest published state record is
    not a deletion; `line` is `name=<value text>`, as the listing client prints it."""
    d = decode_states(raw)
    cur = latest_by_key(d, ["name"], "offset").where(F.col("value").isNotNull())
    return cur.select("name", "state", F.concat(F.col("name"), F.lit("="), utf8_text(F.col("value"))).alias("line"))


def compact_raw_records(raw: DataFrame) -> DataFrame:
    """Each (topic, partition, key bytes)'s greatest-offset record, unchanged."""
    return compact_log(raw, ["topic", "partition", "key"], "offset").select(
        "topic", "partition", "key", "offset", "ts", "value"
    )


def raw_state_history(raw: DataFrame, span=AUTO) -> DataFrame:
    """(name, topic, partition, offset, ts, position, state) after every raw record.

    Raw offsets are ordered only within a topic partition, so the records of one
    alarm from different topics are put in one order by a per-record position: the
    record's timestamp, raised where needed so that it never runs backwards within
    its key's own offset order (so each key's records stay in offset order and the
    last row per alarm agrees with raw_effective_state), then topic, partition and
    offset as tie-breaks; `position` is that timestamp, so (position, topic order,
    partition, offset) orders an alarm's rows. The history is the state-history scan over that order;
    silent override tombstones yield no row, as in state_history."""
    reg, act, ov = typed_logs_from_raw(raw, order="offset", keep=["partition"])
    slots = slot_log(reg, act, ov, extra=["ts", "partition"]).withColumn("ts_us", F.unix_micros(F.col("ts")))
    sp = choose_span(slots, "seq") if span == AUTO else span
    # Redelivered copies are dropped inside the scan's window (no separate shuffle).
    pos = running_scan(
        slots, ["name", "slot"], "seq", [Running("pos_us", "max", "ts_us")], sp,
        drop_copies=["partition", "ts", "deleted", "oneshot"],
    )
    topic_rank = (
        F.when(F.col("slot") == F.lit(S.REGISTERED_SLOT), 0).when(F.col("slot") == F.lit(S.ACTIVE_SLOT), 1).otherwise(2)
    )
    pos = pos.withColumn("topic_rank", topic_rank)
    # Positions are running maxima of the timestamps, so they span the same range
    # with the same count: the width is measured on the input, not on the scan.
    psp = choose_span(slots, "ts_us") if span == AUTO else span
    h = slot_history(pos, psp, order="pos_us", tiebreak=["topic_rank", "partition", "seq"])
    topic = F.when(F.col("topic_rank") == 0, F.lit(S.REGISTRATIONS_TOPIC)).when(
        F.col("topic_rank") == 1, F.lit(S.ACTIVATIONS_TOPIC)
    ).otherwise(F.lit(S.OVERRIDES_TOPIC))
    return h.where(~F.col("silent")).select(
        "name", topic.alias("topic"), "partition", F.col("seq").alias("offset"), "ts",
        F.timestamp_micros(F.col("pos_us")).alias("position"), "state",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a `raw_records` view).


def _json_text(col: str, field: str) -> str:
    return f"json_extract_string(decode({col}), '$.{field}')"


def _json_bool(col: str, field: str) -> str:
    return f"CAST(json_extract(decode({col}), '$.{field}') AS BOOLEAN)"


_REG_FIELDS_SQL = ", ".join(
    (_json_bool("value", c) if c in ("filterable", "latching") else _json_text("value", c)) + f' AS "{c}"'
    for c in S.REGISTRATION_COLUMNS
)

DECODE_REGISTERED_RECORDS_SQL = f"""SELECT DISTINCT decode(key) AS name, "partition", "offset", ts,
    value IS NULL AS deleted, {_REG_FIELDS_SQL}
FROM raw_records WHERE topic = 'alarm-registrations'"""

DECODE_ACTIVE_RECORDS_SQL = f"""SELECT DISTINCT decode(key) AS name, "partition", "offset", ts,
    CASE WHEN value IS NOT NULL THEN struct_pack(msg_type := {_json_text('value', 'msg_type')},
        sevr := {_json_text('value', 'sevr')}, note := {_json_text('value', 'note')}) END AS value
FROM raw_records WHERE topic = 'alarm-activations'"""

DECODE_OVERRIDE_RECORDS_SQL = f"""SELECT DISTINCT {_json_text('key', 'name')} AS name, {_json_text('key', 'type')} AS type,
    "partition", "offset", ts,
    CASE WHEN value IS NOT NULL THEN struct_pack(msg_type := {_json_text('value', 'msg_type')},
        oneshot := {_json_bool('value', 'oneshot')}, comments := {_json_text('value', 'comments')}) END AS value
FROM raw_records WHERE topic = 'alarm-overrides'"""

VALIDATE_OVERRIDES_SQL = f"""SELECT DISTINCT {_json_text('key', 'name')} AS name, {_json_text('key', 'type')} AS type,
    "partition", "offset"
FROM raw_records WHERE topic = 'alarm-overrides'"""

DECODE_STATE_RECORDS_SQL = f"""SELECT DISTINCT decode(key) AS name, "partition", "offset", ts,
    {_json_text('value', 'type')} AS state
FROM raw_records WHERE topic = 'alarm-states'"""

COMPACT_RAW_RECORDS_SQL = """SELECT topic, "partition", key, "offset", ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
    FROM (SELECT DISTINCT * FROM raw_records))
WHERE rn = 1"""

LIST_STATE_SQL = f"""SELECT name, {_json_text('value', 'type')} AS state, name || '=' || decode(value) AS line FROM (
    SELECT decode(key) AS name, value, row_number() OVER (PARTITION BY decode(key) ORDER BY "offset" DESC) AS rn
    FROM raw_records WHERE topic = 'alarm-states')
WHERE rn = 1 AND value IS NOT NULL"""

_RAW_SLOTS_SQL = f"""SELECT DISTINCT decode(key) AS name, 'Registered' AS slot, "offset" AS seq,
        value IS NULL AS deleted, NULL::BOOLEAN AS oneshot
    FROM raw_records WHERE topic = 'alarm-registrations'
    UNION ALL
    SELECT DISTINCT decode(key), 'Active', "offset", value IS NULL, NULL::BOOLEAN
    FROM raw_records WHERE topic = 'alarm-activations'
    UNION ALL
    SELECT * FROM (SELECT DISTINCT {_json_text('key', 'name')} AS name, {_json_text('key', 'type')} AS slot,
        "offset", value IS NULL,
        CASE WHEN {_json_text('key', 'type')} = 'Shelved' AND value IS NOT NULL
            AND {_json_text('value', 'msg_type')} = 'ShelvedAlarm' THEN {_json_bool('value', 'oneshot')} END
    FROM raw_records WHERE topic = 'alarm-overrides') WHERE name IS NOT NULL"""

RAW_EFFECTIVE_STATE_SQL = criteria_sql(_RAW_SLOTS_SQL) + "SELECT name, state FROM criteria WHERE exists_now"
