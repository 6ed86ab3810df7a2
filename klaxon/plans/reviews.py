"""Reviews of how alarms and overrides are used: shelvings that outlived their purpose, masks that do
not follow their masking alarm, the load of activations on operators and how each was answered, and a
check of a published state log.

An *activation* is a live record of the activation log whose name's previous record there is absent or a
tombstone. All orders are by seq; timestamps only tell when something was."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from klaxon import schemas as S
from klaxon.operators.changelog import latest_by_key, named
from klaxon.operators.scan import Running, choose_span, previous_by_key, running_scan
from klaxon.operators.slots import shelving_oneshot, slot_column, slot_criteria, slot_log
from klaxon.plans.published import LIST_STATE_SQL, RAW_EFFECTIVE_STATE_SQL, list_state, raw_effective_state
from klaxon.plans.state import AUTO, CRITERIA_SQL, SLOT_RECORD, STATE_HISTORY_SQL, slot_history
from klaxon.plans.tables import active_criteria, registered_table
from klaxon.session import written


def _false(flag: Column | str) -> Column:
    return F.coalesce(flag, F.lit(False))


def shelving_reuse(active: DataFrame, override: DataFrame, span=AUTO) -> DataFrame:
    """(name, set_seq, comments, reuses, first_reuse_seq, active) of one-shot shelvings in force
    whose alarm has cleared and come on again since they were set.

    An activation reuses the shelving if the clear before it came after the shelving, which is
    known from the activation log alone; so only counts per alarm follow the join."""
    span = choose_span(active, "seq") if span == AUTO else span
    records = named(active).select("name", "seq", F.col("value").isNotNull().alias("on"))
    turns = previous_by_key(records, ["name"], "seq", ["on"], span=span, drop_copies=True)
    turns = turns.where(F.col("on") != _false("prev_on")).withColumn("clear", F.when(~F.col("on"), F.col("seq")))
    turns = running_scan(turns, ["name"], "seq", [Running("last_clear", "max", "clear")], span)
    shelved = latest_by_key(named(override).where(F.col("type") == "Shelved"), ["name"])
    shelved = shelved.where(_false(shelving_oneshot(F.col("type"), F.col("value"))))
    shelved = shelved.select("name", F.col("seq").alias("set_seq"), F.col("value.comments").alias("comments"))
    reused = F.when(F.col("on") & (F.col("last_clear") > F.col("set_seq")), F.col("seq"))
    # Each alarm has one such shelving.
    one = [F.first(c).alias(c) for c in ("set_seq", "comments")]
    uses = turns.join(shelved, "name").groupBy("name").agg(
        *one, F.count(reused).alias("reuses"), F.min(reused).alias("first_reuse_seq"), F.max_by("on", "seq").alias("active")
    )
    return uses.where("reuses > 0")


def masking_mismatches(registered: DataFrame, active: DataFrame, override: DataFrame) -> DataFrame:
    """(name, maskedby, masking_active, masked, state) of registered alarms that are masked while
    their masking alarm is not active, or the other way round. `registered` needs the payload field
    `maskedby`. Many alarms may name the same masking alarm; the join on it has one row per name on
    the other side, so Spark can split such a group."""
    masking = registered_table(registered).where("maskedby is not null").select("name", "maskedby")
    states = slot_criteria(slot_log(registered, active, override)).select("name", _false(slot_column("Masked")).alias("masked"), "state")
    on = active_criteria(active).where("active").select(F.col("name").alias("maskedby"), F.lit(True).alias("masking_active"))
    found = masking.join(states, "name").join(on, "maskedby", "left").withColumn("masking_active", _false("masking_active"))
    return found.where("masked != masking_active").select("name", "maskedby", "masking_active", "masked", "state")


def _activation() -> Column:
    """Whether a row of the slot history is an activation."""
    return (F.col("slot") == S.ACTIVE_SLOT) & ~F.col("deleted") & ~_false(f"before_{S.ACTIVE_SLOT}")


def alarm_load(registered: DataFrame, active: DataFrame, override: DataFrame, minutes: int = 10, span=AUTO) -> DataFrame:
    """(interval_start, state, activations): how many alarms came on in each interval of the clock
    (UTC), by the state they came on in."""
    history = slot_history(slot_log(registered, active, override, extra=["ts"]), span, drop_copies=SLOT_RECORD)
    micros = F.unix_micros("ts")
    start = F.timestamp_micros(micros - F.pmod(micros, F.lit(minutes * 60_000_000)))
    return history.where(_activation()).groupBy(start.alias("interval_start"), "state").agg(F.count("*").alias("activations"))


def alarm_response(registered: DataFrame, active: DataFrame, override: DataFrame, span=AUTO) -> DataFrame:
    """(name, seq, activated, priority, cleared, unlatched, shelved, disabled) of every activation:
    the alarm's priority then, and when it first was answered in each way before it came on again.
    `registered` needs the payload field `priority`.

    The activation log alone tells when an alarm came on or cleared. These turns then meet the records that
    can answer an activation or change a priority. Records are grouped by the activation they follow, so
    what is kept per group is one row and an alarm with many records is spread over tasks."""
    span = choose_span(slot_log(registered, active, override), "seq") if span == AUTO else span
    records = named(active).select("name", "seq", "ts", F.col("value").isNotNull().alias("on"))
    turns = previous_by_key(records, ["name"], "seq", ["on"], span=span, drop_copies=True).where(F.col("on") != _false("prev_on"))
    if span is not None:
        # The next scan reads its input twice.
        turns = written(turns, "turns")
    kind = F.when(F.col("on"), "activated").otherwise("cleared")
    turns = turns.select("name", "seq", "ts", kind.alias("kind"), F.when(F.col("on"), F.col("seq")).alias("came_on"))
    live = F.col("value").isNotNull()
    answers = named(override).where((F.col("type") == "Latched") | F.col("type").isin("Shelved", "Disabled") & live)
    latched = F.when(F.col("type") == "Latched", live)
    answers = answers.select("name", "seq", "ts", F.lower("type").alias("kind"), latched.alias("latched"))
    # A struct, so that a null priority or a deregistration replaces an earlier priority too.
    priorities = named(registered).select("name", "seq", F.struct("value.priority").alias("priority"))
    rows = turns.unionByName(answers, allowMissingColumns=True).unionByName(priorities, allowMissingColumns=True)
    runs = [Running("activation", "last", "came_on"), Running("current", "last", "priority"), Running("latched_before", "last", "latched", exclusive=True)]
    rows = running_scan(rows, ["name"], "seq", runs, span).where("activation is not null and kind is not null")

    def first(kind: str, condition: Column | None = None) -> Column:
        is_kind = F.col("kind") == kind
        return F.min_by("ts", F.when(is_kind if condition is None else is_kind & condition, F.col("seq")))

    return rows.groupBy("name", F.col("activation").alias("seq")).agg(
        first("activated").alias("activated"),
        F.min_by(F.col("current.priority"), F.when(F.col("kind") == "activated", F.col("seq"))).alias("priority"),
        first("cleared").alias("cleared"),
        first("latched", ~F.col("latched") & _false("latched_before")).alias("unlatched"),
        first("shelved").alias("shelved"),
        first("disabled").alias("disabled"),
    )


def published_state_check(raw: DataFrame) -> DataFrame:
    """(name, published_state, computed_state) of the alarms whose state in the published log
    differs from the one that the input topics give; null where one side has no such alarm."""
    published = list_state(raw).select("name", F.col("state").alias("published_state"))
    computed = raw_effective_state(raw).withColumnRenamed("state", "computed_state")
    return published.join(computed, "name", "full_outer").where("published_state is distinct from computed_state")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables).

_TURNS_SQL = """
records AS (SELECT DISTINCT name, seq, ts, value IS NOT NULL AS live FROM active_log WHERE name IS NOT NULL),
turns AS (
    SELECT * FROM (SELECT *, coalesce(lag(live) OVER (PARTITION BY name ORDER BY seq), false) AS before FROM records)
    WHERE live <> before
)"""

SHELVING_REUSE_SQL = f"""WITH {_TURNS_SQL},
latest AS (
    SELECT name, seq AS set_seq, value, row_number() OVER (PARTITION BY name ORDER BY seq DESC) AS place
    FROM override_log WHERE type = 'Shelved' AND name IS NOT NULL
),
cleared AS (
    SELECT l.name, l.set_seq, l.value.comments AS comments, min(t.seq) AS cleared_seq
    FROM latest l JOIN turns t ON t.name = l.name AND t.seq > l.set_seq AND NOT t.live
    WHERE place = 1 AND l.value.msg_type = 'ShelvedAlarm' AND l.value.oneshot GROUP BY ALL
),
now AS (SELECT name, arg_max(live, seq) AS active FROM records GROUP BY name)
SELECT c.name, c.set_seq, c.comments, count(*) AS reuses, min(t.seq) AS first_reuse_seq, now.active
FROM cleared c JOIN turns t ON t.name = c.name AND t.live AND t.seq > c.cleared_seq JOIN now ON now.name = c.name
GROUP BY ALL"""

MASKING_MISMATCHES_SQL = CRITERIA_SQL + """,
registration AS (
    SELECT name, value, row_number() OVER (PARTITION BY name ORDER BY seq DESC) AS place
    FROM registered_log WHERE name IS NOT NULL
)
SELECT r.name, r.value.maskedby AS maskedby, coalesce(m.active, false) AS masking_active, c.masked, c.state
FROM registration r JOIN criteria c ON c.name = r.name LEFT JOIN criteria m ON m.name = r.value.maskedby
WHERE place = 1 AND r.value.maskedby IS NOT NULL AND c.masked <> coalesce(m.active, false)"""

ALARM_LOAD_SQL = f"""WITH {_TURNS_SQL}, history AS ({STATE_HISTORY_SQL})
SELECT time_bucket(INTERVAL 10 MINUTE, t.ts) AS interval_start, h.state, count(*) AS activations
FROM turns t JOIN history h ON h.name = t.name AND h.seq = t.seq WHERE t.live GROUP BY ALL"""

ALARM_RESPONSE_SQL = f"""WITH {_TURNS_SQL},
activations AS (
    SELECT name, seq, ts, coalesce(lead(seq) OVER (PARTITION BY name ORDER BY seq), 9223372036854775807) AS until
    FROM turns WHERE live
),
overrides AS (
    SELECT *, lag(live) OVER (PARTITION BY name, type ORDER BY seq) AS before
    FROM (SELECT DISTINCT name, type, seq, ts, value IS NOT NULL AS live FROM override_log)
),
events AS (
    SELECT name, seq, ts, 'cleared' AS kind FROM records WHERE NOT live
    UNION ALL SELECT name, seq, ts, 'unlatched' FROM overrides WHERE type = 'Latched' AND NOT live AND before
    UNION ALL SELECT name, seq, ts, lower(type) FROM overrides WHERE type IN ('Shelved', 'Disabled') AND live
),
priorities AS (
    SELECT a.name, a.seq, arg_max(struct_pack(p := r.value.priority), r.seq).p AS priority
    FROM activations a JOIN registered_log r ON r.name = a.name AND r.seq < a.seq GROUP BY ALL
)
SELECT a.name, a.seq, a.ts AS activated, any_value(p.priority) AS priority,
    arg_min(e.ts, e.seq) FILTER (kind = 'cleared') AS cleared, arg_min(e.ts, e.seq) FILTER (kind = 'unlatched') AS unlatched,
    arg_min(e.ts, e.seq) FILTER (kind = 'shelved') AS shelved, arg_min(e.ts, e.seq) FILTER (kind = 'disabled') AS disabled
FROM activations a LEFT JOIN events e ON e.name = a.name AND e.seq > a.seq AND e.seq < a.until
LEFT JOIN priorities p ON p.name = a.name AND p.seq = a.seq GROUP BY a.name, a.seq, a.ts"""

PUBLISHED_STATE_CHECK_SQL = f"""
SELECT name, p.state AS published_state, c.state AS computed_state
FROM ({LIST_STATE_SQL}) p FULL OUTER JOIN ({RAW_EFFECTIVE_STATE_SQL}) c USING (name) WHERE p.state IS DISTINCT FROM c.state"""
