"""Operator-facing reports over the effective state: summaries, the alarm board and
lists of alarms in particular conditions.

Each report joins tables that are already hash-partitioned on `name` (the state
aggregate and a `row_number` window), so the joins add no exchange of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klaxon.operators.slots import overridden_now
from klaxon.plans.state import CRITERIA_SQL, alarm_criteria, effective_state
from klaxon.plans.tables import override_table, registered_table


def state_summary(registered, active, override) -> DataFrame:
    """(state, alarms): the number of alarms in each effective state."""
    return effective_state(registered, active, override).groupBy("state").agg(F.count(F.lit(1)).alias("alarms"))


def alarm_board(registered, active, override, registrations) -> DataFrame:
    """Every alarm's state with priority, location, category and screen path of its
    current registration. `registrations` is the registration log with those
    payload fields (the state inputs may be narrowed)."""
    reg = registered_table(registrations).select("name", "priority", "location", "category", "screenpath")
    return effective_state(registered, active, override).join(reg, "name", "left").select(
        "name", "state", "priority", "location", "category", "screenpath"
    )


def state_by_location(registered, active, override, registrations) -> DataFrame:
    """(location, state, alarms); unregistered alarms form the null location."""
    board = alarm_board(registered, active, override, registrations)
    return board.groupBy("location", "state").agg(F.count(F.lit(1)).alias("alarms"))


def unregistered_alarms(registered, active, override) -> DataFrame:
    """Existing alarms that are not registered now, with whether each is active and
    whether any of its override keys is set now."""
    c = alarm_criteria(registered, active, override).where(F.col("exists") & ~F.col("registered"))
    return c.select("name", "state", "active", overridden_now().alias("overridden"))


def _override_with_state(registered, active, override, overrides, type_name) -> DataFrame:
    t = override_table(overrides).where(F.col("type") == F.lit(type_name))
    return t.join(effective_state(registered, active, override), "name", "left")


def shelved_alarms(registered, active, override, overrides) -> DataFrame:
    """Alarms shelved now (any payload), with the shelving's kind and comments and the
    alarm's state. `overrides` is the override log with comments."""
    j = _override_with_state(registered, active, override, overrides, "Shelved")
    oneshot = F.when(F.col("value.msg_type") == F.lit("ShelvedAlarm"), F.col("value.oneshot"))
    return j.select("name", oneshot.alias("oneshot"), F.col("value.comments").alias("comments"), "seq", "ts", "state")


def disabled_alarms(registered, active, override, overrides) -> DataFrame:
    """Alarms disabled now, with the disabling comment and the alarm's state."""
    j = _override_with_state(registered, active, override, overrides, "Disabled")
    return j.select("name", F.col("value.comments").alias("comments"), "seq", "ts", "state")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).



_CURRENT_REGISTRATION_SQL = """, reg AS (
    SELECT name, value.priority AS priority, value.location AS location, value.category AS category,
        value.screenpath AS screenpath
    FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq DESC) AS rn FROM registered_log
        WHERE name IS NOT NULL)
    WHERE rn = 1 AND value IS NOT NULL
)"""

ALARM_BOARD_SQL = CRITERIA_SQL + _CURRENT_REGISTRATION_SQL + """
SELECT c.name, c.state, r.priority, r.location, r.category, r.screenpath
FROM criteria c LEFT JOIN reg r USING (name) WHERE c.exists_now"""

STATE_BY_LOCATION_SQL = CRITERIA_SQL + _CURRENT_REGISTRATION_SQL + """
SELECT r.location, c.state, count(*) AS alarms
FROM criteria c LEFT JOIN reg r USING (name) WHERE c.exists_now GROUP BY r.location, c.state"""


def _override_now_sql(type_name: str) -> str:
    return f""", ov AS (
    SELECT name, seq, ts, value
    FROM (SELECT *, row_number() OVER (PARTITION BY name, type ORDER BY seq DESC) AS rn FROM override_log
        WHERE name IS NOT NULL)
    WHERE rn = 1 AND value IS NOT NULL AND type = '{type_name}'
)"""


SHELVED_ALARMS_SQL = CRITERIA_SQL + _override_now_sql("Shelved") + """
SELECT o.name, CASE WHEN o.value.msg_type = 'ShelvedAlarm' THEN o.value.oneshot END AS oneshot,
    o.value.comments AS comments, o.seq, o.ts, c.state
FROM ov o LEFT JOIN criteria c USING (name)"""

DISABLED_ALARMS_SQL = CRITERIA_SQL + _override_now_sql("Disabled") + """
SELECT o.name, o.value.comments AS comments, o.seq, o.ts, c.state
FROM ov o LEFT JOIN criteria c USING (name)"""
