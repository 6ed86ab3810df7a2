"""Current tables, compacted logs, per-key histories and quality figures of the
single logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from klaxon import schemas as S
from klaxon.operators.changelog import compact_log, current_table, named
from klaxon.operators.scan import Running, choose_span, next_by_key, previous_by_key, running_scan
from klaxon.operators.slots import override_slots, slot_criteria

AUTO = "auto"


def _span(df, span, order="seq"):
    return choose_span(df, order) if span == AUTO else span


def registered_table(registered: DataFrame) -> DataFrame:
    """Current registration of each alarm, payload fields as columns."""
    t = current_table(named(registered), ["name"])
    return t.select("name", "seq", "ts", "value.*")


def active_table(active: DataFrame) -> DataFrame:
    """Alarms annunciating now, with their current activation record."""
    return current_table(named(active), ["name"]).select("name", "seq", "ts", "value")


def override_table(override: DataFrame) -> DataFrame:
    """Overrides in force: the current record of each (name, type) key that is set."""
    return current_table(named(override), ["name", "type"]).select("name", "type", "seq", "ts", "value")


def _presence(df: DataFrame, flag: str) -> DataFrame:
    return named(df).groupBy("name").agg(F.max_by(F.col("value").isNotNull(), F.col("seq")).alias(flag))


def registered_criteria(registered: DataFrame) -> DataFrame:
    """(name, registered) for every name of the registration log."""
    return _presence(registered, "registered")


def active_criteria(active: DataFrame) -> DataFrame:
    """(name, active) for every name of the activation log."""
    return _presence(active, "active")


def shelving_flags(value) -> tuple:
    """(oneshot_shelved, continuous_shelved) of a live Shelved payload."""
    tagged = F.coalesce(value["msg_type"] == F.lit(S.SHELVED_MSG_TYPE), F.lit(False))
    return (
        tagged & F.coalesce(value["oneshot"] == F.lit(True), F.lit(False)),
        tagged & F.coalesce(value["oneshot"] == F.lit(False), F.lit(False)),
    )


def override_flag_columns(type_col, value) -> dict:
    """The eight override flags of one live override record: the key's type decides,
    except that a Shelved key sets a shelving flag only for a shelving payload."""
    once, cont = shelving_flags(value)
    out = {}
    for flag in S.OVERRIDE_FLAGS:
        if flag == "oneshot_shelved":
            out[flag] = (type_col == F.lit("Shelved")) & once
        elif flag == "continuous_shelved":
            out[flag] = (type_col == F.lit("Shelved")) & cont
        else:
            out[flag] = type_col == F.lit(S.FLAG_SLOT[flag])
    return out


def override_criteria(override: DataFrame) -> DataFrame:
    """One criteria row per override in force, with the one flag its type sets."""
    t = override_table(override)
    fl = override_flag_columns(F.col("type"), F.col("value"))
    return t.select("name", "type", *[fl[f].alias(f) for f in S.OVERRIDE_FLAGS])


def shelved_criteria(override: DataFrame) -> DataFrame:
    """(name, oneshot_shelved, continuous_shelved) for every alarm shelved now."""
    t = override_table(override).where(F.col("type") == F.lit("Shelved"))
    once, cont = shelving_flags(F.col("value"))
    return t.select("name", once.alias("oneshot_shelved"), cont.alias("continuous_shelved"))


def override_rollup(override: DataFrame) -> DataFrame:
    """Each alarm's override flags ORed over its keys in force; the row outlives its
    last override (all flags false) but a name with only tombstones has none."""
    c = slot_criteria(override_slots(override))
    return c.where(F.col("ever_overridden")).select("name", *S.OVERRIDE_FLAGS)


def _record_flag(type_col, value) -> F.Column:
    """Name of the flag a live override record sets, or null."""
    fl = override_flag_columns(type_col, value)
    expr = None
    for f in S.OVERRIDE_FLAGS:
        expr = F.when(fl[f], F.lit(f)) if expr is None else expr.when(fl[f], F.lit(f))
    return F.when(value.isNotNull(), expr)


def override_deltas(override: DataFrame, span=AUTO) -> DataFrame:
    """(name, type, seq, flag, weight): -1 for the flag of a key's previous record and
    +1 for the flag of the new one, as overrides are set, replaced and removed."""
    recs = named(override).select("name", "type", "seq", _record_flag(F.col("type"), F.col("value")).alias("flag"))
    p = previous_by_key(recs, ["name", "type"], "seq", ["flag"], span=_span(override, span), drop_copies=True)
    deltas = F.array(
        F.struct(F.col("prev_flag").alias("flag"), F.lit(-1).alias("weight")),
        F.struct(F.col("flag").alias("flag"), F.lit(1).alias("weight")),
    )
    return (
        p.select("name", "type", "seq", F.explode(deltas).alias("d"))
        .where(F.col("d.flag").isNotNull())
        .select("name", "type", "seq", "d.flag", F.col("d.weight").cast("int").alias("weight"))
    )


def override_history(override: DataFrame, span=AUTO) -> DataFrame:
    """Each override's period in force: set_seq, cleared_seq (the key's next record),
    whether that record replaced it, and the comments."""
    recs = named(override).select(
        "name", "type", "seq", F.col("value").isNull().alias("deleted"), F.col("value.comments").alias("comments")
    )
    n = next_by_key(recs, ["name", "type"], "seq", ["seq", "deleted"], span=_span(override, span), drop_copies=True)
    return n.where(~F.col("deleted")).select(
        "name",
        "type",
        F.col("seq").alias("set_seq"),
        F.col("next_seq").alias("cleared_seq"),
        (F.col("next_exists") & ~F.coalesce(F.col("next_deleted"), F.lit(True))).alias("replaced"),
        "comments",
    )


def registration_versions(registered: DataFrame, span=AUTO) -> DataFrame:
    """Each distinct live registration record as a version valid from its seq to the
    seq of the name's next record."""
    recs = named(registered).select("name", "seq", "value")
    n = next_by_key(recs, ["name"], "seq", ["seq"], span=_span(registered, span), drop_copies=True)
    return n.where(F.col("value").isNotNull()).select(
        "name",
        F.col("seq").alias("valid_from"),
        F.col("next_seq").alias("valid_to"),
        *[F.col(f"value.{c}").alias(c) for c in S.REGISTRATION_COLUMNS],
    )


def compact_registered_log(registered: DataFrame) -> DataFrame:
    c = compact_log(named(registered), ["name"])
    return c.select(
        "name", "seq", "ts", F.col("value").isNull().alias("deleted"),
        *[F.col(f"value.{col}").alias(col) for col in S.REGISTRATION_COLUMNS],
    )


def compact_active_log(active: DataFrame) -> DataFrame:
    return compact_log(named(active), ["name"]).select("name", "seq", "ts", "value")


def compact_override_log(override: DataFrame) -> DataFrame:
    return compact_log(named(override), ["name", "type"]).select("name", "type", "seq", "ts", "value")


def chattering_alarms(active: DataFrame, top: int = 20, span=AUTO) -> DataFrame:
    """The `top` alarms with the most activations (a live record after a clear or as
    the name's first record), most first, ties by name."""
    recs = named(active).select("name", "seq", F.col("value").isNull().alias("deleted"))
    p = previous_by_key(recs, ["name"], "seq", ["deleted"], span=_span(active, span), drop_copies=True)
    came_on = ~F.col("deleted") & (~F.col("prev_exists") | F.col("prev_deleted"))
    counts = p.groupBy("name").agg(F.sum(F.when(came_on, 1).otherwise(0)).cast("bigint").alias("activations"))
    best = counts.orderBy(F.col("activations").desc(), F.col("name").asc()).limit(top)
    # The ranking window sees at most `top` rows.
    w = Window.orderBy(F.col("activations").desc(), F.col("name").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "name", "activations")


def override_counts(override: DataFrame) -> DataFrame:
    """(type, in_force) for each of the seven override types, zero included."""
    spark = override.sparkSession
    types = spark.createDataFrame([(t,) for t in S.OVERRIDE_TYPES], "type string")
    counts = override_table(override).groupBy("type").agg(F.count(F.lit(1)).alias("in_force"))
    return F.broadcast(types).join(counts, "type", "left").select(
        "type", F.coalesce(F.col("in_force"), F.lit(0)).cast("bigint").alias("in_force")
    )


def oldest_overrides(override: DataFrame, top: int = 50) -> DataFrame:
    """The `top` overrides in force set the longest ago, by ts then seq."""
    t = override_table(override).select("name", "type", "seq", "ts", F.col("value.comments").alias("comments"))
    best = t.orderBy("ts", "seq").limit(top)
    w = Window.orderBy("ts", "seq")
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "name", "type", "seq", "ts", "comments")


def _tagged_logs(registered, active, override) -> DataFrame:
    none = F.lit(None).cast("string")

    def cols(df, log, type_col):
        return df.select(
            F.lit(log).alias("log"), "name", type_col.alias("type"), "seq", "ts", F.col("value").isNull().alias("deleted")
        )

    return (
        cols(registered, "registered", none)
        .unionByName(cols(active, "active", none))
        .unionByName(cols(override, "override", F.col("type")))
    )


def log_quality_report(registered, active, override, span=AUTO) -> DataFrame:
    """Per log: rows, null names, repeated rows, and over the distinct named rows the
    tombstones, silent tombstones (no live record of the key just before) and late
    rows (ts below the greatest ts of any earlier-seq row of the log)."""
    allrows = _tagged_logs(registered, active, override)
    totals = allrows.groupBy("log").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("name").isNull(), 1)).alias("null_names")
    )
    sp = _span(allrows, span)
    # Two scans of the logs side by side: a scan of a scan would shuffle the first one's rows again.
    # Any row can make a later one late, also one without a name.
    distinct = running_scan(
        allrows, ["log"], "seq", [Running("max_ts_before", "max", "ts", exclusive=True)], sp, drop_copies=["name", "type", "ts", "deleted"]
    )
    has_name = F.col("name").isNotNull()
    per_log = distinct.groupBy("log").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(has_name & F.col("deleted"), 1)).alias("tombstones"),
        F.count(F.when(has_name & (F.col("ts") < F.col("max_ts_before")), 1)).alias("late"),
    )
    keyed = named(allrows).select("log", "name", "type", "seq", "deleted")
    keyed = previous_by_key(keyed, ["log", "name", "type"], "seq", ["deleted"], span=sp, drop_copies=True)
    silent = keyed.where(F.col("deleted") & (~F.col("prev_exists") | F.col("prev_deleted")))
    silent = silent.groupBy("log").agg(F.count(F.lit(1)).alias("silent_tombstones"))
    logs = registered.sparkSession.createDataFrame([("registered",), ("active",), ("override",)], "log string")
    out = F.broadcast(logs).join(totals, "log", "left").join(per_log, "log", "left").join(silent, "log", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        "log", z("records").alias("records"), z("null_names").alias("null_names"),
        (z("records") - z("distinct_rows")).alias("repeated"), z("tombstones").alias("tombstones"),
        z("silent_tombstones").alias("silent_tombstones"), z("late").alias("late"),
    )


# Relative standard deviation of the distinct-name sketch, and the estimate below
# which the count is made exact.
APPROX_RSD = 0.01
EXACT_BELOW = 2_000


def approx_alarm_counts(registered, active, override) -> DataFrame:
    """(log, approx_names): a HyperLogLog++ estimate of distinct names per log, made
    exact for logs whose estimate is small. Sketches merge map-side, so the first
    pass shuffles a few kilobytes whatever the data size; only small logs pay for
    an exact count."""
    names = _tagged_logs(registered, active, override).where(F.col("name").isNotNull()).select("log", "name")
    approx = names.groupBy("log").agg(F.approx_count_distinct("name", APPROX_RSD).alias("approx"))
    small = [r["log"] for r in approx.where(F.col("approx") < EXACT_BELOW).select("log").collect()]
    if small:
        exact = names.where(F.col("log").isin(small)).groupBy("log").agg(F.count_distinct("name").alias("exact"))
        approx = approx.join(exact, "log", "left")
    else:
        approx = approx.withColumn("exact", F.lit(None).cast("bigint"))
    logs = registered.sparkSession.createDataFrame([("registered",), ("active",), ("override",)], "log string")
    count = F.coalesce(F.col("exact"), F.col("approx"), F.lit(0)).cast("bigint")
    return F.broadcast(logs).join(approx, "log", "left").select("log", count.alias("approx_names"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables).

_REG_COLUMNS_SQL = ", ".join(f'value."{c}" AS "{c}"' for c in S.REGISTRATION_COLUMNS)


def _latest_sql(table: str, keys: str) -> str:
    return f"""(SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY seq DESC) AS rn
    FROM {table} WHERE name IS NOT NULL)"""


REGISTERED_TABLE_SQL = f"""SELECT name, seq, ts, {_REG_COLUMNS_SQL}
FROM {_latest_sql('registered_log', 'name')} WHERE rn = 1 AND value IS NOT NULL"""

ACTIVE_TABLE_SQL = f"""SELECT name, seq, ts, value
FROM {_latest_sql('active_log', 'name')} WHERE rn = 1 AND value IS NOT NULL"""

OVERRIDE_TABLE_SQL = f"""SELECT name, type, seq, ts, value
FROM {_latest_sql('override_log', 'name, type')} WHERE rn = 1 AND value IS NOT NULL"""

REGISTERED_CRITERIA_SQL = f"""SELECT name, value IS NOT NULL AS registered
FROM {_latest_sql('registered_log', 'name')} WHERE rn = 1"""

ACTIVE_CRITERIA_SQL = f"""SELECT name, value IS NOT NULL AS active
FROM {_latest_sql('active_log', 'name')} WHERE rn = 1"""

_SHELVED_SQL = """coalesce(value.msg_type = 'ShelvedAlarm' AND value.oneshot = {0}, false)"""

OVERRIDE_CRITERIA_SQL = f"""SELECT name, type,
    type = 'OffDelayed' AS off_delayed, type = 'Latched' AS latched,
    type = 'Shelved' AND {_SHELVED_SQL.format('false')} AS continuous_shelved,
    type = 'Shelved' AND {_SHELVED_SQL.format('true')} AS oneshot_shelved,
    type = 'OnDelayed' AS on_delayed, type = 'Masked' AS masked,
    type = 'Filtered' AS filtered, type = 'Disabled' AS disabled
FROM {_latest_sql('override_log', 'name, type')} WHERE rn = 1 AND value IS NOT NULL"""

SHELVED_CRITERIA_SQL = f"""SELECT name, {_SHELVED_SQL.format('true')} AS oneshot_shelved,
    {_SHELVED_SQL.format('false')} AS continuous_shelved
FROM {_latest_sql('override_log', 'name, type')} WHERE rn = 1 AND value IS NOT NULL AND type = 'Shelved'"""

OVERRIDE_ROLLUP_SQL = f"""WITH crit AS ({OVERRIDE_CRITERIA_SQL}),
names AS (SELECT DISTINCT name FROM override_log WHERE name IS NOT NULL AND value IS NOT NULL)
SELECT n.name,
    coalesce(bool_or(off_delayed), false) AS off_delayed, coalesce(bool_or(latched), false) AS latched,
    coalesce(bool_or(continuous_shelved), false) AS continuous_shelved,
    coalesce(bool_or(oneshot_shelved), false) AS oneshot_shelved,
    coalesce(bool_or(on_delayed), false) AS on_delayed, coalesce(bool_or(masked), false) AS masked,
    coalesce(bool_or(filtered), false) AS filtered, coalesce(bool_or(disabled), false) AS disabled
FROM names n LEFT JOIN crit c ON c.name = n.name GROUP BY n.name"""

_RECORD_FLAG_SQL = """CASE WHEN value IS NULL THEN NULL
    WHEN type = 'OffDelayed' THEN 'off_delayed' WHEN type = 'Latched' THEN 'latched'
    WHEN type = 'Shelved' AND value.msg_type = 'ShelvedAlarm' AND value.oneshot = false THEN 'continuous_shelved'
    WHEN type = 'Shelved' AND value.msg_type = 'ShelvedAlarm' AND value.oneshot = true THEN 'oneshot_shelved'
    WHEN type = 'OnDelayed' THEN 'on_delayed' WHEN type = 'Masked' THEN 'masked'
    WHEN type = 'Filtered' THEN 'filtered' WHEN type = 'Disabled' THEN 'disabled' END"""

OVERRIDE_DELTAS_SQL = f"""WITH recs AS (
    SELECT DISTINCT name, type, seq, {_RECORD_FLAG_SQL} AS flag FROM override_log WHERE name IS NOT NULL
), p AS (
    SELECT *, lag(flag) OVER (PARTITION BY name, type ORDER BY seq) AS prev_flag FROM recs
)
SELECT name, type, seq, prev_flag AS flag, -1 AS weight FROM p WHERE prev_flag IS NOT NULL
UNION ALL
SELECT name, type, seq, flag, 1 AS weight FROM p WHERE flag IS NOT NULL"""

OVERRIDE_HISTORY_SQL = """WITH recs AS (
    SELECT DISTINCT name, type, seq, value IS NULL AS deleted, value.comments AS comments
    FROM override_log WHERE name IS NOT NULL
), n AS (
    SELECT *, lead(seq) OVER w AS next_seq, lead(deleted) OVER w AS next_deleted
    FROM recs WINDOW w AS (PARTITION BY name, type ORDER BY seq)
)
SELECT name, type, seq AS set_seq, next_seq AS cleared_seq, coalesce(NOT next_deleted, false) AS replaced, comments
FROM n WHERE NOT deleted"""

REGISTRATION_VERSIONS_SQL = f"""WITH recs AS (SELECT DISTINCT name, seq, value FROM registered_log WHERE name IS NOT NULL),
n AS (SELECT *, lead(seq) OVER (PARTITION BY name ORDER BY seq) AS next_seq FROM recs)
SELECT name, seq AS valid_from, next_seq AS valid_to, {_REG_COLUMNS_SQL} FROM n WHERE value IS NOT NULL"""

COMPACT_REGISTERED_LOG_SQL = f"""SELECT name, seq, ts, value IS NULL AS deleted, {_REG_COLUMNS_SQL}
FROM {_latest_sql('registered_log', 'name')} WHERE rn = 1"""

COMPACT_ACTIVE_LOG_SQL = f"""SELECT name, seq, ts, value FROM {_latest_sql('active_log', 'name')} WHERE rn = 1"""

COMPACT_OVERRIDE_LOG_SQL = f"""SELECT name, type, seq, ts, value
FROM {_latest_sql('override_log', 'name, type')} WHERE rn = 1"""

OVERRIDE_COUNTS_SQL = f"""WITH t AS (SELECT unnest(['Latched', 'OffDelayed', 'Shelved', 'OnDelayed', 'Masked',
    'Filtered', 'Disabled']) AS type),
cur AS (SELECT type FROM {_latest_sql('override_log', 'name, type')} WHERE rn = 1 AND value IS NOT NULL)
SELECT t.type, count(cur.type) AS in_force FROM t LEFT JOIN cur USING (type) GROUP BY t.type"""

OLDEST_OVERRIDES_SQL = f"""WITH cur AS (SELECT name, type, seq, ts, value.comments AS comments
    FROM {_latest_sql('override_log', 'name, type')} WHERE rn = 1 AND value IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY ts, seq) AS INTEGER) AS rank, name, type, seq, ts, comments
FROM cur ORDER BY ts, seq LIMIT 50"""

CHATTERING_ALARMS_SQL = """WITH recs AS (SELECT DISTINCT name, seq, value IS NULL AS deleted FROM active_log WHERE name IS NOT NULL),
p AS (SELECT *, lag(deleted) OVER (PARTITION BY name ORDER BY seq) AS prev_deleted FROM recs),
c AS (SELECT name, sum(CASE WHEN NOT deleted AND (prev_deleted IS NULL OR prev_deleted) THEN 1 ELSE 0 END)::BIGINT
    AS activations FROM p GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY activations DESC, name) AS INTEGER) AS rank, name, activations
FROM c ORDER BY activations DESC, name LIMIT 20"""

LOG_QUALITY_REPORT_SQL = """WITH allrows AS (
    SELECT 'registered' AS log, name, NULL::VARCHAR AS type, seq, ts, value IS NULL AS deleted FROM registered_log
    UNION ALL SELECT 'active', name, NULL, seq, ts, value IS NULL FROM active_log
    UNION ALL SELECT 'override', name, type, seq, ts, value IS NULL FROM override_log
), d AS (SELECT DISTINCT * FROM allrows),
n AS (
    SELECT *, lag(deleted) OVER (PARTITION BY log, name, type ORDER BY seq) AS prev_deleted,
        max(ts) OVER (PARTITION BY log ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
    FROM d
), totals AS (SELECT log, count(*) AS records, count(*) FILTER (WHERE name IS NULL) AS null_names FROM allrows GROUP BY log),
dc AS (SELECT log, count(*) AS distinct_rows FROM d GROUP BY log),
q AS (SELECT log, count(*) FILTER (WHERE deleted) AS tombstones,
    count(*) FILTER (WHERE deleted AND (prev_deleted IS NULL OR prev_deleted)) AS silent_tombstones,
    count(*) FILTER (WHERE ts < max_before) AS late FROM n WHERE name IS NOT NULL GROUP BY log)
SELECT log, records, null_names, records - distinct_rows AS repeated, tombstones, silent_tombstones, late
FROM totals JOIN dc USING (log) JOIN q USING (log)"""
