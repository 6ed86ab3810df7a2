"""The effective state of every alarm, as a table and as a history.

`effective_state` is one aggregate over the slot log (see `operators.slots`).
`state_history` gives the state after every record: a running version of the same
aggregate, computed with the skew-safe two-level scan of `operators.scan`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from klaxon import schemas as S
from klaxon.functions.criteria import (
    compute_state,
    criteria_bits,
    criteria_struct,
    flags_to_bits,
    format_criteria,
    merge_criteria,
    state_of_bits,
    subtract_criteria,
)
from klaxon.operators.scan import Running, choose_span, previous_by_key, running_scan
from klaxon.operators.slots import (
    flags_from_slots,
    is_override_slot,
    shelving_kind,
    slot_column,
    slot_criteria,
    slot_log,
    with_flags,
)
from klaxon.session import checkpoint_root

AUTO = "auto"


def alarm_criteria(registered: DataFrame, active: DataFrame, override: DataFrame) -> DataFrame:
    """Per alarm name seen in any log: slot status, flags, `exists` and `state`."""
    return slot_criteria(slot_log(registered, active, override))


def existing_criteria(registered, active, override) -> DataFrame:
    """Criteria of the alarms that exist now: registered, active, or ever overridden."""
    return alarm_criteria(registered, active, override).where(F.col("exists"))


def effective_state(registered: DataFrame, active: DataFrame, override: DataFrame) -> DataFrame:
    """(name, state) for every existing alarm."""
    return existing_criteria(registered, active, override).select("name", "state")


def state_audit(registered, active, override) -> DataFrame:
    """Every existing alarm's ten flags next to the state they resolve to."""
    return existing_criteria(registered, active, override).select("name", *S.FLAGS, "state")


def named_criteria(registered, active, override) -> DataFrame:
    """The merged criteria record of each existing alarm, carrying its own name."""
    c = existing_criteria(registered, active, override)
    rec = criteria_struct(F.col("name"), {f: F.col(f) for f in S.FLAGS})
    return c.select("name", rec.alias("c")).select("name", F.col("c.name").alias("criteria_name"), *[F.col(f"c.{f}") for f in S.FLAGS])


def _component_records(c: DataFrame) -> DataFrame:
    """The up to three criteria records an alarm has: from its registration log
    entry, its activation log entry and its override keys (null when it has none)."""
    none = {}
    reg = F.when(F.col(slot_column(S.REGISTERED_SLOT)).isNotNull(),
                 criteria_struct(F.col("name"), {**none, "registered": F.col("registered")}))
    act = F.when(F.col(slot_column(S.ACTIVE_SLOT)).isNotNull(),
                 criteria_struct(F.col("name"), {"active": F.col("active")}))
    ov = F.when(F.col("ever_overridden"),
                criteria_struct(F.col("name"), {f: F.col(f) for f in S.OVERRIDE_FLAGS}))
    return c.select("*", reg.alias("reg_record"), act.alias("act_record"), ov.alias("ov_record"))


def merged_criteria(registered, active, override) -> DataFrame:
    """(name, bits): each existing alarm's three criteria records ORed together."""
    c = _component_records(existing_criteria(registered, active, override))
    merged = merge_criteria(merge_criteria(F.col("reg_record"), F.col("act_record")), F.col("ov_record"))
    return c.select("name", criteria_bits(merged).alias("bits"))


def subtracted_criteria(registered, active, override) -> DataFrame:
    """(name, bits, state): the merged criteria with the override criteria cleared,
    and the state the alarm would have without its overrides."""
    c = _component_records(existing_criteria(registered, active, override))
    merged = merge_criteria(merge_criteria(F.col("reg_record"), F.col("act_record")), F.col("ov_record"))
    # An alarm whose overrides were all removed subtracts an all-false record.
    ov = F.coalesce(F.col("ov_record"), criteria_struct(F.lit(None).cast("string"), {}))
    bits = criteria_bits(subtract_criteria(merged, ov))
    return c.select("name", bits.alias("bits")).withColumn("state", state_of_bits(F.col("bits")))


def state_by_bits(registered, active, override) -> DataFrame:
    """(bits, state, alarms): each flag combination held by existing alarms."""
    c = existing_criteria(registered, active, override).select(flags_to_bits().alias("bits"))
    return c.groupBy("bits").agg(F.count(F.lit(1)).alias("alarms")).select(
        "bits", state_of_bits(F.col("bits")).alias("state"), "alarms"
    )


def state_truth_table(registered, active, override) -> DataFrame:
    """Per state: how many of the 1,024 flag combinations resolve to it (`possible`),
    how many distinct combinations existing alarms hold (`seen`) and how many
    alarms are in it. The combination table is 1,024 rows by construction, so it is
    broadcast."""
    spark = registered.sparkSession
    combos = spark.range(1 << len(S.FLAGS)).select(state_of_bits(F.col("id").cast("int")).alias("state"))
    possible = combos.groupBy("state").agg(F.count(F.lit(1)).alias("possible"))
    held = state_by_bits(registered, active, override).groupBy("state").agg(
        F.count(F.lit(1)).alias("seen"), F.sum("alarms").alias("alarms")
    )
    return (
        possible.join(held, "state", "left")
        .select(
            "state",
            "possible",
            F.coalesce(F.col("seen"), F.lit(0)).cast("bigint").alias("seen"),
            F.coalesce(F.col("alarms"), F.lit(0)).cast("bigint").alias("alarms"),
        )
    )


def formatted_criteria(registered, active, override) -> DataFrame:
    """(name, line): `[name,<ten flags>,state]` for every existing alarm."""
    c = existing_criteria(registered, active, override)
    return c.select("name", format_criteria(F.col("name"), {f: F.col(f) for f in S.FLAGS}, F.col("state")).alias("line"))


def _up_to(df: DataFrame, seq_bound=None, ts_bound=None) -> DataFrame:
    if seq_bound is not None:
        df = df.where(F.col("seq") <= F.lit(seq_bound))
    if ts_bound is not None:
        df = df.where(F.col("ts") <= F.lit(ts_bound))
    return df


def state_at_seq(registered, active, override, seq_bound: int) -> DataFrame:
    """effective_state over the records with seq <= seq_bound. The bound is a plain
    filter, so it reaches the Parquet scan as a pushed filter."""
    return effective_state(*[_up_to(d, seq_bound=seq_bound) for d in (registered, active, override)])


def state_at_time(registered, active, override, ts_bound) -> DataFrame:
    """effective_state over the records stamped no later than ts_bound; among those
    the order is still by seq, so a late record still wins."""
    return effective_state(*[_up_to(d, ts_bound=ts_bound) for d in (registered, active, override)])


# ---------------------------------------------------------------------------
# History


def _history_inputs(slots: DataFrame) -> DataFrame:
    live = ~F.col("deleted")
    cols = [F.when(F.col("slot") == F.lit(s), live).alias(f"in_{s}") for s in S.SLOTS]
    cols.append(F.when(F.col("slot") == F.lit("Shelved"), shelving_kind(F.col("deleted"), F.col("oneshot"))).alias("in_kind"))
    cols.append(F.when(is_override_slot(F.col("slot")) & live, F.lit(True)).alias("in_ov"))
    return slots.select("*", *cols)


def slot_history(
    slots: DataFrame,
    span: int | str | None = AUTO,
    order: str = "seq",
    tiebreak: tuple | list = (),
    drop_copies: tuple | list = (),
) -> DataFrame:
    """Running criteria after every distinct slot record: the slot columns, flags,
    `exists`, `state`, and `silent` for an override tombstone of a key that was not
    set just before it (such a record changes nothing and is not emitted).

    `slots` must have `order` (with `tiebreak`) unique per name, except for copies
    of one record, which must be equal in the `drop_copies` columns and yield one
    row."""
    if span == AUTO:
        span = choose_span(slots, order)
    aggs = [Running(slot_column(s), "last", f"in_{s}") for s in S.SLOTS]
    aggs += [Running(f"before_{s}", "last", f"in_{s}", exclusive=True) for s in S.SLOTS]
    aggs += [Running("shelved_kind", "last", "in_kind"), Running("ever_overridden", "or", "in_ov")]
    aggs += [Running("kind_before", "last", "in_kind", exclusive=True), Running("overridden_before", "or", "in_ov", exclusive=True)]
    run = running_scan(_history_inputs(slots), ["name"], order, aggs, span, tiebreak=tiebreak, drop_copies=drop_copies)
    before_own = None
    for s in S.OVERRIDE_TYPES:
        cond = F.col("slot") == F.lit(s)
        before_own = F.when(cond, F.col(f"before_{s}")) if before_own is None else before_own.when(cond, F.col(f"before_{s}"))
    silent = is_override_slot(F.col("slot")) & F.col("deleted") & ~F.coalesce(before_own, F.lit(False))
    return with_flags(run.withColumn("silent", silent))


# The columns of a slot record beyond name and seq; copies are equal in all of them.
SLOT_RECORD = ("slot", "deleted", "oneshot")


def distinct_slot_log(registered, active, override, extra=()) -> DataFrame:
    """The slot log with redelivered copies removed (a hash aggregate, so copies are
    also collapsed on the map side)."""
    return slot_log(registered, active, override, extra).distinct()


def history_span(registered, active, override) -> int | None:
    """The scan bucket width for the history of these logs. Anything derived from
    the history has no more rows over the same seq range, so it can reuse the width
    instead of computing the history once more just to measure it."""
    return choose_span(slot_log(registered, active, override), "seq")


def state_history(registered, active, override, span: int | str | None = AUTO) -> DataFrame:
    """(name, seq, state) after every record, in seq order per alarm; null state is
    an output tombstone. Silent override tombstones yield no row."""
    if span == AUTO:
        span = history_span(registered, active, override)
    # Copies are dropped inside the scan's window, so the slot log is shuffled once.
    h = slot_history(slot_log(registered, active, override), span, drop_copies=SLOT_RECORD)
    return h.where(~F.col("silent")).select("name", "seq", "state")


def history_steps(registered, active, override, span: int | str | None = AUTO) -> DataFrame:
    """The state history with what held before each row: (name, seq, registered, active, exists, state),
    `prev_registered`, `prev_active`, `prev_state`, and `prev_exists`, whether there is a previous row.

    A silent tombstone changes no flag, so what held before a record is what the previous row of the
    history has. The scan that computes the history knows it, and no second one is needed."""
    if span == AUTO:
        span = history_span(registered, active, override)
    h = slot_history(slot_log(registered, active, override), span, drop_copies=SLOT_RECORD).where(~F.col("silent"))
    before = {s: F.col(f"before_{s}") for s in S.SLOTS}
    flags = flags_from_slots(before, F.col("kind_before"), F.col("overridden_before"))
    # Registrations and activations always yield a row, and so does a live override.
    seen = before[S.REGISTERED_SLOT].isNotNull() | before[S.ACTIVE_SLOT].isNotNull() | F.coalesce("overridden_before", F.lit(False))
    return h.select(
        "name", "seq", "registered", "active", "exists", "state", flags["registered"].alias("prev_registered"), flags["active"].alias("prev_active"),
        F.when(flags["exists"], compute_state(flags)).alias("prev_state"), seen.alias("prev_exists"),
    )


def _with_previous(history: DataFrame, span: int | str | None) -> DataFrame:
    """A history with `prev_state` and `prev_exists`; one that has them already stays as it is."""
    if "prev_state" in history.columns:
        return history
    span = choose_span(history, "seq") if span == AUTO else span
    return previous_by_key(history, ["name"], "seq", ["state"], span=span)


def _changed() -> Column:
    return ~F.col("prev_exists") | ~F.col("prev_state").eqNullSafe(F.col("state"))


def state_changes(history: DataFrame, span: int | str | None = AUTO) -> DataFrame:
    """(name, seq, previous_state, state): each alarm's first history row and every
    row whose state differs from the previous row's; a null state counts as a value."""
    return _with_previous(history, span).where(_changed()).select("name", "seq", F.col("prev_state").alias("previous_state"), "state")


def state_transition_counts(changes: DataFrame) -> DataFrame:
    """(previous_state, state, changes) over the rows of state_changes."""
    return changes.groupBy("previous_state", "state").agg(F.count(F.lit(1)).alias("changes"))


def deleted_alarms(history: DataFrame) -> DataFrame:
    """(name, deleted_seq, last_state) for alarms whose last history row is a
    tombstone; last_state is the last non-null state before it."""
    agg = history.groupBy("name").agg(
        F.max_by(F.struct(F.col("state").alias("state")), F.col("seq")).alias("last"),
        F.max("seq").alias("deleted_seq"),
        F.max_by(F.col("state"), F.when(F.col("state").isNotNull(), F.col("seq"))).alias("last_state"),
    )
    return agg.where(F.col("last.state").isNull()).select("name", "deleted_seq", "last_state")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables).

# The state precedence as a CASE over the flag columns.
STATE_CASE_SQL = """CASE
    WHEN disabled AND active THEN 'Disabled'
    WHEN disabled THEN 'NormalDisabled'
    WHEN filtered AND active THEN 'Filtered'
    WHEN filtered THEN 'NormalFiltered'
    WHEN masked AND active THEN 'Masked'
    WHEN oneshot_shelved AND active THEN 'OneShotShelved'
    WHEN continuous_shelved AND active THEN 'ContinuousShelved'
    WHEN continuous_shelved THEN 'NormalContinuousShelved'
    WHEN on_delayed AND active THEN 'OnDelayed'
    WHEN latched AND active THEN 'Latched'
    WHEN latched THEN 'NormalLatched'
    WHEN off_delayed AND NOT active THEN 'OffDelayed'
    WHEN active THEN 'Active'
    ELSE 'Normal' END"""


def _slots_sql(registered: str, active: str, override: str) -> str:
    """The distinct slot log of three typed logs given as table expressions."""
    return f"""SELECT DISTINCT name, 'Registered' AS slot, seq, value IS NULL AS deleted, NULL::BOOLEAN AS oneshot
    FROM {registered} WHERE name IS NOT NULL
    UNION ALL
    SELECT DISTINCT name, 'Active', seq, value IS NULL, NULL::BOOLEAN FROM {active} WHERE name IS NOT NULL
    UNION ALL
    SELECT DISTINCT name, type, seq, value IS NULL,
        CASE WHEN type = 'Shelved' AND value IS NOT NULL AND value.msg_type = 'ShelvedAlarm' THEN value.oneshot END
    FROM {override} WHERE name IS NOT NULL"""


def _flag_sql(prefix: str = "") -> str:
    def f(slot, extra=""):
        return f"coalesce(bool_or({prefix}slot = '{slot}' AND NOT deleted{extra}), false)"

    return f"""{f('Registered')} AS registered, {f('Active')} AS active, {f('OffDelayed')} AS off_delayed,
        {f('Latched')} AS latched, {f('Shelved', ' AND oneshot = false')} AS continuous_shelved,
        {f('Shelved', ' AND oneshot = true')} AS oneshot_shelved, {f('OnDelayed')} AS on_delayed,
        {f('Masked')} AS masked, {f('Filtered')} AS filtered, {f('Disabled')} AS disabled"""


def criteria_sql(slots: str) -> str:
    """A `criteria` CTE chain over a slot-log query: flags of each slot's latest
    record, existence and state."""
    return f"""
WITH slots AS ({slots}),
cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name, slot ORDER BY seq DESC) AS rn FROM slots)
    WHERE rn = 1
),
crit AS (
    SELECT name, {_flag_sql()},
        coalesce(bool_or(slot NOT IN ('Registered', 'Active') AND NOT deleted), false) AS overridden_now
    FROM cur GROUP BY name
),
ever AS (
    SELECT name, bool_or(slot NOT IN ('Registered', 'Active') AND NOT deleted) AS ever_overridden
    FROM slots GROUP BY name
),
criteria AS (
    SELECT crit.*, ever.ever_overridden,
        (registered OR active OR ever.ever_overridden) AS exists_now,
        {STATE_CASE_SQL} AS state
    FROM crit JOIN ever USING (name)
)
"""


SLOT_LOG_SQL = _slots_sql("registered_log", "active_log", "override_log")

CRITERIA_SQL = criteria_sql(SLOT_LOG_SQL)

EFFECTIVE_STATE_SQL = CRITERIA_SQL + "SELECT name, state FROM criteria WHERE exists_now"

_FLAG_LIST_SQL = """registered, active, off_delayed, latched, continuous_shelved, oneshot_shelved, on_delayed,
    masked, filtered, disabled"""

STATE_AUDIT_SQL = CRITERIA_SQL + f"SELECT name, {_FLAG_LIST_SQL}, state FROM criteria WHERE exists_now"

JOIN_OVERRIDES_SQL = CRITERIA_SQL + f"SELECT name, {_FLAG_LIST_SQL} FROM criteria WHERE exists_now"

NAMED_CRITERIA_SQL = CRITERIA_SQL + f"SELECT name, name AS criteria_name, {_FLAG_LIST_SQL} FROM criteria WHERE exists_now"

_BITS_SQL = """(registered::INT + 2 * active::INT + 4 * off_delayed::INT + 8 * latched::INT
    + 16 * continuous_shelved::INT + 32 * oneshot_shelved::INT + 64 * on_delayed::INT + 128 * masked::INT
    + 256 * filtered::INT + 512 * disabled::INT)"""

MERGE_CRITERIA_SQL = CRITERIA_SQL + f"SELECT name, {_BITS_SQL}::INT AS bits FROM criteria WHERE exists_now"

SUBTRACT_CRITERIA_SQL = CRITERIA_SQL + """SELECT name, (registered::INT + 2 * active::INT)::INT AS bits,
    CASE WHEN active THEN 'Active' ELSE 'Normal' END AS state FROM criteria WHERE exists_now"""

COMPUTE_STATE_SQL = CRITERIA_SQL + f"""SELECT {_BITS_SQL}::INT AS bits, any_value(state) AS state, count(*) AS alarms
    FROM criteria WHERE exists_now GROUP BY 1"""

# All 1,024 combinations: bit k of `id` is the k-th flag.
STATE_TRUTH_TABLE_SQL = CRITERIA_SQL + f""", held AS (
    SELECT {_BITS_SQL}::INT AS bits, state FROM criteria WHERE exists_now
), combos AS (
    SELECT (id & 1) > 0 AS registered, (id & 2) > 0 AS active, (id & 4) > 0 AS off_delayed, (id & 8) > 0 AS latched,
        (id & 16) > 0 AS continuous_shelved, (id & 32) > 0 AS oneshot_shelved, (id & 64) > 0 AS on_delayed,
        (id & 128) > 0 AS masked, (id & 256) > 0 AS filtered, (id & 512) > 0 AS disabled
    FROM (SELECT range AS id FROM range(1024))
), possible AS (SELECT {STATE_CASE_SQL} AS state, count(*) AS possible FROM combos GROUP BY 1),
seen AS (SELECT state, count(DISTINCT bits) AS seen, count(*) AS alarms FROM held GROUP BY state)
SELECT p.state, p.possible, coalesce(s.seen, 0) AS seen, coalesce(s.alarms, 0) AS alarms
FROM possible p LEFT JOIN seen s USING (state)"""

FORMAT_CRITERIA_SQL = CRITERIA_SQL + """SELECT name, '[' || name || ',' || concat_ws(',',
    registered::VARCHAR, active::VARCHAR, off_delayed::VARCHAR, latched::VARCHAR, continuous_shelved::VARCHAR,
    oneshot_shelved::VARCHAR, on_delayed::VARCHAR, masked::VARCHAR, filtered::VARCHAR, disabled::VARCHAR)
    || ',' || state || ']' AS line FROM criteria WHERE exists_now"""

STATE_SUMMARY_SQL = CRITERIA_SQL + "SELECT state, count(*) AS alarms FROM criteria WHERE exists_now GROUP BY state"

UNREGISTERED_ALARMS_SQL = CRITERIA_SQL + """SELECT name, state, active, overridden_now AS overridden
    FROM criteria WHERE exists_now AND NOT registered"""


def _compacted_sql(table: str, keys: str) -> str:
    return f"""(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY seq DESC) AS rn
        FROM {table} WHERE name IS NOT NULL) WHERE rn = 1)"""


COMPACTED_EFFECTIVE_STATE_SQL = criteria_sql(
    _slots_sql(
        _compacted_sql("registered_log", "name"),
        _compacted_sql("active_log", "name"),
        _compacted_sql("override_log", "name, type"),
    )
) + "SELECT name, state FROM criteria WHERE exists_now"

# The state after every record: for each record r of an alarm, the latest record
# of each slot with seq <= r.seq, by a self join. Quadratic per alarm, so only for
# small test inputs.
STATE_HISTORY_SQL = f"""
WITH slots AS ({SLOT_LOG_SQL}),
prev AS (
    SELECT *, lag(deleted) OVER (PARTITION BY name, slot ORDER BY seq) AS prev_deleted FROM slots
),
emitted AS (
    SELECT name, seq FROM prev
    WHERE NOT (slot NOT IN ('Registered', 'Active') AND deleted AND (prev_deleted IS NULL OR prev_deleted))
),
pairs AS (
    SELECT e.name, e.seq AS at_seq, s.slot, s.seq, s.deleted, s.oneshot,
        row_number() OVER (PARTITION BY e.name, e.seq, s.slot ORDER BY s.seq DESC) AS rn
    FROM emitted e JOIN slots s ON s.name = e.name AND s.seq <= e.seq
),
crit AS (
    SELECT name, at_seq, {_flag_sql('rn = 1 AND ')},
        coalesce(bool_or(slot NOT IN ('Registered', 'Active') AND NOT deleted), false) AS ever_overridden
    FROM pairs GROUP BY name, at_seq
)
SELECT name, at_seq AS seq,
    CASE WHEN registered OR active OR ever_overridden THEN {STATE_CASE_SQL} END AS state
FROM crit
"""

STATE_CHANGES_SQL = f"""WITH h AS ({STATE_HISTORY_SQL}),
p AS (SELECT *, lag(state) OVER w AS previous_state, row_number() OVER w AS pos
    FROM h WINDOW w AS (PARTITION BY name ORDER BY seq))
SELECT name, seq, previous_state, state FROM p WHERE pos = 1 OR state IS DISTINCT FROM previous_state"""

STATE_TRANSITION_COUNTS_SQL = f"""WITH c AS ({STATE_CHANGES_SQL})
SELECT previous_state, state, count(*) AS changes FROM c GROUP BY previous_state, state"""

DELETED_ALARMS_SQL = f"""WITH h AS ({STATE_HISTORY_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq DESC) AS back FROM h),
before AS (SELECT name, arg_max(state, seq) AS last_state FROM h WHERE state IS NOT NULL GROUP BY name)
SELECT r.name, r.seq AS deleted_seq, before.last_state
FROM r LEFT JOIN before USING (name) WHERE r.back = 1 AND r.state IS NULL"""

WRITE_STATE_LOG_SQL = f"""WITH h AS ({STATE_HISTORY_SQL})
SELECT encode(name) AS key, seq,
    CASE WHEN state IS NOT NULL THEN encode('{{"type":"' || state || '"}}') END AS value FROM h"""


def _named_union_sql(column: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {column} FROM {t} WHERE name IS NOT NULL" for t in ("registered_log", "active_log", "override_log")
    )


# The default replay points: the middle of the seq range and of the ts range of the
# named records of the three logs.
MID_SEQ_SQL = f"(SELECT (min(seq) + max(seq)) // 2 FROM ({_named_union_sql('seq')}))"
MID_TS_SQL = f"(SELECT min(ts) + (max(ts) - min(ts)) / 2 FROM ({_named_union_sql('ts')}))"


def _bounded_state_sql(condition: str) -> str:
    return criteria_sql(
        _slots_sql(*[f"(SELECT * FROM {t} WHERE {condition})" for t in ("registered_log", "active_log", "override_log")])
    ) + "SELECT name, state FROM criteria WHERE exists_now"


STATE_AT_SEQ_SQL = _bounded_state_sql(f"seq <= {MID_SEQ_SQL}")
STATE_AT_TIME_SQL = _bounded_state_sql(f"ts <= {MID_TS_SQL}")


def state_durations(history: DataFrame, span: int | str | None = AUTO) -> DataFrame:
    """(name, state, stays, records, positions, current) per alarm and state it has
    held: the number of separate stays in the state, the history rows in it, the log
    positions it lasted (from each row's seq to the next row's; the open stay counts
    up to the alarm's last row), and whether the alarm is in it now. Rows with a
    null state (the alarm did not exist) are left out."""
    h = _with_previous(history, span)
    # A stay lasts from the change into the state to the change out of it; the open one to the last row.
    # As decimals, since positions are summed before they are subtracted.
    seq = F.col("seq").cast("decimal(20,0)")
    row = F.struct("state", F.lit(1).alias("records"), _changed().cast("int").alias("starts"), F.when(_changed(), -seq).alias("positions"), F.col("seq").alias("last"))
    left = F.struct(F.col("prev_state").alias("state"), F.lit(0).alias("records"), F.lit(0).alias("starts"), seq.alias("positions"), F.lit(None).cast("long").alias("last"))
    moves = h.select("name", F.inline(F.when(_changed() & F.col("prev_exists"), F.array(row, left)).otherwise(F.array(row))))
    held = moves.groupBy("name", "state").agg(*[F.sum(c).alias(c) for c in ("starts", "records", "positions")], F.max("last").alias("last"))
    # An alarm has a row for each state here, so these windows are small.
    held = held.withColumn("end", F.max("last").over(Window.partitionBy("name"))).where("state is not null")
    current = F.col("last") == F.col("end")
    positions = F.coalesce("positions", F.lit(0)) + F.when(current, F.col("end")).otherwise(0)
    return held.select("name", "state", F.col("starts").alias("stays"), "records", positions.cast("bigint").alias("positions"), current.alias("current"))


def override_type_flags(override_type: str) -> list[str]:
    """The criteria flags an override type sets."""
    if override_type == "Shelved":
        return ["oneshot_shelved", "continuous_shelved"]
    return [f for f, s in S.FLAG_SLOT.items() if s == override_type]


def override_effect(registered, active, override) -> DataFrame:
    """(type, alarms, changed) per override type: how many existing alarms have a
    flag of that type set, and how many of them would resolve to a different state
    without it - the overrides that actually hide or alter annunciation. One global
    aggregate, combined map-side; seven rows, zeros included."""
    c = existing_criteria(registered, active, override)
    flags = {f: F.col(f) for f in S.FLAGS}
    aggs, rows = [], []
    for i, t in enumerate(S.OVERRIDE_TYPES):
        own = override_type_flags(t)
        set_flags = [F.coalesce(F.col(f), F.lit(False)) for f in own]
        on = F.greatest(*set_flags) if len(set_flags) > 1 else set_flags[0]
        without = compute_state({**flags, **{f: F.lit(False) for f in own}})
        aggs.append(F.count(F.when(on, F.lit(1))).alias(f"a{i}"))
        aggs.append(F.count(F.when(on & (without != F.col("state")), F.lit(1))).alias(f"c{i}"))
        rows.append(F.struct(F.lit(t).alias("type"), F.col(f"a{i}").alias("alarms"), F.col(f"c{i}").alias("changed")))
    return c.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def flagged_history(registered, active, override, span: int | str | None = AUTO) -> DataFrame:
    """(name, seq, registered, active, exists, state) after every emitted record."""
    return history_steps(registered, active, override, span).select("name", "seq", "registered", "active", "exists", "state")


def registration_gaps(flagged: DataFrame, span: int | None = None) -> DataFrame:
    """(name, start_seq, end_seq, records, active_in_gap): each maximal run of an
    alarm's history rows in which it exists (active or overridden) while not
    registered. `end_seq` is the seq of the first row after the run (registered
    again, or gone); null while the gap is still open.

    Rows of a gap and the one after it are grouped by the last start of a gap, so only these are scanned."""
    gap = F.col("exists") & ~F.col("registered")
    if "prev_registered" in flagged.columns:
        # Before its first row an alarm has no state.
        g = flagged.select("name", "seq", "active", gap.alias("gap"), (F.col("prev_state").isNotNull() & ~F.col("prev_registered")).alias("prev_gap"))
    else:
        g = previous_by_key(flagged.select("name", "seq", "active", gap.alias("gap")), ["name"], "seq", ["gap"], span=span)
    before = F.coalesce("prev_gap", F.lit(False))
    g = g.where(F.col("gap") | before).select("name", "seq", "active", "gap", F.when(~before, F.col("seq")).alias("start_in"))
    if span is not None:
        # A scan over buckets reads its input twice.
        checkpoint_root(flagged.sparkSession)
        g = g.checkpoint()
    g = running_scan(g, ["name"], "seq", [Running("start_seq", "last", "start_in")], span)
    return g.groupBy("name", "start_seq").agg(
        F.min(F.when(~F.col("gap"), F.col("seq"))).alias("end_seq"),
        F.count(F.when(F.col("gap"), 1)).alias("records"),
        F.bool_or(F.col("gap") & F.col("active")).alias("active_in_gap"),
    )


def _override_effect_sql(override_type: str) -> str:
    own = override_type_flags(override_type)
    cleared = ", ".join(f"FALSE AS {f}" for f in own)
    on = " OR ".join(own)
    return f"""SELECT '{override_type}' AS type, count(*) FILTER (WHERE own_on) AS alarms,
    count(*) FILTER (WHERE own_on AND state_without <> state) AS changed
FROM (SELECT *, {STATE_CASE_SQL} AS state_without
      FROM (SELECT * REPLACE ({cleared}), ({on}) AS own_on FROM criteria WHERE exists_now))"""


# Per override type, the state each existing alarm would have with that type's
# flags cleared, compared with its state.
OVERRIDE_EFFECT_SQL = CRITERIA_SQL + "\nUNION ALL\n".join(_override_effect_sql(t) for t in S.OVERRIDE_TYPES)

# Per alarm and state: stays, history rows, positions to the next row, and whether
# the last row is in it.
STATE_DURATIONS_SQL = f"""WITH h AS ({STATE_HISTORY_SQL}),
w AS (
    SELECT *, lead(seq) OVER (PARTITION BY name ORDER BY seq) AS next_seq,
        lag(state) OVER (PARTITION BY name ORDER BY seq) AS prev_state,
        row_number() OVER (PARTITION BY name ORDER BY seq) AS rn
    FROM h
)
SELECT name, state,
    count(*) FILTER (WHERE rn = 1 OR prev_state IS DISTINCT FROM state)::BIGINT AS stays,
    count(*)::BIGINT AS records,
    coalesce(sum(next_seq - seq), 0)::BIGINT AS positions,
    bool_or(next_seq IS NULL) AS current
FROM w WHERE state IS NOT NULL GROUP BY name, state"""
