"""The override records that registrations and one-shot shelvings call for.

Operators set and remove overrides by hand. Three kinds follow from the logs alone, and are derived here
for the whole history: a latching alarm latches when it comes on, an alarm is masked while its masking alarm
is active, and a one-shot shelving ends when its alarm clears."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from klaxon.operators.changelog import named
from klaxon.operators.scan import Running, choose_span, next_by_key, previous_by_key, running_scan
from klaxon.operators.slots import shelving_oneshot
from klaxon.plans.state import AUTO
from klaxon.session import written

AUTOMATIC_OVERRIDES_SQL = """WITH
records AS (SELECT DISTINCT name, seq, value IS NOT NULL AS live FROM active_log WHERE name IS NOT NULL),
turns AS (
    SELECT * FROM (SELECT *, coalesce(lag(live) OVER (PARTITION BY name ORDER BY seq), false) AS before FROM records)
    WHERE live <> before
),
registrations AS (SELECT DISTINCT name, seq, value.latching AS latching, value.maskedby AS maskedby FROM registered_log WHERE name IS NOT NULL),
shelvings AS (
    SELECT *, lead(seq) OVER (PARTITION BY name ORDER BY seq) AS until
    FROM (SELECT DISTINCT name, seq, coalesce(value.msg_type = 'ShelvedAlarm' AND value.oneshot, false) AS once FROM override_log
        WHERE type = 'Shelved' AND name IS NOT NULL)
),
ended AS (
    SELECT s.name, s.until, min(t.seq) AS seq FROM shelvings s JOIN turns t ON t.name = s.name AND t.seq > s.seq AND NOT t.live
    WHERE s.once GROUP BY s.name, s.seq, s.until
),
moments AS (
    SELECT name, seq FROM registrations
    UNION SELECT r.name, t.seq FROM registrations r JOIN turns t ON t.name = r.maskedby
),
named AS (SELECT m.name, m.seq, r.maskedby FROM moments m ASOF JOIN registrations r ON r.name = m.name AND r.seq <= m.seq),
masks AS (SELECT n.name, n.seq, coalesce(t.live, false) AS masked FROM named n ASOF LEFT JOIN turns t ON t.name = n.maskedby AND t.seq <= n.seq),
changes AS (SELECT *, coalesce(lag(masked) OVER (PARTITION BY name ORDER BY seq), false) AS before FROM masks)
SELECT t.name, 'Latched' AS type, t.seq, false AS removed
FROM turns t ASOF JOIN registrations r ON r.name = t.name AND r.seq <= t.seq WHERE t.live AND r.latching
UNION ALL SELECT name, 'Masked', seq, NOT masked FROM changes WHERE masked <> before
UNION ALL SELECT name, 'Shelved', seq, true FROM ended WHERE until IS NULL OR until > seq"""

#: Turns that one row lists before they become rows.
LISTED = 4096


def _turns(active: DataFrame, span) -> DataFrame:
    """(name, seq, on, number, last_clear): every change of an alarm between active and inactive,
    numbered from 1, so that odd numbers are activations, and the clear before it."""
    records = named(active).select("name", "seq", F.col("value").isNotNull().alias("on"))
    turns = previous_by_key(records, ["name"], "seq", ["on"], span=span, drop_copies=True)
    turns = turns.where(F.col("on") != F.coalesce("prev_on", F.lit(False))).select("name", "seq", "on")
    if span is not None:
        # The next scan reads its input twice.
        turns = written(turns, "turns")
    turns = turns.select("*", F.lit(1).alias("one"), F.when(~F.col("on"), F.col("seq")).alias("clear"))
    runs = [Running("number", "sum", "one"), Running("last_clear", "max", "clear", exclusive=True)]
    return running_scan(turns, ["name"], "seq", runs, span).drop("one", "clear")


def _latches_and_shelvings(registered: DataFrame, turns: DataFrame, override: DataFrame, span) -> DataFrame:
    """Latches set when an alarm comes on, and one-shot shelvings removed when it clears."""
    registrations = named(registered).select("name", "seq", F.struct("value.latching").alias("registration"))
    once = shelving_oneshot(F.col("type"), F.col("value"))
    shelvings = named(override).where("type = 'Shelved'").select("name", "seq", F.struct("seq", once.alias("once")).alias("shelving"))
    rows = turns.select("name", "seq", "on", "last_clear")
    for others in (registrations, shelvings):
        rows = rows.unionByName(others, allowMissingColumns=True)
    runs = [Running("current", "last", "registration"), Running("shelved", "last", "shelving")]
    rows = running_scan(rows, ["name"], "seq", runs, span)
    latched = F.col("on") & F.col("current.latching")
    # Only the first clear after a shelving ends it.
    ended = ~F.col("on") & F.col("shelved.once") & (F.col("last_clear").isNull() | (F.col("last_clear") < F.col("shelved.seq")))
    return rows.where(latched | ended).select("name", F.when(F.col("on"), "Latched").otherwise("Shelved").alias("type"), "seq", (~F.col("on")).alias("removed"))


def _active(number: Column) -> Column:
    return number % 2 == 1


def _masks(registered: DataFrame, turns: DataFrame, span) -> DataFrame:
    """Masks set and removed as registrations or their masking alarms change.

    The turns of a masking alarm are numbered, so a registration needs only the numbers at its start and
    end to name those that fall into its time. They are then joined by number: each pair is a row of the
    result, however many registrations name an alarm and however often that comes on."""
    versions = named(registered).select("name", "seq", F.col("value.maskedby").alias("maskedby"))
    versions = next_by_key(versions, ["name"], "seq", ["seq"], span=span, drop_copies=True).where("maskedby is not null")
    version = F.struct("name", F.col("seq").alias("start"), F.col("next_seq").alias("end")).alias("version")
    ends = F.explode(F.filter(F.array("seq", "next_seq"), lambda x: x.isNotNull())).alias("seq")
    moments = versions.select("maskedby", version, ends)
    counted = moments.unionByName(turns.select(F.col("name").alias("maskedby"), "seq", "number"), allowMissingColumns=True)
    # One registration may end where the next one starts.
    counted = running_scan(counted, ["maskedby"], "seq", [Running("turned", "max", "number")], span).where("version is not null")
    counted = counted.select("maskedby", "version", "seq", F.coalesce("turned", F.lit(0)).alias("turned"))
    counted = written(counted, "counted-turns")

    begins = F.col("seq") == F.col("version.start")
    changes = counted.groupBy("version.name", "seq").agg(*[F.coalesce(F.bool_or(F.when(x, _active(F.col("turned")))), F.lit(False)).alias(k) for k, x in (("after", begins), ("before", ~begins))])
    changed = changes.where("after != before").select("name", "seq", F.col("before").alias("removed"))

    totals = turns.groupBy(F.col("name").alias("maskedby")).agg(F.max("number").alias("total"))
    times = counted.groupBy("maskedby", "version").agg(F.min("turned").alias("first"), F.max("turned").alias("last")).join(totals, "maskedby")
    times = times.select("maskedby", "version.name", (F.col("first") + 1).alias("first"), F.when(F.col("version.end").isNull(), F.col("total")).otherwise(F.col("last")).alias("last"))
    parts = times.where("first <= last").select("maskedby", "name", "last", F.explode(F.sequence("first", "last", F.lit(LISTED).cast("long"))).alias("part"))
    numbers = parts.select("maskedby", "name", F.explode(F.sequence("part", F.least("last", F.col("part") + LISTED - 1))).alias("number"))
    turned = numbers.join(turns.select(F.col("name").alias("maskedby"), "number", "seq"), ["maskedby", "number"])
    masks = changed.unionByName(turned.select("name", "seq", (~_active(F.col("number"))).alias("removed")))
    return masks.select("name", F.lit("Masked").alias("type"), "seq", "removed")


def automatic_overrides(registered: DataFrame, active: DataFrame, override: DataFrame, span=AUTO) -> DataFrame:
    """(name, type, seq, removed): every override to set or remove, with the position of the record
    that calls for it. `registered` needs the payload fields `latching` and `maskedby`."""
    if span == AUTO:
        span = choose_span(active.select("seq").unionByName(registered.select("seq")), "seq")
    turns = written(_turns(active, span), "numbered-turns")
    return _latches_and_shelvings(registered, turns, override, span).unionByName(_masks(registered, turns, span))


def override_records(overrides: DataFrame) -> DataFrame:
    """(key, seq, value) for the override topic: the key is `{"name":...,"type":...}`, the value
    `{"msg_type":...}`, or null where the override is removed."""
    value = F.when(~F.col("removed"), F.to_json(F.struct(F.concat("type", F.lit("Alarm")).alias("msg_type"))))
    return overrides.select(F.encode(F.to_json(F.struct("name", "type")), "UTF-8").alias("key"), "seq", F.encode(value, "UTF-8").alias("value"))
