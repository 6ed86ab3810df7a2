"""The slot log and the per-alarm criteria it yields.

The three typed logs are unioned into one narrow *slot log* of
`(name, slot, seq, deleted, oneshot)`: `slot` is `Registered`, `Active` or the
override type. Because every criteria flag is owned by exactly one slot, an
alarm's criteria are the latest record of each of its nine slots, which one
`groupBy(name)` computes with `max_by(..., seq)` per slot. That single aggregate
replaces the two full outer joins and the override roll-up of a literal
translation: one hash exchange on `name`, partially aggregated on the map side,
so a hot alarm or a group of redelivered copies collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from klaxon import schemas as S
from klaxon.functions.criteria import compute_state
from klaxon.operators.changelog import named

SLOT_LOG_COLUMNS = ["name", "slot", "seq", "deleted", "oneshot"]

# Shelving kinds carried by the Shelved slot: removed, set with a payload that is no
# shelving (or has no oneshot), continuous, one-shot.
KIND_REMOVED, KIND_OTHER, KIND_CONTINUOUS, KIND_ONESHOT = 0, 1, 2, 3


def slot_column(slot: str) -> str:
    return f"set_{slot}"


def shelving_oneshot(slot: Column, value: Column) -> Column:
    """`value.oneshot` for a live Shelved record tagged `ShelvedAlarm`; else null."""
    return F.when(
        (slot == F.lit("Shelved")) & value.isNotNull() & (value["msg_type"] == F.lit(S.SHELVED_MSG_TYPE)),
        value["oneshot"],
    )


def registered_slots(registered: DataFrame, extra: list[str] = ()) -> DataFrame:
    return named(registered).select(
        "name", F.lit(S.REGISTERED_SLOT).alias("slot"), "seq", F.col("value").isNull().alias("deleted"),
        F.lit(None).cast("boolean").alias("oneshot"), *extra,
    )


def active_slots(active: DataFrame, extra: list[str] = ()) -> DataFrame:
    return named(active).select(
        "name", F.lit(S.ACTIVE_SLOT).alias("slot"), "seq", F.col("value").isNull().alias("deleted"),
        F.lit(None).cast("boolean").alias("oneshot"), *extra,
    )


def override_slots(override: DataFrame, extra: list[str] = ()) -> DataFrame:
    return named(override).select(
        "name", F.col("type").alias("slot"), "seq", F.col("value").isNull().alias("deleted"),
        shelving_oneshot(F.col("type"), F.col("value")).alias("oneshot"), *extra,
    )


def slot_log(registered: DataFrame, active: DataFrame, override: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Union the three logs into slot updates. Null-name records are dropped; copies
    are kept (every consumer is indifferent to them or removes them itself).
    `extra` names further common columns (e.g. `ts`) to carry along."""
    extra = list(extra)
    return (
        registered_slots(registered, extra)
        .unionByName(active_slots(active, extra))
        .unionByName(override_slots(override, extra))
    )


def is_override_slot(slot: Column) -> Column:
    return slot.isin(*S.OVERRIDE_TYPES)


def shelving_kind(deleted: Column, oneshot: Column) -> Column:
    return (
        F.when(deleted, F.lit(KIND_REMOVED))
        .when(oneshot == F.lit(True), F.lit(KIND_ONESHOT))
        .when(oneshot == F.lit(False), F.lit(KIND_CONTINUOUS))
        .otherwise(F.lit(KIND_OTHER))
    )


def flags_from_slots(
    slot_set: dict[str, Column], kind: Column, ever_overridden: Column | None = None
) -> dict[str, Column]:
    """Criteria flags (and `exists`) from the current set/unset status of each slot.

    `slot_set[s]` is true when slot s's latest record is live, false when it is a
    tombstone, null when the slot has no record; `kind` is the shelving kind of the
    Shelved slot's latest record."""
    fl = {f: F.coalesce(slot_set[s], F.lit(False)) for f, s in S.FLAG_SLOT.items()}
    fl["oneshot_shelved"] = F.coalesce(kind == F.lit(KIND_ONESHOT), F.lit(False))
    fl["continuous_shelved"] = F.coalesce(kind == F.lit(KIND_CONTINUOUS), F.lit(False))
    out = {f: fl[f] for f in S.FLAGS}
    if ever_overridden is not None:
        out["exists"] = out["registered"] | out["active"] | F.coalesce(ever_overridden, F.lit(False))
    return out


def slot_criteria(slots: DataFrame, keys: list[str] = ("name",)) -> DataFrame:
    """One row per key of the slot log with, for every slot, whether its latest
    record is live (`set_<slot>`, null without records), the shelving kind, whether
    any live override record was ever seen, the ten flags, `exists` and `state`
    (null when the alarm does not exist)."""
    keys = list(keys)
    live = ~F.col("deleted")
    seq = F.col("seq")
    aggs = [F.max_by(live, F.when(F.col("slot") == F.lit(s), seq)).alias(slot_column(s)) for s in S.SLOTS]
    aggs.append(
        F.max_by(shelving_kind(F.col("deleted"), F.col("oneshot")), F.when(F.col("slot") == F.lit("Shelved"), seq)).alias(
            "shelved_kind"
        )
    )
    aggs.append(F.bool_or(is_override_slot(F.col("slot")) & live).alias("ever_overridden"))
    agg = slots.groupBy(*keys).agg(*aggs)
    return with_flags(agg)


def with_flags(agg: DataFrame) -> DataFrame:
    """Add flags, `exists` and `state` to rows carrying `set_<slot>` columns,
    `shelved_kind` and `ever_overridden`."""
    fl = flags_from_slots({s: F.col(slot_column(s)) for s in S.SLOTS}, F.col("shelved_kind"), F.col("ever_overridden"))
    out = agg.select("*", *[fl[f].alias(f) for f in S.FLAGS], fl["exists"].alias("exists"))
    return out.withColumn("state", F.when(F.col("exists"), compute_state()))


def overridden_now() -> Column:
    """True when at least one of the alarm's override keys is set now, whatever its payload."""
    return F.coalesce(
        F.greatest(*[F.coalesce(F.col(slot_column(s)), F.lit(False)) for s in S.OVERRIDE_TYPES]), F.lit(False)
    )
