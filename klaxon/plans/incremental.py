"""Incremental maintenance of the state table: merge newer log records into a stored
table instead of recomputing it from the whole logs.

The stored table keeps, per alarm, what the state aggregate needs to continue: for
every slot the seq and status of its latest record, the shelving kind, and whether
a live override was ever seen, plus the resulting state. Merging is the aggregate's
own combine step - per slot the record with the greater seq wins, `ever_overridden`
is ORed - so applying a batch of records twice, or in pieces, gives the same table.
An alarm that ceases to exist keeps its row with a null state, so that its slots'
seqs still reject any older record that arrives later.

The functions return tables and leave it to the caller where to write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klaxon import schemas as S
from klaxon.operators.slots import is_override_slot, shelving_kind, slot_column, slot_log, with_flags

CARRIED = ["name", *[c for s in S.SLOTS for c in (f"seq_{s}", slot_column(s))], "shelved_kind", "ever_overridden"]


def _as_stored(slots: DataFrame) -> DataFrame:
    """Every record of a slot log as a row of the stored table that knows one slot."""
    mine = {s: F.col("slot") == F.lit(s) for s in S.SLOTS}
    return slots.select(
        "name",
        *[F.when(mine[s], F.col("seq")).alias(f"seq_{s}") for s in S.SLOTS],
        *[F.when(mine[s], ~F.col("deleted")).alias(slot_column(s)) for s in S.SLOTS],
        F.when(mine["Shelved"], shelving_kind(F.col("deleted"), F.col("oneshot"))).alias("shelved_kind"),
        (is_override_slot(F.col("slot")) & ~F.col("deleted")).alias("ever_overridden"),
    )


def merge(registered: DataFrame, active: DataFrame, override: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The stored table after these records; without a stored one, that of these records alone."""
    rows = _as_stored(slot_log(registered, active, override)).select(*CARRIED)
    if stored is not None:
        rows = rows.unionByName(stored.select(*CARRIED))
    latest = [F.max_by(slot_column(s), f"seq_{s}").alias(slot_column(s)) for s in S.SLOTS]
    seqs = [F.max(f"seq_{s}").alias(f"seq_{s}") for s in S.SLOTS]
    kind = F.max_by("shelved_kind", "seq_Shelved").alias("shelved_kind")
    merged = rows.groupBy("name").agg(*latest, *seqs, kind, F.bool_or("ever_overridden").alias("ever_overridden"))
    return with_flags(merged).select(*CARRIED, "state")


def stored_states(stored: DataFrame) -> DataFrame:
    """The state table: alarms of the stored table that exist."""
    return stored.where(F.col("state").isNotNull()).select("name", "state")
