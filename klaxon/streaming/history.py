"""One state row per record while the logs stream in.

`AlarmHistory` keeps what an alarm's earlier records left behind in Spark's own keyed state: for
every slot the seq of its last applied record and what that record set, and whether a live override was
ever seen. It is a handful of fields per alarm and never expires, so a standing override is never
forgotten. A micro-batch hands it the alarm's new records, which it applies in seq order.

A call of a stateful processor costs far more than a record, so alarms are handed over in GROUPS groups
by the hash of their name, and all records of a group are applied together, column by column. Spark also
hands rows over one by one, so many records of a group are packed into one row.

* A record below the seq of its slot's last applied record is late: it changes nothing but yields a
  row with the current state. A copy of the last applied record yields none.
* An override tombstone for a key that is not set yields no row.

One alarm's records of one micro-batch are sorted in one task, so `BATCH_BYTES` keeps these batches
small; the whole past of large logs is faster to read with the batch history."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from klaxon.functions.criteria import PRECEDENCE
from klaxon.operators.slots import KIND_CONTINUOUS, KIND_ONESHOT, KIND_REMOVED, shelving_kind
from klaxon.schemas import ACTIVE_SLOT, FLAG_SLOT, OVERRIDE_TYPES, REGISTERED_SLOT, SLOTS

#: Input bytes of a micro-batch of a table at most.
BATCH_BYTES = 256 << 20
#: Groups of alarms that share a state value. A checkpoint is bound to this number.
GROUPS = 512
#: Records that are packed, and rows that are returned, at a time.
PACK_ROWS = 1 << 19

ROWS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("previous_state", T.StringType()),
        T.StructField("has_previous", T.BooleanType()),
        T.StructField("late", T.BooleanType()),
    ]
)

#: The alarms of a group as an Arrow stream with their name, the last seq of each slot, and `held`.
CARRY = T.StructType([T.StructField("alarms", T.BinaryType())])

#: Records of one group as an Arrow stream with their name, seq, slot and kind.
PACKED = T.StructType([T.StructField("group", T.LongType()), T.StructField("records", T.BinaryType())])

#: The seq of a slot without records.
NEVER = np.iinfo(np.int64).min
IS_OVERRIDE = np.array([slot in OVERRIDE_TYPES for slot in SLOTS])
#: An alarm's slots as one number: two bits for the kind that each holds, one that tells whether it ever had
#: a live override, and one whether it has a row yet.
SHIFTS = 2 * np.arange(len(SLOTS))
OVERRIDDEN, EMITTED = 1 << 2 * len(SLOTS), 2 << 2 * len(SLOTS)


def state_of(held: dict[str, int], overridden: bool) -> str | None:
    """The state of an alarm whose slots hold these kinds; null if the alarm does not exist."""
    if not (held[REGISTERED_SLOT] or held[ACTIVE_SLOT] or overridden):
        return None
    flags = {flag for flag, slot in FLAG_SLOT.items() if held[slot]}
    flags |= {flag for flag, kind in (("oneshot_shelved", KIND_ONESHOT), ("continuous_shelved", KIND_CONTINUOUS)) if held["Shelved"] == kind}
    active = "active" in flags
    states = (if_active if active else if_not for flag, if_active, if_not in PRECEDENCE if flag in flags)
    return next(filter(None, states), "Active" if active else "Normal")


def grouped_slots(slots: DataFrame) -> DataFrame:
    """The slot log `(name, slot, seq, deleted, oneshot)` as `PackedAlarmHistory` takes it, to be grouped by `group`."""
    place = F.array_position(F.array(*map(F.lit, SLOTS)), F.col("slot")) - 1
    group = F.pmod(F.xxhash64("name"), F.lit(GROUPS))
    rows = slots.select(group.alias("group"), "name", "seq", place.alias("slot"), shelving_kind(F.col("deleted"), F.col("oneshot")).alias("kind"))
    return rows.mapInArrow(packed, PACKED)


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each group among every PACK_ROWS records or so."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= PACK_ROWS:
            yield _by_group(pa.Table.from_batches(held))
            held, rows = [], 0
    if rows:
        yield _by_group(pa.Table.from_batches(held))


def _by_group(records: pa.Table) -> pa.RecordBatch:
    records = records.take(np.argsort(records["group"].to_numpy(), kind="stable"))
    group, records = records["group"].to_numpy(), records.drop_columns("group")
    edges = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
    rows = [to_bytes(records.slice(i, j - i)) for i, j in zip(edges[:-1], edges[1:], strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(group[edges[:-1]]), pa.array(rows, pa.binary())], names=PACKED.names)


def to_bytes(table: pa.Table) -> bytes:
    """A table as a compressed Arrow stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class AlarmHistory(StatefulProcessor):
    """Applies records `(name, seq, slot, kind)` and returns the columns of ROWS."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.carry = handle.getValueState("carry", CARRY)
        self.states: dict[int, str | None] = {}

    def state(self, held: np.ndarray) -> np.ndarray:
        """The states of alarms by their slots as numbers."""
        numbers, place = np.unique(held & (EMITTED - 1), return_inverse=True)
        for x in numbers.tolist():
            if x not in self.states:
                self.states[x] = state_of({slot: x >> 2 * i & 3 for i, slot in enumerate(SLOTS)}, x >= OVERRIDDEN)
        return np.array([self.states[x] for x in numbers.tolist()], object)[place]

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        saved, new = self.carry.get(), pd.concat(list(rows), ignore_index=True)
        known = pa.ipc.open_stream(bytes(saved[0])).read_all() if saved else None
        alarm, names = pd.factorize(np.concatenate([known["name"].to_numpy(), new["name"].to_numpy(object)]) if known else new["name"].to_numpy(object))
        seqs, held = np.full((len(names), len(SLOTS)), NEVER), np.zeros(len(names), np.int64)
        if known:
            seqs[: len(known)] = np.stack([known[slot].to_numpy() for slot in SLOTS], axis=1)
            held[: len(known)] = known["held"].to_numpy()
            alarm = alarm[len(known) :]
        alarm, seq, held_then, held_before, late = applied(alarm, *(new[x].to_numpy(np.int64) for x in ("seq", "slot", "kind")), seqs, held)
        columns = {"name": pa.array(names, pa.string()), **{slot: seqs[:, i] for i, slot in enumerate(SLOTS)}, "held": held}
        self.carry.update((to_bytes(pa.table(columns)),))
        found = [names[alarm], seq, self.state(held_then), self.state(held_before), held_before >= EMITTED, late]
        yield pd.DataFrame(dict(zip(ROWS.names, found, strict=True)))

    def close(self) -> None:
        pass


class PackedAlarmHistory(AlarmHistory):
    """Applies the records of `grouped_slots`."""

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        records = pa.concat_tables(pa.ipc.open_stream(x).read_all() for part in rows for x in part["records"])
        for found in super().handleInputRows(key, iter([records.to_pandas()]), timerValues):
            for i in range(0, len(found), PACK_ROWS):
                yield found[i : i + PACK_ROWS]


def applied(alarm: np.ndarray, seq: np.ndarray, slot: np.ndarray, kind: np.ndarray, seqs: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, ...]:
    """Applies records to alarms, whose last `seqs` by slot and slots `held` are brought up to date. Returns
    `(alarm, seq, held, held before, late)` of the records that have a row, in order of alarm and seq."""
    if (slot < 0).any():
        raise ValueError("an override record has an unknown type")
    # Of records with equal seq the live ones come first.
    order = np.lexsort([(kind - 1) % 4, slot, seq, alarm])
    alarm, seq, slot, kind = alarm[order], seq[order], slot[order], kind[order]
    last = seqs[alarm, slot]
    late, copy = seq < last, seq == last
    copy[1:] |= ~late[1:] & (alarm[1:] == alarm[:-1]) & (seq[1:] == seq[:-1]) & (slot[1:] == slot[:-1])
    alarm, seq, slot, kind, late = (x[~copy] for x in (alarm, seq, slot, kind, late))
    row = np.arange(len(alarm))
    first = np.flatnonzero(np.diff(alarm, prepend=-1))
    start = np.repeat(first, np.diff(first, append=len(alarm)))

    def latest(chosen: np.ndarray) -> np.ndarray:
        """The last chosen record up to each; before `start` if its alarm has none here."""
        return np.maximum.accumulate(np.where(chosen, row, -1))

    before = held[alarm]
    then = before & (OVERRIDDEN | EMITTED)
    for i, shift in enumerate(SHIFTS):
        setter = latest(~late & (slot == i))
        then |= np.where(setter >= start, kind[setter], before >> shift & 3) << shift
    then |= np.where(latest(~late & IS_OVERRIDE[slot] & (kind != KIND_REMOVED)) >= start, OVERRIDDEN, 0)
    inside = row > start
    before[inside] = then[row[inside] - 1]
    silent = ~late & IS_OVERRIDE[slot] & (kind == KIND_REMOVED) & (before >> SHIFTS[slot] & 3 == KIND_REMOVED)
    then |= np.where(latest(~silent) >= start, EMITTED, 0)
    before[inside] = then[row[inside] - 1]
    np.maximum.at(seqs, (alarm, slot), seq)
    end = np.append(first[1:], len(alarm))[: len(first)] - 1
    held[alarm[end]] = then[end]
    return tuple(x[~silent] for x in (alarm, seq, then, before, late))
