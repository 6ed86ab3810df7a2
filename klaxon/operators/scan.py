"""Running (prefix) aggregates per key, in an order, without putting a whole key
into one task.

A plain `Window.partitionBy(key).orderBy(seq)` sends every record of a key to one
task; one alarm may hold a third of a log, so that does not scale. Instead the order
axis is cut into buckets of `span` order units, and the prefix is computed in two
levels, as a parallel scan:

1. Summarise each (key, bucket): the last non-null value of each input, or its OR
   or MAX. This is a `groupBy` with map-side partial aggregation.
2. Carry: a window over the summaries of each key, ordered by bucket, gives each
   bucket the state of everything before it. A key has at most one summary per
   bucket, so this window holds at most (order range / span) small rows per key.
3. Put each carry as a synthetic first row into its (key, bucket) group and run the
   ordinary window per (key, bucket). Carry rows are then dropped.

Every step works on bounded groups, whatever the skew of the keys. `choose_span`
derives the buckets from quantiles of the order column, so that they hold about equally
many rows even if a few values lie far off: about sqrt(n) buckets, but never fewer than
`min_rows_per_bucket` rows per bucket, so that small inputs use a single plain window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_ROWS_PER_BUCKET = 1_000_000

_BUCKET = "_scan_bucket"
_CARRY = "_scan_carry"
_COPY = "_scan_copy"


@dataclass(frozen=True)
class Running:
    """Output column `out`: the running `kind` ('last' = last non-null, 'or', 'max', 'sum')
    of column `input`, over the rows up to and including the current one, or only
    those before it when `exclusive`. A sum counts copies of a record too."""

    out: str
    kind: str
    input: str
    exclusive: bool = False


@dataclass(frozen=True)
class Buckets:
    """Ranges of the order axis: sections between `edges`, each cut into `slices` of equal
    width, and what lies before the first and from the last edge on."""

    edges: tuple[int, ...]
    slices: int

    def of(self, order: str) -> Column:
        """The number of a value's bucket, which never falls as values rise."""
        return self._within(F.col(order), 0, len(self.edges))

    def _within(self, value: Column, first: int, last: int) -> Column:
        if first < last:
            middle = (first + last) // 2
            return F.when(value < self.edges[middle], self._within(value, first, middle)).otherwise(self._within(value, middle + 1, last))
        number = F.lit(first * self.slices).cast("long")
        if first in (0, len(self.edges)):
            return number
        start, end = self.edges[first - 1 : first + 1]
        return number + F.floor((value - start) / math.ceil((end - start) / self.slices))

    def mirrored(self) -> Buckets:
        """The same ranges for negated values."""
        return Buckets(tuple(1 - e for e in reversed(self.edges)), self.slices)


#: Sections between quantiles at most.
SECTIONS = 32


def choose_span(df: DataFrame, order: str, min_rows_per_bucket: int = MIN_ROWS_PER_BUCKET) -> Buckets | None:
    """Buckets of about equally many rows by `order`, or None when one suffices. Counts the
    rows, and takes quantiles only of large inputs."""
    n = df.count()
    buckets = min(math.isqrt(n), n // max(1, min_rows_per_bucket))
    if buckets <= 1:
        return None
    sections = min(buckets, SECTIONS)
    places = [0.001, *[i / sections for i in range(1, sections)], 0.999]
    edges = sorted({int(x) for x in df.approxQuantile(order, places, 0.0005)})
    return Buckets(tuple(edges), math.ceil(buckets / sections))


def _bucket_of(order: str, span: int | Buckets) -> Column:
    if isinstance(span, Buckets):
        return span.of(order)
    # Exact floor division on longs, also for negative orders.
    return F.expr(f"(`{order}` - pmod(`{order}`, {int(span)})) div {int(span)}")


def _summary(kind: str, c: str, rank: Column) -> Column:
    col = F.col(c)
    if kind == "last":
        return F.max_by(col, F.when(col.isNotNull(), rank))
    if kind == "or":
        return F.bool_or(col)
    if kind == "max":
        return F.max(col)
    if kind == "sum":
        return F.sum(col)
    raise ValueError(f"unknown running aggregate {kind!r}")


def _window_fn(kind: str, c: str) -> Column:
    col = F.col(c)
    if kind == "last":
        return F.last(col, ignorenulls=True)
    if kind == "or":
        return F.bool_or(col)
    if kind == "max":
        return F.max(col)
    if kind == "sum":
        return F.sum(col)
    raise ValueError(f"unknown running aggregate {kind!r}")


def running_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    aggs: Sequence[Running],
    span: int | Buckets | None = None,
    tiebreak: Sequence[str] = (),
    drop_copies: Sequence[str] = (),
) -> DataFrame:
    """Add the running aggregates `aggs` to every row of `df`, per `keys` in `order`.

    An input may be used with several kinds. `order` must be a long column; together
    with the `tiebreak` columns it must be
    unique within a key (ties make 'last' arbitrary). With `span` None a single
    window per key is used; otherwise the two-level scan described in the module
    docstring, over these buckets or over buckets of a given width.

    With `drop_copies`, rows equal in the keys, `order`, `tiebreak` and these columns
    are copies of one record: only the first of them is returned. The running
    aggregates are idempotent and the kept copy sorts first, so the result equals
    the scan of the distinct rows, without a separate shuffle to remove copies."""
    keys = list(keys)
    tiebreak = list(tiebreak)
    identity = [order] + tiebreak + [c for c in drop_copies if c != order and c not in tiebreak]
    if drop_copies:
        # Sort on every identity column, so that copies are adjacent.
        tiebreak = identity[1:]
    sort_cols = [F.col(order).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    rank = F.struct(F.col(order), *[F.col(c) for c in tiebreak]) if tiebreak else F.col(order)
    # One carried column per distinct (input, kind): the carry row holds one value
    # per column.
    carried: dict[tuple[str, str], str] = {}
    for a in aggs:
        carried.setdefault((a.input, a.kind), f"_scan_in_{len(carried)}")
    inclusive = Window.unboundedPreceding, Window.currentRow
    exclusive = Window.unboundedPreceding, -1

    def frame(a):
        return exclusive if a.exclusive else inclusive

    d = df.select("*", *[F.col(i).alias(c) for (i, _), c in carried.items()])
    outputs = [a.out for a in aggs]

    def copy_flag(w):
        if not drop_copies:
            return []
        row = F.struct(*[F.col(c) for c in identity])
        return [F.coalesce(F.lag(row).over(w).eqNullSafe(row), F.lit(False)).alias(_COPY)]

    def originals(out):
        return out.where(~F.col(_COPY)) if drop_copies else out

    if span is None:
        w = Window.partitionBy(*keys).orderBy(*sort_cols)
        out = d.select(
            "*",
            *[_window_fn(a.kind, carried[(a.input, a.kind)]).over(w.rowsBetween(*frame(a))).alias(a.out) for a in aggs],
            *copy_flag(w),
        )
        return originals(out).select(*df.columns, *outputs)

    d = d.withColumn(_BUCKET, _bucket_of(order, span))
    summary = d.groupBy(*keys, _BUCKET).agg(*[_summary(k, c, rank).alias(c) for (_, k), c in carried.items()])
    wb = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, _BUCKET, *[_window_fn(k, c).over(wb).alias(c) for (_, k), c in carried.items()])
    present = [F.col(c).isNotNull() for c in carried.values()]
    carry = carry.where(F.greatest(*present) if len(present) > 1 else present[0])
    carry = carry.withColumn(_CARRY, F.lit(True))
    rows = d.withColumn(_CARRY, F.lit(False))
    u = rows.unionByName(carry, allowMissingColumns=True)
    # Carry rows have a null order, so they sort first in their group.
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*sort_cols)
    out = u.select(
        "*",
        *[_window_fn(a.kind, carried[(a.input, a.kind)]).over(w.rowsBetween(*frame(a))).alias(a.out) for a in aggs],
        *copy_flag(w),
    )
    return originals(out.where(~F.col(_CARRY))).select(*df.columns, *outputs)


def previous_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    cols: Sequence[str],
    prefix: str = "prev_",
    span: int | Buckets | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add the previous row's `cols` (by `order`, within `keys`) as `<prefix><col>`,
    plus `<prefix>exists`; all null on a key's first row. With `drop_copies`, rows equal in
    `keys` and `order` are copies of one record and yield one row."""
    packed = "_prev_row"
    d = df.withColumn(packed, F.struct(F.lit(True).alias("exists"), *[F.col(c).alias(c) for c in cols]))
    run = [Running("_prev", "last", packed, exclusive=True)]
    out = running_scan(d, keys, order, run, span, drop_copies=[order] if drop_copies else ())
    return out.select(
        *[c for c in df.columns],
        F.coalesce(F.col("_prev.exists"), F.lit(False)).alias(f"{prefix}exists"),
        *[F.col(f"_prev.{c}").alias(f"{prefix}{c}") for c in cols],
    )


def next_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    cols: Sequence[str],
    prefix: str = "next_",
    span: int | Buckets | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add the next row's `cols` (by `order`, within `keys`) as `<prefix><col>`, plus
    `<prefix>exists`; all null on a key's last row. A previous-row scan over the
    negated order."""
    rev = "_rev_order"
    d = df.withColumn(rev, -F.col(order))
    mirrored = span.mirrored() if isinstance(span, Buckets) else span
    return previous_by_key(d, keys, rev, cols, prefix, mirrored, drop_copies).drop(rev)
