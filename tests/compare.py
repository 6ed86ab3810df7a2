"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(rel) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def assert_same_rows(spark_df, duck_rel, label=""):
    got = sorted(rows_of_spark(spark_df), key=_key)
    want = sorted(rows_of_duck(duck_rel), key=_key)
    assert [c for c in spark_df.columns] == [c for c in duck_rel.columns], (label, spark_df.columns, duck_rel.columns)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(f"{label}: {len(got)} rows vs {len(want)}; only spark {only_got}; only reference {only_want}")


def nested_windows(df) -> int:
    """How many windows the rows of `df` pass one after another at most."""

    def depth(plan) -> int:
        children = plan.children()
        return (plan.nodeName() == "Window") + max((depth(children.apply(i)) for i in range(children.size())), default=0)

    return depth(df._jdf.queryExecution().optimizedPlan())
