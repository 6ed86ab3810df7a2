"""The bucketed running scan equals a plain window, also with one hot key holding
most rows, for every aggregate kind and for previous/next-row lookups."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import nested_windows
from klaxon import jobs
from klaxon.operators.scan import Running, choose_span, next_by_key, previous_by_key, running_scan
from klaxon.plans import state, tables
from klaxon.sources.logs import AlarmLogs

SCHEMA = T.StructType([
    T.StructField("k", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("v", T.LongType()), T.StructField("b", T.BooleanType()),
])


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows, seq = [], 0
    for _ in range(3000):
        seq += rnd.randint(1, 5)
        k = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 40)}"
        v = None if rnd.random() < 0.3 else rnd.randint(-50, 50)
        b = None if rnd.random() < 0.3 else rnd.random() < 0.2
        rows.append((k, seq, v, b))
    return spark.createDataFrame(rows, SCHEMA)


AGGS = [
    Running("last_v", "last", "v"), Running("prev_v", "last", "v", exclusive=True),
    Running("max_v", "max", "v"), Running("any_b", "or", "b"),
]


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("span", [1, 7, 64, 1000])
def test_bucketed_equals_plain(skewed, span):
    cols = ["k", "seq"] + [a.out for a in AGGS]
    plain = running_scan(skewed, ["k"], "seq", AGGS, None)
    bucketed = running_scan(skewed, ["k"], "seq", AGGS, span)
    assert _rows(bucketed, cols) == _rows(plain, cols)


@pytest.mark.parametrize("span", [None, 5, 300])
def test_previous_and_next(skewed, span):
    pd_df = skewed.toPandas().sort_values(["k", "seq"])
    pd_df["pv"] = pd_df.groupby("k")["v"].shift(1)
    pd_df["nv"] = pd_df.groupby("k")["v"].shift(-1)
    pd_df["has_p"] = pd_df.groupby("k").cumcount() > 0
    want = {(r.k, r.seq): (None if r.pv != r.pv else int(r.pv), None if r.nv != r.nv else int(r.nv), bool(r.has_p))
            for r in pd_df.itertuples()}
    p = previous_by_key(skewed, ["k"], "seq", ["v"], span=span)
    n = next_by_key(p, ["k"], "seq", ["v"], span=span)
    got = {(r["k"], r["seq"]): (r["prev_v"], r["next_v"], r["prev_exists"]) for r in n.collect()}
    assert got == want


def test_global_running_max_without_keys(skewed):
    plain = running_scan(skewed, [], "seq", [Running("m", "max", "v", exclusive=True)], None)
    bucketed = running_scan(skewed, [], "seq", [Running("m", "max", "v", exclusive=True)], 50)
    assert _rows(plain, ["seq", "m"]) == _rows(bucketed, ["seq", "m"])


def test_buckets_are_even(spark):
    """Also with a few values far off, and in both directions."""
    seq = F.when(F.col("id") % 300_000 == 7, (F.col("id") - 500_000) * 10**9).otherwise(F.col("id") * F.col("id"))
    df = spark.range(0, 1_000_000).select(seq.alias("seq"), (-seq).alias("back"))
    buckets = choose_span(df, "seq", min_rows_per_bucket=10_000)
    for order, span in (("seq", buckets), ("back", buckets.mirrored())):
        found = df.groupBy(span.of(order).alias("bucket")).agg(F.count("*").alias("n"), F.min(order).alias("low"), F.max(order).alias("high")).orderBy("bucket").collect()
        assert 90 < len(found) <= 130 and max(x.n for x in found) < 20_000
        assert all(a.high < b.low for a, b in zip(found, found[1:]))
    assert choose_span(df.limit(10), "seq") is None


@pytest.mark.parametrize("rows", [40, 700])
def test_scans_over_chosen_buckets(skewed, rows):
    buckets, cols = choose_span(skewed, "seq", min_rows_per_bucket=rows), ["k", "seq", "prev_v", "next_v"]
    copies = skewed.unionByName(skewed.where("seq % 3 = 0"))
    plain, bucketed = (
        next_by_key(previous_by_key(df, ["k"], "seq", ["v"], span=span, drop_copies=True), ["k"], "seq", ["v"], span=span) for df, span in ((skewed, None), (copies, buckets))
    )
    assert sorted(map(repr, bucketed.select(cols).collect())) == sorted(map(repr, plain.select(cols).collect()))


@pytest.mark.parametrize("job", ["state_changes", "state_transition_counts", "state_durations", "registration_gaps"])
def test_long_histories_are_scanned_once(spark, root, monkeypatch, job):
    """Over buckets a scan reads its input twice, so scans of scans would read the logs four times and more."""
    folder = os.path.join(root, "odd")
    want = sorted(map(tuple, getattr(jobs, job)(spark, folder).collect()), key=repr)
    monkeypatch.setattr(state, "choose_span", lambda *_: 11)
    found = getattr(jobs, job)(spark, folder)
    assert sorted(map(tuple, found.collect()), key=repr) == want
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation") <= 6


def test_quality_scans_do_not_stack(spark, root):
    """One scan over ranges passes two windows; a scan of a scan would shuffle the first one's input again."""
    logs = AlarmLogs(spark, f"{root}/odd")
    assert nested_windows(tables.log_quality_report(logs.registered(), logs.active(), logs.override(), span=1000)) == 2
