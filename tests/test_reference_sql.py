"""Every query with reference SQL equals that SQL, run by DuckDB over the same
tables, on the smallest data set and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from conftest import duck

from klaxon import jobs
from klaxon.plans import  state, tables

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_state_at_seq_is_the_last_history_row(spark, root, dataset):
    """At any position, the replayed state is each alarm's last non-null history row
    at or before it."""
    from pyspark.sql import functions as F

    folder = os.path.join(root, dataset)
    history = jobs.state_history(spark, folder)
    lo, hi = history.agg(F.min("seq"), F.max("seq")).first()
    for bound in (lo, (lo + hi) // 3, hi):
        last = (
            history.where(F.col("seq") <= bound)
            .groupBy("name")
            .agg(F.max_by("state", "seq").alias("state"))
            .where(F.col("state").isNotNull())
        )
        got = jobs.state_at_seq(spark, folder, bound)
        assert sorted(got.collect()) == sorted(last.select("name", "state").collect()), bound


@pytest.mark.parametrize("span", [None, 1, 37, 5000])
def test_history_with_any_bucket_width(spark, root, span):
    """The bucketed history, with copies dropped inside the scan, equals the
    reference for every bucket width, down to one seq per bucket."""
    from klaxon.sources.logs import AlarmLogs

    folder = os.path.join(root, "odd")
    got = state.state_history(*AlarmLogs(spark, folder).for_state(), span=span)
    assert_same_rows(got, duck(folder).sql(state.STATE_HISTORY_SQL), f"state_history with span {span}")
