"""The stored state table: records merged in pieces, repeated pieces and older records that
arrive late all give the state of a full recomputation."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from klaxon import jobs
from klaxon.plans import incremental
from klaxon.sources.logs import AlarmLogs


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_merges_in_pieces(spark, root, dataset, tmp_path):
    folder = os.path.join(root, dataset)
    logs = AlarmLogs(spark, folder).for_state()
    stored = None
    # The last piece holds records older than some already applied, and comes twice.
    for i, k in enumerate((0, 2, 1, 1)):
        incremental.merge(*[d.where(F.col("seq") % 3 == k) for d in logs], stored).write.parquet(str(tmp_path / str(i)))
        stored = spark.read.parquet(str(tmp_path / str(i)))
    got = {r["name"]: r["state"] for r in incremental.stored_states(stored).collect()}
    assert got == {r["name"]: r["state"] for r in jobs.effective_state(spark, folder).collect()}
    assert stored.exceptAll(spark.read.parquet(str(tmp_path / "2"))).count() == 0


@pytest.mark.parametrize("bound", [-1, 0, 10**9])
def test_any_bound_gives_the_same_table(spark, root, bound):
    folder = os.path.join(root, "sf0.001")
    assert sorted(jobs.incremental_effective_state(spark, folder, bound).collect()) == sorted(jobs.effective_state(spark, folder).collect())
