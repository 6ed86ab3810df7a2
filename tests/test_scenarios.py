"""The reference's alarm scenario and the edge cases, through the batch and the
streaming forms of the state query."""

from __future__ import annotations

import itertools
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from scenarios import rows_for, write_logs

from klaxon import jobs
from klaxon import schemas as S
from klaxon.functions.criteria import compute_state
from klaxon.streaming import jobs as stream_jobs

# The reference's five tests are the five prefixes of one sequence for one alarm.
REFERENCE = ["+Registered", "+Active", "+Latched", "+Disabled", "-Disabled"]
REFERENCE_STATES = ["Normal", "Active", "Latched", "Disabled", "Latched"]

EDGE = {
    "unregistered": (["+Active"], ["Active"], "Active"),
    "override_alone": (["+Disabled"], ["NormalDisabled"], "NormalDisabled"),
    "fall_through": (["+Latched", "+Masked", "+Active"], ["NormalLatched", "NormalLatched", "Masked"], "Masked"),
    "off_delay": (["+Active", "+OffDelayed", "-Active"], ["Active", "Active", "OffDelayed"], "OffDelayed"),
    "shelving_outranks_on_delay": (
        ["+Active", "+OnDelayed", "+Shelved:cont"], ["Active", "OnDelayed", "ContinuousShelved"], "ContinuousShelved"),
    "oneshot_not_used_up": (
        ["+Shelved:once", "+Active", "-Active", "+Active"],
        ["Normal", "OneShotShelved", "Normal", "OneShotShelved"], "OneShotShelved"),
    "last_override_removed": (["+Filtered", "-Filtered"], ["NormalFiltered", "Normal"], "Normal"),
    "registration_and_deletion": (["+Registered", "-Registered"], ["Normal", None], None),
    "replaced_override": (
        ["+Active", "+Shelved:once", "+Shelved:cont"], ["Active", "OneShotShelved", "ContinuousShelved"], "ContinuousShelved"),
    "silent_tombstone": (["-Masked"], [], None),
    "unchanged_state": (["+Registered", "+Registered"], ["Normal", "Normal"], "Normal"),
    "non_shelving_payload": (["+Shelved:cont", "+Shelved:bad"], ["NormalContinuousShelved", "Normal"], "Normal"),
}


@pytest.fixture(scope="module")
def scenario_folder(spark):
    alarms = {"alarm1": REFERENCE}
    alarms.update({k: v[0] for k, v in EDGE.items()})
    folder = tempfile.mkdtemp(prefix="klaxon-scenarios-")
    return write_logs(spark, folder, *rows_for(alarms))


def _history(df):
    out = {}
    for r in df.orderBy("name", "seq").collect():
        out.setdefault(r["name"], []).append(r["state"])
    return out


def _final(df):
    return {r["name"]: r["state"] for r in df.collect()}


def test_reference_sequence_history(spark, scenario_folder):
    assert _history(jobs.state_history(spark, scenario_folder))["alarm1"] == REFERENCE_STATES


@pytest.mark.parametrize("case", sorted(EDGE))
def test_edge_history_and_final(spark, scenario_folder, case):
    _, history, final = EDGE[case]
    assert _history(jobs.state_history(spark, scenario_folder)).get(case, []) == history
    assert _final(jobs.effective_state(spark, scenario_folder)).get(case) == final


def test_stream_forms_agree_with_batch(spark, scenario_folder):
    assert _final(stream_jobs.stream_effective_state(spark, scenario_folder)) == _final(
        jobs.effective_state(spark, scenario_folder))
    assert _history(stream_jobs.stream_state_history(spark, scenario_folder)) == _history(
        jobs.state_history(spark, scenario_folder))


def test_reverse_delivery_leaves_final_state(spark, tmp_path):
    alarms = {k: v[0] for k, v in EDGE.items()}
    reg, act, ov = rows_for(alarms)
    forward = write_logs(spark, str(tmp_path / "fwd"), reg, act, ov)
    backward = write_logs(spark, str(tmp_path / "bwd"), reg[::-1], act[::-1], ov[::-1])
    assert _final(jobs.effective_state(spark, forward)) == _final(jobs.effective_state(spark, backward))
    assert _final(stream_jobs.stream_effective_state(spark, backward)) == _final(jobs.effective_state(spark, forward))


def test_null_name_yields_nothing(spark, tmp_path):
    reg, act, ov = rows_for({"x": ["+Active"]})
    act.append((None, 99, act[0][2], {"msg_type": "SimpleAlarming", "sevr": None, "note": None}))
    folder = write_logs(spark, str(tmp_path / "n"), reg, act, ov)
    assert _final(jobs.effective_state(spark, folder)) == {"x": "Active"}
    assert set(_history(jobs.state_history(spark, folder))) == {"x"}


# The states in order of precedence: the flags that must be set, those that must not, the state.
RULES = [
    (["disabled", "active"], [], "Disabled"),
    (["disabled"], [], "NormalDisabled"),
    (["filtered", "active"], [], "Filtered"),
    (["filtered"], [], "NormalFiltered"),
    (["masked", "active"], [], "Masked"),
    (["oneshot_shelved", "active"], [], "OneShotShelved"),
    (["continuous_shelved", "active"], [], "ContinuousShelved"),
    (["continuous_shelved"], [], "NormalContinuousShelved"),
    (["on_delayed", "active"], [], "OnDelayed"),
    (["latched", "active"], [], "Latched"),
    (["latched"], [], "NormalLatched"),
    (["off_delayed"], ["active"], "OffDelayed"),
    (["active"], [], "Active"),
    ([], [], "Normal"),
]


def test_truth_table_takes_the_first_rule_that_matches(spark):
    df = spark.range(1 << len(S.FLAGS)).select(
        "id", *[((F.col("id").bitwiseAND(1 << k)) > 0).alias(f) for k, f in enumerate(S.FLAGS)])
    got = {r["id"]: r["state"] for r in df.select("id", compute_state().alias("state")).collect()}
    for i, bits in enumerate(itertools.product([False, True], repeat=len(S.FLAGS))):
        flags = {f: bool((i >> k) & 1) for k, f in enumerate(S.FLAGS)}
        first = next(state for on, off, state in RULES if all(flags[x] for x in on) and not any(flags[x] for x in off))
        assert got[i] == first, flags
    counts = {}
    for s in got.values():
        counts[s] = counts.get(s, 0) + 1
    assert counts == {
        "Disabled": 256, "Filtered": 128, "Masked": 64, "OneShotShelved": 32, "ContinuousShelved": 16, "OnDelayed": 8,
        "Latched": 4, "Active": 4, "NormalDisabled": 256, "NormalFiltered": 128, "NormalContinuousShelved": 64,
        "NormalLatched": 32, "OffDelayed": 16, "Normal": 16,
    }


def test_state_table_sink_round_trip(spark, scenario_folder):
    """Publishing the history as keyed records and replaying them gives the table."""
    from klaxon.plans.published import replay_state_log

    records = jobs.write_state_log(spark, scenario_folder)
    assert _final(replay_state_log(records)) == _final(jobs.effective_state(spark, scenario_folder))
    written = records.count()
    # A rerun publishes the same records again, to a folder of its own.
    assert jobs.write_state_log(spark, scenario_folder).count() == written


def test_history_last_row_law(spark, root):
    folder = os.path.join(root, "odd")
    from klaxon.streaming.jobs import stream_latest_states

    last = _final(stream_latest_states(spark, jobs.state_history(spark, folder)))
    assert last == _final(jobs.effective_state(spark, folder))
