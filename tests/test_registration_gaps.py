"""Registration gaps equal a plain per-alarm walk over the flagged history."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from klaxon import jobs
from klaxon.plans import state
from klaxon.sources.logs import AlarmLogs


def _walk(rows):
    by_name = defaultdict(list)
    for r in rows:
        by_name[r["name"]].append((r["seq"], bool(r["exists"]) and not bool(r["registered"]), bool(r["active"])))
    out = set()
    for name, hist in by_name.items():
        hist.sort()
        run = None
        for seq, gap, active in hist:
            if gap:
                run = [seq, None, 1, active] if run is None else [run[0], None, run[2] + 1, run[3] or active]
            elif run is not None:
                out.add((name, run[0], seq, run[2], run[3]))
                run = None
        if run is not None:
            out.add((name, run[0], None, run[2], run[3]))
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("span", [None, 13])
def test_gaps_match_a_walk(spark, root, dataset, span):
    folder = os.path.join(root, dataset)
    logs = AlarmLogs(spark, folder).for_state()
    flagged = state.flagged_history(*logs, span=span)
    want = _walk(flagged.collect())
    got_df = jobs.registration_gaps(spark, folder) if span is None else state.registration_gaps(flagged, span=span)
    got = {(r["name"], r["start_seq"], r["end_seq"], r["records"], r["active_in_gap"]) for r in got_df.collect()}
    assert got == want
    assert len(want) > 0
