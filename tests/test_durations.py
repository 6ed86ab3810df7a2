"""State durations equal a plain per-alarm walk over the collected history."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from klaxon import jobs
from klaxon.plans import state


def _walk(history_rows):
    """(name, state) -> (stays, records, positions, current), one alarm at a time."""
    by_name = defaultdict(list)
    for r in history_rows:
        by_name[r["name"]].append((r["seq"], r["state"]))
    out = {}
    for name, rows in by_name.items():
        rows.sort()
        prev = object()
        for i, (seq, st) in enumerate(rows):
            last = i == len(rows) - 1
            if st is not None:
                stays, records, positions, current = out.get((name, st), (0, 0, 0, False))
                out[(name, st)] = (
                    stays + (1 if st != prev else 0),
                    records + 1,
                    positions + (0 if last else rows[i + 1][0] - seq),
                    current or last,
                )
            prev = st
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("span", ["auto", 11])
def test_durations_match_a_walk(spark, root, dataset, span):
    folder = os.path.join(root, dataset)
    history = jobs.state_history(spark, folder)
    want = _walk(history.collect())
    got_df = jobs.state_durations(spark, folder) if span == "auto" else state.state_durations(history, span=span)
    got = {(r["name"], r["state"]): (r["stays"], r["records"], r["positions"], r["current"]) for r in got_df.collect()}
    assert got == want
