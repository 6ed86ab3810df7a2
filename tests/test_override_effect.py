"""Override effect equals a plain recount over the audit table (flags and state of
every existing alarm), with the precedence applied in Python."""

from __future__ import annotations

import os

import pytest

from klaxon import jobs
from klaxon import schemas as S
from klaxon.functions.criteria import PRECEDENCE
from klaxon.plans.state import override_type_flags


def _state(flags: dict) -> str:
    active = flags["active"]
    for flag, if_active, if_not in PRECEDENCE:
        if flags[flag]:
            if active and if_active:
                return if_active
            if not active and if_not:
                return if_not
    return "Active" if active else "Normal"


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_override_effect_recount(spark, root, dataset):
    folder = os.path.join(root, dataset)
    audit = [r.asDict() for r in jobs.state_audit(spark, folder).collect()]
    want = {}
    for t in S.OVERRIDE_TYPES:
        own = override_type_flags(t)
        alarms = changed = 0
        for r in audit:
            flags = {f: bool(r[f]) for f in S.FLAGS}
            assert _state(flags) == r["state"]
            if any(flags[f] for f in own):
                alarms += 1
                changed += _state({**flags, **{f: False for f in own}}) != r["state"]
        want[t] = (alarms, changed)
    got = {r["type"]: (r["alarms"], r["changed"]) for r in jobs.override_effect(spark, folder).collect()}
    assert got == want
