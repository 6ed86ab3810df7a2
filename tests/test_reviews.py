"""Reviews of alarms on hand-worked logs, which are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from klaxon.plans import automation, reviews
from klaxon.sources.logs import AlarmLogs
from klaxon.sources.raw import decode_overrides
from compare import nested_windows
from scenarios import rows_for, write_logs


def logs(spark, folder, steps, **registration):
    """The three logs of these steps, with every registration changed as given."""
    log = AlarmLogs(spark, write_logs(spark, str(folder), *rows_for(steps)))
    value = F.col("value")
    for field, text in registration.items():
        value = value.withField(field, text)
    return log.registered().withColumn("value", F.when(F.col("value").isNotNull(), value)), log.active(), log.override()


@pytest.mark.parametrize("span", [None, 2])
def test_shelving_reuse(spark, tmp_path, span):
    steps = {
        "reused": ["+Active", "+Shelved:once", "+Active", "-Active", "+Active", "-Active", "-Active", "+Active"],
        "first use": ["-Active", "+Shelved:once", "+Active", "+Active", "-Active"],
        "removed": ["+Active", "+Shelved:once", "-Active", "+Active", "-Shelved"],
        "continuous": ["+Active", "+Shelved:once", "-Active", "+Active", "+Shelved:cont"],
        "renewed": ["+Active", "+Shelved:once", "-Active", "+Active", "-Active", "+Shelved:once", "+Active"],
        "ended": ["+Shelved:once", "+Active", "-Active", "+Active", "-Active"],
    }
    _, active, override = logs(spark, tmp_path, steps)
    found = reviews.shelving_reuse(active.unionByName(active), override, span)
    assert sorted(map(tuple, found.collect())) == [("ended", 31, "made up", 1, 34, False), ("reused", 2, "made up", 2, 5, True)]


def test_masking_mismatches(spark, tmp_path):
    """All alarms name the alarm `cause`, which is active and unmasked, then has cleared."""
    steps = {"cause": ["+Active"], "masked": ["+Registered", "+Masked"], "open": ["+Registered", "+Active"], "gone": ["+Registered", "+Masked", "-Registered"], "bare": ["+Masked"]}
    for name, last, want in (("on", "+Active", ("open", "cause", True, False, "Active")), ("off", "-Active", ("masked", "cause", False, True, "Normal"))):
        found = reviews.masking_mismatches(*logs(spark, tmp_path / name, {**steps, "cause": ["+Active", last]}, maskedby=F.lit("cause")))
        assert list(map(tuple, found.collect())) == [want]
    assert reviews.masking_mismatches(*logs(spark, tmp_path / "none", steps)).count() == 0


@pytest.mark.parametrize("span", ["auto", 3])
def test_load_and_response(spark, tmp_path, span):
    """Records are a second apart, from one second after midnight."""
    steps = {
        "p": ["-Latched", "+Registered", "+Active", "+Latched", "+Active", "-Latched", "-Latched", "-Active", "+Shelved:bad", "-Registered", "+Active", "+Disabled", "-Active", "-Active", "+Active"],
        "q": ["+Masked", "+Active"],
    }
    three = logs(spark, tmp_path, steps)
    load = reviews.alarm_load(*three, span=span).select(F.unix_seconds("interval_start") % 86400, "state", "activations")
    assert sorted(map(tuple, load.collect())) == [(0, "Active", 2), (0, "Disabled", 1), (0, "Masked", 1)]
    seconds = [(F.unix_seconds(c) % 86400).alias(c) for c in ("activated", "cleared", "unlatched", "shelved", "disabled")]
    response = reviews.alarm_response(*three, span=span).select("name", "seq", "priority", *seconds)
    assert sorted(map(tuple, response.collect())) == [
        ("p", 3, "P1_HIGH", 3, 8, 6, 9, None),
        ("p", 11, None, 11, 13, None, None, 12),
        ("p", 15, None, 15, None, None, None, None),
        ("q", 17, None, 17, None, None, None, None),
    ]


@pytest.mark.parametrize("span", [None, 3])
def test_automatic_overrides(spark, span, monkeypatch):
    """`cause` comes on and clears at 2, 6, 8, 12; others name it for a while, or itself."""
    monkeypatch.setattr(automation, "LISTED", 1)
    registrations = [("a", 1, (True, "cause")), ("a", 7, (False, "none")), ("a", 9, (True, "cause")), ("b", 3, (None, "cause")), ("b", 4, (None, "self")), ("b", 5, None), ("self", 10, (True, "self")), (None, 1, (True, "cause"))]
    activations = [("cause", 2, True), ("cause", 6, False), ("cause", 8, True), ("cause", 12, False), ("a", 11, True), ("a", 13, False), ("a", 20, True), ("a", 21, False), ("self", 14, True), ("self", 15, True), ("self", 16, False)]
    overrides = [("a", "Shelved", 0, ("ShelvedAlarm", True)), ("self", "Shelved", 1, ("ShelvedAlarm", True)), ("self", "Shelved", 15, ("ShelvedAlarm", False)), ("cause", "Shelved", 7, ("ShelvedAlarm", True)), ("cause", "Masked", 11, ("ShelvedAlarm", True))]
    registered = spark.createDataFrame(registrations * 2, "name string, seq long, value struct<latching:boolean,maskedby:string>")
    active = spark.createDataFrame([(n, s, ("x",) if on else None) for n, s, on in activations] * 2, "name string, seq long, value struct<msg_type:string>")
    override = spark.createDataFrame(overrides * 2, "name string, type string, seq long, value struct<msg_type:string,oneshot:boolean>")
    found = automation.automatic_overrides(registered, active, override, span)
    want = [
        ("a", "Latched", 11, False), ("a", "Latched", 20, False), ("a", "Shelved", 13, True),
        ("a", "Masked", 2, False), ("a", "Masked", 6, True), ("a", "Masked", 9, False), ("a", "Masked", 12, True),
        ("b", "Masked", 3, False), ("b", "Masked", 4, True), ("cause", "Shelved", 12, True),
        ("self", "Latched", 14, False), ("self", "Masked", 14, False), ("self", "Masked", 16, True),
    ]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert automation.automatic_overrides(registered, active.where("false"), override, span).count() == 0

    raw = automation.override_records(found).selectExpr("'alarm-overrides' topic", "0 partition", "seq offset", "timestamp_seconds(0) ts", "key", "value")
    read = decode_overrides(raw).select("name", "type", "offset", F.col("value").isNull(), "value.msg_type")
    assert sorted(map(tuple, read.collect()), key=repr) == sorted([(*x, None if x[3] else x[1] + "Alarm") for x in want], key=repr)


def test_response_scans_do_not_stack(spark, root):
    """One scan over ranges passes two windows; a scan of a scan would shuffle the first one's input again."""
    logs = AlarmLogs(spark, f"{root}/odd")
    assert nested_windows(reviews.alarm_response(logs.registered(), logs.active(), logs.override(), span=1000)) == 2
