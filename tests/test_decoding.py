"""Raw record decoding: bad records fail the job and are never read as tombstones."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from klaxon import jobs
from klaxon import schemas as S

TS = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _raw(spark, folder, rows):
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, S.RAW_RECORDS).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "raw_records.parquet"))
    return folder


# Made-up raw records for the tests.
GOOD = [
    ("alarm-overrides", 0, 1, TS, b'{"name":"a1","type":"Latched"}', b'{"msg_type":"LatchedAlarm"}'),
    ("alarm-overrides", 0, 2, TS, b'{"type":"Shelved","name":"a1"}', b'{"msg_type":"ShelvedAlarm","oneshot":true,"x":1}'),
    ("alarm-overrides", 0, 3, TS, b'{"name":"a1","type":"Latched"}', None),
    ("alarm-overrides", 0, 3, TS, b'{"name":"a1","type":"Latched"}', None),
    ("alarm-activations", 1, 1, TS, "Kälte A".encode(), b'{"msg_type":"SimpleAlarming"}'),
    ("alarm-registrations", 2, 1, TS, b"a1", b'{"class":"C","filterable":true}'),
    ("alarm-states", 3, 1, TS, b"a1", b'{"type":"Latched"}'),
    ("alarm-states", 3, 2, TS, b"a2", b'{"type":"Active"}'),
    ("alarm-states", 3, 3, TS, b"a2", None),
]


def test_good_records_decode(spark, tmp_path):
    folder = _raw(spark, str(tmp_path / "good"), GOOD)
    ov = {(r["offset"]): r for r in jobs.decode_override_records(spark, folder).collect()}
    assert len(ov) == 3
    assert ov[2]["type"] == "Shelved" and ov[2]["value"]["oneshot"] is True
    assert ov[3]["value"] is None
    act = jobs.decode_active_records(spark, folder).collect()
    assert act[0]["name"] == "Kälte A"
    reg = jobs.decode_registered_records(spark, folder).collect()
    assert reg[0]["filterable"] is True and reg[0]["priority"] is None
    assert {r["name"]: r["state"] for r in jobs.list_state(spark, folder).collect()} == {"a1": "Latched"}
    assert {r["name"]: r["state"] for r in jobs.raw_effective_state(spark, folder).collect()} == {"a1": "Normal", "Kälte A": "Active"}


BAD = {
    "unknown_type": ("alarm-overrides", b'{"name":"a1","type":"Snoozed"}', b'{"msg_type":"x"}'),
    "lower_case_type": ("alarm-overrides", b'{"name":"a1","type":"latched"}', None),
    "bad_key_json": ("alarm-overrides", b'{"name":', None),
    "malformed_value": ("alarm-overrides", b'{"name":"a1","type":"Latched"}', b"{x"),
    "empty_value": ("alarm-overrides", b'{"name":"a1","type":"Latched"}', b""),
    "key_with_a_tail": ("alarm-overrides", b'{"name":"a1","type":"Latched"}]', None),
    "two_keys": ("alarm-overrides", b'{"name":"a1","type":"Latched"},{"name":"a2","type":"Latched"}', None),
    "value_with_a_tail": ("alarm-overrides", b'{"name":"a1","type":"Latched"}', b'{"msg_type":"x"}]junk'),
    "bad_utf8": ("alarm-overrides", b'{"name":"a1","type":"Latched"}', b"\xff\xfe"),
}


@pytest.mark.parametrize("case", sorted(BAD))
def test_bad_override_record_fails(spark, tmp_path, case):
    topic, key, value = BAD[case]
    folder = _raw(spark, str(tmp_path / case), GOOD + [(topic, 5, 9, TS, key, value)])
    with pytest.raises(Exception):
        jobs.decode_override_records(spark, folder).collect()
    with pytest.raises(Exception):
        jobs.raw_effective_state(spark, folder).collect()


def test_validation_covers_unread_records(spark, tmp_path):
    folder = _raw(spark, str(tmp_path / "v"), GOOD + [("alarm-overrides", 5, 9, TS, b'{"name":"a9","type":"Snoozed"}', None)])
    with pytest.raises(Exception):
        jobs.validate_overrides(spark, folder).count()


@pytest.mark.parametrize("value", [b"", b"{x", b'{"type":"Snoozing"}'])
def test_bad_state_record_fails(spark, tmp_path, value):
    folder = _raw(spark, str(tmp_path / "s"), GOOD + [("alarm-states", 3, 9, TS, b"a3", value)])
    with pytest.raises(Exception):
        jobs.list_state(spark, folder).collect()


def test_empty_registration_value_is_not_a_tombstone(spark, tmp_path):
    folder = _raw(spark, str(tmp_path / "r"), GOOD + [("alarm-registrations", 2, 2, TS, b"a1", b"")])
    with pytest.raises(Exception):
        jobs.decode_registered_records(spark, folder).collect()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("span", ["auto", 3])
def test_raw_history_ends_in_the_raw_state(spark, root, dataset, span):
    """Each alarm's last raw history row is its raw effective state (or a removal),
    and no raw record yields two rows."""
    from pyspark.sql import functions as F

    from klaxon.plans import published
    from klaxon.sources.logs import AlarmLogs

    raw = AlarmLogs(spark, os.path.join(root, dataset)).raw()
    h = published.raw_state_history(raw) if span == "auto" else published.raw_state_history(raw, span=span)
    assert h.groupBy("topic", "partition", "offset").count().where(F.col("count") > 1).count() == 0
    topic_order = F.when(F.col("topic") == S.REGISTRATIONS_TOPIC, 0).when(F.col("topic") == S.ACTIVATIONS_TOPIC, 1).otherwise(2)
    order = F.struct("position", topic_order, "partition", "offset")
    last = h.groupBy("name").agg(F.max_by("state", order).alias("state"))
    got = {r["name"]: r["state"] for r in last.where(F.col("state").isNotNull()).collect()}
    want = {r["name"]: r["state"] for r in published.raw_effective_state(raw).collect()}
    assert got == want


def test_every_fault_is_listed(spark, tmp_path):
    """The first fault that applies to each record, and none for records that decode."""
    key, state = b'{"name":"a1","type":"Latched"}', b'{"type":"Active"}'
    faulty = [
        ("alarm-overrides", b"\xff", b"", "key"),
        ("alarm-overrides", b"a1", None, "key"),
        ("alarm-overrides", key + b"]", None, "key"),
        ("alarm-overrides", b"", None, "key"),
        ("alarm-overrides", b'{"name":"a1"}', b"{x", "type"),
        ("alarm-overrides", b'{"name":"a1","type":"latched"}', None, "type"),
        ("alarm-overrides", key, b"", "value"),
        ("alarm-registrations", b"a1", b"{'class':'C'}", "value"),
        ("alarm-registrations", b"a1", b'{"class":NaN}', "value"),
        ("alarm-registrations", b"a1", b'{"extra":[01]}', "value"),
        ("alarm-activations", b"\xc3(", b'{"msg_type":"x"}', "key"),
        ("alarm-activations", b"a1", b'{"msg_type":"x"}{}', "value"),
        ("alarm-activations", b"a1", b'{"msg_type":"x"', "value"),
        ("alarm-states", b"a1", b'"Active"', "value"),
        ("alarm-states", b"a1", b'{"type":"Snoozing"}', "state"),
        ("alarm-states", b"a1", b"{}", "state"),
    ]
    sound = [("alarm-states", b"a1", b" \n" + state + b"\t", None), ("alarm-registrations", b"{", b"{}", None), ("other", b"\xff", b"", None)]
    rows = [(topic, 9, 100 + i, TS, k, v) for i, (topic, k, v, _) in enumerate(faulty + sound)]
    folder = _raw(spark, str(tmp_path / "f"), GOOD + rows + rows[:3])
    got = jobs.undecodable_records(spark, folder)
    assert got.columns == ["topic", "partition", "offset", "fault", "key", "value"]
    found = [(x.topic, bytes(x.key), x.value if x.value is None else bytes(x.value), x.fault) for x in got.orderBy("offset").collect()]
    assert found == faulty
    for i, (topic, k, v, _) in enumerate(faulty):
        job = {"alarm-overrides": jobs.decode_override_records, "alarm-registrations": jobs.decode_registered_records, "alarm-activations": jobs.decode_active_records, "alarm-states": jobs.decode_state_records}[topic]
        with pytest.raises(Exception):
            job(spark, _raw(spark, str(tmp_path / f"one{i}"), [(topic, 0, 0, TS, k, v)])).collect()
