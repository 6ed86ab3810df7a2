"""Small hand-made alarm logs for scenario tests, written as Parquet tables.

A scenario is a list of alarms; each alarm is a list of steps such as `+Active`,
`-Registered`, `+Shelved:once`, `+Shelved:cont` or `+Shelved:bad` (`+` sets a slot,
`-` writes its tombstone). Steps get increasing seq values in list order. The
payloads are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from klaxon import schemas as S

SAMPLE_REGISTRATION = {
    "class": "Vacuum_Pump", "priority": "P1_HIGH", "category": "Vacuum", "location": "North_Hall",
    "producer": "PumpMonitor", "rationale": "pressure drifts upwards", "correctiveaction": "swap the pump head",
    "filterable": True, "latching": True, "maskedby": None, "pointofcontactusername": "nobody", "screenpath": "/pumps/7",
}


def rows_for(alarms: dict[str, list[str]], start_seq: int = 1):
    reg, act, ov = [], [], []
    seq = start_seq
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    for name, steps in alarms.items():
        for step in steps:
            ts = base + dt.timedelta(seconds=seq)
            live = step[0] == "+"
            slot, _, kind = step[1:].partition(":")
            if slot == "Registered":
                reg.append((name, seq, ts, dict(SAMPLE_REGISTRATION) if live else None))
            elif slot == "Active":
                act.append((name, seq, ts, {"msg_type": "SimpleAlarming", "sevr": None, "note": None} if live else None))
            else:
                value = None
                if live:
                    if slot == "Shelved" and kind in ("once", "cont"):
                        value = {"msg_type": "ShelvedAlarm", "oneshot": kind == "once", "comments": "made up"}
                    elif slot == "Shelved":
                        value = {"msg_type": "MaskedAlarm", "oneshot": None, "comments": None}
                    else:
                        value = {"msg_type": f"{slot}Alarm", "oneshot": None, "comments": "made up"}
                ov.append((name, slot, seq, ts, value))
            seq += 1
    return reg, act, ov


def write_logs(spark, folder: str, reg, act, ov) -> str:
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(reg, S.REGISTERED_LOG).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "registered_log.parquet"))
    spark.createDataFrame(act, S.ACTIVE_LOG).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "active_log.parquet"))
    spark.createDataFrame(ov, S.OVERRIDE_LOG).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "override_log.parquet"))
    return folder
