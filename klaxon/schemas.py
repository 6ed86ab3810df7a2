"""Record schemas, slot names, criteria flags and the fourteen alarm states.

An alarm's *slots* are the independently updated facts about it: whether it is
registered, whether it is active, and one slot per override type. Each slot is
owned by exactly one key of one log, so an alarm's criteria are simply the
latest record of each of its slots.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Payload fields of a registration, in record order.
REGISTRATION_FIELDS = [
    ("class", T.StringType()),
    ("priority", T.StringType()),
    ("category", T.StringType()),
    ("location", T.StringType()),
    ("producer", T.StringType()),
    ("rationale", T.StringType()),
    ("correctiveaction", T.StringType()),
    ("filterable", T.BooleanType()),
    ("latching", T.BooleanType()),
    ("maskedby", T.StringType()),
    ("pointofcontactusername", T.StringType()),
    ("screenpath", T.StringType()),
]
REGISTRATION_COLUMNS = [n for n, _ in REGISTRATION_FIELDS]

REGISTRATION = T.StructType([T.StructField(n, t) for n, t in REGISTRATION_FIELDS])
ACTIVATION = T.StructType(
    [
        T.StructField("msg_type", T.StringType()),
        T.StructField("sevr", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)
OVERRIDE = T.StructType(
    [
        T.StructField("msg_type", T.StringType()),
        T.StructField("oneshot", T.BooleanType()),
        T.StructField("comments", T.StringType()),
    ]
)


def _log(key_fields, value_type):
    return T.StructType(
        [T.StructField(n, T.StringType()) for n in key_fields]
        + [
            T.StructField("seq", T.LongType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("value", value_type),
        ]
    )


REGISTERED_LOG = _log(["name"], REGISTRATION)
ACTIVE_LOG = _log(["name"], ACTIVATION)
OVERRIDE_LOG = _log(["name", "type"], OVERRIDE)

RAW_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

KEYED_TEXT_LOGS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# Topic names of the raw keyed records.
REGISTRATIONS_TOPIC = "alarm-registrations"
ACTIVATIONS_TOPIC = "alarm-activations"
OVERRIDES_TOPIC = "alarm-overrides"
STATES_TOPIC = "alarm-states"

# The seven override types, each the key part of an override and the owner of one slot.
OVERRIDE_TYPES = ["Latched", "OffDelayed", "Shelved", "OnDelayed", "Masked", "Filtered", "Disabled"]

REGISTERED_SLOT = "Registered"
ACTIVE_SLOT = "Active"
SLOTS = [REGISTERED_SLOT, ACTIVE_SLOT] + OVERRIDE_TYPES

# The payload tag a shelving must carry to count as one-shot or continuous.
SHELVED_MSG_TYPE = "ShelvedAlarm"

# The ten criteria flags, in record order; this is also the bit order of `bits`.
FLAGS = [
    "registered",
    "active",
    "off_delayed",
    "latched",
    "continuous_shelved",
    "oneshot_shelved",
    "on_delayed",
    "masked",
    "filtered",
    "disabled",
]
OVERRIDE_FLAGS = FLAGS[2:]

# The slot whose current record sets each flag that is not a shelving flag.
FLAG_SLOT = {
    "registered": REGISTERED_SLOT,
    "active": ACTIVE_SLOT,
    "off_delayed": "OffDelayed",
    "latched": "Latched",
    "on_delayed": "OnDelayed",
    "masked": "Masked",
    "filtered": "Filtered",
    "disabled": "Disabled",
}

# The fourteen alarm states.
STATES = [
    "Disabled",
    "Filtered",
    "Masked",
    "OneShotShelved",
    "ContinuousShelved",
    "OnDelayed",
    "Latched",
    "Active",
    "NormalDisabled",
    "NormalFiltered",
    "NormalContinuousShelved",
    "NormalLatched",
    "OffDelayed",
    "Normal",
]

CRITERIA = T.StructType(
    [T.StructField("name", T.StringType())]
    + [T.StructField(f, T.BooleanType(), False) for f in FLAGS]
)
