"""Raw keyed topic records: decoding into typed logs and encoding the state log.

Raw records have the shape of a Kafka source frame: `topic, partition, offset, ts,
key, value` with binary key and value, a null value being a tombstone. Keys are
UTF-8 alarm names, or for overrides a JSON object `{"name":..., "type":...}`;
values are JSON objects. Another format of the values and of the override keys is read
by passing a `decoder`: a function of the binary column, the struct that is wanted and
a word for messages, which returns the struct, null for null, and fails on anything
undecodable.

Decoding must never turn a bad record into a tombstone or a live all-null record, and
it must fail even when no later step reads a field of it. So every record's columns are
computed by a generator (`_decoded`), which the optimizer neither drops nor repeats.
`undecodable` finds the same faults without failing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from klaxon import schemas as S

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

Decoder = Callable[[Column, T.StructType, str], Column]

OVERRIDE_KEY = T.StructType([T.StructField("name", T.StringType()), T.StructField("type", T.StringType())])
STATE_VALUE = T.StructType([T.StructField("type", T.StringType())])


def utf8_text(raw: Column) -> Column:
    """The bytes as a string; fails the job on invalid UTF-8."""
    return F.validate_utf8(raw.cast("string"))


def one_json(text: Column, schema: T.StructType, mode: str = "FAILFAST") -> Column:
    """The one JSON object that a text holds; null if it holds none or several. Malformed
    text is an error, or null in mode PERMISSIVE. `schema` needs a text field.

    The parser ignores what follows a complete value. So the text is read as the first of
    two elements of an array, the second of which holds a hash of the text: it is found in
    its place only if the text is one whole value, since no text can hold its own hash."""
    field = next(f.name for f in schema.fields if isinstance(f.dataType, T.StringType))
    end = F.hex(F.xxhash64(text))
    whole = F.concat(F.lit("["), text, F.lit(f',{{"{field}":"'), end, F.lit('"}]'))
    parsed = F.from_json(whole, T.ArrayType(schema), {**_STRICT, "mode": mode})
    return F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[field] == end), F.get(parsed, F.lit(0)))


def json_value(raw: Column, schema: T.StructType, what: str) -> Column:
    """Decode a nullable binary JSON object. Null stays null (a tombstone); an empty,
    non-UTF-8 or malformed one fails the job, as does anything after the object."""
    return F.when(raw.isNotNull(), F.coalesce(one_json(utf8_text(raw), schema), F.raise_error(F.lit(f"undecodable {what}"))))


def topic_records(raw: DataFrame, topic: str, dedup: bool = True) -> DataFrame:
    """The records of one topic, redelivered copies (which repeat every column)
    removed when `dedup`. Streams skip the removal where their aggregate is
    indifferent to copies, since a streaming distinct keeps every record in state.
    A frame of Spark's Kafka source, which calls the time `timestamp`, is taken too."""
    if "ts" not in raw.columns:
        raw = raw.withColumnRenamed("timestamp", "ts")
    raw = raw.select("topic", "partition", "offset", "ts", "key", "value")
    recs = raw.where(F.col("topic") == F.lit(topic))
    return recs.distinct() if dedup else recs


def _decoded(records: DataFrame, **columns: Column) -> DataFrame:
    """The place and time of every record with its decoded `columns`. A generator computes
    them once for each record, whether or not they are read later, and after all filters."""
    made = F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()])))
    return records.select("partition", "offset", "ts", made)


def _one_of(text: Column, allowed: tuple[str, ...] | list[str], what: str) -> Column:
    """The text, or an error when it is not exactly one of `allowed`."""
    unknown = F.concat(F.lit(f"unknown {what}: "), F.coalesce(text, F.lit("null")))
    return F.when(text.isin(*allowed), text).otherwise(F.raise_error(unknown))


def override_type(type_col: Column) -> Column:
    return _one_of(type_col, S.OVERRIDE_TYPES, "override type")


def _override_key(decoder: Decoder) -> Column:
    key = F.coalesce(decoder(F.col("key"), OVERRIDE_KEY, "override key"), F.raise_error(F.lit("override record without a key")))
    return key.alias("key")


def decode_registrations(raw: DataFrame, dedup: bool = True, decoder: Decoder = json_value) -> DataFrame:
    """Registration records as a typed log: name, partition, offset, ts, deleted and
    the twelve payload columns (null on a tombstone)."""
    recs = topic_records(raw, S.REGISTRATIONS_TOPIC, dedup)
    d = _decoded(recs, name=utf8_text(F.col("key")), v=decoder(F.col("value"), S.REGISTRATION, "registration"))
    return d.select("name", "partition", "offset", "ts", F.col("v").isNull().alias("deleted"), *[F.col(f"v.{c}").alias(c) for c in S.REGISTRATION_COLUMNS])


def decode_activations(raw: DataFrame, dedup: bool = True, decoder: Decoder = json_value) -> DataFrame:
    """Activation records as a typed log: name, partition, offset, ts, value."""
    recs = topic_records(raw, S.ACTIVATIONS_TOPIC, dedup)
    d = _decoded(recs, name=utf8_text(F.col("key")), value=decoder(F.col("value"), S.ACTIVATION, "activation"))
    return d.select("name", "partition", "offset", "ts", "value")


def decode_overrides(raw: DataFrame, dedup: bool = True, decoder: Decoder = json_value) -> DataFrame:
    """Override records as a typed log: name and type from the key (an unknown type fails
    the job), partition, offset, ts, value."""
    d = _decoded(topic_records(raw, S.OVERRIDES_TOPIC, dedup), k=_override_key(decoder), value=decoder(F.col("value"), S.OVERRIDE, "override"))
    d = _decoded(d, name=F.col("k.name"), type=override_type(F.col("k.type")), value=F.col("value"))
    return d.select("name", "type", "partition", "offset", "ts", "value")


def validate_overrides(raw: DataFrame, decoder: Decoder = json_value) -> DataFrame:
    """(name, type, partition, offset) of every distinct override record; fails the
    job if any key is undecodable or names an unknown override type."""
    d = _decoded(topic_records(raw, S.OVERRIDES_TOPIC), k=_override_key(decoder))
    return _decoded(d, name=F.col("k.name"), type=override_type(F.col("k.type"))).select("name", "type", "partition", "offset")


def decode_states(raw: DataFrame, dedup: bool = True, decoder: Decoder = json_value) -> DataFrame:
    """Published state records: name, partition, offset, ts, state (null on a
    tombstone). A value whose `type` is not one of the fourteen states fails."""
    recs = topic_records(raw, S.STATES_TOPIC, dedup)
    d = _decoded(recs, name=utf8_text(F.col("key")), value=F.col("value"), v=decoder(F.col("value"), STATE_VALUE, "state"))
    state = F.when(F.col("v").isNotNull(), _one_of(F.col("v.type"), S.STATES, "alarm state"))
    return _decoded(d, name=F.col("name"), value=F.col("value"), state=state).select("name", "partition", "offset", "ts", "value", "state")


def undecodable(raw: DataFrame) -> DataFrame:
    """(topic, partition, offset, fault, key, value) of every distinct record that the
    decoders above fail on, with the first fault that applies: `key`, `type` (of an
    override), `value` or `state`. Never fails itself."""

    def parsed(column: str, schema: T.StructType) -> Column:
        text = F.col(column).cast("string")
        return F.when(F.is_valid_utf8(text), one_json(text, schema, "PERMISSIVE"))

    topic = F.col("topic")
    recs = raw.select("topic", "partition", "offset", "key", "value").where(topic.isin(S.REGISTRATIONS_TOPIC, S.ACTIVATIONS_TOPIC, S.OVERRIDES_TOPIC, S.STATES_TOPIC))
    key = F.when(topic == S.OVERRIDES_TOPIC, parsed("key", OVERRIDE_KEY))
    found = recs.select("*", F.inline(F.array(F.struct(key.alias("k"), parsed("value", STATE_VALUE).alias("v")))))
    fault = (
        F.when((topic == S.OVERRIDES_TOPIC) & F.col("k").isNull() | ~F.is_valid_utf8(F.col("key").cast("string")), "key")
        .when((topic == S.OVERRIDES_TOPIC) & ~F.coalesce(F.col("k.type").isin(*S.OVERRIDE_TYPES), F.lit(False)), "type")
        .when(F.col("value").isNotNull() & F.col("v").isNull(), "value")
        .when((topic == S.STATES_TOPIC) & F.col("value").isNotNull() & ~F.coalesce(F.col("v.type").isin(*S.STATES), F.lit(False)), "state")
    )
    # Faults are few, so copies are removed after all others are gone.
    return found.select("topic", "partition", "offset", fault.alias("fault"), "key", "value").where("fault is not null").distinct()


def encode_state(state: Column) -> Column:
    """The UTF-8 JSON value `{"type":"<state>"}` of a state, null for a deletion."""
    return F.when(state.isNotNull(), F.encode(F.to_json(F.struct(state.alias("type"))), "UTF-8"))


def encode_name(name: Column) -> Column:
    return F.encode(name, "UTF-8")
