"""Full outer joins of keyed tables.

`join_registered_active` and `join_overrides` are the join form of the criteria
merge: a row exists if any side has one, and a missing side counts as false. The
one-aggregate `effective_state` computes the same rows with a single shuffle;
these joins serve as its cross-check and for callers that already hold the
current tables. Both inputs of each join come out of an aggregate on `name`, so
the first sort-merge join reuses their hash partitioning without a new exchange.

`outer_join_tables` chains a full outer join over any number of keyed logs. It is
written as one union and one `groupBy(key)`: an N-way outer join on one key
without N-1 shuffles, each side's current value taken with `max_by(value, seq)`
(a tombstone's null value is then "absent" by itself).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from klaxon import schemas as S


def _false(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False)).alias(c)


def join_registered_active(registered_criteria: DataFrame, active_criteria: DataFrame) -> DataFrame:
    """(name, registered, active) for every name that is registered or active;
    takes the (name, registered) and (name, active) criteria tables."""
    reg = registered_criteria.where(F.col("registered"))
    act = active_criteria.where(F.col("active"))
    return reg.join(act, "name", "full_outer").select("name", _false("registered"), _false("active"))


def join_overrides(registered_active: DataFrame, rollup: DataFrame) -> DataFrame:
    """The registered/active join joined with each alarm's override roll-up, so an
    alarm with overrides alone still has a row; all flags non-null."""
    joined = registered_active.join(rollup, "name", "full_outer")
    return joined.select("name", *[_false(f) for f in S.FLAGS])


def outer_join_tables(
    logs: Sequence[DataFrame], key: str = "key", order: str = "seq", value: str = "value", separator: str = ""
) -> DataFrame:
    """(key, value): per key, the current values of the present sides concatenated
    in the order of `logs` (a side is absent when it has no record for the key or
    its latest record is a tombstone). One row per key with at least one present
    side."""
    tagged = [
        log.select(F.col(key).alias("key"), F.col(order).alias("seq"), F.col(value).alias("value"), F.lit(i).alias("side"))
        for i, log in enumerate(logs)
    ]
    return _joined_sides(reduce(DataFrame.unionByName, tagged), len(logs), separator)


def outer_join_sources(logs: DataFrame, sources: Sequence[str], separator: str = "") -> DataFrame:
    """`outer_join_tables` of logs that lie in one table `(source, key, seq, value)`, which is
    read once."""
    side = F.array_position(F.array(*[F.lit(s) for s in sources]), F.col("source")) - 1
    return _joined_sides(logs.where(F.col("source").isin(*sources)).select("key", "seq", "value", side.alias("side")), len(sources), separator)


def _joined_sides(records: DataFrame, count: int, separator: str) -> DataFrame:
    current = [F.max_by("value", F.when(F.col("side") == i, F.col("seq"))).alias(f"side_{i}") for i in range(count)]
    sides = [F.col(f"side_{i}") for i in range(count)]
    # concat_ws skips null sides and adds nothing for an empty string.
    return records.groupBy("key").agg(*current).where(F.coalesce(*sides).isNotNull()).select("key", F.concat_ws(separator, *sides).alias("value"))


# Reference SQL: the four sources' current values joined and concatenated.
OUTER_JOIN_TABLES_SQL = """
WITH cur AS (
    SELECT source, key, value,
        row_number() OVER (PARTITION BY source, key ORDER BY seq DESC) AS rn
    FROM keyed_text_logs
),
live AS (SELECT source, key, value FROM cur WHERE rn = 1 AND value IS NOT NULL)
SELECT key, concat_ws('',
    max(value) FILTER (WHERE source = 'a'), max(value) FILTER (WHERE source = 'b'),
    max(value) FILTER (WHERE source = 'c'), max(value) FILTER (WHERE source = 'd')) AS value
FROM live GROUP BY key
"""

# Reference SQL for the criteria joins.
JOIN_REGISTERED_ACTIVE_SQL = """
WITH r AS (SELECT name, value IS NOT NULL AS registered, row_number() OVER (PARTITION BY name ORDER BY seq DESC) AS rn
    FROM registered_log WHERE name IS NOT NULL),
a AS (SELECT name, value IS NOT NULL AS active, row_number() OVER (PARTITION BY name ORDER BY seq DESC) AS rn
    FROM active_log WHERE name IS NOT NULL)
SELECT coalesce(r.name, a.name) AS name, coalesce(r.registered, false) AS registered, coalesce(a.active, false) AS active
FROM (SELECT * FROM r WHERE rn = 1 AND registered) r FULL OUTER JOIN (SELECT * FROM a WHERE rn = 1 AND active) a
    ON r.name = a.name
"""
