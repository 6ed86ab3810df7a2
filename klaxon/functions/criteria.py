"""Column functions over alarm criteria: state precedence, bit packing, merging,
subtracting and printing. Everything here is a built-in Spark expression, so it
runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from klaxon.schemas import FLAGS

# State precedence, highest first. Each rule is (flag, state if active, state if not
# active); None means the rule does not apply in that case and evaluation falls
# through to the next rule. `registered` never affects the state.
PRECEDENCE = [
    ("disabled", "Disabled", "NormalDisabled"),
    ("filtered", "Filtered", "NormalFiltered"),
    ("masked", "Masked", None),
    ("oneshot_shelved", "OneShotShelved", None),
    ("continuous_shelved", "ContinuousShelved", "NormalContinuousShelved"),
    ("on_delayed", "OnDelayed", None),
    ("latched", "Latched", "NormalLatched"),
    ("off_delayed", None, "OffDelayed"),
]


def _flag_map(flags) -> dict[str, Column]:
    if isinstance(flags, Mapping):
        return {f: F.coalesce(c if isinstance(c, Column) else F.col(c), F.lit(False)) for f, c in flags.items()}
    return {f: F.coalesce(F.col(f), F.lit(False)) for f in FLAGS}


def compute_state(flags: Mapping[str, Column] | None = None) -> Column:
    """The effective state of criteria given as flag columns (default: columns named
    after the flags). A null flag counts as false. One first-match CASE chain."""
    fl = _flag_map(flags)
    active = fl["active"]
    expr = None
    for flag, if_active, if_not in PRECEDENCE:
        branches = []
        if if_active is not None:
            branches.append((fl[flag] & active, if_active))
        if if_not is not None:
            branches.append((fl[flag] & ~active, if_not))
        for cond, state in branches:
            expr = F.when(cond, F.lit(state)) if expr is None else expr.when(cond, F.lit(state))
    return expr.when(active, F.lit("Active")).otherwise(F.lit("Normal"))


def flags_to_bits(flags: Mapping[str, Column] | None = None) -> Column:
    """Pack the ten flags into an int; bit k is the k-th flag of the criteria record."""
    fl = _flag_map(flags)
    return sum(
        (F.when(fl[f], F.lit(1 << k)).otherwise(F.lit(0)) for k, f in enumerate(FLAGS)),
        F.lit(0),
    ).cast("int")


def bits_to_flags(bits: Column) -> dict[str, Column]:
    """The ten flags of a packed criteria int."""
    return {f: (F.shiftright(bits, k) % 2) == 1 for k, f in enumerate(FLAGS)}


def state_of_bits(bits: Column) -> Column:
    return compute_state(bits_to_flags(bits))


def criteria_struct(name: Column, flags: Mapping[str, Column]) -> Column:
    """A criteria record: name plus ten non-null flags (missing ones false)."""
    return F.struct(
        name.alias("name"),
        *[F.coalesce(flags.get(f, F.lit(False)), F.lit(False)).alias(f) for f in FLAGS],
    )


def merge_criteria(a: Column, b: Column) -> Column:
    """OR two criteria records flag by flag. A null record is skipped; the right
    name wins when it is not null."""
    merged = F.struct(
        F.coalesce(b["name"], a["name"]).alias("name"),
        *[(F.coalesce(a[f], F.lit(False)) | F.coalesce(b[f], F.lit(False))).alias(f) for f in FLAGS],
    )
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(merged)


def subtract_criteria(a: Column, b: Column) -> Column:
    """Clear in `a` every flag set in `b`; a non-null right name clears the name.
    Subtracting a null record leaves `a` unchanged."""
    diff = F.struct(
        F.when(b["name"].isNull(), a["name"]).alias("name"),
        *[(F.coalesce(a[f], F.lit(False)) & ~F.coalesce(b[f], F.lit(False))).alias(f) for f in FLAGS],
    )
    return F.when(b.isNull(), a).otherwise(diff)


def criteria_bits(record: Column) -> Column:
    return flags_to_bits({f: record[f] for f in FLAGS})


def format_criteria(name: Column, flags: Mapping[str, Column], state: Column) -> Column:
    """`[name,<ten flags>,state]` with lower-case booleans and no spaces; a null name
    prints as `null`."""
    fl = _flag_map(flags)
    parts = [F.coalesce(name, F.lit("null"))]
    parts += [F.when(fl[f], F.lit("true")).otherwise(F.lit("false")) for f in FLAGS]
    parts.append(state)
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))
