"""Explode the repeating groups of valid messages into one row per entry."""

from pyspark.sql import DataFrame

from fixlake.dictionary.protocols import Protocols
from fixlake.functions.renderings import GROUP_FIELDS
from fixlake.functions.sql import let
from fixlake.operators.decode import decode_valid_records

_NO_ENTRIES = """CAST(array() AS array<struct<group_path: string, group_name: string, depth: int,
    number: int, entry_fields: array<string>>>)"""
_ENTRY_PATH = "concat(entry.group_path, '[', entry.number, ']')"

# The entry containing ``field``: the open entry at its depth, or a new one if the field starts it.
_OPEN_ENTRY = "walk.open[field.depth - 1]"
_CURRENT_ENTRY = f"""IF(field.depth = 0, NULL, struct(
    {_OPEN_ENTRY}.group_path,
    {_OPEN_ENTRY}.group_name,
    field.depth,
    {_OPEN_ENTRY}.number + int(field.opens_entry) AS number,
    concat(
        IF(field.opens_entry, array(), {_OPEN_ENTRY}.entry_fields),
        IF(field.is_count, array(), array(concat(field.name, '=', field.value)))
    ) AS entry_fields))"""

# A count field starts its group with an empty placeholder (entry 0), which is filtered out later.
_PLACEHOLDER_ENTRY = f"""IF(NOT field.is_count, NULL, struct(
    concat_ws('.', {_ENTRY_PATH}, field.name) AS group_path,
    field.name AS group_name,
    field.depth + 1 AS depth,
    0 AS number,
    CAST(array() AS array<string>) AS entry_fields))"""

# A field closes all deeper entries, plus the entry at its own depth if it starts a new one.
_AGGREGATE_STEP = f"""struct(
    concat(
        filter(walk.open, above -> above.depth < field.depth),
        array_compact(array(entry, {_PLACEHOLDER_ENTRY}))
    ) AS open,
    concat(
        walk.closed,
        filter(walk.open, below -> below.depth + int(field.opens_entry) > field.depth)
    ) AS closed)"""


def explode_group_entries(
    records: DataFrame, protocols: Protocols, *passthrough_cols: str
) -> DataFrame:
    """Return one row per group entry at any depth, with its own ``entry_fields`` as ``name=value``.

    ``entry_path`` starts at the outermost group, e.g. ``NoSides[2].NoPartyIDs[1]``. Each message's
    fields are processed in a single pass with a stack of open entries, so no shuffle is needed.
    """
    entries_expr = f"""aggregate(
        {GROUP_FIELDS},
        struct({_NO_ENTRIES} AS open, {_NO_ENTRIES} AS closed),
        (walk, field) -> {let(entry=_CURRENT_ENTRY, result=_AGGREGATE_STEP)},
        walk -> concat(walk.closed, walk.open))"""
    return (
        decode_valid_records(records, protocols, GROUP_FIELDS)
        .selectExpr(*passthrough_cols, f"explode({entries_expr}) AS entry")
        .filter("entry.number > 0")
        .selectExpr(
            *passthrough_cols,
            f"{_ENTRY_PATH} AS entry_path",
            "entry.group_name",
            "entry.depth",
            "entry.entry_fields",
        )
    )
