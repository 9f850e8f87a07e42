"""Vectorized fast-path validation of typical messages, one Arrow batch at a time.

Spark interprets array functions field by field, which would dominate the cost of a load. This
module runs the same checks on columns of fields, but never rejects a message. Messages with an
error, a value that needs escaping or a tag with several member positions fall back to
:func:`fixlake.functions.content.examine`.

Only the member positions are returned to Spark, which renders the JSON. A result larger than its
input batch would fill the worker's socket in both directions and could deadlock.
"""

from bisect import bisect_left
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, is_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from fixlake.functions.documents import TO_ESCAPE
from fixlake.functions.values import FORMS
from fixlake.functions.wire import FRAMED_PATTERN, SOH

# Slice batches to bound memory: the field columns are many times larger than their messages.
SLICE_BYTES = 512 * 1024

_VALIDATION_RESULT_TYPE = pa.struct(
    {"places": pa.list_(pa.int16()), "depth": pa.int32()}
)


@dataclass(frozen=True)
class Members:
    """Validation rules for all message ``types``, with their members flattened into columns.

    Groups are numbered in preorder, so nested groups follow their parent up to its ``group_end``
    (exclusive). Group 0 means no group.
    """

    types: pa.Array
    n_required: np.ndarray
    keys: pa.Array
    place: np.ndarray
    form: np.ndarray
    required: np.ndarray
    contested: np.ndarray
    depth: np.ndarray
    opens_entry: np.ndarray
    within: np.ndarray
    counts: np.ndarray
    group_end: np.ndarray

    @classmethod
    def collect(cls, rules_df: DataFrame) -> "Members":
        """Collect the output of :func:`fixlake.dictionary.rules.build_message_type_rules`."""
        table = rules_df.selectExpr(
            f"concat(exchange_name, {SOH}, msg_type) AS type",
            "size(required_places) AS n_required",
            f"""zip_with(member_slots, split(member_tags, ','), (slot, tag) -> struct(
                zeroifnull(try_cast(tag AS BIGINT)) AS tag,
                ifnull(try_cast(slot.place AS SMALLINT), 0S) AS place,
                zeroifnull(get(member_forms, slot.place - 1)) AS form,
                array_contains(required_places, slot.place) <=> TRUE AS required,
                array_contains(contested_slots.tag, slot.tag) <=> TRUE AS contested,
                zeroifnull(slot.depth) AS depth,
                slot.opens_entry <=> TRUE AS opens_entry,
                ifnull(slot.within, '') AS within,
                ifnull(slot.counts, '') AS counts)) AS members""",
        ).toArrow()
        member_lists = table["members"].combine_chunks()
        get_column = member_lists.flatten().field
        type_ids = np.asarray(member_lists.value_parent_indices())
        paths = sorted(
            {"", *get_column("within").to_pylist(), *get_column("counts").to_pylist()}
        )
        value_columns = (
            "place",
            "form",
            "required",
            "contested",
            "depth",
            "opens_entry",
        )
        group_columns = ("within", "counts")
        return cls(
            types=table["type"].combine_chunks(),
            n_required=np.asarray(table["n_required"]),
            keys=pa.array(type_ids << 32 | np.asarray(get_column("tag"))),
            group_end=np.array(
                [bisect_left(paths, path + chr(0x10FFFF)) for path in paths]
            ),
            **{name: np.asarray(get_column(name)) for name in value_columns},
            **{
                name: _index_of(get_column(name), pa.array(paths))
                for name in group_columns
            },
        )


def fast_validate(members: Broadcast, exchange_name: str, message: str) -> Column:
    """Return the fields' ``places`` and maximum ``depth``, or null if the fast path fails."""

    @arrow_udf(from_arrow_type(_VALIDATION_RESULT_TYPE))
    def validate_messages(
        exchanges: pa.Array, texts: pa.Array, is_utf8: pa.Array
    ) -> pa.Array:
        columns = [
            col.cast(pa.string()) for col in (exchanges, pc.if_else(is_utf8, texts, ""))
        ]
        end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0))
        bounds = [
            0,
            *np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1,
            len(texts),
        ]
        slices = (
            [col[start:end] for col in columns] for start, end in pairwise(bounds)
        )
        return pa.concat_arrays(
            [_validate_batch(members.value, *batch) for batch in slices]
        )

    return validate_messages(exchange_name, message, is_valid_utf8(message))


def _validate_batch(members: Members, exchanges: pa.Array, texts: pa.Array) -> pa.Array:
    is_framed, needs_escaping = (
        pc.match_substring_regex(texts, p) for p in (FRAMED_PATTERN, TO_ESCAPE)
    )
    is_eligible = pc.and_not(is_framed, needs_escaping).fill_null(False)
    if not is_eligible.true_count or not len(members.keys):
        return pa.nulls(len(texts), _VALIDATION_RESULT_TYPE)
    fields = pc.split_pattern(pc.ascii_rtrim(texts.filter(is_eligible), "\x01"), "\x01")
    tokens = pc.split_pattern(fields.flatten(), "=", max_splits=1).flatten()
    tags, values = (tokens.take(np.arange(start, len(tokens), 2)) for start in (0, 1))
    offsets = np.asarray(fields.offsets)
    message_ids = np.asarray(fields.value_parent_indices())

    type_keys = exchanges.filter(is_eligible), values.take(offsets[:-1] + 2)
    type_ids = _index_of(pc.binary_join_element_wise(*type_keys, "\x01"), members.types)
    member_ids = _index_of(
        type_ids[message_ids] << 32 | np.asarray(tags.cast(pa.int64())), members.keys
    )
    is_unknown = member_ids < 0
    member_ids = np.maximum(member_ids, 0)
    positions = members.place[member_ids]
    is_valid = (
        _count_required_fields(members, member_ids, message_ids)
        == members.n_required[type_ids]
    )
    for invalid_fields in (
        is_unknown | (positions == 0) | members.contested[member_ids],
        _find_misplaced_fields(members, member_ids, offsets),
        _find_duplicate_tags(members, member_ids, message_ids),
        _find_group_count_mismatches(members, member_ids, message_ids, values),
        _find_malformed_values(members, member_ids, values),
    ):
        is_valid[message_ids[invalid_fields]] = False
    max_depths = np.maximum.reduceat(members.depth[member_ids], offsets[:-1])
    columns = [pa.ListArray.from_arrays(offsets, positions), max_depths]
    results = pa.StructArray.from_arrays(
        columns, fields=list(_VALIDATION_RESULT_TYPE), mask=pa.array(~is_valid)
    )
    eligible_mask = np.asarray(is_eligible)
    return results.take(pa.array(np.cumsum(eligible_mask) - 1, mask=~eligible_mask))


def _count_required_fields(
    members: Members, member_ids: np.ndarray, message_ids: np.ndarray
) -> np.ndarray:
    keys = np.sort(
        (message_ids << 32 | member_ids)[members.required[member_ids]], kind="stable"
    )
    return np.bincount(keys[_run_start_mask(keys)] >> 32, minlength=message_ids[-1] + 1)


def _find_misplaced_fields(
    members: Members, member_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Flag group members not preceded by a field in the group or, for its first, by the count."""
    group_ids = members.within[member_ids]
    prev_count_group = np.roll(members.counts[member_ids], 1)
    open_group = np.where(
        members.opens_entry[member_ids] & (prev_count_group > 0),
        prev_count_group,
        np.roll(group_ids, 1),
    )
    open_group[offsets[:-1]] = 0
    return (open_group < group_ids) | (open_group >= members.group_end[group_ids])


def _find_duplicate_tags(
    members: Members, member_ids: np.ndarray, message_ids: np.ndarray
) -> np.ndarray:
    """Return a field index in each entry with a duplicate tag. Ungrouped fields form one entry."""
    order = np.argsort(members.within[member_ids], kind="stable")
    entry_ids = np.cumsum(
        members.opens_entry[member_ids[order]] | _run_start_mask(message_ids[order])
    )
    return order[
        ~_run_start_mask(np.sort(entry_ids << 32 | member_ids[order], kind="stable"))
    ]


def _find_group_count_mismatches(
    members: Members, member_ids: np.ndarray, message_ids: np.ndarray, values: pa.Array
) -> np.ndarray:
    """Find count fields that differ from the number of entries before the group's next count."""
    count_indices, entry_starts = (
        np.flatnonzero(c[member_ids]) for c in (members.counts, members.opens_entry)
    )
    group_ids = np.concatenate(
        [
            members.counts[member_ids[count_indices]],
            members.within[member_ids[entry_starts]],
        ]
    )
    sorted_keys = np.sort(
        group_ids << 32 | np.concatenate([count_indices, entry_starts])
    )
    group_ids = sorted_keys >> 32
    indices = sorted_keys & 0xFFFFFFFF
    is_count = members.counts[member_ids[indices]] == group_ids
    starts = np.flatnonzero(
        is_count | _run_start_mask(group_ids) | _run_start_mask(message_ids[indices])
    )
    entry_counts = pa.array(np.diff(starts, append=len(indices)) - 1).cast(pa.string())
    return indices[
        starts[np.asarray(pc.not_equal(values.take(indices[starts]), entry_counts))]
    ]


def _find_malformed_values(
    members: Members, member_ids: np.ndarray, values: pa.Array
) -> np.ndarray:
    format_ids = members.form[member_ids]
    is_malformed = np.zeros(len(member_ids), bool)
    for format_id, value_format in enumerate(FORMS, start=1):
        indices = np.flatnonzero(format_ids == format_id)
        is_match = pc.match_substring_regex(
            values.take(indices), rf"^(?:{value_format.pattern})\z"
        )
        is_malformed[indices] = ~np.asarray(is_match)
    return is_malformed


def _index_of(values: pa.Array | np.ndarray, value_set: pa.Array) -> np.ndarray:
    """Return the first index of each value in ``value_set``, or -1 if it is absent."""
    return np.asarray(
        pc.index_in(values, value_set, skip_nulls=True).fill_null(-1), np.int64
    )


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=-1) != 0
