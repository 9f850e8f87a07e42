"""Build validation rules from the members of each message type.

Spark map lookups are linear scans, which are too slow to run for every field of every message.
Instead, each tag is looked up once in a tag list to get its 1-based position (``place``) among the
members, and all other attributes are read from arrays at that position.
"""

from pyspark.sql import DataFrame

from fixlake.functions.renderings import json_template
from fixlake.functions.sql import is_in, matches
from fixlake.functions.values import FORMS
from fixlake.functions.wire import TAG_PATTERN
from fixlake.operators.columns import compute_once

# A repeating group is identified by its tag path, such as "552/453/". ``within`` is the path of a
# member's enclosing group. For a count field, ``counts`` is the path of the group it counts.
_SLOTS = """transform(members, (member, at) -> struct(
    at + 1 AS place,
    member.field.tag,
    size(member.groups) AS depth,
    concat_ws('/', member.groups.tag, '') AS within,
    IF(member.is_count, concat_ws('/', member.groups.tag, member.field.tag, ''), NULL) AS counts,
    at > 0 AND size(member.groups) > size(members[at - 1].groups) AS opens_entry))"""

_GROUPED = "slot.depth > 0 OR slot.counts IS NOT NULL"

_INNERMOST_FIRST = """array_sort(member_slots, (a, b) ->
    2 * (b.depth - a.depth) + int(a.counts IS NULL) - int(b.counts IS NULL))"""


def build_message_type_rules(message_types_df: DataFrame, *key_cols: str) -> DataFrame:
    """Convert each message type's ``members`` into the columns used for content validation.

    * ``member_tags``: comma-separated tags of all members;
    * ``member_names``, ``member_templates``: each member's name and JSON key-value template;
    * ``member_forms``: the 1-based index of its value format in ``FORMS``, or null for free text;
    * ``member_slots``: its location in the repeating group hierarchy;
    * ``member_outermost``: whether it is outside all groups;
    * ``member_grouped``: whether it is inside a group or is a count field;
    * ``required_places``, ``group_places``: positions of the required and group-related tags;
    * ``contested_slots``: slots of tags used in multiple group contexts, innermost first.
    """
    # Use 0 as a placeholder for malformed tags, since no message has tag 0.
    sanitized_tags = f"transform(members.field.tag, tag -> IF({matches('tag', TAG_PATTERN)}, tag, '0'))"
    indexed_df = compute_once(
        message_types_df.select(*key_cols, "members"),
        member_tags=f"array_join({sanitized_tags}, ',')",
        member_slots=_SLOTS,
    )
    first_slot = "get(member_slots, find_in_set(slot.tag, member_tags) - 1)"
    differs_from_first = (
        f"slot.within != {first_slot}.within OR NOT slot.counts <=> {first_slot}.counts"
    )
    format_cases = " ".join(
        f"WHEN {is_in('fix_type', value_format.fix_types)} THEN {index}"
        for index, value_format in enumerate(FORMS, start=1)
    )
    first_field_name = "get(members, find_in_set(slot.tag, member_tags) - 1).field.name"
    required_tags = "filter(members, member -> member.required).field.tag"
    group_tags = f"filter(member_slots, slot -> {_GROUPED}).tag"
    return compute_once(
        indexed_df, shared=f"filter(member_slots, slot -> {differs_from_first}).tag"
    ).selectExpr(
        *key_cols,
        "member_tags",
        "members.field.name AS member_names",
        f"transform(member_slots, slot -> {json_template(first_field_name, 'slot')}) AS member_templates",
        f"transform(members.field.fix_type, fix_type -> CASE {format_cases} END) AS member_forms",
        "member_slots",
        "transform(member_slots, slot -> slot.depth = 0) AS member_outermost",
        f"transform(member_slots, slot -> {_GROUPED}) AS member_grouped",
        f"{_member_positions(required_tags)} AS required_places",
        f"{_member_positions(group_tags)} AS group_places",
        f"filter({_INNERMOST_FIRST}, slot -> array_contains(shared, slot.tag)) AS contested_slots",
    )


def _member_positions(tags: str) -> str:
    return f"array_distinct(transform({tags}, tag -> find_in_set(tag, member_tags)))"
