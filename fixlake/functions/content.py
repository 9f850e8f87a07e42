"""Validation of a framed message's fields against the members of its message type.

The expressions read the columns of :func:`fixlake.dictionary.rules.build_message_type_rules` and
four arrays that :func:`examine` binds:

* ``fields``: the ``tag=value`` strings;
* ``places``: each field's first position in the member list, or 0 for an unknown tag;
* ``settled``: each field's resolved position in this message, which can differ if its tag has
  several;
* ``slots``: group metadata for count fields and fields inside groups only, each with its index
  ``field_at``. This array is null for a message without groups, which is the common case.
"""

from fixlake.functions import wire
from fixlake.functions.sql import min_duplicate, let, matches
from fixlake.functions.values import FORMS, INTEGER

_GROUPED = "arrays_overlap(places, group_places) AND NOT array_contains(places, 0)"


def examine(message: str, **renderings: str) -> str:
    """Return a struct with the first ``problem`` (``CODE: explanation``) or else the renderings.

    A check that passes returns null, which ``concat`` propagates to its whole error message.
    """
    output_fields = "".join(
        f", IF(problem IS NULL, {expression}, NULL) AS {name}"
        for name, expression in renderings.items()
    )
    return let(
        fields=wire.split_framed_fields(message),
        places=f"transform(fields, field -> find_in_set({wire.field_tag('field')}, member_tags))",
        settled=f"IF(size(contested_slots) > 0 AND {_GROUPED}, {_resolve_member_positions()}, places)",
        slots=f"IF({_GROUPED}, {_group_slots()}, NULL)",
        problem=f"""coalesce(
            concat('UNKNOWN_TAG: tag ', {_unknown_tag()}, ' is not a member of the type'),
            concat('BAD_STRUCTURE: ', IF(slots IS NULL, {_duplicate_tag_error("places")}, {_group_error()})),
            concat('MISSING_REQUIRED: tag ', {_missing_tag()}, ' is absent'),
            concat('BAD_TYPE: tag ', {_malformed_tag()}, ' lacks the form of its type'))""",
        result=f"struct(problem AS problem{output_fields})",
    )


def _group_slots() -> str:
    # A struct built here is much faster to read than one nested in the joined row.
    return let(
        indices="""filter(
            sequence(0, size(fields) - 1), at -> element_at(member_grouped, settled[at]))""",
        result="""zip_with(
            indices,
            transform(indices, at -> element_at(member_slots, settled[at])),
            (at, slot) -> struct(
                at AS field_at, slot.tag, slot.depth, slot.within, slot.counts, slot.opens_entry)
        )""",
    )


def _resolve_member_positions() -> str:
    """Resolve each ambiguous tag to the innermost position allowed after the previous field.

    Positions are accumulated in a string, which is much cheaper to append to than an array.
    """
    previous_slot = (
        "get(member_slots, try_cast(substring_index(taken, ',', -1) AS INT) - 1)"
    )
    is_candidate = f"slot.tag = element_at(member_slots, place).tag AND {_may_follow('slot', previous_slot)}"
    position = f"coalesce(get(filter(contested_slots, slot -> {is_candidate}), 0).place, place)"
    return f"""aggregate(
        places,
        '',
        (taken, place) -> concat(taken, ',', {position}),
        taken -> CAST(split(substr(taken, 2), ',') AS array<int>))"""


def _may_follow(slot: str, previous_slot: str) -> str:
    """Check that a group member follows a field in the group or, for its first, the count."""
    open_group = f"coalesce(IF({slot}.opens_entry, {previous_slot}.counts, NULL), {previous_slot}.within, '')"
    return f"({slot}.depth = 0 OR startswith({open_group}, {slot}.within))"


def _unknown_tag() -> str:
    return wire.field_tag("get(fields, int(array_position(places, 0)) - 1)")


def _duplicate_tag_error(places: str) -> str:
    tag = f"element_at(member_slots, {min_duplicate(places)}).tag"
    return f"IF(size(array_distinct({places})) < size({places}), {_duplicate_tag_message(tag)}, NULL)"


def _duplicate_tag_message(tag: str) -> str:
    return f"concat('tag ', {tag}, ' comes twice')"


def _group_error() -> str:
    """Check field placement first, so that each group can then be validated independently."""
    previous_slot = "get(member_slots, get(settled, slot.field_at - 1) - 1)"
    misplaced_slots = f"filter(slots, slot -> NOT {_may_follow('slot', previous_slot)})"
    outermost = "filter(settled, place -> element_at(member_outermost, place))"
    return f"""coalesce(
        concat('tag ', get({misplaced_slots}, 0).tag, ' stands outside the entries of its group'),
        {let(outermost=outermost, result=_duplicate_tag_error("outermost"))},
        array_min(transform(
            array_compact(array_distinct(slots.counts)),
            path -> coalesce({_duplicate_tag_message(_entry_duplicate_error())}, {_group_count_error()}))))"""


def _entry_duplicate_error() -> str:
    """Find a tag repeated in an entry of the group at ``path``, encoded as ``|,447,452,|,447``."""
    tag_sequence = """array_join(
        transform(slots, slot -> IF(slot.within = path, IF(slot.opens_entry, '|', slot.tag), NULL)),
        ',')"""
    return rf"get(regexp_extract_all({tag_sequence}, r',(\d++)[^|]*?,\1\b'), 0)"


def _group_count_error() -> str:
    """Check each count field of the group at ``path`` by decrementing it once per entry."""
    tokens = f"""array_compact(transform(slots, slot -> CASE
        WHEN slot.counts = path THEN {wire.field_value("fields[slot.field_at]")}
        WHEN slot.opens_entry AND slot.within = path THEN '' END))"""
    remaining = f"""aggregate({tokens}, 0L, (due, stated) ->
        CASE WHEN stated = '' THEN due - 1 WHEN due = 0 THEN {INTEGER.read("stated")} END)"""
    tag = "element_at(split(path, '/'), -2)"
    return f"IF({remaining} <=> 0, NULL, concat('tag ', {tag}, ' is not the number of entries'))"


def _missing_tag() -> str:
    return "get(member_slots, get(array_except(required_places, places), 0) - 1).tag"


def _malformed_tag() -> str:
    checks = (
        matches("field", f"[0-9]++=(?:{value_format.pattern})")
        for value_format in FORMS
    )
    branches = ", ".join(f"IF({check}, NULL, field)" for check in checks)
    malformed = f"elt(element_at(member_forms, place), {branches})"
    return wire.field_tag(
        f"array_min(zip_with(places, fields, (place, field) -> {malformed}))"
    )
