"""Output formats for valid messages.

These expressions are passed to :func:`fixlake.functions.content.examine` and read its arrays.
"""

from fixlake.functions import wire
from fixlake.functions.documents import escape_json, needs_escaping
from fixlake.functions.sql import literal

JSON = "json_data"
JSON_COUNTS = "json_counts"
GROUP_FIELDS = "group_fields"

# Template markers. They cannot collide with names or values, as JSON escapes control characters.
_HOLE = "\x02"
_SAME_ENTRY = "\x03"
_NEW_ENTRY = "\x04"


def renderings_by_column(message: str) -> dict[str, str]:
    """Return the decoder's available output expressions, keyed by column name."""
    return {
        JSON: render_json(message),
        JSON_COUNTS: json_counts(),
        GROUP_FIELDS: group_fields(),
    }


def json_template(name: str, slot: str) -> str:
    """Build a member's JSON pair with a value placeholder, independent of adjacent fields.

    The template starts with a marker for each enclosing group and ends by closing them all. A
    count field has an empty array instead of a placeholder.
    """
    opens_entry = f"int({slot}.opens_entry)"
    return f"""concat(
        repeat({literal(_SAME_ENTRY)}, {slot}.depth - {opens_entry}),
        repeat({literal(_NEW_ENTRY)}, {opens_entry}),
        '"', {escape_json(name)}, '":',
        IF({slot}.counts IS NULL, concat('"', {literal(_HOLE)}, '"'), '[]'),
        repeat('}}]', {slot}.depth))"""


def render_json(message: str) -> str:
    """Render a JSON object of field names to raw values, with each group as an array of objects.

    The field templates are filled and concatenated. Then, one nesting level at a time, each marker
    removes the closing brackets of the group that its field continues.
    """
    escaped = f"transform(fields, field -> {escape_json('field')})"
    depth = "zeroifnull(array_max(slots.depth))"
    return fill_json_templates(
        "settled", f"IF({needs_escaping(message)}, {escaped}, fields)", depth
    )


def fill_json_templates(positions: str, escaped_fields: str, depth: str) -> str:
    """Render fields as JSON, given their member ``positions`` and maximum ``depth``."""
    pairs = f"""zip_with({positions}, {escaped_fields}, (place, field) -> replace(
        element_at(member_templates, place), {literal(_HOLE)}, {wire.field_value("field")}))"""
    continue_entries = _replace_literal("joined", "}]," + _SAME_ENTRY, ",")
    start_entries = _replace_literal(
        _replace_literal("joined", "}]," + _NEW_ENTRY, "},{"), "[]," + _NEW_ENTRY, "[{"
    )
    return f"""aggregate(
        array_repeat(0, {depth}),
        concat('{{', array_join({pairs}, ','), '}}'),
        (joined, level) -> {continue_entries},
        joined -> IF({depth} = 0, joined, {start_entries}))"""


def json_counts() -> str:
    """Count the top-level keys, group entries and leaf values in the rendered JSON."""

    def count_slots(condition: str) -> str:
        return f"IF(slots IS NULL, 0, size(filter(slots, slot -> {condition})))"

    return f"""struct(
        size(fields) - {count_slots("slot.depth > 0")} AS top_keys,
        {count_slots("slot.opens_entry")} AS entries,
        size(fields) - {count_slots("slot.counts IS NOT NULL")} AS leaves)"""


def group_fields() -> str:
    """Return the count fields and group fields in order, or null if there are no group entries."""
    field_structs = f"""transform(slots, slot -> struct(
        element_at(member_names, places[slot.field_at]) AS name,
        {wire.field_value("fields[slot.field_at]")} AS value,
        slot.depth,
        slot.opens_entry,
        slot.counts IS NOT NULL AS is_count))"""
    return f"IF(array_contains(slots.opens_entry, TRUE), {field_structs}, NULL)"


def _replace_literal(text: str, old: str, new: str) -> str:
    return f"replace({text}, {literal(old)}, {literal(new)})"
