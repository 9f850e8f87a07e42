"""Infer a draft FIX dictionary using only intact messages.

Logs always contain some invalid messages, so inference uses match ratio thresholds instead of
requiring every message to agree.
"""

from xml.etree import ElementTree
from xml.etree.ElementTree import Element, SubElement

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    max_by,
    min_by,
    mode,
    row_number,
    split,
    struct,
)

from fixlake.dictionary.protocols import Protocols
from fixlake.functions import wire
from fixlake.functions.sql import is_in
from fixlake.functions.values import BOOLEAN, DATE, DECIMAL, INTEGER, TIMESTAMP
from fixlake.operators.columns import compute_once
from fixlake.operators.fields import explode_fields, count_by_layout
from fixlake.runtime.parallel import run_concurrently
from fixlake.runtime.scratch import Scratch, keep

MIN_REQUIRED_RATIO = 0.97
MIN_TYPE_MATCH_RATIO = 0.97
MIN_GROUP_MATCH_RATIO = 0.8

# Standard FIX header and trailer tags, excluding the NoHops repeating group.
_HEADER_TAGS = (
    """8 9 34 35 43 49 50 52 56 57 90 91 97 115 116 122 128 129 142 143 144 145 212 213
    347 369 1128 1129 1156""".split()
)
_TRAILER_TAGS = ["10", "89", "93"]

_TYPES_NARROWEST_FIRST = (BOOLEAN, DATE, INTEGER, DECIMAL, TIMESTAMP)
_MSG_TYPE_KEY = ["exchange_name", "msg_type"]
_TAG_KEY = ["exchange_name", "tag"]
_GROUP_KEY = ["exchange_name", "group_tag"]


def infer_members(messages: DataFrame, protocols: Protocols) -> DataFrame:
    """Infer dictionary metadata, with one row per exchange, message type and observed tag.

    ``group_tag`` is the count field of the innermost repeating group containing the tag, and
    ``position`` is the tag's typical position. Standard tag names come from ``protocols``.
    Messages are aggregated into three small summaries, and all inference runs on those.
    """
    spark = messages.sparkSession
    key_cols = [*_MSG_TYPE_KEY, "begin_string"]
    with Scratch(spark) as scratch:
        staged = scratch.stage(
            messages.select(*key_cols, "line_id", "fix_message")
        ).rows
        layouts, value_types, groups = run_concurrently(
            spark,
            lambda summary: scratch.stage(summary).rows,
            [
                count_by_layout(staged, *key_cols),
                _infer_value_types(staged),
                _infer_repeating_groups(staged),
            ],
        )
        members = (
            _compute_tag_presence(layouts)
            .join(_most_common_versions(layouts), "exchange_name")
            .join(value_types, _TAG_KEY)
            .join(
                groups.selectExpr("exchange_name", "group_tag AS tag", "opener"),
                _TAG_KEY,
                "left",
            )
            .join(
                _find_innermost_groups(layouts, groups), [*_MSG_TYPE_KEY, "tag"], "left"
            )
            .join(protocols.lookup(_unambiguous_tag_names(protocols)), "tag", "left")
        )
        return keep(_with_member_metadata(members), "draft-dictionary")


def render_draft_dictionaries(members: DataFrame) -> DataFrame:
    """Render the output of :func:`infer_members` as one ``dictionary_xml`` per exchange."""
    schema = (
        "exchange_name string, message_types int, fields int, dictionary_xml string"
    )
    return members.groupBy("exchange_name").applyInPandas(
        _render_draft_dictionary, schema
    )


def _infer_value_types(messages: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN avg(int({fmt.fits('value')})) >= {MIN_TYPE_MATCH_RATIO} THEN '{fmt.fix_types[0]}'"
        for fmt in _TYPES_NARROWEST_FIRST
    )
    # Widen a mostly integer tag to decimal instead of treating its fractional values as corrupt.
    has_decimals = (
        f"count_if({DECIMAL.fits('value')}) > count_if({INTEGER.fits('value')})"
    )
    return (
        explode_fields(messages, "exchange_name")
        .groupBy(_TAG_KEY)
        .agg(
            expr(f"CASE {when_clauses} ELSE 'STRING' END AS fitting"),
            expr(f"{has_decimals} AS some"),
        )
        .selectExpr(
            *_TAG_KEY, "IF(fitting = 'INT' AND some, 'FLOAT', fitting) AS value_type"
        )
    )


def _infer_repeating_groups(messages: DataFrame) -> DataFrame:
    """Find count fields: tags whose value n > 1 usually precedes n occurrences of the next tag."""
    with_tags = compute_once(messages, tags=f"split({wire.layout('fix_message')}, ',')")
    candidate_counts = f"""filter(
        transform({wire.split_framed_fields("fix_message")}, (field, i) ->
            struct(i AS at, {INTEGER.read(wire.field_value("field"))} AS stated)),
        number -> number.stated > 1)"""
    repeat_count = (
        f"size(filter({_tags_until_repeat('at')}, tag -> tag = get(tags, at + 1)))"
    )
    observations = f"""transform({candidate_counts}, number -> transform(array(number.at), at -> struct(
        tags[at] AS group_tag,
        IF(number.stated < size(tags) - at AND number.stated = {repeat_count}, tags[at + 1], NULL)
            AS opener))[0])"""
    return (
        with_tags.selectExpr("exchange_name", f"inline({observations})")
        .groupBy(*_GROUP_KEY, "opener")
        .count()
        .groupBy(_GROUP_KEY)
        .agg(
            F.max(struct("count", "opener")).alias("usual"),
            F.sum("count").alias("total"),
        )
        .where(
            f"usual.opener IS NOT NULL AND usual.count >= {MIN_GROUP_MATCH_RATIO} * total"
        )
        .select(*_GROUP_KEY, "usual.opener")
    )


def _tags_until_repeat(index: str) -> str:
    """Build SQL for the tags between the tag at ``index`` and its next occurrence, or the end."""
    remaining_tags = f"slice(tags, {index} + 2, size(tags))"
    next_occurrence = (
        f"array_position(array_append({remaining_tags}, tags[{index}]), tags[{index}])"
    )
    return f"slice({remaining_tags}, 1, int({next_occurrence}) - 1)"


def _find_innermost_groups(layouts: DataFrame, groups: DataFrame) -> DataFrame:
    """Map each tag to the innermost repeating group that contains it.

    A tag belongs to a group if it appears between two occurrences of the group's opening tag.
    A nested group has fewer members than its parent, so the smallest group is the innermost.
    """
    group_layouts = (
        layouts.withColumn("group_tag", explode("tags"))
        .join(groups, _GROUP_KEY)
        .withColumn("tags", split("layout", ","))
    )
    following_tags = _tags_until_repeat("int(array_position(tags, group_tag)) - 1")
    member_tags = (
        "slice(run, 1, size(run) - int(array_position(reverse(run), opener)) + 1)"
    )
    members = (
        compute_once(group_layouts, run=following_tags)
        .where("get(run, 0) = opener")
        .selectExpr(*_GROUP_KEY, f"explode({member_tags}) AS tag")
        .distinct()
        .withColumn("group_size", count("*").over(Window.partitionBy(_GROUP_KEY)))
    )
    return (
        group_layouts.select(*_MSG_TYPE_KEY, "group_tag")
        .distinct()
        .join(members, _GROUP_KEY)
        .groupBy(*_MSG_TYPE_KEY, "tag")
        .agg(min_by("group_tag", struct("group_size", "group_tag")).alias("group_tag"))
    )


def _compute_tag_presence(layouts: DataFrame) -> DataFrame:
    return (
        layouts.selectExpr("*", "size(tags) AS width", "posexplode(tags) AS (at, tag)")
        .groupBy(*_MSG_TYPE_KEY, "tag")
        .agg(
            F.sum("messages").alias("present"),
            expr(
                "bround(sum(messages * at / (width - 1)) / sum(messages), 9) AS usual_place"
            ),
        )
        .withColumn(
            "messages", F.max("present").over(Window.partitionBy(_MSG_TYPE_KEY))
        )
    )


def _most_common_versions(layouts: DataFrame) -> DataFrame:
    return (
        layouts.groupBy("exchange_name", "begin_string")
        .agg(F.sum("messages").alias("uses"))
        .groupBy("exchange_name")
        .agg(
            max_by("begin_string", struct("uses", "begin_string")).alias("begin_string")
        )
    )


def _unambiguous_tag_names(protocols: Protocols) -> DataFrame:
    """Return a one-to-one mapping between standard tags and field names."""
    return (
        protocols.field_definitions()
        .where(f"NOT {wire.is_custom('tag')}")
        .groupBy("tag")
        .agg(mode("name", deterministic=True).alias("name"))
        .groupBy("name")
        .agg(F.min("tag").alias("tag"))
    )


def _with_member_metadata(members: DataFrame) -> DataFrame:
    scope_expr = f"""CASE WHEN {is_in("tag", _HEADER_TAGS)} THEN 'header'
        WHEN {is_in("tag", _TRAILER_TAGS)} THEN 'trailer' ELSE 'message' END"""
    position_window = Window.partitionBy(_MSG_TYPE_KEY).orderBy(
        "scope", "usual_place", "tag"
    )
    return (
        members.withColumn("scope", expr(scope_expr))
        .withColumn("group_tag", expr("IF(scope = 'message', group_tag, NULL)"))
        .withColumn("position", row_number().over(position_window))
        .selectExpr(
            "exchange_name",
            "begin_string",
            "msg_type",
            "position",
            "scope",
            "tag",
            "coalesce(name, concat('Tag', tag)) AS field_name",
            "IF(opener IS NULL, value_type, 'NUMINGROUP') AS fix_type",
            f"group_tag IS NULL AND present >= {MIN_REQUIRED_RATIO} * messages AS required",
            "group_tag",
            "opener AS first_member",
            "present",
            "messages",
        )
    )


def _render_draft_dictionary(members: pd.DataFrame) -> pd.DataFrame:
    members = members.sort_values(["msg_type", "position"])
    version = dict(
        zip(("type", "major", "minor"), members.begin_string.iloc[0].split(".", 2))
    )
    root = Element("fix", version)
    msg_type_count = members.msg_type.nunique()
    for scope in ("header", "trailer"):
        scope_members = members[members.scope == scope]
        always_required = (
            scope_members.groupby("tag").required.transform("sum") == msg_type_count
        )
        _append_member_elements(
            SubElement(root, scope), scope_members.assign(required=always_required)
        )
    messages = SubElement(root, "messages")
    for msg_type, rows in members.groupby("msg_type"):
        message = SubElement(
            messages, "message", name=f"Message{msg_type}", msgtype=msg_type
        )
        _append_member_elements(message, rows[rows.scope == "message"])
    fields = SubElement(root, "fields")
    for row in sorted(
        members.drop_duplicates("tag").itertuples(), key=lambda row: int(row.tag)
    ):
        SubElement(
            fields, "field", number=row.tag, name=row.field_name, type=row.fix_type
        )
    ElementTree.indent(root)
    xml = ElementTree.tostring(root, encoding="unicode")
    return pd.DataFrame(
        [(members.exchange_name.iloc[0], msg_type_count, len(fields), xml)]
    )


def _append_member_elements(parent: Element, members: pd.DataFrame, group=None) -> None:
    """Recursively append the members of ``group``, opening tag first, or top-level ones if None."""
    in_group = (
        members.group_tag.isna() if group is None else members.group_tag == group.tag
    )
    direct_members = members[in_group].drop_duplicates("tag").itertuples()
    for row in sorted(
        direct_members, key=lambda row: group is None or row.tag != group.first_member
    ):
        kind = "field" if pd.isna(row.first_member) else "group"
        element = SubElement(
            parent, kind, name=row.field_name, required="NY"[int(row.required)]
        )
        if kind == "group":
            _append_member_elements(element, members, row)
