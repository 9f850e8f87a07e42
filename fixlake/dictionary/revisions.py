"""Compare dictionaries with their proposed revisions, stored at the same path plus ``.next``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bool_or, col, expr

REVISION_SUFFIX = ".next"

# Flatten a dictionary into comparable items. A member produces one item per occurrence.
_ITEMS = """concat(
    array(struct('version' AS kind, 'version' AS item, version AS value, string(NULL) AS msg_type)),
    transform(fields, field -> struct(
        'field' AS kind,
        field.tag AS item,
        concat(field.name, ':', coalesce(field.fix_type, '')) AS value,
        string(NULL) AS msg_type)),
    transform(messages, message -> struct(
        'message' AS kind, message.msg_type AS item, message.name AS value, message.msg_type)),
    flatten(transform(messages, message -> transform(concat(envelope, message.members), member ->
        struct(
            'member' AS kind,
            concat(message.msg_type, ':', member.field.tag) AS item,
            IF(member.required, 'required', 'optional') AS value,
            message.msg_type)))))"""

# Every file is the old version for its own path. A revision is also the new version for its base.
_SIDES = f"""filter(
    array(
        struct(dict_path AS base, FALSE AS is_new),
        struct(left(dict_path, length(dict_path) - {len(REVISION_SUFFIX)}) AS base,
            TRUE AS is_new)),
    side -> NOT side.is_new OR endswith(dict_path, '{REVISION_SUFFIX}'))"""


def diff_revisions(files_df: DataFrame) -> DataFrame:
    """Return one row per version, field, message or member that differs in a file's revision.

    ``files_df`` must contain valid, expanded files. Members are compared only for message types
    present in both versions.
    """
    # "required" sorts after "optional", so max() marks a member required if any occurrence is.
    comparison_df = (
        files_df.selectExpr("dict_path", f"inline({_ITEMS})")
        .selectExpr("*", f"inline({_SIDES})")
        .groupBy(col("base").alias("dict_path"), "kind", "item", "msg_type")
        .agg(
            expr("bool_or(NOT is_new) AS in_old"),
            expr("bool_or(is_new) AS in_new"),
            expr("max(value) FILTER (WHERE NOT is_new) AS old_value"),
            expr("max(value) FILTER (WHERE is_new) AS new_value"),
        )
    )
    return (
        comparison_df.withColumn(
            "revised", _exists_in_both_versions("version", "dict_path")
        )
        .withColumn(
            "type_kept", _exists_in_both_versions("message", "dict_path", "msg_type")
        )
        .filter("revised AND (kind != 'member' OR type_kept)")
        .filter("in_old != in_new OR NOT old_value <=> new_value")
        .selectExpr(
            "dict_path",
            "kind",
            "item",
            "IF(in_old, IF(in_new, 'CHANGED', 'REMOVED'), 'ADDED') AS change",
            "old_value",
            "new_value",
        )
    )


def _exists_in_both_versions(kind: str, *partition_cols: str) -> Column:
    in_both = expr(f"kind = '{kind}' AND in_old AND in_new")
    return bool_or(in_both).over(Window.partitionBy(*partition_cols))
