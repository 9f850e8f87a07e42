"""Extract fields and tag layouts from intact messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fixlake.functions import wire


def explode_fields(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode framed messages into one row per field: 1-based ``position``, ``tag``, ``value``."""
    explode_expr = (
        f"posexplode({wire.split_framed_fields('fix_message')}) AS (field_index, field)"
    )
    return messages.selectExpr(*passthrough_cols, explode_expr).selectExpr(
        *passthrough_cols,
        "field_index + 1 AS position",
        f"{wire.field_tag('field')} AS tag",
        f"{wire.field_value('field')} AS value",
    )


def count_by_layout(messages: DataFrame, *key_cols: str) -> DataFrame:
    """Count framed messages by key and ``layout``, adding distinct ``tags`` and ``first_line_id``.

    Downstream logic that depends only on tag presence can run on this small aggregate.
    """
    return (
        messages.selectExpr(
            *key_cols, "line_id", f"{wire.layout('fix_message')} AS layout"
        )
        .groupBy(*key_cols, "layout")
        .agg(count("*").alias("messages"), F.min("line_id").alias("first_line_id"))
        .withColumn("tags", expr("array_distinct(split(layout, ','))"))
    )
