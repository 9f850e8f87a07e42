"""Diagnostics on how well FIX messages conform to their dictionaries."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    length,
    min_by,
    sort_array,
)

from fixlake.dictionary.protocols import FIELD_KEY, MEMBER_KEY, TYPE_KEY
from fixlake.functions import wire
from fixlake.functions.sql import percent
from fixlake.functions.values import BOOLEAN, DECIMAL, INTEGER, TIMESTAMP
from fixlake.operators.columns import read_tags
from fixlake.operators.decode import check_content, decode, intact, decode_valid_records
from fixlake.operators.fields import explode_fields, count_by_layout
from fixlake.runtime.bounds import create_lookup_df
from fixlake.sources.configs import CSV, TEXT
from fixlake.sources.lake import Lake

_PROPOSED_TYPES = {
    "BOOLEAN": BOOLEAN,
    "INT": INTEGER,
    "FLOAT": DECIMAL,
    "UTCTIMESTAMP": TIMESTAMP,
}


def parse_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up parsed and quarantined counts and success rate per file, per exchange and overall."""
    lake = Lake(spark, data_dir)
    file_counts = (
        decode(lake.selected_records(TEXT, CSV), lake.protocols)
        .groupBy("exchange_name", "file_name")
        .agg(count("*").alias("total"), count("fault").alias("quarantined"))
    )
    # A rollup of empty input has no grand total, so add a zero row and keep it only at that level.
    zero_row = spark.sql("SELECT NULL, NULL, 0L, 0L")
    return (
        file_counts.union(zero_row)
        .rollup("exchange_name", "file_name")
        .agg(
            expr(
                "elt(int(grouping_id()) + 1, 'file', 'exchange', NULL, 'all') AS level"
            ),
            F.sum("total").alias("total"),
            F.sum("quarantined").alias("quarantined"),
        )
        .filter("total > 0 OR level = 'all'")
        .selectExpr(
            "level",
            "exchange_name",
            "file_name",
            "total",
            "total - quarantined AS parsed",
            "quarantined",
            f"{percent('total - quarantined', 'total')} AS success_rate",
        )
    )


def message_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count intact messages and distinct senders per type, with its name, category and layer."""
    lake = Lake(spark, data_dir)
    message_types = lake.protocols.lookup(lake.protocols.message_types())
    return (
        read_tags(intact(lake.live_records(TEXT, CSV)), sender=49)
        .groupBy(TYPE_KEY)
        .agg(count("*").alias("messages"), count_distinct("sender").alias("senders"))
        .join(message_types, TYPE_KEY, "left")
        .select(*TYPE_KEY, "msg_name", "msg_cat", "layer", "messages", "senders")
    )


def enum_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each enum value in valid messages, with its dictionary description if available."""
    lake = Lake(spark, data_dir)
    protocols = lake.protocols
    return (
        explode_fields(
            decode_valid_records(lake.live_records(TEXT), lake.protocols), *TYPE_KEY
        )
        .join(protocols.lookup(protocols.member_fields().filter("coded")), MEMBER_KEY)
        .groupBy(*MEMBER_KEY, "value", "field_name", "layer")
        .agg(count("*").alias("occurrences"))
        .join(protocols.lookup(protocols.codes()), [*FIELD_KEY, "value"], "left")
        .select(*MEMBER_KEY, "value", "field_name", "description", "occurrences")
    )


def unknown_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tags in intact messages that are not allowed for their message type."""
    lake = Lake(spark, data_dir)
    protocols = lake.protocols
    return (
        count_by_layout(intact(lake.live_records(TEXT)), *TYPE_KEY, "file_path")
        .join(protocols.lookup(protocols.message_types()), TYPE_KEY, "semi")
        .withColumn("tag", explode_outer("tags"))
        .join(protocols.lookup(protocols.member_fields()), MEMBER_KEY, "anti")
        .groupBy(MEMBER_KEY)
        .agg(
            F.sum("messages").alias("messages"),
            count_distinct("file_path").alias("files"),
            F.min("first_line_id").alias("first_line_id"),
        )
        .join(_defined_tags(lake), ["exchange_name", "tag"], "left")
        .selectExpr(
            *MEMBER_KEY,
            "defined <=> TRUE AS defined",
            f"{wire.is_custom('tag')} AS is_custom",
            "messages",
            "files",
            "first_line_id",
        )
    )


def missing_required_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report required fields missing from intact messages, per exchange and message type."""
    lake = Lake(spark, data_dir)
    protocols = lake.protocols
    return (
        count_by_layout(intact(lake.live_records(TEXT)), *TYPE_KEY)
        .join(protocols.lookup(protocols.member_fields().filter("required")), TYPE_KEY)
        .withColumn("lacking", ~array_contains("tags", col("tag")))
        .groupBy(*MEMBER_KEY, "field_name")
        .agg(
            expr("sum(messages) FILTER (WHERE lacking) AS messages"),
            F.sum("messages").alias("checked"),
            expr("min(first_line_id) FILTER (WHERE lacking) AS first_line_id"),
        )
        .filter("first_line_id IS NOT NULL")
    )


def version_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the FIX versions in each exchange's logs with its dictionary version.

    Whole files in another version suggest a wrong dictionary; isolated messages suggest outliers.
    """
    lake = Lake(spark, data_dir)
    expected_version = lake.protocols.expected_version()
    return (
        intact(lake.live_records(TEXT, CSV))
        .groupBy("exchange_name", "file_path", "begin_string")
        .count()
        .withColumn("versions", count("*").over(Window.partitionBy("file_path")))
        .groupBy("exchange_name", "begin_string")
        .agg(
            expr(f"{expected_version} AS expected"),
            expr(f"begin_string != {expected_version} AS mismatch"),
            F.sum("count").alias("messages"),
            count("*").alias("files"),
            count_if(col("versions") == 1).alias("whole_files"),
        )
    )


def best_dictionary_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the live exchange whose dictionaries parse the most records of each log.

    The result also includes the valid record count for the log's own exchange.
    """
    lake = Lake(spark, data_dir)
    file_counts = lake.table("log_lines").groupBy("file_path", "exchange_name").count()
    sort_key = expr("struct(-score, candidate != exchange_name, candidate)")
    best_matches = (
        _valid_counts_by_candidate(lake)
        .groupBy("file_path")
        .agg(
            expr("max(score) FILTER (WHERE candidate = exchange_name) AS own_score"),
            min_by("candidate", sort_key).alias("best_exchange"),
            F.max("score").alias("best_score"),
        )
    )
    return file_counts.join(best_matches, "file_path", "left").selectExpr(
        "file_path",
        "exchange_name",
        "count AS records",
        f"IF({lake.protocols.covers()}, coalesce(own_score, 0), NULL) AS own_valid",
        "best_exchange",
        "coalesce(best_score, 0) AS best_valid",
    )


def dictionary_upgrade_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare log line validation results under the current and revised dictionaries."""
    lake = Lake(spark, data_dir)
    current = lake.protocols
    revised = lake.exchanges.revised
    affected = [
        name for name, files in current.files.items() if files != revised.files[name]
    ]
    records = lake.records(TEXT).filter(col("exchange_name").isin(affected))
    for protocols, result_col in ((current, "fault_before"), (revised, "fault_after")):
        records = decode(records, protocols.only(affected)).selectExpr(
            *records.columns, f"coalesce(fault, 'VALID') AS {result_col}"
        )
    return records.groupBy("exchange_name", "fault_before", "fault_after").agg(
        count("*").alias("messages"), F.min("line_id").alias("first_line_id")
    )


def custom_field_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose dictionary entries for undefined custom tags, inferring the narrowest type."""
    lake = Lake(spark, data_dir)
    candidate_fields = r"regexp_extract_all(fix_message, r'\x01(\d{4,9}=[^\x01]+)')"
    type_cases = " ".join(
        f"WHEN bool_and({value_format.fits('value')}) THEN '{type_name}'"
        for type_name, value_format in _PROPOSED_TYPES.items()
    )
    return (
        intact(lake.live_records(TEXT, CSV))
        .selectExpr(*TYPE_KEY, f"explode({candidate_fields}) AS field")
        .selectExpr(
            "*",
            f"{wire.field_tag('field')} AS tag",
            f"{wire.field_value('field')} AS value",
        )
        .filter(wire.is_custom("tag"))
        .join(_defined_tags(lake), ["exchange_name", "tag"], "anti")
        .groupBy("exchange_name", "tag")
        .agg(
            expr(f"CASE {type_cases} ELSE 'STRING' END AS fix_type"),
            sort_array(collect_set("msg_type")).alias("msg_types"),
            count("*").alias("occurrences"),
            F.max(length("value")).alias("max_length"),
        )
    )


def dictionary_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's fill rate in valid messages per type, including unused fields."""
    lake = Lake(spark, data_dir)
    field_counts = (
        count_by_layout(
            decode_valid_records(lake.live_records(TEXT, CSV), lake.protocols),
            *TYPE_KEY,
        )
        .withColumn("tag", explode_outer("tags"))
        .groupBy(MEMBER_KEY)
        .agg(F.sum("messages").alias("present"))
    )
    # Every message has tag 35, so the highest field count equals the type's message count.
    return (
        lake.protocols.member_fields()
        .join(field_counts, MEMBER_KEY, "left")
        .fillna({"present": 0})
        .withColumn("messages", F.max("present").over(Window.partitionBy(TYPE_KEY)))
        .select(*MEMBER_KEY, "field_name", "messages", "present")
        .withColumn("fill_rate", expr(percent("present", "messages")))
    )


def _defined_tags(lake: Lake) -> DataFrame:
    tags = lake.protocols.field_definitions().selectExpr(
        "exchange_name", "tag", "TRUE AS defined"
    )
    return lake.protocols.lookup(tags.distinct())


def _valid_counts_by_candidate(lake: Lake) -> DataFrame:
    """Count valid messages per log and candidate live exchange as ``score``, omitting zeros.

    Framing is validated once. Each message is then checked only against dictionaries of its FIX
    version, and exchanges with identical dictionaries share a single check.
    """
    exchange_groups = defaultdict(list)
    for name, files in lake.protocols.files.items():
        exchange_groups[tuple(file.digest for file in files)].append(name)
    distinct_protocols = lake.protocols.only(
        names[0] for names in exchange_groups.values()
    )
    candidates = create_lookup_df(
        lake.spark,
        [
            (distinct_protocols.files[names[0]][0].version, names[0], names)
            for names in exchange_groups.values()
        ],
        "begin_string string, exchange_name string, candidates array<string>",
    )
    messages = intact(lake.records(TEXT)).withColumnRenamed("exchange_name", "owner")
    return (
        check_content(messages.join(candidates, "begin_string"), distinct_protocols)
        .filter("problem IS NULL")
        .groupBy("file_path", col("owner").alias("exchange_name"), "candidates")
        .agg(count("*").alias("score"))
        .withColumn("candidate", explode("candidates"))
    )
