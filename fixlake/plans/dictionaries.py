"""Queries over dictionary files, and dictionary inference for exchanges that have none."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fixlake.dictionary.files import (
    OK,
    validate_dictionary_files,
    expand_dictionary_files,
)
from fixlake.dictionary.revisions import diff_revisions
from fixlake.functions.text import has_byte_order_mark
from fixlake.functions.wire import is_custom
from fixlake.models.inference import render_draft_dictionaries, infer_members
from fixlake.operators.decode import intact
from fixlake.sources.configs import TEXT
from fixlake.sources.lake import Lake


def dictionary_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each dictionary file and report its first error, if any."""
    return validate_dictionary_files(
        Lake(spark, data_dir).table("dictionary_files")
    ).selectExpr(
        "dict_path",
        "status",
        f"{has_byte_order_mark('file_bytes')} AS has_bom",
        "version",
        "coalesce(detail, concat('defines ', size(fields), ' fields')) AS detail",
    )


def dictionary_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field definitions of all valid dictionaries, flagging custom tags."""
    return (
        validate_dictionary_files(Lake(spark, data_dir).table("dictionary_files"))
        .selectExpr("dict_path", "version", "inline(fields)")
        .selectExpr(
            "dict_path",
            "tag",
            "version",
            "name AS field_name",
            "fix_type",
            f"{is_custom('tag')} AS is_custom",
            "size(codes) AS enum_count",
        )
    )


def dictionary_message_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each live exchange's message types with the layer and file that define them."""
    message_types = Lake(spark, data_dir).protocols.message_types()
    return message_types.selectExpr(
        "exchange_name",
        "msg_type",
        "msg_name",
        "msg_cat",
        "layer",
        "dict_path",
        "begin_string",
    )


def dictionary_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every allowed field location in each message type, with components expanded."""
    return (
        Lake(spark, data_dir)
        .protocols.message_types()
        .selectExpr("exchange_name", "msg_type", "inline(members)")
        .selectExpr(
            "exchange_name",
            "msg_type",
            "scope",
            "field.tag",
            "field.name AS field_name",
            "field.fix_type",
            "array_join(components, '/') AS component_path",
            "array_join(groups.name, '/') AS group_path",
            "required",
        )
    )


def dictionary_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields, messages, members and version each revision adds, removes or changes."""
    files = expand_dictionary_files(Lake(spark, data_dir).table("dictionary_files"))
    return diff_revisions(files.filter(col("status") == OK))


def dictionary_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer layouts, required fields, types and groups for exchanges that are not live."""
    lake = Lake(spark, data_dir)
    non_live_records = lake.records(TEXT).filter(f"NOT {lake.protocols.covers()}")
    return infer_members(intact(non_live_records), lake.protocols)


def dictionary_draft_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the output of :func:`dictionary_inference` as ready-to-use XML dictionaries."""
    return render_draft_dictionaries(dictionary_inference(spark, data_dir))
