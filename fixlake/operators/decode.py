"""Decode raw messages, validating framing, version, length, checksum and content in that order.

Dictionaries are attached with a broadcast join and everything else is row-level, so messages are
never shuffled and all operators support streaming. Malformed messages never raise an error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from fixlake.dictionary.protocols import TYPE_KEY, Protocols
from fixlake.functions import content, wire
from fixlake.functions.bulk import fast_validate
from fixlake.functions.checksum import framed_checksum
from fixlake.functions.renderings import JSON, renderings_by_column, fill_json_templates
from fixlake.functions.sql import error_code, error_detail, is_in
from fixlake.operators.columns import compute_once, expand_struct_once

# Error codes in validation order; each message reports only the first that applies.
FAULTS = (
    "BLANK",
    "MALFORMED_PAIR",
    "MISSING_HEADER",
    "VERSION_MISMATCH",
    "BAD_BODY_LENGTH",
    "BAD_CHECKSUM",
    "UNKNOWN_MSGTYPE",
    "UNKNOWN_TAG",
    "BAD_STRUCTURE",
    "MISSING_REQUIRED",
    "BAD_TYPE",
)


def with_checksum(records: DataFrame, message_expr: str = "fix_message") -> DataFrame:
    """Add the ``actual_checksum`` of each message; null if it is not framed."""
    return _apply_arrow_udfs(records, actual_checksum=_checksum(message_expr))


def with_intact_flag(records: DataFrame) -> DataFrame:
    """Add ``intact``: whether framing, length and checksum are valid. No dictionary is needed."""
    is_intact = wire.is_intact("fix_message", "actual_checksum")
    return with_checksum(records).selectExpr(
        "* EXCEPT (actual_checksum)", f"{is_intact} AS intact"
    )


def intact(records: DataFrame) -> DataFrame:
    """Filter to records with an intact message and add ``begin_string`` and ``msg_type``."""
    return (
        with_intact_flag(records)
        .filter("intact")
        .selectExpr(
            "* EXCEPT (intact)",
            f"{wire.begin_string('fix_message')} AS begin_string",
            f"{wire.msg_type('fix_message')} AS msg_type",
        )
    )


def filter_intact_by_type(records: DataFrame, *msg_types: str) -> DataFrame:
    """Apply :func:`intact` to the given message types, dropping other types before validation."""
    return intact(records.filter(is_in(wire.msg_type("fix_message"), msg_types)))


def decode(records: DataFrame, protocols: Protocols, *renderings: str) -> DataFrame:
    """Validate and decode each ``fix_message`` using the dictionaries for its ``exchange_name``.

    Adds ``fault`` and ``detail`` (null for valid messages) and ``msg_type`` (null if the frame is
    invalid). Each requested rendering from :mod:`fixlake.functions.renderings` also becomes a
    column, null for invalid messages. No records are dropped: without dictionaries, every message
    type is unknown. Length and checksum use the ``encoding`` column if present, otherwise UTF-8.
    Exchange-specific delimiters are normalized to SOH in the output.
    """
    version = protocols.expected_version()
    encoded_message = "fix_message"
    if "encoding" in records.columns:
        encoded_message = "IF(encoding != 'UTF-8', string(encode(fix_message, encoding)), fix_message)"
    records = records.withColumn("fix_message", expr(protocols.with_soh("fix_message")))
    udf_calls = {"actual_checksum": _checksum(encoded_message)}
    if renderings == (JSON,) and (members := protocols.shared_members()):
        udf_calls["voucher"] = fast_validate(members, "exchange_name", "fix_message")
    frame_checked = compute_once(
        _apply_arrow_udfs(records, **udf_calls),
        frame_problem=wire.frame_problem(encoded_message, "actual_checksum", version),
    ).selectExpr(
        "*", f"IF(frame_problem IS NULL, {wire.msg_type('fix_message')}, NULL) msg_type"
    )
    first_error = "coalesce(frame_problem, problem)"
    return check_content(
        frame_checked, protocols, *renderings, vouchers="voucher" in udf_calls
    ).selectExpr(
        f"* EXCEPT ({', '.join(udf_calls)}, frame_problem, problem)",
        f"{error_code(first_error)} AS fault",
        f"{error_detail(first_error)} AS detail",
    )


def decode_to_json(records: DataFrame, protocols: Protocols) -> DataFrame:
    """Run :func:`decode` with JSON in ``json_data``, preserving the original ``fix_message``."""
    decoded = decode(
        records.withColumn("as_logged", col("fix_message")), protocols, JSON
    )
    return decoded.withColumn("fix_message", col("as_logged")).drop("as_logged")


def decode_valid_records(
    records: DataFrame, protocols: Protocols, *renderings: str
) -> DataFrame:
    """Decode records and return only those that pass validation."""
    return (
        decode(records, protocols, *renderings)
        .filter("fault IS NULL")
        .drop("fault", "detail")
    )


def check_content(
    messages: DataFrame, protocols: Protocols, *renderings: str, vouchers: bool = False
) -> DataFrame:
    """Add each framed message's first content error as ``problem``, along with its renderings.

    ``vouchers`` enables a JSON-only fast path: messages with a non-null ``voucher`` have already
    been validated and are only rendered.
    """
    with_rules = messages.join(protocols.lookup(protocols.rules()), TYPE_KEY, "left")
    rendering_exprs = {
        name: renderings_by_column("fix_message")[name] for name in renderings
    }
    validation_expr = content.examine("fix_message", **rendering_exprs)
    if vouchers:
        json_expr = fill_json_templates(
            "voucher.places", wire.split_framed_fields("fix_message"), "voucher.depth"
        )
        fast_path_expr = f"struct(string(NULL) AS problem, {json_expr} AS {JSON})"
        validation_expr = f"IF(voucher IS NULL, {validation_expr}, {fast_path_expr})"
    validated = expand_struct_once(
        with_rules.selectExpr("*", "member_tags IS NOT NULL AS defined"),
        f"IF(defined, {validation_expr}, NULL)",
    )
    unknown_type_error = "concat('UNKNOWN_MSGTYPE: no dictionary defines ', msg_type)"
    error_col = expr(f"IF(defined, problem, {unknown_type_error}) AS problem")
    return validated.select(*messages.columns, error_col, *renderings)


def _checksum(message_expr: str) -> Column:
    return framed_checksum(
        expr(message_expr), expr(wire.checksummed_length(message_expr))
    )


def _apply_arrow_udfs(records: DataFrame, **udf_calls: Column) -> DataFrame:
    """Add Arrow UDF results as columns, using a single Python round trip per batch."""
    temp_names = {name: f"{name}_call" for name in udf_calls}
    with_results = records.withColumns(
        {temp_names[name]: call for name, call in udf_calls.items()}
    )
    return compute_once(with_results, **temp_names).drop(*temp_names.values())
