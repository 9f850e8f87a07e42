"""SQL UDFs for parsing FIX messages, built from the same expressions as the load jobs."""

import hashlib
import re

from pyspark.sql import SparkSession
from pyspark.sql.functions import collect_list, map_from_entries, struct, to_json

from fixlake.dictionary.protocols import TYPE_KEY, Protocols
from fixlake.functions import content, wire
from fixlake.functions.checksum import framed_checksum
from fixlake.functions.renderings import render_json
from fixlake.functions.sql import let, literal, switch
from fixlake.runtime.bounds import MAX_BROADCAST_BYTES, LimitExceededError
from fixlake.runtime.parallel import run_concurrently


def parser_name(exchange_name: str) -> str:
    """Return ``parse_fix_<exchange>``, sanitized and made unique with a hash suffix if needed."""
    if re.fullmatch("[A-Z0-9_]+", exchange_name):
        return f"parse_fix_{exchange_name}"
    digest = hashlib.sha256(exchange_name.encode()).hexdigest()[:8]
    return f"parse_fix_{re.sub('[^A-Za-z0-9]', '_', exchange_name)}_{digest}"


def register_parsers(spark: SparkSession, protocols: Protocols) -> None:
    """Register temporary SQL functions that parse a message to JSON, or null if it is invalid.

    ``parse_fix(exchange_name, message)`` handles all exchanges, and each also gets a function named
    by :func:`parser_name`. A function cannot join, so its rules are embedded as a constant.
    """
    if protocols.size > MAX_BROADCAST_BYTES:
        raise LimitExceededError(
            "the dictionaries do not fit into functions; register fewer exchanges"
        )
    rules = protocols.rules()
    rule_columns = [name for name in rules.columns if name not in TYPE_KEY]
    rule_map = map_from_entries(collect_list(struct("msg_type", struct(rule_columns))))
    exchange_rules = rules.groupBy("exchange_name").agg(rule_map.alias("by_type"))
    schema = exchange_rules.schema["by_type"].dataType.simpleString()
    json_by_exchange = dict(
        exchange_rules.select("exchange_name", to_json("by_type")).collect()
    )
    rule_exprs = {
        name: f"from_json({literal(text)}, '{schema}')"
        for name, text in json_by_exchange.items()
    }
    spark.udf.register("fix_checksum", framed_checksum)

    def build_ddl(signature: str, exchange_expr: str, names: list[str]) -> str:
        cases = {name: rule_exprs[name] for name in names if name in rule_exprs}
        rules_by_type = switch(exchange_expr, cases, f"CAST(NULL AS {schema})")
        body = _build_parser_sql(
            protocols.expected_version(exchange_expr), rules_by_type, rule_columns
        )
        return f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS STRING RETURN {body}"

    names = protocols.exchange_names
    generic_ddl = build_ddl(
        "parse_fix(exchange_name STRING, message STRING)", "exchange_name", names
    )
    exchange_ddls = [
        build_ddl(f"{parser_name(n)}(message STRING)", literal(n), [n]) for n in names
    ]
    run_concurrently(
        spark, lambda statement: spark.sql(statement), [generic_ddl, *exchange_ddls]
    )


def register_field_splitter(spark: SparkSession) -> None:
    """Register the table function ``fix_fields(message)``, which returns position, tag and value."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION fix_fields(message STRING)
        RETURNS TABLE (position INT, tag STRING, value STRING)
        RETURN SELECT pos + 1, {wire.field_tag_or_null("col")}, {wire.field_value("col")}
               FROM posexplode({wire.fields("message")})""")


def _build_parser_sql(version: str, rules_by_type: str, rule_columns: list[str]) -> str:
    checksum = f"fix_checksum(message, {wire.checksummed_length('message')})"
    validation_expr = content.examine("message", json_data=render_json("message"))
    # Access rules as struct fields; binding each one separately would cost an analyzer pass each.
    json_data = re.sub(
        rf"\b({'|'.join(rule_columns)})\b", r"rules.\1", f"{validation_expr}.json_data"
    )
    parse_expr = let(
        rules=f"{rules_by_type}[{wire.msg_type('message')}]",
        result=f"IF(rules IS NULL, NULL, {json_data})",
    )
    has_valid_envelope = f"{wire.is_intact('message', checksum)} AND {wire.begin_string('message')} = {version}"
    return f"IF({has_valid_envelope}, {parse_expr}, NULL)"
