"""Path queries over the semi-structured parsed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from fixlake.functions.documents import (
    get_array,
    may_contain,
    get_string,
    blank_string_values,
)
from fixlake.functions.values import DECIMAL, INTEGER, TIMESTAMP
from fixlake.operators.columns import documents_of_type, read_members, with_documents
from fixlake.sources.lake import RECORD_KEY, Lake

# Collect the leaf paths of ``shape`` breadth-first, one level per step. The number of opening
# brackets is an upper bound on the depth, and steps with no nodes left to expand are no-ops.
_LEAF_PATHS = """aggregate(
    sequence(0, length(shape) - length(translate(shape, '{[', ''))),
    named_struct(
        'open', array(named_struct('path', string(NULL), 'value', parse_json(shape))),
        'leaves', CAST(array() AS array<string>)),
    (state, step) -> IF(size(state.open) = 0, state, transform(
        array(transform(state.open, node -> named_struct('path', node.path, 'children', coalesce(
            transform(
                map_entries(try_cast(node.value AS map<string, variant>)),
                pair -> named_struct('path', concat_ws('.', node.path, pair.key),
                                     'value', pair.value)),
            transform(
                try_cast(node.value AS array<variant>),
                item -> named_struct('path', concat(node.path, '[]'), 'value', item)))))),
        nodes -> named_struct(
            'open', flatten(array_compact(nodes.children)),
            'leaves', concat(state.leaves, filter(nodes, node -> node.children IS NULL).path)))[0]),
    state -> state.leaves)"""


def variant_order_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract new orders from the parsed messages into a typed table."""
    orders = read_members(
        documents_of_type(Lake(spark, data_dir).stored_messages(), "D"),
        sender="SenderCompID",
        cl_ord_id="ClOrdID",
        account="Account",
        symbol="Symbol",
        side="Side",
        order_qty=("OrderQty", DECIMAL),
        price=("Price", DECIMAL),
        transact_time=("TransactTime", TIMESTAMP),
    )
    return orders.selectExpr(
        "* EXCEPT (json_data, parsed_at, document)",
        f"size({get_array('document', 'NoAllocs')}) AS allocations",
        f"{get_string('document', 'NoAllocs[0].AllocAccount')} AS first_alloc_account",
    )


def variant_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON paths per exchange and message type, with their first and last parse times.

    Messages are first grouped by shape (their JSON with string values blanked), so only distinct
    shapes are traversed.
    """
    group_cols = ["exchange_name", "msg_type"]
    time_cols = ["first_parsed_at", "last_parsed_at"]
    messages = with_documents(Lake(spark, data_dir).stored_messages())
    shapes = (
        read_members(messages, msg_type="MsgType")
        .filter("msg_type IS NOT NULL")
        .groupBy(*group_cols, expr(f"{blank_string_values('json_data')} AS shape"))
        .agg(
            count("*").alias("messages"),
            F.min("parsed_at").alias("first_parsed_at"),
            F.max("parsed_at").alias("last_parsed_at"),
        )
    )
    flagged_paths = "transform(paths, (path, i) -> struct(path, NOT path <=> get(paths, i - 1) AS is_new))"
    return (
        shapes.selectExpr(
            *group_cols, "messages", *time_cols, f"sort_array({_LEAF_PATHS}) AS paths"
        )
        .selectExpr("* EXCEPT (paths)", f"inline({flagged_paths})")
        .groupBy(*group_cols, "path")
        .agg(
            expr("sum(messages) FILTER (WHERE is_new) AS messages"),
            F.sum("messages").alias("leaves"),
            F.min("first_parsed_at").alias("first_parsed_at"),
            F.max("last_parsed_at").alias("last_parsed_at"),
        )
    )


def variant_party_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries, records, sub-IDs and symbols per exchange, party and role."""
    distinct_messages = (
        Lake(spark, data_dir)
        .table("stored_messages")
        .filter(may_contain("json_data", ["PartyID"]))
        .select(*RECORD_KEY, "json_data")
        .distinct()
    )
    parents = f"array_prepend({get_array('document', 'NoSides')}, document)"
    entries = (
        f"flatten(transform({parents}, holder -> {get_array('holder', 'NoPartyIDs')}))"
    )
    parties = read_members(
        read_members(with_documents(distinct_messages), symbol="Symbol").selectExpr(
            *RECORD_KEY, "symbol", f"explode({entries}) AS document"
        ),
        party_id="PartyID",
        party_role=("PartyRole", INTEGER),
    )
    sub_ids = f"""transform(
        {get_array("document", "NoPartySubIDs")}, sub -> {get_string("sub", "PartySubID")})"""
    return (
        parties.filter("party_id IS NOT NULL")
        .selectExpr(
            "* EXCEPT (document)", f"posexplode_outer({sub_ids}) AS (sub_index, sub_id)"
        )
        .groupBy("exchange_name", "party_id", "party_role")
        .agg(
            expr("count_if(coalesce(sub_index, 0) = 0) AS entries"),
            count_distinct("file_name", "row_num").alias("records"),
            count_distinct("sub_id").alias("sub_ids"),
            count_distinct("symbol").alias("symbols"),
        )
    )
