"""DuckDB SQL for the dry runs in :mod:`fixlake.plans.loads` that need no dictionary."""

from fixlake.plans.shared_sql import (
    DOCUMENTS,
    parse_decimal,
    parse_integer,
    member,
    parse_timestamp,
)

STORED_TABLE_COMPACTION = f"""
    SELECT exchange_name, file_name, row_num, parsed_at, json_data,
        count(*) OVER record AS copies,
        {member("MsgType")} AS msg_type
    FROM {DOCUMENTS}
    WINDOW record AS (PARTITION BY exchange_name, file_name, row_num)
    QUALIFY row_number() OVER (record ORDER BY parsed_at DESC, json_data DESC) = 1"""

ORDER_STATE_UPSERT = f"""
    SELECT exchange_name,
        {member("OrderID")} AS order_id,
        coalesce({parse_timestamp(member("OrigSendingTime"))}, {parse_timestamp(member("SendingTime"))})
            AS event_time,
        {member("ClOrdID")} AS cl_ord_id,
        {member("Symbol")} AS symbol,
        {member("OrdStatus")} AS ord_status,
        {parse_decimal(member("CumQty"))} AS cum_qty,
        {parse_decimal(member("AvgPx"))} AS avg_px
    FROM {DOCUMENTS}
    WHERE {member("MsgType")} = '8' AND order_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY exchange_name, order_id
        ORDER BY event_time DESC, {parse_integer(member("MsgSeqNum"))} DESC NULLS LAST,
            json_data DESC) = 1"""
