"""DuckDB SQL for the queries in :mod:`fixlake.plans.documents`."""

from fixlake.plans.shared_sql import (
    DOCUMENTS,
    parse_decimal,
    parse_integer,
    member,
    parse_timestamp,
)

VARIANT_ORDER_EXTRACT = f"""
    SELECT exchange_name, file_name, row_num,
        {member("SenderCompID")} AS sender,
        {member("ClOrdID")} AS cl_ord_id,
        {member("Account")} AS account,
        {member("Symbol")} AS symbol,
        {member("Side")} AS side,
        {parse_decimal(member("OrderQty"))} AS order_qty,
        {parse_decimal(member("Price"))} AS price,
        {parse_timestamp(member("TransactTime"))} AS transact_time,
        coalesce(json_array_length(document, '$.NoAllocs'), 0)::INTEGER AS allocations,
        {member("NoAllocs[0].AllocAccount")} AS first_alloc_account
    FROM {DOCUMENTS} WHERE {member("MsgType")} = 'D'"""

VARIANT_PARTY_ACTIVITY = f"""
    WITH parties AS (
        SELECT *, unnest(json_extract(document, '$.NoPartyIDs[*]')
            || json_extract(document, '$.NoSides[*].NoPartyIDs[*]')) AS party
        FROM (SELECT DISTINCT exchange_name, file_name, row_num, document FROM {DOCUMENTS}))
    SELECT exchange_name,
        {member("PartyID", "party")} AS party_id,
        {parse_integer(member("PartyRole", "party"))} AS party_role,
        count(*) AS entries,
        count(DISTINCT (file_name, row_num)) AS records,
        list_unique(flatten(list(list_transform(json_extract(party, '$.NoPartySubIDs[*]'),
            lambda sub: {member("PartySubID", "sub")}))))::BIGINT AS sub_ids,
        count(DISTINCT {member("Symbol")}) AS symbols
    FROM parties WHERE party_id IS NOT NULL GROUP BY 1, 2, 3"""
