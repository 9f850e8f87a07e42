"""DuckDB reference SQL for the :mod:`fixlake.plans.trading` queries."""

from fixlake.plans.shared_sql import DOCUMENTS, parse_decimal, member, parse_timestamp

_FILLS = f"""(
    SELECT exchange_name,
        {member("ExecID")} AS exec_id,
        {member("Symbol")} AS symbol,
        {member("Account")} AS account,
        {member("Side")} AS side,
        {parse_timestamp(member("TransactTime"))} AS transact_time,
        transact_time::DATE AS trade_date,
        {parse_decimal(member("LastPx"))} AS last_px,
        coalesce({parse_decimal(member("LastQty"))}, {parse_decimal(member("LastShares"))}) AS quantity
    FROM {DOCUMENTS}
    WHERE {member("MsgType")} = '8' AND quantity > 0 AND exec_id IS NOT NULL AND symbol IS NOT NULL
        AND transact_time IS NOT NULL AND last_px IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY exchange_name, exec_id ORDER BY json_data) = 1)"""

DAILY_FILL_SUMMARY = f"""
    SELECT exchange_name, symbol, trade_date,
        count(*) AS fills,
        sum(quantity) AS volume,
        first(last_px ORDER BY transact_time, exec_id) AS open_px,
        max(last_px) AS high_px,
        min(last_px) AS low_px,
        last(last_px ORDER BY transact_time, exec_id) AS close_px,
        sum(quantity * last_px)::VARCHAR::DOUBLE / volume::VARCHAR::DOUBLE AS vwap
    FROM {_FILLS} GROUP BY 1, 2, 3"""

ACCOUNT_POSITIONS = f"""
    WITH days AS (
        SELECT exchange_name, account, symbol, trade_date,
            sum(if(side = '1', quantity, 0)) AS bought, sum(if(side = '1', 0, quantity)) AS sold
        FROM {_FILLS} WHERE side IN ('1', '2', '5') GROUP BY ALL)
    SELECT *,
        sum(bought - sold) OVER (PARTITION BY exchange_name, account, symbol ORDER BY trade_date)
            AS net_position
    FROM days"""

_PRICES = f"""list_transform(json_extract(document, '$.NoMDEntries[*]'), lambda entry: struct_pack(
    kind := {member("MDEntryType", "entry")}, px := {parse_decimal(member("MDEntryPx", "entry"))}))"""

FILLS_AGAINST_QUOTES = f"""
    WITH snapshots AS (
        SELECT exchange_name, {member("Symbol")} AS symbol,
            {parse_timestamp(member("SendingTime"))} AS quote_time, {_PRICES} AS prices, json_data
        FROM {DOCUMENTS} WHERE {member("MsgType")} = 'W')
    SELECT f.exchange_name, exec_id, f.symbol, transact_time, last_px, quote_time,
        list_max([price.px FOR price IN prices IF price.kind = '0']) AS best_bid,
        list_min([price.px FOR price IN prices IF price.kind = '1']) AS best_offer
    FROM {_FILLS} f LEFT JOIN snapshots s ON s.exchange_name = f.exchange_name
        AND s.symbol = f.symbol
        AND quote_time BETWEEN transact_time - INTERVAL 60 SECOND AND transact_time
    QUALIFY row_number() OVER (PARTITION BY f.exchange_name, exec_id
        ORDER BY quote_time DESC, json_data DESC) = 1"""

ORDER_AMEND_CHAINS = f"""
    WITH RECURSIVE requests AS (
        SELECT exchange_name, {member("SenderCompID")} AS sender, {member("ClOrdID")} AS cl_ord_id,
            min({member("OrigClOrdID")}) AS parent
        FROM {DOCUMENTS}
        WHERE {member("MsgType")} IN ('D', 'G', 'F')
            AND sender IS NOT NULL AND cl_ord_id IS NOT NULL
        GROUP BY 1, 2, 3),
    descendants AS (
        SELECT exchange_name, sender, cl_ord_id, cl_ord_id AS root_id, 0 AS depth,
            if(parent IS NULL, 'COMPLETE', 'BROKEN') AS ending
        FROM requests r ANTI JOIN requests p
            ON p.exchange_name = r.exchange_name AND p.sender = r.sender AND p.cl_ord_id = r.parent
        UNION ALL
        SELECT r.exchange_name, r.sender, r.cl_ord_id, root_id, depth + 1, ending
        FROM requests r JOIN descendants p
            ON p.exchange_name = r.exchange_name AND p.sender = r.sender AND p.cl_ord_id = r.parent)
    SELECT exchange_name, sender, cl_ord_id, root_id, depth, coalesce(ending, 'LOOP') AS status
    FROM requests LEFT JOIN descendants USING (exchange_name, sender, cl_ord_id)"""
