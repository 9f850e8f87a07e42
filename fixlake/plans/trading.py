"""Trading views of the parsed messages: fills, positions, quotes and amendments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, max_by, min_by, struct, to_date

from fixlake.functions.decimals import sum_of_products
from fixlake.functions.documents import get_array, get_string
from fixlake.functions.times import MICROS_PER_SECOND, epoch_micros
from fixlake.functions.values import DECIMAL, TIMESTAMP
from fixlake.operators.asof import asof_join
from fixlake.operators.chains import trace_roots
from fixlake.operators.columns import compute_once, documents_of_type, read_members
from fixlake.operators.latest import greatest_per_key, least_per_key
from fixlake.runtime.scratch import keep
from fixlake.sources.lake import Lake

QUOTE_LIFETIME_SECONDS = 60


def daily_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fills into daily volume, OHLC prices and VWAP per exchange and symbol."""
    sort_key = struct("transact_time", "exec_id")
    return (
        _deduplicated_fills(Lake(spark, data_dir).stored_messages())
        .groupBy(
            "exchange_name", "symbol", to_date("transact_time").alias("trade_date")
        )
        .agg(
            count("*").alias("fills"),
            F.sum("quantity").alias("volume"),
            min_by("last_px", sort_key).alias("open_px"),
            F.max("last_px").alias("high_px"),
            F.min("last_px").alias("low_px"),
            max_by("last_px", sort_key).alias("close_px"),
            expr(
                f"{sum_of_products('quantity', 'last_px')} / double(sum(quantity)) AS vwap"
            ),
        )
    )


def account_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily buy and sell quantities and the running position per account and symbol."""
    position_key = ["exchange_name", "account", "symbol"]
    cumulative_window = Window.partitionBy(position_key).orderBy("trade_date")
    # Sum signed quantities directly: subtracting two 38-digit decimals would lose a decimal place.
    return (
        _deduplicated_fills(
            Lake(spark, data_dir).stored_messages(), account="Account", side="Side"
        )
        .filter("side IN ('1', '2', '5')")
        .groupBy(*position_key, to_date("transact_time").alias("trade_date"))
        .agg(
            expr("sum(IF(side = '1', quantity, 0)) AS bought"),
            expr("sum(IF(side = '1', 0, quantity)) AS sold"),
            expr("sum(IF(side = '1', quantity, -quantity)) AS net_change"),
        )
        .withColumn("net_position", F.sum("net_change").over(cumulative_window))
        .drop("net_change")
    )


def fills_against_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each fill to the latest snapshot's best bid and offer in the preceding minute."""
    join_key = ["exchange_name", "symbol"]
    messages_df = Lake(spark, data_dir).stored_messages()
    fills_df = keep(_deduplicated_fills(messages_df), "fills").withColumn(
        "at", expr(epoch_micros("transact_time"))
    )
    events_df = fills_df.select(*join_key, "at").unionByName(
        _best_quotes(messages_df), allowMissingColumns=True
    )
    matched_quotes_df = asof_join(
        events_df, join_key, QUOTE_LIFETIME_SECONDS * MICROS_PER_SECOND
    )
    return fills_df.join(matched_quotes_df, [*join_key, "at"], "left").select(
        "exchange_name", "exec_id", "symbol", "transact_time", "last_px", "match.*"
    )


def order_amend_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each new order, amend and cancel request back to its root order."""
    scope_columns = ["exchange_name", "sender"]
    requests_df = read_members(
        documents_of_type(Lake(spark, data_dir).stored_messages(), "D", "G", "F"),
        sender="SenderCompID",
        node="ClOrdID",
        parent="OrigClOrdID",
    )
    edges_df = (
        requests_df.dropna(subset=["sender", "node"])
        .groupBy(*scope_columns, "node")
        .agg(F.min("parent").alias("parent"))
    )
    return trace_roots(edges_df, scope_columns).selectExpr(
        *scope_columns,
        "node AS cl_ord_id",
        "root AS root_id",
        "int(depth) AS depth",
        "status",
    )


def _deduplicated_fills(messages_df: DataFrame, **extra_fields: str) -> DataFrame:
    """Return one fill per execution, keeping the minimum JSON among resends and duplicates."""
    reports_df = read_members(
        documents_of_type(messages_df.select("exchange_name", "json_data"), "8"),
        exec_id="ExecID",
        symbol="Symbol",
        transact_time=("TransactTime", TIMESTAMP),
        last_px=("LastPx", DECIMAL),
        last_qty=("LastQty", DECIMAL),
        last_shares=("LastShares", DECIMAL),
        **extra_fields,
    )
    fills_df = (
        reports_df.withColumn("quantity", coalesce("last_qty", "last_shares"))
        .filter("quantity > 0")
        .dropna(subset=["exec_id", "symbol", "transact_time", "last_px"])
        .drop("document", "last_qty", "last_shares")
    )
    return least_per_key(fills_df, ["exchange_name", "exec_id"], ["json_data"]).drop(
        "json_data"
    )


def _best_quotes(messages_df: DataFrame) -> DataFrame:
    """Return the best bid and offer from one snapshot per exchange, symbol and sending time."""
    snapshots_df = read_members(
        documents_of_type(messages_df.select("exchange_name", "json_data"), "W"),
        symbol="Symbol",
        quote_time=("SendingTime", TIMESTAMP),
    )

    def extract_prices(entry_type: str) -> str:
        type_predicate = (
            f"entry -> {get_string('entry', 'MDEntryType')} = '{entry_type}'"
        )
        entries = f"filter({get_array('document', 'NoMDEntries')}, {type_predicate})"
        raw_prices = (
            f"transform({entries}, entry -> {get_string('entry', 'MDEntryPx')})"
        )
        return f"transform({raw_prices}, price -> {DECIMAL.read('price')})"

    quotes_df = compute_once(
        snapshots_df.dropna(subset=["symbol", "quote_time"]),
        best_bid=f"array_max({extract_prices('0')})",
        best_offer=f"array_min({extract_prices('1')})",
    )
    join_key = ["exchange_name", "symbol"]
    deduplicated_df = greatest_per_key(
        quotes_df.drop("document"), [*join_key, "quote_time"], ["json_data"]
    )
    return deduplicated_df.selectExpr(
        *join_key,
        f"{epoch_micros('quote_time')} AS at",
        "struct(quote_time, best_bid, best_offer) AS match",
    )
