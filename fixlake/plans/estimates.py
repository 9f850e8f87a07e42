"""Approximate statistics for load planning, computed from sketches and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count, expr, percentile_approx

from fixlake.functions.sql import percent
from fixlake.functions.values import TIMESTAMP
from fixlake.operators.columns import read_tags
from fixlake.operators.decode import decode, intact
from fixlake.operators.fields import explode_fields, count_by_layout
from fixlake.operators.sampling import sample_per_exchange
from fixlake.sources.configs import CSV, TEXT
from fixlake.sources.lake import Lake

_CARDINALITY_ERROR = 0.009
_QUANTILE_ACCURACY = 10_000


def approx_tag_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each tag to distinguish enums from identifiers.

    Only 13 kB sketches are shuffled, never the values. The standard error is below 1%.
    """
    fields = explode_fields(
        intact(Lake(spark, data_dir).records(TEXT)), "exchange_name"
    )
    return fields.groupBy("exchange_name", "tag").agg(
        count("*").alias("occurrences"),
        approx_count_distinct("value", _CARDINALITY_ERROR).alias("distinct_values"),
    )


def approx_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the send-to-landing delay in seconds, per exchange."""
    return (
        read_tags(intact(Lake(spark, data_dir).records(TEXT)), sent=(52, TIMESTAMP))
        .filter("sent IS NOT NULL")
        .selectExpr(
            "*", "bigint(floor(CAST(landed_at - sent AS DECIMAL(18, 6)))) AS delay"
        )
        .groupBy("exchange_name")
        .agg(
            count("*").alias("messages"),
            percentile_approx("delay", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max("delay").alias("max_delay"),
        )
        .selectExpr(
            "exchange_name",
            "messages",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
            "max_delay",
        )
    )


def approx_frequent_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tag sequences that make up at least 1% of an exchange's intact messages.

    Partial aggregation leaves so few rows to shuffle that exact counts cost no more than a
    sketch would.
    """
    layouts = count_by_layout(
        intact(Lake(spark, data_dir).records(TEXT)), "exchange_name"
    )
    totals = layouts.groupBy("exchange_name").agg(F.sum("messages").alias("total"))
    return (
        layouts.join(totals, "exchange_name")
        .filter("100 * messages >= total")
        .select("exchange_name", "layout", "messages", "total")
    )


def sampled_success_rate(
    spark: SparkSession, data_dir: str, size: int = 2000
) -> DataFrame:
    """Estimate each exchange's parse success rate by decoding only a random sample."""
    lake = Lake(spark, data_dir)
    sample = sample_per_exchange(lake.selected_records(TEXT, CSV), size)
    return (
        decode(sample, lake.protocols)
        .groupBy("exchange_name")
        .agg(
            F.max("population").alias("records"),
            count("*").alias("sampled"),
            expr(f"{percent('count_if(fault IS NULL)', 'count(*)')} AS success_rate"),
        )
    )
