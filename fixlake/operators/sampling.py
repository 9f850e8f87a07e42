"""Deterministic uniform sampling with an exact sample size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from fixlake.runtime.scratch import materialize_lookup


def sample_per_exchange(
    records: DataFrame, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` records per exchange (all if fewer) and add the ``population`` count.

    Selects the records with the smallest ``line_id`` hashes. A first pass counts hashes by bit
    length and finds the lowest cutoff that retains enough records, so only about twice the sample
    size is shuffled and ranked.
    """
    hashed = records.selectExpr(
        "*", f"shiftrightunsigned(xxhash64(line_id, {seed}), 1) AS lot"
    )
    hashed = hashed.selectExpr("*", "int(log2(lot + 1D)) AS digits")
    exchange_window = Window.partitionBy("exchange_name")
    preceding_count = F.sum("count").over(exchange_window.orderBy("digits")) - col(
        "count"
    )
    cutoffs = (
        hashed.groupBy("exchange_name", "digits")
        .count()
        .withColumn("shorter", preceding_count)
        .groupBy("exchange_name")
        .agg(
            F.sum("count").alias("population"),
            expr(f"max(digits) FILTER (WHERE shorter < {sample_size})").alias(
                "max_digits"
            ),
        )
    )
    return (
        hashed.join(materialize_lookup(cutoffs, "sample-limits"), "exchange_name")
        .filter("digits <= max_digits")
        .withColumn(
            "place", row_number().over(exchange_window.orderBy("lot", "line_id"))
        )
        .filter(f"place <= {sample_size}")
        .select(*records.columns, "population")
    )
