"""Score each landed file for anomalies relative to files from the same exchange."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, log, percentile_approx

from fixlake.dictionary.protocols import Protocols
from fixlake.functions import wire
from fixlake.operators.decode import decode
from fixlake.runtime.scratch import keep

ALERT_SCORE = 3.5

_FILE_KEY = ["exchange_name", "file_path"]
_FACET_KEY = ["exchange_name", "facet"]
_MAD_TO_STDDEV = 1.4826
_MIN_LOG_SIZE_STDDEV = 0.25


def score_files(records: DataFrame, protocols: Protocols) -> DataFrame:
    """Return one row per file with anomaly scores for its size, message mix and faults.

    Each score is the file's distance from its exchange's baseline in units of typical deviation, so
    about 1 is normal. Baselines are medians or means over files, not records, so one large outlier
    cannot dominate them. ``anomaly_score`` is the highest of the three scores and ``main_factor``
    identifies it. The two ``surplus_`` columns give the most over-represented categories.
    """
    counts = keep(_facet_counts(records, protocols), "file-profiles")
    mix_scores = (
        _mix_scores(counts)
        .groupBy(_FILE_KEY)
        .agg(
            expr("max(score) FILTER (WHERE facet = 'type') AS mix_score"),
            expr("max(score) FILTER (WHERE facet = 'verdict') AS fault_score"),
            expr("max(surplus) FILTER (WHERE facet = 'type') AS surplus_type"),
            expr("max(surplus) FILTER (WHERE facet = 'verdict') AS surplus_verdict"),
        )
    )
    return (
        _size_scores(counts)
        .join(mix_scores, _FILE_KEY)
        .withColumn("anomaly_score", greatest("size_score", "mix_score", "fault_score"))
        .selectExpr(
            "*",
            """CASE anomaly_score WHEN fault_score THEN 'faults' WHEN mix_score THEN 'message mix'
                                  ELSE 'size' END AS main_factor""",
            f"anomaly_score >= {ALERT_SCORE} AS anomalous",
        )
    )


def _facet_counts(records: DataFrame, protocols: Protocols) -> DataFrame:
    """Count each file's records by message type and, separately, by verdict."""
    msg_type = wire.tag_value("fix_message", 35)
    facets = f"""map(
        'type', coalesce(regexp_substr({msg_type}, '^[A-Za-z0-9]{{1,3}}$'), '(none)'),
        'verdict', coalesce(fault, 'VALID'))"""
    return (
        decode(records, protocols)
        .selectExpr(*_FILE_KEY, f"explode({facets}) AS (facet, category)")
        .groupBy(*_FILE_KEY, "facet", "category")
        .count()
        .withColumn(
            "records", F.sum("count").over(Window.partitionBy(*_FILE_KEY, "facet"))
        )
    )


def _size_scores(counts: DataFrame) -> DataFrame:
    file_sizes = (
        counts.select(*_FILE_KEY, "records")
        .distinct()
        .withColumn("size", log("records"))
    )
    distances = _with_median(file_sizes, "size", ["exchange_name"]).withColumn(
        "distance", F.abs(col("size") - col("median_size"))
    )
    robust_stddev = (
        f"greatest({_MAD_TO_STDDEV} * median_distance, {_MIN_LOG_SIZE_STDDEV})"
    )
    return _with_median(distances, "distance", ["exchange_name"]).selectExpr(
        *_FILE_KEY, "records", f"bround(distance / {robust_stddev}, 3) AS size_score"
    )


def _mix_scores(counts: DataFrame) -> DataFrame:
    """Score each file's Hellinger distance from the mean distribution against the median distance.

    Sampling noise gives a file with n records and k categories a squared distance near k / 8n. This
    is added to the median squared distance so that small files are not flagged for their size alone.
    """
    shares = counts.withColumn("share", col("count") / col("records"))
    facet_window = Window.partitionBy(_FACET_KEY)
    baseline = (
        shares.groupBy(*_FACET_KEY, "category")
        .agg(F.sum("share").alias("total_share"))
        .withColumn(
            "usual", col("total_share") / F.sum("total_share").over(facet_window)
        )
        .withColumn("categories", count("*").over(facet_window))
    )
    distances = (
        shares.join(baseline, [*_FACET_KEY, "category"])
        .groupBy(*_FILE_KEY, "facet", "records", "categories")
        .agg(
            expr("greatest(1 - sum(sqrt(share * usual)), 0) AS squared"),
            expr(
                "max_by(category, struct(bround(share - usual, 9), category)) AS surplus"
            ),
        )
    )
    return _with_median(distances, "squared", _FACET_KEY).withColumn(
        "score",
        expr(
            "bround(sqrt(squared / (median_squared + categories / (8 * records))), 3)"
        ),
    )


def _with_median(df: DataFrame, column: str, group_cols: list[str]) -> DataFrame:
    medians = df.groupBy(group_cols).agg(
        percentile_approx(column, 0.5).alias(f"median_{column}")
    )
    return df.join(medians, group_cols)
