"""Triage queries: root cause classification, corruption clustering and file anomaly detection."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from fixlake.functions.text import is_blank
from fixlake.models.anomalies import score_files
from fixlake.models.causes import fit_causes
from fixlake.models.clusters import cluster_damage
from fixlake.models.damage import DAMAGE_FEATURES, with_damage_features
from fixlake.runtime.scratch import keep
from fixlake.sources.configs import CSV, TEXT
from fixlake.sources.lake import Lake

logger = logging.getLogger(__name__)


def quarantine_cause_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on labelled quarantine rows and predict a cause for every row.

    Labelled rows with ``row_num`` divisible by 5 are held out, and the test accuracy is logged.
    """
    lake = Lake(spark, data_dir)
    split_expr = """CASE WHEN review_cause IS NULL THEN 'unlabelled'
                    WHEN row_num % 5 = 0 THEN 'test' ELSE 'train' END AS split"""
    features_df = with_damage_features(lake.stored_quarantine(), lake.protocols)
    dataset_df = keep(
        features_df.selectExpr(
            "exchange_name",
            "file_name",
            "row_num",
            "review_cause",
            split_expr,
            *DAMAGE_FEATURES,
        ),
        "damage-signs",
    )
    model = fit_causes(dataset_df.filter("split = 'train'"))
    logger.info(
        "accuracy on held-out rows: %s",
        model.accuracy(dataset_df.filter("split = 'test'")),
    )
    return model.predict(dataset_df).drop(*DAMAGE_FEATURES)


def quarantine_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group distinct quarantined messages into at most 12 corruption clusters, one example each."""
    lake = Lake(spark, data_dir)
    distinct_df = (
        lake.table("stored_quarantine")
        .filter(f"NOT {is_blank('fix_message')}")
        .groupBy("exchange_name", "fix_message")
        .agg(count("*").alias("row_count"))
    )
    features_df = keep(
        with_damage_features(distinct_df, lake.protocols), "damage-signs"
    )
    return cluster_damage(features_df).drop(*DAMAGE_FEATURES)


def file_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each landed file against its exchange's baseline for size, message mix and errors."""
    lake = Lake(spark, data_dir)
    return score_files(lake.records(TEXT, CSV), lake.protocols)
