"""Cluster damaged messages so that a reviewer only needs to inspect one example per cluster."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from fixlake.models.damage import (
    MAX_SIGNATURES,
    DAMAGE_FEATURES,
    one_hot_encode_features,
)
from fixlake.runtime.bounds import collect_at_most, create_local_df, create_lookup_df

_VERDICT_WEIGHT = 2.0


def cluster_damage(messages: DataFrame, num_clusters: int = 12) -> DataFrame:
    """Add ``cluster_id`` and ``is_example`` to distinct messages with features and a ``row_count``.

    K-means runs on the distinct signatures, weighted by row count. The number of signatures is
    bounded, and sorting them makes clustering deterministic. Each cluster's example is the shortest
    message with its most common signature.
    """
    clustered_df = messages.join(
        _cluster_signatures(messages, num_clusters), list(DAMAGE_FEATURES)
    )
    ranked_df = clustered_df.selectExpr(
        "*", "struct(-weight, length(fix_message), exchange_name, fix_message) AS rank"
    )
    examples = ranked_df.groupBy("cluster_id").agg(F.min("rank").alias("best_rank"))
    return ranked_df.join(
        broadcast(examples.limit(num_clusters)), "cluster_id"
    ).selectExpr(*messages.columns, "cluster_id", "rank = best_rank AS is_example")


def _cluster_signatures(messages: DataFrame, num_clusters: int) -> DataFrame:
    spark = messages.sparkSession
    weighted_df = messages.groupBy(*DAMAGE_FEATURES).agg(
        F.sum("row_count").alias("weight")
    )
    signatures = sorted(
        collect_at_most(weighted_df, MAX_SIGNATURES, "damage signatures")
    )
    schema = ", ".join(
        [*(f"{feature} string" for feature in DAMAGE_FEATURES), "weight bigint"]
    )
    if len(signatures) <= num_clusters:
        assignments = [
            (*signature, cluster_id) for cluster_id, signature in enumerate(signatures)
        ]
    else:
        features = array_to_vector(one_hot_encode_features(_VERDICT_WEIGHT))
        training_df = (
            create_local_df(spark, signatures, schema)
            .withColumn("features", features)
            .coalesce(1)
        )
        model = KMeans(k=num_clusters, weightCol="weight", seed=0).fit(training_df)
        assignments = model.transform(training_df).drop("features").collect()
    return create_lookup_df(spark, assignments, f"{schema}, cluster_id int")
