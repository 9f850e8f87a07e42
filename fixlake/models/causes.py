"""Predict quarantine causes with a classifier trained on manually labelled rows."""

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, lit

from fixlake.models.damage import DAMAGE_FEATURES, one_hot_encode_features
from fixlake.runtime.scratch import Scratch


@dataclass(frozen=True)
class CauseModel:
    """A decision tree over damage features. ``tree`` is None if there was no training data."""

    causes: list[str]
    tree: DecisionTreeClassificationModel | None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_cause`` and its ``confidence`` to rows with damage features."""
        if self.tree is None:
            return df.selectExpr(
                "*", "string(NULL) predicted_cause", "double(NULL) confidence"
            )
        return self.tree.transform(_with_features(df)).select(
            *df.columns,
            lit(self.causes)[col("prediction").cast("int")].alias("predicted_cause"),
            array_max(vector_to_array("probability")).alias("confidence"),
        )

    def accuracy(self, labelled_df: DataFrame) -> float | None:
        """Return the fraction of predictions matching ``review_cause``, or None if none can be scored."""
        accuracy_df = self.predict(labelled_df).selectExpr(
            "avg(int(predicted_cause = review_cause))"
        )
        return accuracy_df.collect()[0][0]


def fit_causes(labelled_df: DataFrame) -> CauseModel:
    """Fit a classifier on rows with damage features and a ``review_cause`` label.

    Identical rows are first aggregated into one weighted row, so the tree uses all the data and
    training cost does not grow with the size of the quarantine.
    """
    with Scratch(labelled_df.sparkSession) as scratch:
        weighted_df = scratch.stage(
            labelled_df.groupBy(*DAMAGE_FEATURES, "review_cause").count()
        ).rows
        causes = sorted(
            cause
            for (cause,) in weighted_df.select("review_cause").distinct().collect()
        )
        if not causes:
            return CauseModel(causes, None)
        # The classifier rejects more than 100 classes unless the label metadata gives the count.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(causes)}}
        label_index = array_position(lit(causes), col("review_cause")) - 1
        training_df = _with_features(weighted_df).select(
            "*", label_index.alias("label", metadata=label_metadata)
        )
        classifier = DecisionTreeClassifier(weightCol="count", maxDepth=12, seed=0)
        return CauseModel(causes, classifier.fit(training_df))


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(one_hot_encode_features()))
