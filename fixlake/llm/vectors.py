"""Select valid embeddings and convert them to matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    col,
    isnotnull,
    struct,
)


def select_valid_vectors(embeddings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``vec_id``, ``embedding``, ``passthrough_cols`` and ``dimension``, one row per ID.

    Rows with a null ID are dropped, as are vectors that are null, empty, all-zero, or have a null
    or non-finite component. The rest are deduplicated by ID, keeping the row that sorts first.
    """
    embedding = col("embedding")
    min_value = array_min(embedding)
    max_value = array_max(embedding)
    has_no_nulls = array_size(array_compact(embedding)) == array_size(embedding)
    is_finite = (min_value > float("-inf")) & (max_value < float("inf"))
    is_valid = (
        isnotnull("vec_id")
        & has_no_nulls
        & is_finite
        & ((min_value < 0) | (max_value > 0))
    )
    by_id = embeddings.filter(is_valid).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    deduplicated_df = by_id.agg(
        F.min(struct("embedding", *passthrough_cols)).alias("chosen")
    )
    return deduplicated_df.select("vec_id", "chosen.*").withColumn(
        "dimension", array_size(embedding)
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))
