"""Connected components for graphs with integer node ids."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    ifnull,
    isnotnull,
    least,
    lit,
    when,
)

from fixlake.runtime.scratch import Scratch, StagedResult


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``node`` and its ``component`` (smallest reachable id), where the two differ.

    ``edges_df`` has two id columns. In each iteration, a node takes its smallest neighbour as its
    parent. Its parent edge is redirected to the grandparent, and its other edges are moved to the
    parents of their endpoints, until only star graphs remain. The edge count never grows, and path
    lengths shrink geometrically. Each step is staged in ``scratch``, so losing an executor costs
    only one step, and the joins read plain tables, which lets Spark split partitions skewed by
    high-degree nodes.
    """
    edges = _stage_edges(
        edges_df.toDF("one", "other"), col("one"), col("other"), lit(True), scratch
    )
    while edges.facts["moved"]:
        parents = scratch.stage(
            edges.rows.groupBy("node").agg(F.min("lower").alias("parent"))
        ).rows
        grandparents = parents.toDF("lower", "grandparent")
        joined = edges.rows.join(parents, "node").join(grandparents, "lower", "left")
        is_parent_edge = col("lower") == col("parent")
        src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        changed = ~is_parent_edge | isnotnull("grandparent")
        edges = _stage_edges(
            joined, src, ifnull("grandparent", "lower"), changed, scratch
        )
    return edges.rows.select("node", col("lower").alias("component"))


def label_local_components(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return component labels for the ``left`` ids, then the ``right`` ids, of an adjacency matrix.

    Connecting each id to its label preserves the matrix's connectivity with one edge per id.
    """
    labels = np.concatenate([left, right])
    sentinel = np.iinfo(labels.dtype).max
    while True:
        row_min, col_min = np.split(labels, [len(left)])
        row_min = np.minimum(
            row_min, np.where(adjacency, col_min, sentinel).min(axis=1)
        )
        col_min = np.minimum(
            col_min, np.where(adjacency, row_min[:, None], sentinel).min(axis=0)
        )
        prev_labels = labels
        labels = np.concatenate([row_min, col_min])
        if np.array_equal(labels, prev_labels):
            return labels


def _stage_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column, scratch: Scratch
) -> StagedResult:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("lower")
    edges = (
        df.filter(src != dst).groupBy(*endpoints).agg(bool_or(changed).alias("moved"))
    )
    return scratch.stage(edges, "bool_or(moved) AS moved")
