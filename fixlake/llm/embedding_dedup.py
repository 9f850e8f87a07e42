"""Cluster near-duplicate embeddings using a similarity join on spherical-cap filters.

Vectors that pass the same filter form a *bucket*, within which cosine similarity is verified. This
would be quadratic for a dense cluster of near-duplicates, so such a cluster is assigned a *core*:
the vectors within half the maximum angle of its centroid. All pairs in a core are guaranteed to
match, so they are counted without being compared.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    expr,
    ifnull,
    isnotnull,
    lit,
    nanvl,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StructType

from fixlake.llm.cap_filters import CapFilters, CodeConfig
from fixlake.llm.components import connected_components, label_local_components
from fixlake.llm.tiles import Side, Tile, map_tiles
from fixlake.llm.vectors import as_matrix, normalize_rows, select_valid_vectors
from fixlake.runtime.scratch import Scratch, keep

DENSE_BUCKET_SIZE = 32

_EPSILON = 1e-9
_BUCKET_KEY = ["label", "dimension", "filter"]
_CORE_KEY = ["label", "dimension", "core"]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    codes: CodeConfig = CodeConfig(),
    tile_rows: int = 1024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two vectors match if they have the same ``label`` and dimension, share a filter, and have a
    double-precision cosine similarity of at least ``min_cosine``. Exact duplicates always match.
    Each component is identified by its smallest id, and that row is marked as kept.

    Rows with a null label, or rejected by :func:`~fixlake.llm.vectors.select_valid_vectors`, have
    no matches and are kept. Rows with the same id count as one vector and get the same result.
    """
    with Scratch(embeddings.sparkSession) as scratch:
        valid_vectors = select_valid_vectors(
            embeddings.filter(isnotnull("label")), "label"
        )
        digest = struct(*(xxhash64(lit(salt), "label", "embedding") for salt in (0, 1)))
        vectors = scratch.stage(valid_vectors.withColumn("digest", digest)).rows
        grouped = vectors.groupBy("digest", "label", "dimension", "embedding")
        min_id = F.min("vec_id").alias("vec_id")
        deduped = scratch.stage(grouped.agg(min_id, count("*").alias("copies"))).rows

        buckets = _find_candidate_buckets(deduped, codes, scratch)
        cores = scratch.stage(_find_cores(deduped, buckets, min_cosine, scratch)).rows
        verified_edges = _verify_buckets(
            deduped, buckets, cores, min_cosine, tile_rows, scratch
        )
        edges = verified_edges.union(_link_core_members(cores, scratch))
        edges = scratch.stage(
            edges.groupBy("node", "root").agg(F.sum("links").alias("links"))
        ).rows
        digest_components = (
            deduped.select("digest", col("vec_id").alias("node"), "copies")
            .join(
                edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(
                connected_components(edges.select("node", "root"), scratch),
                "node",
                "left",
            )
            .select(
                "digest",
                (zeroifnull("links") + col("copies") - 1).alias("n_links"),
                ifnull("component", "node").alias("component_id"),
            )
        )
        matched = scratch.stage(digest_components.filter("n_links > 0")).rows
        members = vectors.join(matched, "digest").select(
            "vec_id", "n_links", "component_id"
        )
        members = keep(members, "vector-components")
    component_id = ifnull("component_id", "vec_id")
    return (
        embeddings.select("vec_id")
        .join(members, "vec_id", "left")
        .select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def _find_candidate_buckets(
    vectors: DataFrame, codes: CodeConfig, scratch: Scratch
) -> DataFrame:
    """Return the ids and ``size`` of each multi-member bucket, without shuffling embeddings."""
    keys = vectors.select("vec_id", "label", "dimension")
    schema = StructType(list(keys.schema)).add("filter", "long")
    decoded = vectors.select(*keys.columns, "embedding").mapInArrow(
        partial(_assign_filters, codes), schema
    )
    members = scratch.stage(decoded).rows
    sizes = members.groupBy(*_BUCKET_KEY).agg(count("*").alias("size"))
    return scratch.stage(
        members.join(scratch.stage(sizes.filter("size > 1")).rows, _BUCKET_KEY)
    ).rows


def _assign_filters(
    codes: CodeConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filters = {}
    for batch in batches:
        for dim in batch["dimension"].unique().to_pylist():
            if dim not in filters:
                filters = {dim: CapFilters(codes, dim)}
            group = batch.filter(pc.equal(batch["dimension"], dim))
            rows, filter_ids = filters[dim].passed_by(
                normalize_rows(as_matrix(group["embedding"]))
            )
            keys = group.drop_columns("embedding").take(rows)
            yield keys.append_column("filter", pa.array(filter_ids))


def _find_cores(
    vectors: DataFrame, buckets: DataFrame, min_cosine: float, scratch: Scratch
) -> DataFrame:
    """Return the core members, with ``core`` set to the filter id of each one's largest bucket."""
    largest_bucket = F.max(struct("size", "filter"))["filter"].alias("core")
    assignments = (
        buckets.filter(col("size") > DENSE_BUCKET_SIZE)
        .groupBy("vec_id")
        .agg(largest_bucket)
    )
    candidates = vectors.join(scratch.stage_lookup(assignments).rows, "vec_id")
    coordinates = candidates.select(*_CORE_KEY, posexplode("embedding"))
    totals = coordinates.groupBy(*_CORE_KEY, "pos").agg(F.sum("col").alias("total"))
    centroid = sort_array(collect_list(struct("pos", "total")))["total"].alias("mean")
    centroids = scratch.stage(totals.groupBy(*_CORE_KEY).agg(centroid)).rows
    norm_product = sqrt(
        _dot_product("embedding", "embedding") * _dot_product("mean", "mean")
    )
    cosine = nanvl(
        try_divide(_dot_product("embedding", "mean"), norm_product), lit(0.0)
    )
    in_core = cosine > math.cos(math.acos(min_cosine) / 2) + _EPSILON
    return (
        candidates.join(centroids, _CORE_KEY)
        .filter(in_core)
        .select("vec_id", *_CORE_KEY, "copies")
    )


def _dot_product(left_col: str, right_col: str) -> Column:
    products = zip_with(left_col, right_col, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _link_core_members(cores: DataFrame, scratch: Scratch) -> DataFrame:
    totals = cores.groupBy(*_CORE_KEY).agg(
        F.min("vec_id").alias("root"), F.sum("copies").alias("all")
    )
    members = cores.join(scratch.stage(totals).rows, _CORE_KEY)
    return members.select("vec_id", "root", col("all") - col("copies"))


def _verify_buckets(
    vectors: DataFrame,
    buckets: DataFrame,
    cores: DataFrame,
    min_cosine: float,
    tile_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Compare the vectors outside each bucket's largest core against the whole bucket."""
    members = buckets.join(cores.select("vec_id", "core"), "vec_id", "left")
    core_sizes = members.dropna(subset="core").groupBy(*_BUCKET_KEY, "core").count()
    main_cores = core_sizes.groupBy(*_BUCKET_KEY).agg(
        F.max(struct("count", "core")).alias("main")
    )
    unresolved = (
        members.join(scratch.stage(main_cores).rows, _BUCKET_KEY, "left")
        .withColumn("outsiders", col("size") - zeroifnull("main.count"))
        .withColumn("outside", expr("(core = main.core) IS NOT TRUE"))
        .filter("outsiders > 0")
    )
    sorted_buckets = sort_array(
        collect_list(struct("filter", "size", "outsiders", "outside"))
    )
    bucket_vectors = (
        vectors.join(
            unresolved.groupBy("vec_id", "core").agg(sorted_buckets.alias("buckets")),
            "vec_id",
        )
        .select("*", posexplode("buckets").alias("place", "bucket"))
        .select(
            "*", "bucket.*", F.slice("buckets.filter", 1, col("place")).alias("earlier")
        )
    )
    return map_tiles(
        bucket_vectors,
        _BUCKET_KEY,
        (
            Side(col("outside"), col("outsiders") / tile_rows),
            Side(lit(True), col("size") / tile_rows),
        ),
        ["vec_id", "embedding", "copies", "core", "outside", "earlier"],
        partial(_verify_tile, min_cosine),
        "node bigint, root bigint, links bigint",
    )


def _verify_tile(min_cosine: float, tile: Tile) -> Iterator[tuple]:
    """Yield node-to-root edges and match counts. A pair counts only in its first shared filter."""
    ids = np.asarray(tile.rows["vec_id"])
    vectors = normalize_rows(as_matrix(tile.rows["embedding"]))
    left, right = ids[tile.left], ids[tile.right]
    matches = (vectors[tile.left] @ vectors[tile.right].T >= min_cosine) & (
        left[:, None] != right
    )
    if not matches.any():
        return
    cores = np.asarray(tile.rows["core"].fill_null(-1))
    matches &= (cores[tile.left, None] != cores[tile.right]) | (cores[tile.right] < 0)
    matches &= tile.overlaps("earlier") == 0
    if not matches.any():
        return
    # Vectors in the main core never appear on the left, so count their matches from the right.
    copies = np.asarray(tile.rows["copies"])
    in_core = ~np.asarray(tile.rows["outside"])
    counts = np.append(
        matches @ copies[tile.right], copies[tile.left] @ matches * in_core[tile.right]
    )
    nodes = np.append(left, right)
    roots = label_local_components(matches, left, right)
    should_emit = (counts > 0) | (roots != nodes)
    yield nodes[should_emit], roots[should_emit], counts[should_emit]
