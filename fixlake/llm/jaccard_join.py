"""Grouping documents whose sets of word shingles are similar, without missing a link.

Signatures put all similar documents into common neighbourhoods. Each document is then compared
with the most central one near it, which settles a group of near copies in linear time. Only what
that leaves apart is compared with the rest of its neighbourhood, in tiles. Links are always
decided on the whole sets.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    col,
    count,
    explode,
    expr,
    greatest,
    ifnull,
    inline,
    lit,
    nvl,
    struct,
    zeroifnull,
)

from fixlake.llm import arrays
from fixlake.llm.batches import map_texts
from fixlake.llm.components import connected_components, label_local_components
from fixlake.llm.joins import wrap_rows_in_struct
from fixlake.llm.neighbourhoods import (
    NEIGHBOURHOOD_KEY,
    ShardingConfig,
    find_neighbourhoods,
)
from fixlake.llm.partenum import PartEnum
from fixlake.llm.tiles import Side, Tile, map_tiles
from fixlake.llm.words import compute_shingle_hashes
from fixlake.runtime.scratch import Scratch, keep, materialize_lookup

_SUMMARY_SCHEMA = """
    n_shingles bigint, spare bigint, lowest_band int, highest_band int,
    digest_high bigint, digest_low bigint"""
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def cluster_similar_documents(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    routing: ShardingConfig = ShardingConfig(),
    tile_rows: int = 1024,
    tile_shingles: int = 500_000,
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach, per row.

    A document's set holds its distinct runs of ``width`` words, with A-Z in lower case, as 64-bit
    hashes; a shorter text is one shingle. Two documents link if the Jaccard similarity of their
    sets is ``threshold`` or more.

    Texts are read whole. One that is null or has no words links with nothing, nor does a row
    without an id. Rows that share an id are one document, which has the links of all their texts.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
    texts = documents.select(col("doc_id").cast("long"), "text")
    with Scratch(documents.sparkSession) as scratch:
        summary = map_texts(
            texts, lambda: partial(_summarise, width, scheme), _SUMMARY_SCHEMA
        )
        summary = keep(summary, "shingle-counts")
        linkable = summary.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        classes = linkable.groupBy(*_DIGEST_COLUMNS, "n_shingles", "spare").agg(
            F.min("doc_id").alias("first"), count("*").alias("copies")
        )
        classes = scratch.stage(classes).rows
        firsts = classes.groupBy(col("first").alias("doc_id")).agg(
            F.sum("n_shingles").alias("n_shingles"), F.min("spare").alias("spare")
        )
        texts = texts.dropna(subset="doc_id")
        members = find_neighbourhoods(
            texts, firsts, linkable, width, scheme, routing, scratch
        )

        members = scratch.stage(members).rows
        centres = scratch.stage_lookup(_assign_centres(members, scratch)).rows
        candidates = texts.join(centres, "doc_id", "left_semi")
        sets = map_texts(
            candidates,
            lambda: partial(_build_shingle_lists, width),
            "shingles array<bigint>",
        )
        sets = scratch.stage(sets.distinct().join(centres, "doc_id")).rows
        stars = scratch.stage_lookup(
            _build_star_clusters(sets, scheme.threshold, scratch)
        ).rows

        members = members.join(stars, "doc_id", "left").withColumn(
            "star", nvl("star", "doc_id")
        )
        unsettled = _find_unresolved_members(members, scratch)
        hopeful = _prune_candidates(sets, unsettled, scheme.threshold, scratch)
        unsettled = _find_unresolved_members(
            _merged(unsettled.join(hopeful, "doc_id", "left_semi")), scratch
        )
        rest = _compare_in_tiles(
            sets, unsettled, scheme.threshold, tile_rows, tile_shingles
        )

        copies = linkable.join(classes.filter("copies > 1"), _DIGEST_COLUMNS).select(
            "doc_id", "first"
        )
        links = copies.union(stars).union(rest)
        components = keep(connected_components(links, scratch), "text-components")
    return summary.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id", "n_shingles", ifnull("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """The rows that have the smallest id of their group in :func:`similar_documents`, or no id."""
    surplus = cluster_similar_documents(documents, **options).filter(
        "doc_id != component_id"
    )
    dropped = materialize_lookup(surplus.select("doc_id"), "near-duplicates")
    return (
        wrap_rows_in_struct(documents, "doc_id")
        .join(dropped, "doc_id", "left_anti")
        .select("row.*")
    )


def _summarise(width: int, scheme: PartEnum, texts: pa.Array) -> list[np.ndarray]:
    shingles, sizes = compute_shingle_hashes(texts, width)
    digests = (
        arrays.row_sums(each, sizes) for each in (shingles, arrays.splitmix64(shingles))
    )
    return [
        sizes,
        scheme.spare(sizes),
        *scheme.bands(sizes),
        *(d.view(np.int64) for d in digests),
    ]


def _build_shingle_lists(width: int, texts: pa.Array) -> list[pa.Array]:
    shingles, sizes = compute_shingle_hashes(texts, width)
    return [arrays.to_lists(shingles.view(np.int64), sizes)]


def _meets_jaccard_threshold(common, one_size, other_size, threshold: Fraction):
    """The test for a link, in whole numbers, on columns or on arrays."""
    union = one_size + other_size - common
    return (common > 0) & (
        common * threshold.denominator >= union * threshold.numerator
    )


def _assign_centres(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Each document that has company, with the most central member of its neighbourhoods."""
    best = F.max(struct("centrality", col("doc_id").alias("centre"))).alias("best")
    leaders = members.groupBy(*NEIGHBOURHOOD_KEY).agg(best, count("*").alias("members"))
    led = members.join(
        scratch.stage(leaders.filter("members > 1")).rows, NEIGHBOURHOOD_KEY
    )
    return led.groupBy("doc_id").agg(F.max("best")["centre"].alias("centre"))


def _build_star_clusters(
    sets: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """``doc_id`` and ``star``: the documents that link with their centre, and that centre."""
    followers = sets.filter("doc_id != centre")
    followed = scratch.stage_lookup(followers.select("centre").distinct()).rows
    of_centres = sets.select(
        col("doc_id").alias("centre"), col("shingles").alias("central")
    )
    pairs = followers.join(of_centres.join(followed, "centre", "left_semi"), "centre")
    sizes = (array_intersect("shingles", "central"), "shingles", "central")
    measured = pairs.select(
        "doc_id",
        col("centre").alias("star"),
        # The generator keeps Catalyst from intersecting the sets once per use of the result.
        inline(array(struct(*(array_size(each).cast("long") for each in sizes)))),
    )
    linked = _meets_jaccard_threshold(*map(col, measured.columns[2:]), threshold)
    return measured.filter(linked).select("doc_id", "star")


def _find_unresolved_members(members: DataFrame, scratch: Scratch) -> DataFrame:
    """The members of neighbourhoods that are not one star, with totals and the ``main`` star's."""
    stars = members.groupBy(*NEIGHBOURHOOD_KEY, "star").agg(
        count("*").alias("rows"), F.sum("n_shingles").alias("shingles")
    )
    totals = stars.groupBy(*NEIGHBOURHOOD_KEY).agg(
        F.sum("rows").alias("all_rows"),
        F.sum("shingles").alias("all_shingles"),
        F.max(struct("rows", "shingles", "star")).alias("main"),
    )
    divided = scratch.stage(totals.filter("main.rows < all_rows")).rows
    return scratch.stage_lookup(members.join(divided, NEIGHBOURHOOD_KEY)).rows


def _merged(unsettled: DataFrame) -> DataFrame:
    """Unite the neighbourhoods around one main star, so that a set travels to them only once."""
    pivot = col("main.star").alias("pivot")
    return unsettled.select("doc_id", "n_shingles", "star", pivot, "band").distinct()


def _prune_candidates(
    sets: DataFrame, unsettled: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """The unsettled documents, but for those with too many shingles that no other of them has.

    That spares the tiles a crowd of documents which consist largely of one passage.
    """
    open_sets = sets.join(unsettled, "doc_id", "left_semi")
    size = array_size("shingles").cast("long").alias("size")
    shingles = open_sets.select("doc_id", explode("shingles").alias("shingle"))
    held = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    )
    own = held.filter("holders = 1").groupBy("doc_id").agg(count("*").alias("own"))
    sizes = open_sets.select("doc_id", size).groupBy("doc_id")
    sizes = sizes.agg(F.sum("size").alias("total"), F.min("size").alias("least"))
    shared = col("total") - zeroifnull("own")
    enough = shared * threshold.denominator >= col("least") * threshold.numerator
    return scratch.stage(
        sizes.join(own, "doc_id", "left").filter(enough).select("doc_id")
    ).rows


def _compare_in_tiles(
    sets: DataFrame,
    unsettled: DataFrame,
    threshold: Fraction,
    tile_rows: int,
    tile_shingles: int,
) -> DataFrame:
    """Links that span all matches of members outside the main star with their neighbourhood."""

    def chunks(rows: str, shingles: str):
        return greatest(expr(rows) / tile_rows, expr(shingles) / tile_shingles)

    def span(tile: Tile) -> Iterator[tuple]:
        ids = np.asarray(tile.rows["doc_id"])
        sizes = np.asarray(tile.rows["shingles"].value_lengths(), np.int64)
        common = tile.overlaps("shingles")
        linked = _meets_jaccard_threshold(
            common, sizes[tile.left, None], sizes[tile.right], threshold
        )
        nodes = np.append(ids[tile.left], ids[tile.right])
        roots = label_local_components(linked, ids[tile.left], ids[tile.right])
        yield nodes[nodes != roots], roots[nodes != roots]

    outside = chunks("all_rows - main.rows", "all_shingles - main.shingles")
    everyone = chunks("all_rows", "all_shingles")
    return map_tiles(
        sets.join(unsettled, "doc_id"),
        NEIGHBOURHOOD_KEY,
        (Side(expr("star != main.star"), outside), Side(lit(True), everyone)),
        ["doc_id", "shingles"],
        span,
        "node bigint, root bigint",
    )
