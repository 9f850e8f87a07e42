"""Mixing sources to target weights, with built-in functions only and without sorting documents.

Every document has a fixed *draw*, a hash. A source is taken whole as often as its target allows,
and once more as far as the draws lie below its threshold. Thresholds come from histograms of words
by draw, each level of which divides only the bucket where the last one met the budget. As draws
never change, the mix for a smaller budget is nested in that for a larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    expr,
    floor,
    greatest,
    ifnull,
    isnotnull,
    least,
    lit,
    nvl2,
    regexp_count,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fixlake.llm.joins import null_safe_join, wrap_rows_in_struct
from fixlake.llm.words import WORD
from fixlake.runtime.scratch import Scratch, keep, materialize_lookup

_SAMPLE_HASH_BITS = 60
_BITS_PER_LEVEL = 10
_REMAINDER = "target - passes * source_size"


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``: by code point and null last, sources take turns at a cycle."""
    turn = (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % len(
        cycle
    )
    weight = lit([float(weight) for weight in cycle])[turn]
    return documents.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float,
    max_repeats: int,
    seed: int = 0,
) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` of each row.

    Sizes count words; a null or empty text has none. The sources share ``budget`` times all words
    by their ``weights``, one row per ``source``; a source without a positive ``weight`` gets none.
    No target exceeds ``max_repeats`` times its source's size: the excess goes to the others.

    Documents are taken whole, so a source misses its target by at most half the size of one of
    them. Null is a source like any other. Rows that agree in id and text are taken together.
    """
    sizes = keep(_measure_documents(documents, seed), "mix-sizes")
    quotas = _compute_quotas(sizes, weights, budget, max_repeats)
    return null_safe_join(sizes, quotas, "source").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        _copy_count().alias("copies"),
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float,
    max_repeats: int,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``documents``, each as often as :func:`plan_mix` takes it."""
    with Scratch(documents.sparkSession) as scratch:
        sizes = scratch.stage(_measure_documents(documents, seed).drop("doc_id")).rows
        quotas = _compute_quotas(sizes, weights, budget, max_repeats)
    rows = null_safe_join(
        wrap_rows_in_struct(documents, "source", _sample_hash(seed)), quotas, "source"
    )
    return rows.select("row", explode(array_repeat(lit(0), _copy_count()))).select(
        "row.*"
    )


def _measure_documents(documents: DataFrame, seed: int) -> DataFrame:
    size = regexp_count(ifnull("text", lit("")), lit(WORD)).cast("long")
    return documents.select("doc_id", "source", size.alias("size"), _sample_hash(seed))


def _sample_hash(seed: int) -> Column:
    bits = xxhash64(lit(seed), "doc_id", "text")
    return shiftrightunsigned(bits, 64 - _SAMPLE_HASH_BITS).alias("draw")


def _copy_count() -> Column:
    return col("passes") + (col("draw") < col("threshold")).cast("int")


def _compute_quotas(
    sizes: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Each source with its target, its whole ``passes`` and the ``threshold`` for one more.

    While it is refined, ``threshold`` is the start of the boundary bucket, ``inside`` counts that
    bucket's words, and ``wanted`` those that the source still lacks at its start.
    """
    targets = _allocate_budget(sizes, weights, budget, max_repeats)
    passes = zeroifnull(floor(try_divide("target", "source_size"))).cast("int")
    start = targets.withColumn("passes", passes).withColumns(
        {"threshold": lit(0).cast("long"), "wanted": expr(_REMAINDER)}
    )
    with Scratch(sizes.sparkSession) as scratch:
        quotas = scratch.stage_lookup(start)
        for bits in range(_SAMPLE_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
            refined = _refine_thresholds(sizes, quotas.rows.select(start.columns), bits)
            quotas = scratch.stage_lookup(refined, "bool_or(divisible) AS divisible")
            if not quotas.facts["divisible"]:
                break
        nearer_with_it = col("wanted") * 2 > col("inside")
        nearest = col("threshold") + when(nearer_with_it, 2**bits).otherwise(0)
        threshold = when(expr(_REMAINDER) > 0, nearest).otherwise(0)
        return materialize_lookup(
            quotas.rows.withColumn("threshold", threshold), "mix-quotas"
        )


def _allocate_budget(
    sizes: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Share out the budget in one pass over a table with one row per source.

    Sources fill up in the order of their limit per weight. Supposing that all before it are full
    gives each source a number of words per weight, and the greatest of those is the true one.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = weights.select("source", "weight").filter("weight > 0")
    sources = null_safe_join(totals, weighted, "source", how="left")
    limit = when(isnotnull("weight"), col("source_size") * max_repeats).otherwise(0)
    filling = Window.orderBy(limit / col("weight"), "source")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = filling.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def rest_of(total: Column, spent: Column) -> Column:
        return total - zeroifnull(F.sum(spent).over(earlier))

    words = rest_of(F.sum("source_size").over(everything) * float(budget), limit)
    weight = rest_of(F.sum("weight").over(everything), col("weight"))
    levelled = sources.withColumn(
        "level", try_divide(words, nvl2("weight", weight, "weight"))
    )
    target = least(
        limit.cast("double"), col("weight") * F.max("level").over(everything)
    )
    return levelled.select("source", "source_size", target.alias("target"))


def _refine_thresholds(sizes: DataFrame, quotas: DataFrame, bits: int) -> DataFrame:
    """Divide each boundary bucket into buckets of ``2**bits`` draws, and move on to one of them."""
    offset = col("draw") - col("threshold")
    histogram = (
        null_safe_join(sizes, quotas, "source")
        .filter(offset.between(0, 2 ** (bits + _BITS_PER_LEVEL) - 1))
        .groupBy(*quotas.columns, shiftright(offset, bits).alias("bucket"))
        .agg(
            F.sum("size").alias("inside"),
            (F.min("draw") < F.max("draw")).alias("divisible"),
        )
    )
    of_source = Window.partitionBy("source")
    below = F.sum("inside").over(of_source.orderBy("bucket")) - col("inside")
    return (
        histogram.withColumn("wanted", greatest("wanted", lit(0.0)) - below)
        .filter("wanted >= 0")
        .withColumn("boundary", F.max("bucket").over(of_source))
        .filter("bucket = boundary")
        .withColumn("threshold", col("threshold") + shiftleft("bucket", bits))
        .drop("bucket", "boundary")
    )
