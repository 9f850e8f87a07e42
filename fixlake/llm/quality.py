"""Filter documents by per-language perplexity thresholds, using a model of trusted text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    ifnull,
    isnotnull,
    lit,
    log,
    pmod,
    xxhash64,
    zeroifnull,
)

from fixlake.llm.joins import null_safe_join, wrap_rows_in_struct
from fixlake.llm.ngram_model import perplexities, train_ngram_model
from fixlake.runtime.scratch import Scratch, keep, materialize_lookup

HOLDOUT_MODULUS = 5

_BINS_PER_NAT = 1000


def classify_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.98,
    tolerance: float = 2.0,
    **model_options,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``threshold`` and ``kept`` per row.

    The model is trained on the documents in ``trusted_ids``, with one in five held out to measure
    the perplexity of unseen high-quality text. Each language's threshold is the ``quantile`` of its
    holdout perplexities times ``tolerance``, so very little of a clean corpus is dropped. Languages
    with no holdout documents use the highest threshold. If there are none in any language, the
    threshold is null and rejects nothing. The threshold is inclusive, and a null language is
    treated as its own group.

    Texts are scored in full. Null texts and texts without words have no perplexity and are
    rejected. Rows with the same id, including null, are scored as one document.
    """
    is_holdout = pmod(xxhash64("doc_id"), lit(HOLDOUT_MODULUS)) == 0
    texts = documents.select("doc_id", "text")
    with Scratch(documents.sparkSession) as scratch:
        trusted_lookup = scratch.stage_lookup(
            trusted_ids.select("doc_id").distinct()
        ).rows
        training_texts = texts.filter(~is_holdout).join(
            trusted_lookup, "doc_id", "left_semi"
        )
        scores = perplexities(texts, train_ngram_model(training_texts, **model_options))
        languages = documents.select("doc_id", "lang")
        scored_documents = keep(
            null_safe_join(languages, scores, "doc_id", how="left"), "perplexities"
        )
        holdout_scores = scored_documents.filter(is_holdout).join(
            trusted_lookup, "doc_id", "left_semi"
        )
        thresholds = materialize_lookup(
            _perplexity_quantiles(holdout_scores, quantile), "perplexity-quantiles"
        )
    (max_quantile,) = thresholds.agg(F.max("quantile")).first()
    threshold = ifnull("quantile", lit(max_quantile)) * tolerance
    return null_safe_join(scored_documents, thresholds, "lang", how="left").select(
        "doc_id",
        "lang",
        zeroifnull("n_words").alias("n_words"),
        "perplexity",
        threshold.alias("threshold"),
        ifnull(col("perplexity") <= threshold, isnotnull("perplexity")).alias("kept"),
    )


def drop_low_quality(
    documents: DataFrame, trusted_ids: DataFrame, **options
) -> DataFrame:
    """Return the rows of ``documents`` that pass :func:`classify_quality`, with all columns."""
    classified = classify_quality(documents, trusted_ids, **options)
    rejected = materialize_lookup(
        classified.filter("NOT kept").select("doc_id", "lang"), "rejected"
    )
    rows = wrap_rows_in_struct(documents, "doc_id", "lang")
    return null_safe_join(rows, rejected, "doc_id", "lang", how="left_anti").select(
        "row.*"
    )


def _perplexity_quantiles(scores: DataFrame, quantile: float) -> DataFrame:
    """Estimate each language's perplexity quantile from a histogram, rounded up by at most 0.1%."""
    bin_index = ceil(log("perplexity") * _BINS_PER_NAT).alias("step")
    histogram = scores.dropna(subset="perplexity").groupBy("lang", bin_index).count()
    lang_window = Window.partitionBy("lang")
    cdf = F.sum("count").over(lang_window.orderBy("step")) / F.sum("count").over(
        lang_window
    )
    upper_bins = histogram.withColumn("share", cdf).filter(col("share") >= quantile)
    return upper_bins.groupBy("lang").agg(
        exp(F.min("step") / _BINS_PER_NAT).alias("quantile")
    )
