"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory described in
:mod:`fixlake.llm.queries`, and processes the full output of the previous stage. The first four
stages preserve their input columns, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fixlake.llm import mixing
from fixlake.llm.jaccard_join import drop_near_duplicates
from fixlake.llm.line_dedup import drop_repeated_lines
from fixlake.llm.quality import drop_low_quality
from fixlake.llm.queries import (
    MIX_OPTIONS,
    WEIGHT_CYCLE,
    read_table,
    tokenize_documents,
    read_trusted_ids,
)
from fixlake.runtime.scratch import keep
from fixlake.runtime.session import get_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, have no words, or differ too much from the trusted set.

    Rows with the same id are scored together, and null is treated as a separate language.
    """
    return drop_low_quality(docs, read_trusted_ids(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents, and recompute ``n_chars`` if present.

    Every row is kept, even if all its lines are removed. Null text stays null, and duplicate rows
    count as one document.
    """
    cleaned_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the rows with the smallest id in each cluster of near-duplicate documents.

    Rows with no words or no id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows so each source, including null, has its target share of words."""
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, WEIGHT_CYCLE), **MIX_OPTIONS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids`` and a digest of the decoded text for each row, including duplicates.

    Null text produces no ids.
    """
    return tokenize_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing intermediate results to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = keep(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER")
    run(get_session(), sys.argv[1]).write.parquet(sys.argv[2])
