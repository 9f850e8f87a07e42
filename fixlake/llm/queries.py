"""Run each operator with its production settings on the full tables in a corpus directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet``
(doc_id, quality, toxic) and ``embeddings.parquet`` (vec_id, embedding, label). Large outputs, such
as texts and token ids, are reported as SHA-256 digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    ifnull,
    length,
    lit,
    sha2,
    substring,
    to_json,
    transform,
)

from fixlake.llm import byte_bpe, language_id, line_dedup, mixing, secret_scan
from fixlake.llm.embedding_dedup import find_near_duplicate_vectors
from fixlake.llm.jaccard_join import cluster_similar_documents
from fixlake.llm.neighbours import find_nearest_neighbours
from fixlake.llm.piece_models import resolve_tokenizer_path
from fixlake.llm.quality import classify_quality
from fixlake.llm.token_counts import count_tokens

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 4096
WEIGHT_CYCLE = (3, 1, 2)
MIX_OPTIONS = {"budget": 1.5, "max_repeats": 2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled high quality and not labelled toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest embeddings by inner product for every twentieth id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 20 = 0"), embeddings, k=20
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches and cluster within its label, at cosine similarity 0.93."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return cluster_similar_documents(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether it is kept."""
    return classify_quality(
        read_table(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` fold from training."""
    documents = read_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % 4
    model = language_id.train_language_model(documents.filter(fold != 2))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    documents = read_table(spark, data_dir, "documents")
    counts = count_tokens(documents, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return tokenize_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``documents`` and return the :func:`byte_bpe_round_trip` columns plus ``ids``."""
    vocabulary = byte_bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    ids_json = to_json("ids").cast("binary")
    return byte_bpe.encode_and_decode(documents, vocabulary).select(
        "doc_id",
        array_size("ids").cast("long").alias("n_tokens"),
        sha2(substring(ids_json, 2, length(ids_json) - 2), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and return line counts and text digests."""
    documents = read_table(spark, data_dir, "documents")
    deduplicated = line_dedup.apply_bitmaps(
        documents, line_dedup.build_keep_bitmaps(documents)
    )
    digest = sha2(ifnull("text", lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end`` spans, with counts by kind and verdict.

    ``base_sha256`` covers only spans from non-tentative detectors, which do not depend on other
    documents.
    """
    kinds = [
        detector.kind for detector in secret_scan.DETECTORS if not detector.tentative
    ]

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("spans", lambda span: span[field].isin(*values))

    def count_spans(field: str, value: str) -> Column:
        return array_size(filter_spans(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans("kind", kind) for kind in kinds),
        sha2(format_spans(filter_spans("kind", *kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("verdict", secret_scan.LIVE),
        count_spans("verdict", secret_scan.EXAMPLE),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix 1.5 times the corpus size; ``taken`` counts the words sampled per document."""
    documents = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        documents, mixing.cyclic_weights(documents, WEIGHT_CYCLE), **MIX_OPTIONS
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
