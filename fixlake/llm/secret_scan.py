"""Detect credentials and classify them by prevalence, using only built-in Spark functions.

A tutorial key appears under many owners, whereas a leaked key is specific to its owner. Each
candidate is therefore hashed, and the hashes are counted by repository and owner across the corpus.
Plaintext secrets are never shuffled, stored or returned.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_list,
    count,
    desc,
    ifnull,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from fixlake.llm.joins import null_safe_join
from fixlake.runtime.scratch import Scratch, keep

EXAMPLE, LIVE, INERT = "example", "live", "inert"
MIN_DISTINCT_CHARACTERS = 8
PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|12345678"
)

_DOCUMENT_KEY = ("doc_id", "text_hash")


@dataclass(frozen=True)
class Detector:
    """A rule matching a ``lead`` prefix followed by a secret of at least ``min_length`` characters.

    The span includes the prefix. A ``tentative`` detector reports only matches classified as live.
    """

    kind: str
    secret: str
    min_length: int
    lead: str = ""
    tentative: bool = False


DETECTORS = (
    Detector(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        12,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    Detector("access", "AKIA[A-Z0-9]+", 18),
    Detector("hex", "[0-9a-f]{16,}", 16),
    Detector("opaque", "[A-Za-z0-9+_]{24,}", 24, tentative=True),
)


def scan_secrets(
    documents: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
    detectors: tuple[Detector, ...] = DETECTORS,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row, with spans sorted by start, then detector order.

    Each span has a ``kind``, ``start`` (zero-based, in code points), ``end`` (exclusive), counts
    of the ``owners`` and ``repositories`` with the same secret, and a ``verdict``:

    - ``example``: meets both ``min_example_owners`` and ``min_example_repositories``.
    - ``live``: is less widespread, mixes letters and digits, and contains no placeholder.
    - ``inert``: is less widespread, but does not look like a generated credential.

    Each detector's matches are leftmost and non-overlapping. Tentative matches that overlap a
    non-tentative match are dropped. Texts are scanned in full; null or empty texts have no spans.
    A null owner or repository counts as one distinct value, duplicate rows do not inflate the
    counts, and every row gets its own spans regardless of its ID.
    """
    text_hash = xxhash64("text").alias("text_hash")
    holder_cols = col(owner_col).alias("owner"), col(repository_col).alias("repository")
    with Scratch(documents.sparkSession) as scratch:
        texts = documents.select("doc_id", text_hash, *holder_cols, "text")
        matches = scratch.stage(_find_matches(texts, detectors)).rows
        shared_secrets = scratch.stage_lookup(
            _count_secret_holders(matches).filter("repositories > 1")
        ).rows
        candidates = _with_match_offsets(matches).join(
            shared_secrets, "secret_hash", "left"
        )
        candidates = candidates.fillna(1, ["owners", "repositories"])
        is_widespread = (col("owners") >= min_example_owners) & (
            col("repositories") >= min_example_repositories
        )
        verdict = (
            when(is_widespread, EXAMPLE).when(col("generated"), LIVE).otherwise(INERT)
        )
        spans = keep(
            _collect_spans(candidates.withColumn("verdict", verdict), detectors),
            "secret-spans",
        )
    joined_df = null_safe_join(
        documents.select("doc_id", text_hash), spans, *_DOCUMENT_KEY, how="left"
    )
    return joined_df.select("doc_id", ifnull("spans", array()).alias("spans"))


def _find_matches(texts: DataFrame, detectors: tuple[Detector, ...]) -> DataFrame:
    """Return one row per match of any length, with ``step`` measured from the previous match's end."""
    match_arrays = array(*map(_extract_detector_matches, detectors)).alias("found")
    passthrough_cols = [*_DOCUMENT_KEY, "owner", "repository"]
    # Outer generators stop Catalyst from inferring a filter that would evaluate the regexes twice.
    by_detector = texts.select(
        *passthrough_cols, posexplode_outer(match_arrays).alias("detector", "matches")
    )
    exploded_df = by_detector.select(
        *passthrough_cols, "detector", posexplode("matches").alias("ordinal", "it")
    )
    secret = col("it.secret")
    min_length = lit([detector.min_length for detector in detectors])[col("detector")]
    return exploded_df.select(
        *passthrough_cols,
        "detector",
        "ordinal",
        "it.step",
        "it.length",
        when(length(secret) >= min_length, unhex(sha2(secret, 256))).alias(
            "secret_hash"
        ),
        _looks_generated(secret).alias("generated"),
    )


def _extract_detector_matches(detector: Detector) -> Column:
    """Extract matches from segments that each end in one, since Spark exposes no match offsets."""
    pattern = f"{detector.lead}({detector.secret})"
    segments = regexp_extract_all("text", lit(rf"\G(?s:.*?){pattern}"), 0)
    return transform(
        segments,
        lambda segment: struct(
            length(segment).alias("step"),
            length(regexp_extract(segment, pattern, 0)).alias("length"),
            regexp_extract(segment, pattern, 1).alias("secret"),
        ),
    )


def _looks_generated(secret: Column) -> Column:
    has_varied_chars = (
        array_size(array_distinct(split(secret, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    return (
        secret.rlike("[0-9]")
        & secret.rlike("[A-Za-z]")
        & ~secret.rlike(PLACEHOLDER_PATTERN)
        & has_varied_chars
    )


def _count_secret_holders(matches: DataFrame) -> DataFrame:
    """Count owners and repositories per secret, aggregating in three stages to avoid skew."""
    holders = matches.select("secret_hash", "owner", "repository").dropna(
        subset="secret_hash"
    )
    by_owner = holders.distinct().groupBy("secret_hash", "owner").count()
    return by_owner.groupBy("secret_hash").agg(
        count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def _with_match_offsets(matches: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy(*_DOCUMENT_KEY, "detector").orderBy(
        "ordinal"
    )
    distinct_matches = matches.drop("owner", "repository").distinct()
    offsets_df = distinct_matches.withColumn(
        "end", F.sum("step").over(cumulative_window)
    ).dropna(subset="secret_hash")
    return offsets_df.withColumn("start", col("end") - col("length"))


def _collect_spans(
    classified_df: DataFrame, detectors: tuple[Detector, ...]
) -> DataFrame:
    kind = lit([detector.kind for detector in detectors])[col("detector")]
    is_confident = lit([not detector.tentative for detector in detectors])[
        col("detector")
    ]
    document_window = Window.partitionBy(*_DOCUMENT_KEY)
    max_prev_end = F.max(when(is_confident, col("end"))).over(
        document_window.orderBy("start")
    )
    next_start = F.min(when(is_confident, col("start"))).over(
        document_window.orderBy(desc("start"))
    )
    overlaps = ifnull(
        (max_prev_end > col("start")) | (next_start < col("end")), lit(False)
    )
    reported_df = (
        classified_df.filter(is_confident | (col("verdict") == LIVE))
        .withColumn("reported", is_confident | ~overlaps)
        .filter("reported")
    )
    span = struct(
        kind.alias("kind"), "start", "end", "owners", "repositories", "verdict"
    )
    sorted_spans = sort_array(
        collect_list(struct("start", "detector", span.alias("span")))
    )
    return reported_df.groupBy(*_DOCUMENT_KEY).agg(sorted_spans["span"].alias("spans"))
