"""Train a sharded Kneser-Ney word model and compute perplexities by joining against its shards.

No single machine holds the full model or vocabulary. Only highest-order counts are stored,
partitioned so that each shard can derive its weights for all orders from a few cross-shard totals.
A word's surprisal is the sum of its spelling cost, the backoff cost of each known preceding
context, and a correction for each known n-gram ending in it. Text batches therefore send one packed
n-gram per word to the shards, and each shard returns one partial sum per document. Only the
spelling model and the short codes of frequent words, both bounded in size, are broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    explode,
    ifnull,
    lit,
    nullif,
    pmod,
    regexp_extract_all,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fixlake.llm import alphabet, arrays, kneser_ney, ngram_shard
from fixlake.llm.batches import BATCH_ROWS, split_batches, select_texts
from fixlake.llm.ngram_shard import (
    UNITS_PER_NAT,
    ShardLayout,
    Level,
    Smoothing,
    ShardWeights,
    to_fixed_point,
)
from fixlake.llm.packing import WIDE, sum_by_key, group_by_shard, pack, unpack
from fixlake.llm.sharing import share
from fixlake.llm.words import WORD
from fixlake.llm.workers import Batches, map_batches, release_memory
from fixlake.runtime.scratch import Scratch, keep
from fixlake.runtime.session import adjusted

_NO_ID = -(2**63)
_PASSES = 4

# Minimum relative frequency at which a word benefits from a short code.
_FREQUENT_SHARE = 2**-21
# Skew thresholds: the n-grams following a word are spread across shards if they exceed
# this fraction of a shard or of the corpus, respectively.
_SPREAD_SHARE_OF_SHARD = 1 / 8
_SPREAD_SHARE = 1 / 256

_PIECE = pa.schema(
    dict.fromkeys(("shard", "role", "origin"), pa.int32())
    | {"piece": pa.binary(), "tally": pa.list_(pa.int64())}
)
_PIECES = from_arrow_schema(_PIECE)

# Every step is materialized, so Spark can delete its shuffle files as soon as it finishes.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Payload roles, in the order a shard reads them: model tables before the requests that use them.
_COUNTS, _WORDS, _LENT_WORDS, _CONTEXTS, _LENT_CONTEXTS, _QUESTIONS, _ANSWERS = range(7)
_LENT = {_WORDS: _LENT_WORDS, _CONTEXTS: _LENT_CONTEXTS}
_TOTALS_WIDTHS = {_WORDS: 3, _LENT_WORDS: 3, _CONTEXTS: 5, _LENT_CONTEXTS: 5}


@dataclass(frozen=True)
class NgramModel:
    """Packed n-gram count ``tables``, with the ``spelling`` model as the final backoff."""

    layout: ShardLayout
    tables: DataFrame
    smoothing: Smoothing
    spelling: alphabet.Spelling
    n_documents: int


def train_ngram_model(
    trusted_documents: DataFrame, order: int = 3, *, shard_words: int = 2_000_000
) -> NgramModel:
    """Count all n-grams in ``trusted_documents``, using one shard per ``shard_words`` words.

    Every word stays in the vocabulary, however rare or long. Unigrams back off to a spelling model
    trained on the distinct trusted words. Repetitions (``stutters`` in :func:`alphabet.read`) are
    excluded from training, so the model scores them like an unseen symbol.
    """
    if order < 2:
        raise ValueError(f"no model can have the order {order}")
    spark = trusted_documents.sparkSession
    texts = select_texts(trusted_documents).select("text")
    words = texts.select(
        explode(regexp_extract_all("text", lit(WORD), 0)).alias("text")
    )
    with adjusted(spark, _FREE_SHUFFLES), Scratch(spark) as scratch:
        word_counts = words.groupBy("text").count()
        vocabulary = scratch.stage(word_counts, "coalesce(sum(count), 0) AS words")
        spellings = vocabulary.rows.withColumn("text", col("text").cast("binary"))
        layout = _plan_shard_layout(
            spellings, vocabulary.facts["words"], order, shard_words
        )
        spelling = _train_spelling_model(spellings)

        partial_counts = _repartition_by_shard(
            map_batches(texts, partial(_count_batches, layout), _PIECES), layout
        )
        counts = keep(
            map_batches(partial_counts, partial(_count_shards, order), _PIECES),
            "ngram-counts",
        )
        spelling_costs = map_batches(
            spellings,
            partial(_score_spellings, share(spark, spelling), layout),
            _PIECES,
        )
        partial_totals = map_batches(
            counts, partial(_partial_totals, layout), _PIECES
        ).union(spelling_costs)
        totals = map_batches(
            _repartition_by_shard(partial_totals, layout),
            partial(_merge_totals, layout),
            _PIECES,
        )
        tables = counts.union(keep(totals, "ngram-totals"))
    smoothing = _estimate_smoothing(tables, order)
    return NgramModel(layout, tables, smoothing, spelling, trusted_documents.count())


def perplexities(
    documents: DataFrame,
    model: NgramModel,
    task_size: float = 4.0,
    passes: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``perplexity`` for each document that contains words.

    Rows with the same id, including null, are scored as one document. A perplexity that overflows
    a double, e.g. for a text consisting of one very long unknown word, is returned as infinity.

    Documents are hash-partitioned into ``passes`` (up to four by default), and only one pass has
    its n-grams on disk at a time. Each shard is replicated across enough tasks that each task
    scores at most about ``task_size`` times as much text as the shard was trained on.
    """
    spark = documents.sparkSession
    n_documents = documents.count()
    cores = spark.sparkContext.defaultParallelism
    passes = passes or min(n_documents // (cores * BATCH_ROWS) + 1, _PASSES)
    size_ratio = n_documents / passes / max(model.n_documents, BATCH_ROWS)
    n_replicas = math.ceil(
        max(size_ratio / task_size, cores / passes / model.layout.shards)
    )
    spelling = share(spark, model.spelling)
    texts = select_texts(documents).withColumn("doc_id", ifnull("doc_id", lit(_NO_ID)))
    buckets = (
        texts.where(pmod(F.hash("doc_id"), lit(passes)) == n) for n in range(passes)
    )
    with adjusted(spark, _FREE_SHUFFLES):
        pass_scores = [
            keep(_score_pass(bucket, model, spelling, n_replicas), "scores")
            for bucket in buckets
        ]
    return reduce(DataFrame.union, pass_scores)


def _score_pass(
    texts: DataFrame, model: NgramModel, spelling: Broadcast, n_replicas: int
) -> DataFrame:
    n_shards = model.layout.shards
    emit_requests = partial(
        _emit_score_requests,
        spelling,
        -math.log(model.smoothing.passed_down),
        model.layout,
    )
    requests = (
        map_batches(texts, emit_requests, _PIECES)
        .withColumn("origin", spark_partition_id())
        .withColumn("slice", col("origin") % n_replicas)
    )
    tables = model.tables.withColumn(
        "slice", explode(sequence(lit(0), lit(n_replicas - 1)))
    )
    shard_inputs = (
        tables.unionByName(requests)
        .repartitionById(
            n_shards * n_replicas, col("shard") * n_replicas + col("slice")
        )
        .sortWithinPartitions("shard", "slice", "role")
    )
    process_requests = partial(_process_score_requests, model.layout, model.smoothing)
    responses = (
        map_batches(shard_inputs, process_requests, "origin int, piece binary")
        .repartition("origin")
        .sortWithinPartitions("origin")
    )
    totals = map_batches(
        responses, _sum_shard_scores, "doc_id bigint, n_words bigint, surprisal bigint"
    )
    return totals.groupBy(nullif("doc_id", lit(_NO_ID)).alias("doc_id")).agg(
        F.sum("n_words").alias("n_words"),
        exp(F.sum("surprisal") / F.sum("n_words") / UNITS_PER_NAT).alias("perplexity"),
    )


def _plan_shard_layout(
    spellings: DataFrame, n_words: int, order: int, shard_words: int
) -> ShardLayout:
    def hash_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = alphabet.hash_words(alphabet.words_to_bytes(batch["text"]))
            yield pa.record_batch({"word": hashes, "count": batch["count"]})

    frequent_words = spellings.where(col("count") >= n_words * _FREQUENT_SHARE)
    word_counts = map_batches(frequent_words, hash_batches, "word bigint, count bigint")
    ranked = word_counts.sort(desc("count"), "word")
    hashes, counts = map(np.asarray, ranked.limit(WIDE - 1).toArrow().columns)
    frequent_hashes = pd.unique(
        np.concatenate([alphabet.hash_words([alphabet.START]), hashes])
    )
    n_shards = n_words // shard_words + 1
    is_skewed = counts > n_words * min(_SPREAD_SHARE_OF_SHARD / n_shards, _SPREAD_SHARE)
    return ShardLayout(order, n_shards, frequent_hashes, 1 + int(is_skewed.sum()))


def _train_spelling_model(spellings: DataFrame) -> alphabet.Spelling:
    def count_trigrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            trigrams = alphabet.byte_trigrams(alphabet.words_to_bytes(batch["text"]))
            yield pa.record_batch(
                [*np.unique(trigrams, return_counts=True)], ["triple", "count"]
            )

    counts = map_batches(spellings, count_trigrams, "triple int, count bigint")
    totals = counts.groupBy("triple").sum("count").toArrow()
    return alphabet.Spelling.from_counts(*map(np.asarray, totals.columns))


def _estimate_smoothing(tables: DataFrame, order: int) -> Smoothing:
    """Estimate smoothing parameters from the aggregated count summaries.

    Word rows hold the unigram summary, and count rows hold one summary per higher order.
    """

    def build_sum_exprs(role: int, size: int) -> list:
        summary = when(col("role") == role, col("tally"))
        return [zeroifnull(F.sum(summary[n])) for n in range(size)]

    width = len(_summarize_counts(np.zeros(0, np.int64)))
    sums = tables.agg(
        *build_sum_exprs(_WORDS, width), *build_sum_exprs(_COUNTS, width * (order - 1))
    ).first()
    summaries = np.reshape(tuple(sums), (order, width))
    counts_of_counts, (n_unigrams, total) = summaries[:, :-2], summaries[0, -2:]
    discounts = dict(
        enumerate(map(kneser_ney.estimate_discounts, counts_of_counts), start=1)
    )
    return Smoothing(
        discounts,
        total,
        kneser_ney.backoff_weight_from_counts(counts_of_counts[0], n_unigrams, total),
    )


def _summarize_counts(counts: np.ndarray) -> np.ndarray:
    """Return the counts of counts, the number of distinct n-grams and their total count."""
    return np.array([*kneser_ney.counts_of_counts(counts), len(counts), counts.sum()])


def _count_batches(layout: ShardLayout, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        spellings, words, lengths = alphabet.read(batch["text"], stutters=False)
        ngram_counts = ngram_shard.count(
            layout.grams(layout.codes(spellings)[words], lengths)
        )
        yield _pack_by_shard(
            _COUNTS, layout.homes([ngram_counts[1], ngram_counts[0]]), *ngram_counts
        )


def _count_shards(order: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge each shard's counts into one row, sorted for compression, and summarize each order."""
    for shard, rows in groupby(_rows(batches), itemgetter("shard")):
        ngram_counts = sum_by_key((row["piece"] for row in rows), width=order)
        summaries = np.concatenate(
            [_summarize_counts(level.counts) for level in Level.all_of(ngram_counts)]
        )
        yield _build_shard_batch(
            _COUNTS,
            {shard: pack(*ngram_shard.sort_for_storage(ngram_counts))},
            tally=summaries,
        )


def _score_spellings(
    spelling: Broadcast, layout: ShardLayout, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Compute each known word's surprisal under the spelling model, which unigrams back off to."""
    for batch in batches:
        spellings = alphabet.words_to_bytes(batch["text"])
        codes = layout.codes(spellings)
        spelling_costs = to_fixed_point(spelling.value.surprisals(spellings))
        zeros = np.zeros_like(codes)
        yield _pack_by_shard(
            _WORDS, layout.homes([codes]), zeros, codes, zeros, spelling_costs
        )


def _partial_totals(layout: ShardLayout, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Emit each shard's contributions to cross-shard totals, with their local indices and keys."""
    for row in _rows(batches):
        levels = Level.all_of(unpack(row["piece"]))
        pack_partials = partial(_pack_by_shard, origin=row["shard"])
        (codes,), counts = levels[0].endings, np.bincount(levels[0].ending)
        indices = np.arange(len(codes))
        spelling_costs = np.zeros_like(codes)
        yield pack_partials(
            _WORDS, layout.homes([codes]), indices, codes, counts, spelling_costs
        )
        for level in levels:
            if blocks := list(_iter_spread_contexts(layout, level)):
                yield pack_partials(_CONTEXTS, *map(np.concatenate, zip(*blocks)))


def _iter_spread_contexts(
    layout: ShardLayout, level: Level
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the owning shard, position, key and totals of each skewed context, block by block."""
    for block, contexts, _, totals in level.contexts():
        indices = np.flatnonzero(layout.spreads(contexts[0]))
        contexts, positions = [
            column[indices] for column in contexts
        ], level.order << 32 | block.start + indices
        yield layout.homes(contexts), positions, arrays.composite_key(
            contexts
        ), *totals[:, indices]


def _merge_totals(layout: ShardLayout, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge partial totals on the owning shard and send the results to contributing shards.

    Totals for skewed words are replicated to every shard.
    """
    for (shard, role), rows in groupby(_rows(batches), itemgetter("shard", "role")):
        origins, partials = zip(
            *((row["origin"], unpack(row["piece"])) for row in rows)
        )
        _, keys, *values = map(np.concatenate, zip(*partials))
        keys, key_indices = np.unique(keys, return_inverse=True)
        totals = np.array(
            [np.bincount(key_indices, column) for column in values], np.int64
        )
        yield _build_shard_batch(
            role, {shard: pack(keys, *totals)}, tally=_summarize_counts(totals[0])
        )
        if (is_skewed := layout.spreads(keys)).any():
            other_shards = set(range(layout.shards)) - {shard}
            yield _build_shard_batch(
                role,
                dict.fromkeys(
                    other_shards, pack(keys[is_skewed], *totals[:, is_skewed])
                ),
            )
        for origin, (positions, requested_keys, *_) in zip(origins, partials):
            if origin is not None:
                requested_totals = totals[:, np.searchsorted(keys, requested_keys)]
                yield _build_shard_batch(
                    _LENT[role], {origin: pack(positions, *requested_totals)}
                )


def _emit_score_requests(
    spelling: Broadcast, last_back_off: float, layout: ShardLayout, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Emit each document's spelling cost and the shard requests that score its n-grams."""
    for batch in split_batches(batches):
        spellings, words, lengths = alphabet.read(batch["text"], stutters=True)
        ids = np.asarray(batch["doc_id"])[lengths > 0]
        lengths = lengths[lengths > 0]
        if not len(ids):
            continue
        costs = to_fixed_point(spelling.value.surprisals(spellings) + last_back_off)
        packed_costs = pack(ids, lengths, arrays.row_sums(costs[words], lengths))
        yield _build_shard_batch(
            _ANSWERS, {int(arrays.splitmix64(ids)[0]) % layout.shards: packed_costs}
        )
        yield _build_ngram_requests(
            layout, layout.codes(spellings)[words], lengths, ids
        )


def _build_ngram_requests(
    layout: ShardLayout, codes: np.ndarray, lengths: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    """Pad documents at both ends and pack n-grams by shard, flagging those followed by a word."""
    positions = arrays.ranges(arrays.offsets(lengths + 2)[:-1] + 1, lengths)
    padded = np.full(len(codes) + 2 * len(ids), ngram_shard.START_CODE)
    has_next = np.zeros(len(padded), bool)
    padded[positions], has_next[positions - 1] = codes, True
    words = layout.grams(padded, lengths + 2)
    doc_indices = arrays.owners(lengths + 2)
    payloads = {}
    for shard, indices in group_by_shard(layout.homes(words)):
        starts, sizes = arrays.runs(doc_indices[indices])
        payloads[shard] = pack(
            ids[doc_indices[indices[starts]]],
            sizes,
            *(c[indices] for c in (has_next, *words)),
        )
    return _build_shard_batch(_QUESTIONS, payloads)


def _process_score_requests(
    layout: ShardLayout, smoothing: Smoothing, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Join each shard's tables, which must arrive first, with its stream of n-gram requests."""
    widths = {_COUNTS: layout.order + 1} | _TOTALS_WIDTHS
    for _, shard_rows in groupby(_rows(batches), itemgetter("shard", "slice")):
        tables = {
            role: np.zeros((width, 0), np.int64) for role, width in widths.items()
        }
        for role, rows in groupby(shard_rows, itemgetter("role")):
            if role in tables:
                payloads = (row["piece"] for row in rows)
                tables[role] = (
                    unpack(*payloads) if role == _COUNTS else sum_by_key(payloads)
                )
                continue
            weights = (
                ShardWeights(layout, smoothing, *tables.values())
                if role == _QUESTIONS
                else None
            )
            tables.clear()
            # The weight hash tables are too large to reuse the memory fragments freed by the counts.
            release_memory()
            for row in rows:
                scores = (
                    _score_ngrams(weights, row["piece"]) if weights else row["piece"]
                )
                origin = pa.array([row["origin"]], pa.int32())
                yield pa.record_batch({"origin": origin, "piece": [scores]})


def _score_ngrams(weights: ShardWeights, request: bytes) -> bytes:
    """Return a shard's partial surprisal per document, as integers for order-independent sums."""
    ids, sizes, has_next, *words = unpack(request)
    return pack(
        ids, np.zeros_like(ids), arrays.row_sums(weights.costs(words, has_next), sizes)
    )


def _sum_shard_scores(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Sum the partial scores from all shards by document, for each requesting partition."""
    for _, rows in groupby(_rows(batches), itemgetter("origin")):
        totals = sum_by_key(row["piece"] for row in rows)
        yield pa.record_batch(totals, ["doc_id", "n_words", "surprisal"])


def _repartition_by_shard(df: DataFrame, layout: ShardLayout) -> DataFrame:
    return df.repartitionById(layout.shards, "shard").sortWithinPartitions(
        "shard", "role"
    )


def _rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(n, 1).to_pylist()[0] for batch in batches for n in range(len(batch))
    )


def _pack_by_shard(
    role: int, homes: np.ndarray, *columns: np.ndarray, **shared
) -> pa.RecordBatch:
    payloads = {
        shard: pack(*(column[indices] for column in columns))
        for shard, indices in group_by_shard(homes)
    }
    return _build_shard_batch(role, payloads, **shared)


def _build_shard_batch(
    role: int, payloads: dict[int, bytes], **shared
) -> pa.RecordBatch:
    rows = [
        dict(shared, shard=shard, role=role, piece=payload)
        for shard, payload in payloads.items()
    ]
    return pa.RecordBatch.from_pylist(rows, _PIECE)
