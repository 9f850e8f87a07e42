"""Signature-based blocking for document similarity joins, without enumerating candidate pairs.

A signature's *pivot* is the smallest id among the documents that have it. A *neighbourhood* is the
set of documents that have signatures with the same pivot in one band. Similar documents share
hundreds of signatures but few pivots, so neighbourhoods carry the same information in far fewer rows.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    monotonically_increasing_id,
    sequence,
)

from fixlake.llm import arrays
from fixlake.llm.batches import split_batches, select_texts
from fixlake.llm.partenum import PartEnum
from fixlake.llm.sharing import share
from fixlake.llm.words import compute_shingle_hashes
from fixlake.llm.workers import use_system_memory_pool, map_batches
from fixlake.runtime.scratch import Scratch

NEIGHBOURHOOD_KEY = ["pivot", "band"]

_BANDS = 32

SignatureFunction = Callable[[pa.Array], tuple[np.ndarray, ...]]


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for partitioning signatures across tasks. They affect work distribution, not results.

    Each band has one shard per ``shard_shingles`` shingles, and at least one per core. A signature
    is *hot* if it occurs at least ``hot_hits`` times in a sample of one in ``probe_one_in``
    documents. The ``hot_signatures`` most frequent ones take their pivot from that sample, so their
    documents can be sent to any shard to avoid skew.
    """

    shard_shingles: int = 4_000_000
    probe_one_in: int = 128
    hot_hits: int = 8
    hot_signatures: int = 1_000_000


def find_neighbourhoods(
    documents: DataFrame,
    candidates: DataFrame,
    sizes: DataFrame,
    width: int,
    scheme: PartEnum,
    sharding: ShardingConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return the ``candidates`` columns, neighbourhood key and ``centrality`` for each membership.

    Any two similar documents in ``candidates`` share a neighbourhood. Each document is pruned from
    its largest neighbourhoods until its budget of ``spare`` signatures is used up, which removes
    neighbourhoods formed only by boilerplate. All documents rank neighbourhoods in the same order,
    so two similar documents both remain in the smallest one they share. Centrality increases with
    the number of signatures a document shares with others. ``sizes`` must contain the
    ``n_shingles``, ``lowest_band`` and ``highest_band`` of every document.
    """
    sign = partial(_compute_signatures, width, scheme)
    hot_pivots = share(
        documents.sparkSession, _find_hot_pivots(documents, sign, sharding)
    )

    def match_shard(shard: pa.Table) -> pa.Table:
        with use_system_memory_pool():
            return _match_signatures(hot_pivots.value, shard)

    sharded_signatures = map_batches(
        select_texts(documents),
        partial(
            _partition_signatures, sign, hot_pivots, _shards_by_band(sizes, sharding)
        ),
        "band int, shard int, doc_id bigint, signatures array<int>",
    )
    matches = sharded_signatures.groupBy("band", "shard").applyInArrow(
        match_shard, "doc_id bigint, pivot bigint, signatures bigint, band int"
    )
    memberships = matches.groupBy("doc_id", *NEIGHBOURHOOD_KEY).agg(
        F.sum("signatures").alias("signatures")
    )
    memberships = scratch.stage(memberships.join(candidates, "doc_id")).rows
    member_counts = memberships.groupBy(*NEIGHBOURHOOD_KEY).agg(
        F.count("*").alias("members")
    )

    document_window = Window.partitionBy("doc_id")
    largest_first = Window.partitionBy("doc_id", "band").orderBy(
        desc("members"), "pivot"
    )
    return (
        memberships.join(
            scratch.stage(member_counts.where("members > 1")).rows, NEIGHBOURHOOD_KEY
        )
        .withColumn(
            "centrality",
            F.sum(col("signatures") * col("members")).over(document_window),
        )
        .withColumn("ignored", F.sum("signatures").over(largest_first))
        .where("ignored > spare")
        .select(*candidates.columns, *NEIGHBOURHOOD_KEY, "centrality")
    )


def _compute_signatures(
    width: int, scheme: PartEnum, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    return scheme.signatures(*compute_shingle_hashes(texts, width))


def _shards_by_band(sizes: DataFrame, sharding: ShardingConfig) -> np.ndarray:
    banded = sizes.withColumn("band", explode(sequence("lowest_band", "highest_band")))
    required_shards = banded.groupBy("band").agg(
        ceil(F.sum("n_shingles") / sharding.shard_shingles)
    )
    shard_counts = np.ones(_BANDS, np.uint64)
    for band, count in required_shards.collect():
        shard_counts[band] = count
    return np.maximum(shard_counts, sizes.sparkSession.sparkContext.defaultParallelism)


def _find_hot_pivots(
    documents: DataFrame, sign: SignatureFunction, sharding: ShardingConfig
) -> pd.Series:
    def explode_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_indices, _, hashes = sign(batch["text"])
            doc_ids = batch["doc_id"].take(row_indices)
            yield pa.record_batch(
                {"signature": hashes.astype(np.int32), "doc_id": doc_ids}
            )

    sample = documents.where(monotonically_increasing_id() % sharding.probe_one_in == 0)
    hot_signatures = (
        map_batches(
            select_texts(sample), explode_signatures, "signature int, doc_id bigint"
        )
        .groupBy("signature")
        .agg(F.count("*").alias("hits"), F.min("doc_id").alias("pivot"))
        .where(col("hits") >= sharding.hot_hits)
        .orderBy(desc("hits"), "signature")
        .limit(sharding.hot_signatures)
        .toArrow()
    )
    return pd.Series(
        np.array(hot_signatures["pivot"]),
        np.array(hot_signatures["signature"], np.int64),
    )


def _partition_signatures(
    sign: SignatureFunction,
    hot: Broadcast,
    shards: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign signatures to shards, emitting one row per document and shard.

    The high 32 bits of a signature select the shard, and only the low 32 bits are shuffled. Hot
    signatures are instead spread across shards by document to avoid skew.
    """
    for batch in split_batches(batches):
        row_indices, bands, hashes = sign(batch["text"])
        doc_ids = np.asarray(batch["doc_id"])
        signatures = hashes.astype(np.int32)
        shard_ids = hashes >> 32
        is_hot = hot.value.index.get_indexer(signatures.astype(np.int64)) >= 0
        shard_ids[is_hot] = arrays.splitmix64(
            doc_ids[row_indices[is_hot]] ^ TaskContext.get().partitionId()
        )
        shard_ids = (shard_ids % shards[bands]).astype(np.int32)
        group_keys = (row_indices * _BANDS + bands) << 32 | shard_ids
        order = np.argsort(group_keys)
        starts, lengths = arrays.runs(group_keys[order])
        first_in_group = order[starts]
        yield pa.record_batch(
            {
                "band": bands[first_in_group].astype(np.int32),
                "shard": shard_ids[first_in_group],
                "doc_id": doc_ids[row_indices[first_in_group]],
                "signatures": arrays.to_lists(signatures[order], lengths),
            }
        )


def _match_signatures(hot: pd.Series, shard: pa.Table) -> pa.Table:
    """Count the shared signatures in this shard for each (document, pivot) pair."""
    signatures, lengths = arrays.from_lists(shard["signatures"])
    unique_ids, doc_indices = np.unique(shard["doc_id"], return_inverse=True)
    postings = signatures.astype(np.int64) << 32
    postings |= np.repeat(doc_indices, lengths)
    postings.sort()
    matches_next = np.diff(postings >> 32) == 0
    is_shared = hot.index.get_indexer(postings >> 32) >= 0
    is_shared[1:] |= matches_next
    is_shared[:-1] |= matches_next
    signatures = postings[is_shared] >> 32
    doc_ids = unique_ids[postings[is_shared] & 0xFFFFFFFF]

    run_starts, run_lengths = arrays.runs(signatures)
    pivots = doc_ids[run_starts]
    hot_indices = hot.index.get_indexer(signatures[run_starts])
    pivots[hot_indices >= 0] = hot.to_numpy()[hot_indices[hot_indices >= 0]]
    matches = pa.table({"doc_id": doc_ids, "pivot": np.repeat(pivots, run_lengths)})
    match_counts = matches.group_by(matches.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    band = pa.repeat(shard["band"][0], len(match_counts))
    return match_counts.rename_columns({"count_all": "signatures"}).append_column(
        "band", band
    )
