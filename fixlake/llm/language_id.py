"""Language identification using a byte-level convolutional neural network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from fixlake.llm.batches import map_texts
from fixlake.llm.byte_network import ByteNetwork, NetworkConfig
from fixlake.llm.sharing import share
from fixlake.runtime.scratch import Scratch

UNDETERMINED = "und"

_SAMPLING_BUCKETS = 2**40


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: the language labels and a network with one output class per label."""

    languages: list[str]
    network: ByteNetwork

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its mean probability over the text's bytes."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rows_with_letters = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.languages and len(rows_with_letters):
            windows, text_indices, window_sizes = self.network.design.cut(
                texts.take(rows_with_letters)
            )
            window_offsets = np.searchsorted(
                text_indices, np.arange(len(rows_with_letters))
            )
            votes = np.add.reduceat(
                self.network.predict(windows) * window_sizes[:, None], window_offsets
            )
            labels[rows_with_letters] = np.array(self.languages, object)[
                votes.argmax(axis=1)
            ]
            scores[rows_with_letters] = votes.max(axis=1) / votes.sum(axis=1)
        return labels, scores


def train_language_model(
    labelled: DataFrame,
    sample_size: int = 8_000,
    passage_length: int = 512,
    design: NetworkConfig = NetworkConfig(),
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping nulls in either column and empty texts.

    The network is fitted on a bounded sample: one passage of ``passage_length`` characters from
    each of at most ``sample_size`` texts, stratified evenly by language. Texts and passages are
    sampled by hash, so duplicates count once and the model does not depend on row order.
    """
    sample = _sample_passages(labelled, sample_size, passage_length)
    languages, class_ids = np.unique(np.asarray(sample["lang"]), return_inverse=True)
    network = ByteNetwork(design, len(languages))
    if len(languages) > 1:
        windows, passage_indices, _ = design.cut(sample["passage"].combine_chunks())
        network.train(windows, class_ids[passage_indices])
    return LanguageModel(languages.tolist(), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row, without a shuffle.

    Predictions are averaged over all windows of a text, regardless of its length. Ties go to the
    language that sorts first. Null texts and texts without letters are labelled ``und`` with
    score 0, as are all texts if the model has no languages. Rows with a null or duplicate id are
    classified like any other row.
    """
    broadcast_model = share(documents.sparkSession, model)
    return map_texts(
        documents,
        lambda: broadcast_model.value.predict,
        "lang_pred string, score double",
    )


def _sample_passages(
    labelled: DataFrame, sample_size: int, passage_length: int
) -> pa.Table:
    rows = labelled.select("lang", make_valid_utf8("text").alias("text")).dropna(
        subset="lang"
    )
    with Scratch(labelled.sparkSession) as scratch:
        language_counts = scratch.stage_lookup(rows.groupBy("lang").count())
        quota = sample_size / max(language_counts.size, 1)
        sample_key = (
            pmod(xxhash64("text"), lit(_SAMPLING_BUCKETS))
            / _SAMPLING_BUCKETS
            * col("count")
        )
        n_offsets = greatest(length("text") - passage_length + 1, lit(1))
        passage = substring("text", pmod(F.hash("text"), n_offsets) + 1, passage_length)
        sampled = (
            rows.filter(col("text") != "")
            .join(language_counts.rows, "lang")
            .filter(sample_key < quota)
            .select(sample_key.alias("draw"), "lang", passage.alias("passage"))
        )
        return (
            sampled.distinct()
            .orderBy("draw", "lang", "passage")
            .limit(sample_size)
            .toArrow()
        )
