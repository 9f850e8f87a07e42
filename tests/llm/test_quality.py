"""Tests for the sharded n-gram model against reference Kneser-Ney, and for quality filtering."""

import math
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from fixlake.llm import kneser_ney, ngram_model, ngram_shard
from fixlake.llm.alphabet import START, STUTTER
from fixlake.llm.ngram_model import perplexities, train_ngram_model
from fixlake.llm.packing import pack, unpack
from fixlake.llm.quality import classify_quality, drop_low_quality
from fixlake.runtime import scratch
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    make_edge_case_rows,
)


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in self.grams(text, {STUTTER})
        )
        self.words = {ngram[-1] for ngram in counts}
        self.next_bytes = defaultdict(Counter)
        for context, byte in (step for word in self.words for step in self.steps(word)):
            self.next_bytes[context][byte] += 1
            self.next_bytes[context[1:]][byte] += 1
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = self.estimated(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimated(n):
        if all(n[count] for count in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, *kneser_ney.FALLBACK_DISCOUNTS]

    def grams(self, text, exclude=()):
        words = text.encode().split()
        tokens = [
            STUTTER if words[max(n - 2, 0) : n] == [w, w] else w
            for n, w in enumerate(words)
        ]
        padded = [START] * (self.order - 1) + [
            word for word in tokens if word not in exclude
        ]
        return list(zip(*(padded[n:] for n in range(self.order))))

    @staticmethod
    def steps(word):
        padded = b"  " + word + b" "
        return [(padded[n - 2 : n], padded[n]) for n in range(2, len(padded))]

    def byte_probability(self, context, byte):
        bigrams = self.next_bytes[context[1:]]
        trigrams = self.next_bytes[context]
        backoff_prob = (bigrams[byte] + 1) / (bigrams.total() + 256)
        return (
            (trigrams[byte] + len(trigrams) * backoff_prob)
            / (trigrams.total() + len(trigrams))
            if trigrams
            else backoff_prob
        )

    def spelled(self, word):
        return math.prod(self.byte_probability(*step) for step in self.steps(word))

    def probability(self, ngram):
        backoff_prob = (
            self.probability(ngram[1:]) if ngram[1:] else self.spelled(ngram[0])
        )
        counts = self.followers[ngram[:-1]]
        discounts = {
            word: self.discounts[len(ngram)][min(count, 3)]
            for word, count in counts.items()
        }
        discounted_count = counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (
            (discounted_count + sum(discounts.values()) * backoff_prob)
            / sum(counts.values())
            if counts
            else backoff_prob
        )

    def perplexity(self, text):
        return math.exp(
            -np.mean([math.log(self.probability(ngram)) for ngram in self.grams(text)])
        )


def make_low_quality_texts(generator):
    words = generator.words(80)
    return [
        " ".join(word for word in words[:8] for _ in range(12)),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}###" for word in words),
        " | ".join(words),
    ]


@pytest.mark.parametrize(
    ("order", "shard_words"), [(2, 900), (3, 300), (4, 2000), (3, 10**9)]
)
def test_perplexities_match_reference_regardless_of_sharding(spark, order, shard_words):
    generator = TextGenerator()
    train_texts = [generator.text() for _ in range(80)]
    texts = [
        *train_texts[:3],
        *(generator.text(3) for _ in range(10)),
        *make_low_quality_texts(generator),
        *EDGE_CASE_TEXTS,
    ]
    train_df = documents(spark, [*enumerate(train_texts), (None, None)])
    model = train_ngram_model(train_df, order, shard_words=shard_words)
    reference = ReferenceNgramModel(train_texts, order)
    scored_rows = perplexities(
        documents(spark, enumerate(texts)), model, task_size=0.005
    ).collect()
    nonblank_texts = {n: text for n, text in enumerate(texts) if text and text.strip()}
    expected = {n: reference.perplexity(text) for n, text in nonblank_texts.items()}
    assert {row.doc_id: row.perplexity for row in scored_rows} == pytest.approx(
        expected, rel=1e-5
    )
    assert all(
        row.n_words == len(nonblank_texts[row.doc_id].encode().split())
        for row in scored_rows
    )
    context = reference.grams(train_texts[0])[5][:-1]
    in_vocab_mass = sum(
        reference.probability((*context, word)) for word in reference.words
    )
    backoff_weight = reference.probability((*context, b"new")) / reference.spelled(
        b"new"
    )
    oov_mass = 1 - sum(map(reference.spelled, reference.words))
    assert in_vocab_mass + backoff_weight * oov_mass == pytest.approx(1)
    assert np.exp(-model.spelling.nats).sum(axis=1) == pytest.approx(1)


def test_perplexities_are_independent_of_pass_count(spark):
    generator = TextGenerator()
    docs_df = documents(
        spark, make_edge_case_rows(*(generator.text() for _ in range(20)))
    )
    model = train_ngram_model(docs_df)
    assert_same_rows(
        perplexities(docs_df, model, passes=3), perplexities(docs_df, model).collect()
    )


def make_large_vocab_corpus():
    """Return a text generator and a corpus with about 20,000 rare words, each occurring once."""
    generator = TextGenerator()
    syllables = "ka lo mi ne su ta ri po".split()
    rare_words = sorted(
        {"".join(generator.random.choices(syllables, k=5)) for _ in range(30_000)}
    )
    generator.random.shuffle(rare_words)
    return generator, [
        f"{generator.text(4)} {' '.join(rare_words[n::400])}" for n in range(400)
    ]


def test_rare_training_words_have_lower_perplexity_than_unseen_word(spark):
    _, train_texts = make_large_vocab_corpus()
    model = train_ngram_model(
        documents(spark, enumerate(train_texts * 2)), shard_words=20_000
    )
    words = sorted(
        {word for text in train_texts for word in text.split() if len(word) == 10}
    )
    unseen_word = min({word[:8] + "ka" for word in words} - set(words))
    scored_rows = perplexities(
        documents(spark, enumerate([unseen_word, *words])), model
    ).collect()
    perplexity_by_id = {row.doc_id: row.perplexity for row in scored_rows}
    assert len(perplexity_by_id) == len(words) + 1 > 19_000
    assert perplexity_by_id.pop(0) > max(perplexity_by_id.values())


def test_model_size_on_disk_is_under_ten_bytes_per_word(spark, tmp_path, monkeypatch):
    _, train_texts = make_large_vocab_corpus()
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    train_ngram_model(documents(spark, enumerate(train_texts)))
    size_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert 0 < size_bytes < 10 * sum(len(text.split()) for text in train_texts)


def test_perplexities_are_independent_of_short_code_assignment(spark, monkeypatch):
    _, texts = make_large_vocab_corpus()
    docs_df = documents(spark, enumerate(texts[:60]))

    def train_and_score():
        return perplexities(
            docs_df, train_ngram_model(docs_df.filter("doc_id < 40"), shard_words=900)
        )

    expected = train_and_score().collect()
    monkeypatch.setattr(ngram_model, "WIDE", 4)
    assert_same_rows(train_and_score(), expected)


def test_perplexities_are_independent_of_shard_block_size(spark, monkeypatch):
    monkeypatch.setattr(ngram_shard, "_AT_ONCE", 7)
    monkeypatch.setattr(ngram_model, "_FREQUENT_SHARE", 0.005)
    generator = TextGenerator()
    texts = [generator.text() for _ in range(40)]
    docs_df = documents(spark, enumerate(texts))

    def train_and_score():
        return perplexities(
            docs_df, train_ngram_model(docs_df.filter("doc_id < 30"), shard_words=900)
        )

    small_block_scores = train_and_score().collect()
    monkeypatch.undo()
    assert sorted(small_block_scores) == sorted(train_and_score().collect())


def test_ngrams_with_skewed_context_are_spread_across_shards(spark):
    texts = [" ".join(f"the w{doc_id}x{n}" for n in range(100)) for doc_id in range(40)]
    model = train_ngram_model(documents(spark, enumerate(texts)), shard_words=2000)
    count_rows = model.tables.filter(f"role = {ngram_model._COUNTS}").collect()
    sizes = [len(unpack(row.piece)[0]) for row in count_rows]
    assert sum(sizes) == 8000 - 39 and max(sizes) <= 2000


def test_random_lower_case_words_are_rejected(spark):
    generator, good_texts = make_large_vocab_corpus()
    # Random strings of the same length as the rare training words.
    words = [
        "".join(generator.random.choices(string.ascii_lowercase, k=10))
        for _ in range(800)
    ]
    docs_df = documents(
        spark, enumerate([*good_texts, *(" ".join(words[n::10]) for n in range(10))])
    )
    predictions = classify_quality(docs_df, spark.range(300).toDF("doc_id")).collect()
    assert sorted(row.doc_id for row in predictions if row.kept) == [
        *range(len(good_texts))
    ]


def test_scores_very_long_words(spark):
    generator = TextGenerator()
    known_word = "ka" * 5000
    train_texts = [f"{generator.text()} {known_word}" for _ in range(40)]
    docs_df = documents(spark, enumerate([*train_texts, "x" * 10_000]))
    predictions = classify_quality(docs_df, spark.range(40).toDF("doc_id")).collect()
    assert [(row.doc_id, row.perplexity) for row in predictions if not row.kept] == [
        (40, math.inf)
    ]


def test_pack_unpack_round_trip():
    columns = [
        np.array([-5, 0, 2**62]),
        np.array([], np.int64),
        np.array([-(2**63), 2**63 - 1]),
    ]
    assert [col.tolist() for col in unpack(pack(*columns))] == [
        col.tolist() for col in columns
    ]


def test_rejects_low_quality_and_keeps_unseen_good_text_per_language(spark):
    generators = {"ka": TextGenerator(), None: TextGenerator("ab eb", seed=1)}
    good_rows = [
        (generator.text(), lang)
        for _ in range(200)
        for lang, generator in generators.items()
    ]
    good_rows += [
        (generators["ka"].text(), "never trusted"),
        (generators["ka"].text(50) * 1000, "ka"),
    ]
    bad_rows = [
        (text, lang)
        for lang, generator in generators.items()
        for text in [*make_low_quality_texts(generator), "", None]
    ]
    docs_df = documents(
        spark, [(n, *row) for n, row in enumerate([*good_rows, *bad_rows])]
    )
    predictions = classify_quality(docs_df, spark.range(300).toDF("doc_id")).collect()
    thresholds = {row.lang: row.threshold for row in predictions}
    assert sorted(row.doc_id for row in predictions if row.kept) == [
        *range(len(good_rows))
    ]
    assert len(predictions) == len(good_rows) + len(bad_rows)
    assert thresholds["never trusted"] == thresholds["ka"] > 2 * thresholds[None]


def test_drops_only_blank_rows_without_training_data(spark):
    rows = make_edge_case_rows()
    docs_df = documents(spark, rows)
    filtered_df = drop_low_quality(docs_df, docs_df.limit(0))
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in rows if (row[1] or "").strip()],
    )


def test_empty_input_returns_no_rows(spark):
    assert not classify_quality(
        documents(spark, []), spark.range(9).toDF("doc_id")
    ).collect()
