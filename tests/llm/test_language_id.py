"""Tests for the byte-level network's gradients, windowing and predictions on unseen text."""

import numpy as np
import pyarrow as pa
import pytest

from fixlake.llm.byte_network import ByteNetwork, NetworkConfig
from fixlake.llm.language_id import identify_languages, train_language_model
from tests.comparing import assert_same_rows
from tests.llm.made_up import TextGenerator, documents, make_edge_case_rows

SYLLABLES = {
    "ka": "ka lo mi ne su ta",
    "ak": "ak ol im en us at rr",
    "жу": "жу да ми ко ре",
}
FAST_DESIGN = NetworkConfig(steps=200)


def make_labelled_rows():
    sizes = zip(SYLLABLES, (300, 30, 30))
    generators = [(lang, TextGenerator(SYLLABLES[lang]), size) for lang, size in sizes]
    rows = [
        (n, generator.text(), lang)
        for lang, generator, size in generators
        for n in range(size)
    ]
    return [*rows, (1, None, "no text"), (2, "", "empty"), (3, "no language", None)]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, make_labelled_rows()), sample_size=90, design=FAST_DESIGN
    )


def test_gradients_match_finite_differences():
    config = NetworkConfig(window=12, embedding=3, filters_per_width=2)
    network = ByteNetwork(config, 3)
    labels = np.array([0, 2, 1])
    windows = np.random.default_rng(0).integers(97, 123, (3, 15), np.uint8)
    param_names = ["embeddings", "filters", "filter_bias", "output", "output_bias"]
    for name in param_names:
        setattr(network, name, getattr(network, name).astype(float))

    def perturbed_loss(weights, index, delta):
        weights[index] += delta
        probabilities = network.predict(windows)[range(3), labels]
        weights[index] -= delta
        return -np.log(probabilities).mean()

    for name, gradient in zip(param_names, network.gradients(windows, labels)):
        weights = getattr(network, name)
        index = np.unravel_index(abs(gradient).argmax(), gradient.shape)
        numerical_gradient = (
            perturbed_loss(weights, index, 1e-3) - perturbed_loss(weights, index, -1e-3)
        ) / 2e-3
        assert gradient[index] == pytest.approx(numerical_gradient, rel=0.01), name


def test_windows_cover_each_text_without_crossing_boundaries():
    windows, text_indices, sizes = NetworkConfig(window=4, widths=(2,)).cut(
        pa.array(["ABCDEFGHI", "", "é"])
    )
    expected = [b"abcde", b"efghi", b"i\xff\xff\xff\xff", b"\xc3\xa9\xff\xff\xff"]
    assert [window.tobytes() for window in windows] == expected
    assert (text_indices.tolist(), sizes.tolist()) == ([0, 0, 0, 2], [4, 4, 1, 2])


def test_identifies_unseen_texts_regardless_of_existing_label(spark, model):
    generators = {
        lang: TextGenerator(syllables, seed=9) for lang, syllables in SYLLABLES.items()
    }
    expected_langs = [lang for lang in generators for _ in range(20)]
    rows = [
        (n, generators[lang].text(2), "ka") for n, lang in enumerate(expected_langs)
    ]
    predictions_df = identify_languages(documents(spark, rows), model)
    assert model.languages == sorted(SYLLABLES)
    assert_same_rows(predictions_df.drop("score"), enumerate(expected_langs))


def test_long_text_is_scored_without_truncation(spark, model):
    text = (
        TextGenerator(SYLLABLES["ka"]).text(20) * 500
        + TextGenerator(SYLLABLES["ak"]).text(20) * 2000
    )
    (row,) = identify_languages(documents(spark, [(1, text)]), model).collect()
    assert row.lang_pred == "ak" and 0.7 < row.score < 0.9


def test_language_is_undetermined_only_for_texts_without_letters(spark, model):
    rows = make_edge_case_rows("12 + 34 = 46 😀")
    predictions_df = identify_languages(documents(spark, rows), model)
    checks_df = predictions_df.selectExpr(
        "doc_id", "lang_pred != 'und'", "score > 0", "score <= 1"
    )
    letter_flags = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert_same_rows(
        checks_df,
        [(doc_id, has_letter, has_letter, True) for doc_id, has_letter in letter_flags],
    )


def test_training_is_independent_of_row_order(spark, model):
    reversed_df = documents(spark, make_labelled_rows()[::-1])
    retrained_model = train_language_model(
        reversed_df, sample_size=90, design=FAST_DESIGN
    )
    assert np.array_equal(retrained_model.network.filters, model.network.filters)


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ("und", 0.0)), ([(1, "a", "x")], ("x", 1.0))]
)
def test_training_with_zero_or_one_language(spark, rows, verdict):
    trained_model = train_language_model(documents(spark, rows))
    assert_same_rows(
        identify_languages(documents(spark, [(7, "text")]), trained_model),
        [(7, *verdict)],
    )
    assert not identify_languages(documents(spark, []), trained_model).collect()
