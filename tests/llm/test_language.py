"""Tests for the byte-level RNN's gradients and its accuracy on held-out documents."""

import random
import zlib

import numpy as np
import pytest

from loamline.llm import queries
from loamline.llm.language import LanguageIdentifier
from loamline.llm.recurrent import PADDING, ByteRNN
from tests.llm.corpora import (
    make_documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.samples import make_dataframe


def make_labelled_documents(spark, rows):
    return with_clashing_columns(
        make_dataframe(spark, rows, "doc_id long, text string, lang string")
    )


def generate_synthetic_text(rng, language, num_words):
    """Generate text in one of two languages that differ only in letter order within words."""
    words = generate_random_text(rng, num_words, "abcdef").split()
    return " ".join("".join(sorted(word, reverse=language == "down")) for word in words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_synthetic_text(rng, lang, 40), lang)
        for n, lang in enumerate(["up", "down"] * 40)
    ]
    edge_cases = [
        (90, None, "up"),
        (91, "12 34", "digits"),
        (92, "abc", None),
        (None, "abc", "up"),
    ]
    return LanguageIdentifier.fit(make_labelled_documents(spark, rows + edge_cases))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteRNN(*(param.astype(float) for param in ByteRNN.untrained(3, 2, rng)))
    windows = rng.integers(4, size=(6, 5))
    labels = rng.integers(2, size=5)
    windows[3:, 0] = PADDING

    def compute_loss(rnn):
        return -np.log(
            rnn.label(windows)[:, labels, np.arange(5)][windows != PADDING]
        ).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        weights, delta = getattr(network, name), rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: weights + sign * delta}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_padding_does_not_affect_predictions():
    network = ByteRNN.untrained(4, 3, np.random.default_rng(0))
    inputs = np.array([[5], [200], [17]])
    padded_probs = network.label(np.r_[inputs, [[PADDING]] * 4])
    assert (
        padded_probs[:3] == pytest.approx(network.label(inputs))
        and not padded_probs[3:].any()
    )


def test_distinguishes_languages_by_byte_order(spark, model, tmp_path):
    rng = random.Random(1)
    languages = ["up", "down"] * 20
    docs = make_documents(
        spark,
        [
            (n, generate_synthetic_text(rng, lang, 12))
            for n, lang in enumerate(languages)
        ],
    )
    predictions = sorted(model.predict(docs).collect())
    assert [row.lang_pred for row in predictions] == languages
    model.save(spark, str(tmp_path / "model"))
    reloaded_df = LanguageIdentifier.load(spark, str(tmp_path / "model")).predict(
        docs.repartition(3)
    )
    scores = [row.score for row in predictions]
    assert [row.score for row in sorted(reloaded_df.collect())] == pytest.approx(
        scores, abs=2e-5
    )


def test_predict_handles_edge_cases_and_scores_long_text_in_full(spark, model):
    rng = random.Random(2)
    long_text = f"{generate_synthetic_text(rng, 'up', 20_000)} {generate_synthetic_text(rng, 'down', 60_000)}"
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 3 ² €"),
        (3, long_text),
        (4, "abc"),
        (4, "abc"),
    ]
    docs = make_documents(spark, [*rows, (None, "abc")])
    predictions = model.predict(docs).collect()
    assert predictions[:3] == [(n, "und", 0.0) for n in range(3)]
    assert predictions[3].lang_pred == "down" and predictions[3].score == pytest.approx(
        0.75, abs=0.05
    )
    assert [row.lang_pred for row in predictions[4:]] == ["up"] * 3
    assert [row.doc_id for row in model.keep_identified(docs).collect()] == [3, 4, 4]


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([(0, "a", "only")], ("only", 1))]
)
def test_fit_with_zero_or_one_language(spark, rows, expected):
    model = LanguageIdentifier.fit(make_labelled_documents(spark, rows))
    assert model.predict(make_documents(spark, [(1, "text")])).collect() == [
        (1, *expected)
    ]
    assert model.predict(make_documents(spark, [])).collect() == []


def test_unlabelled_corpus_keeps_documents_with_letters_and_an_id(spark):
    docs = make_labelled_documents(
        spark, [(0, "word", None), (1, "12", None), (2, None, None), (None, "a", None)]
    )
    filtered_df = LanguageIdentifier.fit(docs).keep_identified(docs)
    assert filtered_df.collect() == docs.filter("doc_id = 0").collect()


def test_segment_reports_language_boundaries_as_code_point_offsets(spark, model):
    rng = random.Random(3)
    parts = [
        generate_synthetic_text(rng, language, 400) for language in ("up", "down", "up")
    ]
    parts[0] = parts[0].replace(" b", " 😀b", 30)
    segments = model.segment(make_documents(spark, [(0, "".join(parts))])).collect()
    assert [row.lang_pred for row in segments] == ["up", "down", "up"]
    ends = np.cumsum([*map(len, parts)]).tolist()
    assert [row.end for row in segments] == pytest.approx(ends, abs=24) and segments[
        -1
    ].end == ends[-1]
    assert [row.start for row in segments] == [0, *(row.end for row in segments[:-1])]
    assert all(0.8 < row.score <= 1 for row in segments)


def test_segment_handles_edge_cases(spark, model):
    rows = [
        (0, None),
        (1, ""),
        (2, "12"),
        (3, "abcdefaé"),
        (3, "abcdefaé"),
        (None, "fed " * 16),
    ]
    docs = make_documents(spark, rows)
    segments = model.segment(docs).collect()
    predictions = model.predict(docs).collect()[3:]
    assert [row[:4] for row in segments] == [
        (3, 0, 8, "up"),
        (3, 0, 8, "up"),
        (None, 0, 64, "down"),
    ]
    assert [row.score for row in segments] == pytest.approx(
        [row.score for row in predictions], abs=2e-5
    )
    assert model.segment(make_documents(spark, [])).collect() == []


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(
        queries.read_documents(spark, medium_dir).select("doc_id", "lang").collect()
    )
    predictions = queries.document_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
