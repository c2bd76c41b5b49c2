"""Paragraph-level licence notice detection.

A multinomial logistic regression on word unigrams and bigrams classifies each paragraph as a
licence family or unknown. A prediction is accepted only if the paragraph also contains most of one
of that family's templates.

Corpora have no licence labels, so the training data is synthetic. Positives are perturbed templates
inserted into background paragraphs from the corpus. The unknown class is trained on background
paragraphs and hard negatives. A held-out set calibrates the probabilities and the "unknown"
threshold.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamline.llm.corpus import bounded_sample, texts
from loamline.llm.descent import adam, softmax
from loamline.llm.license_templates import NEGATIVE_TEMPLATES, default_templates
from loamline.llm.tasks import (
    Batches,
    decode_utf8,
    map_batches,
    find_run_starts,
    iter_text_chunks,
)
from loamline.llm.words import BloomFilter, TokenizedTexts

UNKNOWN = "unknown"

_NGRAM_SIZES = (1, 2)
_EXAMPLES_PER_FAMILY = 160
_BACKGROUND_CHARS = 600

_NOTICE_TYPE = pa.struct(
    {
        "family": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_RESULTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "notices": pa.list_(_NOTICE_TYPE)}
)


class SparseFeatures(NamedTuple):
    """A binary sparse matrix with ``height`` rows, in coordinate (COO) format sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    height: int

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix."""
        product = np.zeros((self.height, dense.shape[1]), np.float32)
        starts = find_run_starts(self.rows)
        product[self.rows[starts]] = np.add.reduceat(
            dense.T.take(self.columns, 1), starts, 1
        ).T
        return product

    def transposed(self, num_columns: int) -> SparseFeatures:
        """Return the transpose, given this matrix's column count."""
        order = np.argsort(self.columns, kind="stable")
        return SparseFeatures(self.columns[order], self.rows[order], num_columns)


@dataclass(frozen=True)
class TemplateIndex:
    """A sorted n-gram vocabulary (``grams``) with weights normalized per template (``shares``).

    N-grams are weighted by inverse family frequency, so a licence name outweighs the generic
    text around it.
    """

    grams: np.ndarray
    families: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, templates_by_family: Sequence[Sequence[str]]) -> TemplateIndex:
        """Build an index from templates grouped by family. Family ids start at 1."""
        all_templates = [
            template for templates in templates_by_family for template in templates
        ]
        families = np.repeat(
            np.arange(len(templates_by_family)) + 1, [*map(len, templates_by_family)]
        )
        ngrams_by_size = map(TokenizedTexts.of(all_templates).grams, _NGRAM_SIZES)
        ngrams = np.unique(
            np.concatenate(
                [ngrams[is_complete] for ngrams, is_complete in ngrams_by_size]
            )
        )
        unweighted = cls(
            ngrams, families, np.zeros((len(ngrams), len(all_templates)), np.float32)
        )
        rows, columns, _ = unweighted.features(all_templates)
        family_counts = np.bincount(
            np.unique(np.c_[columns, families[rows]], axis=0)[:, 0]
        )
        weights = unweighted.shares.copy()
        weights[columns, rows] = 1 / family_counts[columns]
        return replace(unweighted, shares=weights / weights.sum(axis=0))

    def features(self, paragraphs: Sequence[str]) -> SparseFeatures:
        """Return a binary matrix of the indexed n-grams present in each paragraph."""
        tokens = TokenizedTexts.of(paragraphs)
        bloom_filter = BloomFilter.of(self.grams, 2**12)
        flat_indices = []
        for ngrams, is_complete in map(tokens.grams, _NGRAM_SIZES):
            candidates = np.flatnonzero(is_complete & bloom_filter.passes(ngrams))
            columns = np.searchsorted(self.grams, ngrams[candidates]) % len(self.grams)
            in_vocab = self.grams[columns] == ngrams[candidates]
            flat_indices.append(
                tokens.text_of(candidates[in_vocab]) * len(self.grams)
                + columns[in_vocab]
            )
        flat_indices = np.sort(np.concatenate(flat_indices))
        return SparseFeatures(
            *np.divmod(flat_indices[find_run_starts(flat_indices)], len(self.grams)),
            len(paragraphs),
        )


@dataclass(frozen=True)
class LicenseScanner:
    """A trained licence classifier.

    Class 0 (unknown) is predicted whenever its probability is at least ``unknown_bar``.
    """

    classes: tuple[str, ...]
    templates: TemplateIndex
    weights: np.ndarray
    bias: np.ndarray
    unknown_bar: float
    min_similarity: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        templates: Mapping[str, Sequence[str]] | None = None,
        background_paragraphs: int = 2000,
        false_positive_rate: float = 0.005,
        min_similarity: float = 0.7,
        seed: int = 0,
    ) -> LicenseScanner:
        """Train on per-family ``templates`` and at most ``background_paragraphs`` from ``docs``.

        ``false_positive_rate`` is the fraction of held-out negatives that may be assigned a family
        before template matching. If the corpus is empty, only hard negatives train "unknown".
        """
        templates = templates or default_templates()
        index = TemplateIndex.of([*templates.values()])
        background = _sample_background_text(docs, background_paragraphs)
        similarities = index.features(background).times(index.shares).max(axis=1)
        background = [
            text
            for text, score in zip(background, similarities)
            if score < min_similarity
        ]
        examples = [
            *_generate_training_examples(
                [*templates.values()], background, random.Random(seed)
            )
        ]
        held_out = examples[::5]
        del examples[::5]

        labels, paragraphs = zip(*examples)
        shape = (len(index.grams), len(templates) + 1)
        weights, bias = _fit_softmax_regression(
            index.features(paragraphs), np.array(labels), shape
        )
        labels, paragraphs = zip(*held_out)
        logits = index.features(paragraphs).times(weights) + bias
        inv_temperature, threshold = _calibrate(
            logits, np.array(labels), false_positive_rate
        )
        classes = (UNKNOWN, *templates)
        return cls(
            classes,
            index,
            inv_temperature * weights,
            inv_temperature * bias,
            threshold,
            min_similarity,
        )

    def scan(self, docs: DataFrame, paragraph_separator: str = "\n") -> DataFrame:
        """Return each row's ``doc_id`` and detected ``notices``, in paragraph order.

        A notice has its ``family``, the model's ``probability``, the ``similarity`` to the family's
        closest template, and the paragraph's ``start`` and exclusive ``end`` in code points. The
        family is ``unknown`` if no template confirms the prediction. Ties go to the family listed
        first. Null or empty texts have no notices. Duplicate rows and rows with a null id are
        scanned normally, and other columns are ignored. Empty input returns an empty DataFrame.
        """
        return map_batches(
            texts(docs),
            self._scan_batches,
            _SCAN_RESULTS_SCHEMA,
            separator=paragraph_separator,
        )

    def _scan_batches(
        self, batches: Batches, separator: str
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            documents = [text.split(separator) for text in decode_utf8(chunk["text"])]
            paragraphs = [paragraph for document in documents for paragraph in document]
            doc_starts = np.cumsum([0, *map(len, documents)])
            offsets = np.cumsum(
                [0, *(len(paragraph) + len(separator) for paragraph in paragraphs)]
            )
            features = self.templates.features(paragraphs)
            unknown_probs = softmax(features.times(self.weights) + self.bias, axis=1)[
                :, 0
            ]
            notices: list[list[tuple]] = [[] for _ in documents]
            for index in np.flatnonzero(unknown_probs < self.unknown_bar):
                row = np.searchsorted(doc_starts, index, side="right") - 1
                start = offsets[index] - offsets[doc_starts[row]]
                span = (start, start + len(paragraphs[index]))
                feature_slice = slice(
                    *np.searchsorted(features.rows, [index, index + 1])
                )
                notices[row] += [
                    (*notice, *span)
                    for notice in self._identify(features.columns[feature_slice])
                ]
            yield pa.record_batch([chunk["doc_id"], notices], _SCAN_RESULTS_SCHEMA)

    def _identify(self, ngram_ids: np.ndarray) -> list[tuple[str, float, float]]:
        """Return ``(family, probability, similarity)`` for each notice in a paragraph.

        A paragraph may contain several notices, so the remaining n-grams are reclassified after
        each match.
        """
        notices, remaining = [], ngram_ids
        while len(remaining):
            probs = softmax(self.weights[remaining].sum(axis=0) + self.bias, axis=0)
            if probs[0] >= self.unknown_bar:
                break
            family = 1 + probs[1:].argmax()
            template_ids = np.flatnonzero(self.templates.families == family)
            similarity = (
                self.templates.shares[np.ix_(ngram_ids, template_ids)].sum(axis=0).max()
            )
            scores = round(float(probs[family]), 4), round(float(similarity), 4)
            is_matched = self.templates.shares[np.ix_(remaining, template_ids)].any(
                axis=1
            )
            if similarity < self.min_similarity or not is_matched.any():
                return notices or [(UNKNOWN, *scores)]
            notices.append((self.classes[family], *scores))
            remaining = remaining[~is_matched]
        return notices


def _sample_background_text(docs: DataFrame, size: int) -> list[str]:
    """Sample one paragraph from each of at most ``size`` documents, truncating long ones."""
    lines = F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n")
    line = F.get(lines, F.pmod(F.hash("doc_id"), F.size(lines)))
    paragraphs = docs.select(
        "doc_id", F.left(line, F.lit(_BACKGROUND_CHARS)).alias("paragraph")
    )
    return [
        row.paragraph
        for row in bounded_sample(paragraphs, "doc_id", size, docs.count()).collect()
    ]


def _generate_training_examples(
    templates_by_family: Sequence[Sequence[str]],
    background: Sequence[str],
    rng: random.Random,
) -> Iterator[tuple[int, str]]:
    def sample_context(max_words: int) -> str:
        words = rng.choice(background or [""]).split()
        return " ".join(["_", *words[: rng.randint(0, max_words)]])

    def maybe_add_context(sentence: str) -> str:
        return (
            f"{sample_context(60)} {sentence} {sample_context(60)}"
            if rng.random() < 0.5
            else sentence
        )

    def add_noise(template: str) -> str:
        return re.sub(" ", lambda _: " x " if rng.random() < 0.05 else " ", template)

    yield from ((0, paragraph) for paragraph in background)
    for family, templates in enumerate(templates_by_family, start=1):
        weights = [len(template) ** 2 for template in templates]
        sampled = rng.choices(templates, weights, k=_EXAMPLES_PER_FAMILY)
        repeats = max(2, _EXAMPLES_PER_FAMILY // len(templates) // 2)
        for template in [
            *sampled,
            *(text for text in templates for _ in range(repeats)),
        ]:
            yield family, maybe_add_context(add_noise(template))
        for hard_negative in rng.choices(
            NEGATIVE_TEMPLATES, k=_EXAMPLES_PER_FAMILY // 3
        ):
            yield 0, maybe_add_context(hard_negative.format(f"x {sample_context(2)} x"))


def _fit_softmax_regression(
    features: SparseFeatures, labels: np.ndarray, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    weights = np.zeros(shape, np.float32)
    bias = np.zeros(shape[1], np.float32)
    transposed = features.transposed(shape[0])

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        errors = softmax(features.times(weights) + bias, axis=1)
        errors[np.arange(len(labels)), labels] -= 1
        return transposed.times(errors) + 0.2 * weights, errors.sum(axis=0)

    adam((weights, bias), compute_gradients, steps=100, rate=0.3)
    return weights, bias


def _calibrate(
    logits: np.ndarray, labels: np.ndarray, false_positive_rate: float
) -> tuple[float, float]:
    """Fit the maximum-likelihood inverse temperature and "unknown" threshold on held-out data."""

    def log_likelihood(inv_temperature: float) -> float:
        probs = softmax(inv_temperature * logits.astype(float), axis=1)
        return np.log(probs[np.arange(len(labels)), labels] + 1e-12).sum()

    inv_temperature = float(max(np.geomspace(0.25, 2, 25), key=log_likelihood))
    unknown_probs = softmax(inv_temperature * logits[labels == 0], axis=1)[:, 0]
    return inv_temperature, min(
        0.5, float(np.quantile(unknown_probs, false_positive_rate))
    )
