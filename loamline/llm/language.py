"""Language identification with a byte-level bidirectional RNN.

Each text is split into consecutive windows, the network predicts language probabilities for every
byte, and these are averaged over the document. Windows are aligned to the start of each text, so
predictions are independent of the other rows in the batch. Pooling the same probabilities over a
sliding window instead detects language changes within a text.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loamline import filesystem
from loamline.llm.corpus import (
    drop_null_ids,
    deterministic_uniform,
    texts,
    exclude_documents,
)
from loamline.llm.descent import adam
from loamline.llm.recurrent import PADDING, ByteRNN
from loamline.llm.tasks import (
    Batches,
    map_batches,
    flatten_binary_array,
    find_run_starts,
    iter_text_chunks,
)
from loamline.scratch import materialize_with_join_hint

UNDETERMINED = "und"
WINDOW_BYTES = 64

# Segmentation granularity: language boundaries are resolved to cells of this many bytes.
CELL_BYTES = 8

_LETTER_PATTERN = r"\p{L}"
_TRAINING_LANES, _SCORING_LANES = 64, 1024
_PREDICTIONS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "lang_pred": pa.string(), "score": pa.float64()}
)
_SEGMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "lang_pred": pa.string(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: ByteRNN

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_examples: int = 4000,
        excerpt_chars: int = 512,
        hidden_size: int | None = None,
        steps: int = 200,
        seed: int = 0,
    ) -> LanguageIdentifier:
        """Train on ``text`` and ``lang``, skipping rows with no label or no letters.

        Samples up to ``max_examples`` documents, balanced across languages and keyed on ``doc_id``
        (or the text if the id is null). Duplicate rows are sampled once. Each document contributes
        a random excerpt of up to ``excerpt_chars``. ``hidden_size`` defaults to two units per
        language, clamped to [8, 128]. With no training examples, every text is undetermined.
        """
        excerpts_by_lang: dict[str, list[bytes]] = {}
        for language, excerpt in sorted(
            _sample_training_examples(docs, max_examples, excerpt_chars)
        ):
            excerpts_by_lang.setdefault(language, []).append(excerpt.encode())
        class_examples = [*excerpts_by_lang.values()]
        rng = np.random.default_rng(seed)
        hidden_size = hidden_size or min(max(2 * len(class_examples), 8), 128)
        network = ByteRNN.untrained(hidden_size, len(class_examples), rng)

        def compute_minibatch_gradients() -> ByteRNN:
            labels = rng.integers(len(class_examples), size=_TRAINING_LANES)
            windows = np.full((WINDOW_BYTES, _TRAINING_LANES), PADDING, np.int16)
            text_draws, offset_draws = rng.random((2, _TRAINING_LANES))
            for i, (label, text_draw, offset_draw) in enumerate(
                zip(labels, text_draws, offset_draws)
            ):
                text = class_examples[label][
                    int(text_draw * len(class_examples[label]))
                ]
                start = int(offset_draw * max(len(text) - WINDOW_BYTES + 1, 0))
                window = np.frombuffer(text[start : start + WINDOW_BYTES], np.uint8)
                windows[: len(window), i] = window
            return network.gradients(windows, labels)

        if len(class_examples) > 1:
            adam(network, compute_minibatch_gradients, steps, rate=0.05)
        return cls(tuple(excerpts_by_lang), network)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the most likely language ``lang_pred`` and its ``score`` per row.

        Predictions use the full ``text`` and no other column. Null texts and texts without letters
        get ``und`` with score 0. Ties go to the language that sorts first. Duplicate rows and rows
        with null ids are scored normally. Empty input produces empty output.
        """
        return map_batches(texts(docs), self._predict_batches, _PREDICTIONS_SCHEMA)

    def segment(self, docs: DataFrame, context_bytes: int = 96) -> DataFrame:
        """Split each text into single-language segments with ``lang_pred`` and ``score``.

        Segments are contiguous and span ``start`` to ``end`` (exclusive), in code points. Each
        position is assigned the dominant language within ``context_bytes`` on either side, so a
        loanword does not start a new segment. Undetermined texts produce no segments. Ties,
        duplicate rows, null ids and empty input are handled as in :meth:`predict`.
        """
        context_cells = context_bytes // CELL_BYTES
        return map_batches(
            texts(docs), self._segment_batches, _SEGMENTS_SCHEMA, reach=context_cells
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.4) -> DataFrame:
        """Drop all rows for any id with a text that is undetermined or scores below ``min_score``.

        Rows with null ids are also dropped; the rest are returned unchanged. A model trained
        without labels has no confidence scores to filter on, so it keeps every text with a letter.
        """
        if not self.languages:
            return drop_null_ids(docs).filter(
                F.col("text").cast("string").rlike(_LETTER_PATTERN)
            )
        is_unidentified = (F.col("lang_pred") == UNDETERMINED) | (
            F.col("score") < min_score
        )
        return exclude_documents(docs, self.predict(docs).filter(is_unidentified))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        buffer = io.BytesIO()
        np.savez(
            buffer, languages=np.array(self.languages, str), **self.network._asdict()
        )
        filesystem.write_bytes(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageIdentifier:
        """Read a saved model."""
        arrays = dict(np.load(io.BytesIO(filesystem.read_bytes(spark, path))))
        return cls(tuple(arrays.pop("languages").tolist()), ByteRNN(**arrays))

    def _predict_batches(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        labels = pa.array([UNDETERMINED, *self.languages])
        for chunk in iter_text_chunks(batches, 2**22):
            probs = np.zeros((len(chunk), len(labels)))
            if self.languages:
                data, byte_offsets = flatten_binary_array(chunk["text"])
                sums, cell_offsets = self._sums_by_cell(
                    data, byte_offsets, WINDOW_BYTES
                )
                means = (
                    np.add.reduceat(sums, cell_offsets[:-1])
                    / np.diff(byte_offsets).clip(1)[:, None]
                )
                probs[:, 1:] = means * _has_letter(chunk["text"])[:, None]
            preds = labels.take(probs.argmax(axis=1))
            scores = probs.max(axis=1).round(5)
            yield pa.record_batch([chunk["doc_id"], preds, scores], _PREDICTIONS_SCHEMA)

    def _segment_batches(
        self, batches: Batches, reach: int
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            rows_with_letters = chunk.filter(_has_letter(chunk["text"]))
            if self.languages and len(rows_with_letters):
                segments = self._stretches(rows_with_letters, reach)
                yield segments.filter(pc.less(segments["start"], segments["end"]))

    def _stretches(self, chunk: pa.RecordBatch, radius: int) -> pa.RecordBatch:
        """Merge consecutive cells with the same top language, pooled within ``radius`` cells."""
        data, byte_offsets = flatten_binary_array(chunk["text"])
        sums, cell_offsets = self._sums_by_cell(data, byte_offsets, CELL_BYTES)
        prefix_sums = np.vstack([np.zeros(len(self.languages)), sums.cumsum(axis=0)])
        cells = np.flatnonzero(sums.any(axis=1))
        rows = np.searchsorted(cell_offsets, cells, side="right") - 1
        low, high = np.clip(
            [cells - radius, cells + radius + 1],
            cell_offsets[rows],
            cell_offsets[rows + 1],
        )
        preds = (prefix_sums[high] - prefix_sums[low]).argmax(axis=1)

        run_starts = find_run_starts(rows * len(self.languages) + preds)
        cells = cells[run_starts]
        rows = rows[run_starts]
        preds = preds[run_starts]
        bounds = np.r_[
            byte_offsets[rows] + (cells - cell_offsets[rows]) * CELL_BYTES, len(data)
        ]
        scores = (
            prefix_sums[np.r_[cells[1:], len(sums)], preds] - prefix_sums[cells, preds]
        ) / np.diff(bounds)
        char_offsets = np.r_[0, np.cumsum(data & 0xC0 != 0x80)]
        starts, ends = (
            char_offsets[[bounds[:-1], bounds[1:]]] - char_offsets[byte_offsets[rows]]
        )
        labels = pa.array(self.languages).take(preds)
        doc_ids = chunk["doc_id"].take(rows)
        return pa.record_batch(
            [doc_ids, starts, ends, labels, scores.round(5)], _SEGMENTS_SCHEMA
        )

    def _sums_by_cell(
        self, data: np.ndarray, byte_offsets: np.ndarray, cell_bytes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return byte probabilities summed by cell and language, and the text offsets in cells.

        Cells that contain only padding sum to zero.
        """
        lengths = np.diff(byte_offsets)
        cells_per_window = WINDOW_BYTES // cell_bytes
        end_offsets = (lengths // WINDOW_BYTES + 1).cumsum()
        window_lengths = np.full(end_offsets[-1], WINDOW_BYTES)
        window_lengths[end_offsets - 1] = lengths % WINDOW_BYTES
        windows = np.full((end_offsets[-1], WINDOW_BYTES), PADDING, np.int16)
        windows[np.arange(WINDOW_BYTES) < window_lengths[:, None]] = data
        sums = np.empty((len(windows), cells_per_window, len(self.languages)))
        for start in range(0, len(windows), _SCORING_LANES):
            probs = self.network.label(windows[start : start + _SCORING_LANES].T.copy())
            cell_sums = probs.reshape(
                cells_per_window, cell_bytes, *probs.shape[1:]
            ).sum(axis=1)
            sums[start : start + _SCORING_LANES] = cell_sums.transpose(2, 0, 1)
        return (
            sums.reshape(-1, len(self.languages)),
            np.r_[0, end_offsets] * cells_per_window,
        )


def _has_letter(column: pa.Array) -> np.ndarray:
    text = column.cast(pa.large_binary()).view(pa.large_string())
    return pc.match_substring_regex(text, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )


def _sample_training_examples(
    docs: DataFrame, max_examples: int, excerpt_chars: int
) -> list[Row]:
    """Collect a sample of excerpts, stratified by language.

    A uniform draw times the language's row count approximates a document's rank in that language.
    """
    labelled_docs = docs.select(
        "doc_id", F.col("text").cast("string"), F.col("lang").cast("string")
    )
    lang_counts = materialize_with_join_hint(labelled_docs.groupBy("lang").count())
    rank = deterministic_uniform("doc_id", "text") * F.col("count")
    start = F.pmod(
        F.hash("doc_id"), F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    )
    excerpt = F.substring("text", start + 1, excerpt_chars)
    return (
        labelled_docs.join(lang_counts, "lang")
        .filter(F.when(rank <= max_examples, F.col("text").rlike(_LETTER_PATTERN)))
        .select(rank.alias("rank"), "lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("rank", "lang", "excerpt")
        .limit(max_examples)
        .drop("rank")
        .collect()
    )
