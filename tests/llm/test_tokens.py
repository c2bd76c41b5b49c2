"""Tests for per-word tokenization, sequence packing and token store round trips."""

import os
import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loamline.llm import token_store, tokens
from loamline.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_best_fit,
)
from loamline.llm.token_store import TokenStore
from loamline.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from tests.llm.corpora import make_documents, generate_random_text
from tests.samples import make_dataframe

FRAGMENTS = [*" \n\t\x1c\x85\xa0\u2003\u3000a7.é語😀\0", "  ", "\n\n", "'s", "the"]
FRAGMENTS += ["<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1
)


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, TOKEN_ID_DTYPE).tolist()


def encode_to_id_lists(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.binary()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def make_edge_case_corpus(count):
    rng = random.Random(0)
    words = generate_random_text(rng, 300).split()
    rows = [
        (n * 7, " ".join(rng.choices(words, k=rng.randint(1, 40))))
        for n in range(count)
    ]
    rows += [
        (-1, None),
        (-2, ""),
        (-3, generate_random_text(rng, 30_000)),
        (None, "anonymous"),
        rows[0],
    ]
    return rng.sample(rows, len(rows))


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    assert encode_to_id_lists(vocabulary, texts) == [*map(plain_ids, texts)]


def test_encode_handles_cache_eviction_and_invalid_utf8(
    vocabulary, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 6)
    for seed in range(3):
        long_words = (
            f" {letter * length}" for letter in "e\0語" for length in range(1, 30)
        )
        text = (
            "\0" * 24
            + "".join(long_words)
            + generate_random_text(random.Random(seed), 2000, "abc")
        )
        assert encode_to_id_lists(vocabulary, [text, b"a \xff"]) == [
            plain_ids(text),
            plain_ids("a \ufffd"),
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    text = "Two  WORDS\nor more"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_to_id_lists(Vocabulary.load(spark, path, end_id=9), [text, ""]) == [
        [*expected, 9],
        [9],
    ]


@given(st.lists(st.integers(1, 16), max_size=120))
def test_packing_plan_matches_naive_best_fit_decreasing(lengths):
    expected_sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in expected_sizes if used + length <= 16), default=0
        )
        if best_fit:
            expected_sizes.remove(best_fit)
        expected_sizes.append(best_fit + length)
    planned_sizes, ranks = Counter(), Counter()
    for step in plan_best_fit(Counter(lengths), 16):
        assert step.first_rank == ranks[step.length]
        ranks[step.length] = step.end_rank
        for i in range(step.end_rank - step.first_rank):
            window = step.first_window + i // step.per_window
            assert (
                planned_sizes[window]
                == step.first_offset + i % step.per_window * step.length
            )
            planned_sizes[window] += step.length
    assert sorted(planned_sizes.values()) == sorted(expected_sizes) and sorted(
        planned_sizes
    ) == [*range(len(expected_sizes))]


def test_sequences_contain_every_token_exactly_once(spark, vocabulary, plain_ids):
    rows = make_edge_case_corpus(200) + [
        (n * 7 + 1, "the same length") for n in range(100)
    ]
    pieces = tokenize_and_split(make_documents(spark, rows), vocabulary, window=100)
    packed_df = pack_pieces(
        pieces.withColumns(dict.fromkeys(["rank", "lane", "offset"], F.lit(1))), 100
    )
    placements = packed_df.collect()
    sequence_rows = assemble_sequences(packed_df, 100, pad_id=7).collect()
    sequences = {row.sequence_id: row for row in sequence_rows}

    assert Counter(
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            *ids[row.offset : row.offset + row.length],
        )
        for row in placements
        for ids in [unpack_token_ids(sequences[row.sequence_id].ids)]
    ) == Counter(
        (doc_id, start, len(ids), *ids[start : start + 100])
        for doc_id, ids in ((doc_id, plain_ids(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 100)
    )
    total_tokens = sum(row.length for row in placements)
    assert (
        sorted(sequences) == [*range(len(sequences))]
        and len(sequences) <= total_tokens / 100 * 1.01
    )
    for row in sequences.values():
        padding = [] if row.length.bit_count() == 1 else [7] * (100 - row.length)
        assert unpack_token_ids(row.ids)[row.length :] == padding

    placement_cols = ("doc_id", "start", "sequence_id", "offset")
    repartitioned_placements = (
        pack_pieces(pieces.repartition(5), 100).select(*placement_cols).collect()
    )
    assert Counter(repartitioned_placements) == Counter(
        packed_df.select(*placement_cols).collect()
    )


def test_pieces_with_null_ids_are_packed_deterministically_by_content(spark):
    constant_cols = {
        "doc_id": F.lit(None).cast("long"),
        "start": F.lit(0),
        "length": F.lit(4),
    }
    pieces = spark.range(400).toDF("ids_crc32").withColumns(constant_cols)
    placements, repartitioned_placements = (
        sorted(
            pack_pieces(df, window=8)
            .select("sequence_id", "offset", "ids_crc32")
            .collect()
        )
        for df in (pieces, pieces.repartition(5))
    )
    assert [row[:2] for row in placements] == [(n // 2, n % 2 * 4) for n in range(400)]
    assert placements == repartitioned_placements


def test_rejects_piece_longer_than_window(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            make_dataframe(spark, [(1, 0, 9)], "doc_id long, start long, length long"),
            window=8,
        )


def test_store_round_trips_in_order_after_task_retries(
    spark, vocabulary, plain_ids, tmp_path, monkeypatch
):
    def fail_once(batches, **kwargs):
        yield from token_store._write_shard(batches, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(token_store, "_write_shard", fail_once)
    rows = make_edge_case_corpus(1000)
    store = TokenStore(spark, str(tmp_path))
    store.write(make_documents(spark, rows), vocabulary, dictionary_bytes=8192)

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    results = store.read().orderBy("start").collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in results] == [
        (n, plain_ids(t)) for n, t in rows
    ]
    assert [row.start for row in results[1:]] == np.cumsum(
        [r.n_tokens for r in results[:-1]]
    ).tolist()
    assert store.read(F.col("doc_id") == 700).collect() == [
        r for r in results if r.doc_id == 700
    ]

    short_docs = store.index().where("n_tokens < 200").toPandas()
    assert (
        short_docs.shard.nunique() > 1
        and short_docs["size"].sum() < 0.75 * 2 * short_docs.n_tokens.sum()
    )


def test_shard_size_is_bounded_with_many_rows_and_null_ids(
    spark, vocabulary, plain_ids, tmp_path
):
    rows = [(n if n % 3 else None, f"text number {n}") for n in range(1200)]
    store = TokenStore(spark, str(tmp_path))
    store.write(make_documents(spark, rows), vocabulary, shard_documents=100)
    shard_sizes = Counter(row.shard for row in store.index().collect())
    assert len(shard_sizes) == 12 and max(shard_sizes.values()) <= 150

    results = store.read().orderBy("start").collect()
    assert [row.doc_id for row in results] == [None] * 400 + [n for n, _ in rows if n]
    assert sorted(unpack_token_ids(row.ids) for row in results) == sorted(
        plain_ids(text) for _, text in rows
    )
    assert [row.start for row in results[1:]] == np.cumsum(
        [r.n_tokens for r in results[:-1]]
    ).tolist()


@pytest.mark.parametrize("short", [0, 40, 150])
def test_dictionary_trains_on_full_sample_regardless_of_short_document_count(
    spark, vocabulary, plain_ids, tmp_path, monkeypatch, caplog, short
):
    rng = random.Random(0)
    train_spy = Mock(wraps=token_store._train)
    monkeypatch.setattr(token_store, "_train", train_spy)
    rows = [
        (n, generate_random_text(rng, 5 if n < short else 150, letters="abcé語"))
        for n in range(1000)
    ]
    store = TokenStore(spark, str(tmp_path))
    write_options = {
        "dictionary_bytes": 2048,
        "sample_documents": 100,
        "sample_document_bytes": 512,
    }
    store.write(make_documents(spark, rows), vocabulary, **write_options)

    samples, _ = train_spy.call_args.args
    assert len(samples) == 100 and sum(len(ids) < 250 for ids in samples) == min(
        short, 100
    )
    assert "No dictionary" not in caplog.text
    results = store.read().orderBy("start").collect()
    assert [unpack_token_ids(row.ids) for row in results] == [
        plain_ids(text) for _, text in rows
    ]


def test_logs_dictionary_training_failure(caplog):
    assert token_store._train([], 2048) == bytes(8)
    assert "No dictionary could be trained on 0 samples" in caplog.text


def test_detects_corruption_and_dictionary_mismatch(spark, vocabulary, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    docs = make_documents(spark, [(1, "one short text")])
    store.write(docs, vocabulary)
    with pytest.raises(FileExistsError):
        store.write(docs, vocabulary)
    [shard] = (tmp_path / "shards").iterdir()
    original = shard.read_bytes()
    for offset, message in {-6: "checksum", 12: "another dictionary"}.items():
        corrupted = bytearray(original)
        corrupted[offset] ^= 1
        shard.write_bytes(corrupted)
        with pytest.raises(Exception, match=message):
            store.read().collect()


def test_empty_input_returns_no_rows(spark, vocabulary, tmp_path):
    assert (
        pack_pieces(tokenize_and_split(make_documents(spark, []), vocabulary)).collect()
        == []
    )
    store = TokenStore(spark, str(tmp_path))
    store.write(make_documents(spark, []), vocabulary)
    assert store.read().collect() == []
