"""Tests for word hashing, Smith-Waterman alignment and benchmark contamination detection."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loamline import scratch
from loamline.llm.decontamination import (
    ContaminationCriteria,
    drop_contaminated,
    find_contamination,
    smith_waterman,
)
from loamline.llm.words import TokenizedTexts
from tests.llm.corpora import (
    make_documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.samples import make_dataframe

SYMBOLS = st.lists(st.integers(1, 4), min_size=1, max_size=14)


def make_benchmark(spark, rows):
    return with_clashing_columns(
        make_dataframe(spark, rows, "item_id long, text string")
    )


def reference_score(left, right):
    scores = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        diagonal_score = scores[i, j] + (2 if left[i] == right[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@settings(deadline=None)
@given(st.lists(st.text("abAÉé1 _,’\n語😀", max_size=15)))
def test_hashes_match_iff_words_match_ignoring_case(texts):
    tokenized = TokenizedTexts.of(texts)
    joined_text = "\n".join(texts)
    expected = [re.findall(r"語|[^\W_語]+", text) for text in texts]
    words = [
        joined_text[start:end] for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert words == sum(expected, []) and np.diff(tokenized.borders).tolist() == [
        *map(len, expected)
    ]
    word_hash_pairs = set(zip(map(str.lower, words), tokenized.hashes))
    assert (
        len(word_hash_pairs) == len(dict(word_hash_pairs)) == len(set(tokenized.hashes))
    )
    assert tokenized.grams(3)[1].sum() == sum(
        max(len(tokens) - 2, 0) for tokens in expected
    )


@settings(deadline=None)
@given(SYMBOLS, SYMBOLS)
def test_smith_waterman_matches_reference_implementation(item, passage):
    score, _, start, end = smith_waterman(np.array(item), np.array([passage]))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


@pytest.mark.parametrize("broadcast_bytes", [scratch.MAX_BROADCAST_BYTES, 0])
def test_detects_exact_and_fuzzy_matches_without_false_positives(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    prefix = "which of the following is true of"
    items = [f"{prefix} {generate_random_text(rng, 30)}" for _ in range(20)]
    words = items[2].split()
    injected_passages = [
        items[0],
        items[1].upper().replace(" ", ",\n"),
        " ".join("other" if n % 4 == 3 else word for n, word in enumerate(words)),
        " ".join(word for n, word in enumerate(words) if n % 5 != 2),
        " ".join(
            f"{word} added" if n % 4 == 1 else word for n, word in enumerate(words)
        ),
    ]
    texts = [
        f"😀 {generate_random_text(rng, 50)} {passage} {generate_random_text(rng, 50)}"
        for passage in injected_passages
    ]
    texts += [
        f"{generate_random_text(rng, 250_000)} {items[3]} {items[3]}",
        *[items[4]] * 100,
    ]
    clean_texts = [None, "", "yes", " ".join(reversed(words)), " ".join(words[10:16])]
    clean_texts += [f"{prefix} {generate_random_text(rng, 80)}" for _ in range(100)]
    docs_df = make_documents(
        spark, [*enumerate(texts + clean_texts), (0, texts[0]), (None, items[0])]
    )
    edge_case_items = [(0, items[0]), (None, items[1]), (50, None), (51, "yes")]
    benchmark_df = make_benchmark(spark, [*enumerate(items), *edge_case_items])

    matches = sorted(
        find_contamination(docs_df, benchmark_df).fillna(-1, "item_id").collect()
    )
    expected = [(0, 0), (1, -1), (1, 1), (2, 2), (3, 2), (4, 2), (5, 3)]
    assert [row[:2] for row in matches] == expected + [(n, 4) for n in range(6, 106)]
    spans = [
        texts[row.doc_id][row.start : row.end] for row in matches if row.item_id >= 0
    ]
    assert spans[:6] == [*injected_passages, items[3]] and matches[6].start == texts[
        5
    ].index(items[3])
    assert all(
        0.5 < r.similarity < 1 if r.item_id == 2 else r.similarity == 1 for r in matches
    )


@pytest.mark.parametrize("sharing", [9, 600])
def test_detects_passage_shared_by_many_items(spark, sharing):
    rng = random.Random(0)
    passage = generate_random_text(rng, 100)
    items = [
        f"{passage} {generate_random_text(rng, 10, letters='vwxyz')}"
        for _ in range(sharing)
    ]
    excerpts = (" ".join(passage.split()[40:end]) for end in (53, 52))
    texts = [
        f"{generate_random_text(rng, 50)} {passage} {generate_random_text(rng, 50)}",
        items[5],
        *excerpts,
    ]
    docs_df = make_documents(spark, [*enumerate(texts)])
    benchmark_df = make_benchmark(spark, [*enumerate(items)])

    matches = sorted(find_contamination(docs_df, benchmark_df).collect())
    assert [row[:2] for row in matches] == [*np.ndindex(3, sharing)]
    assert {texts[0][row.start : row.end] for row in matches[:sharing]} == {passage}
    assert [row[:2] for row in matches if row.similarity == 1] == [(1, 5)]


def test_item_without_rare_words_retains_best_seeds_when_shared(spark):
    rng = random.Random(0)
    passage = generate_random_text(rng, 30)
    questions = [generate_random_text(rng, 8, letters="vwxyz") for _ in range(9)]
    frequent_words_text = " ".join(reversed(" ".join(questions * 5).split()))
    benchmark_df = make_benchmark(
        spark, [(n, f"{passage} {text}") for n, text in enumerate(questions)]
    )
    docs_df = make_documents(spark, [(0, passage), (1, frequent_words_text)])
    clean_df = drop_contaminated(
        docs_df, benchmark_df, ContaminationCriteria(seed_bits=100)
    )
    assert [row.doc_id for row in clean_df.collect()] == [1]


def test_handles_empty_tables(spark):
    docs = [(1, "some words of a document")]
    items = [(1, "some words of a document")]
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, items)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents(spark, docs), make_benchmark(spark, [])
        ).count()
        == 1
    )
