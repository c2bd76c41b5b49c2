"""Tests for the corpus pipeline on synthetic cases and for the queries on the sample tables."""

import html
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loamline.llm import queries
from loamline.llm.tokens import TOKEN_ID_DTYPE
from tests.llm.corpora import generate_random_text
from tests.samples import write_tables


def table(data_dir, name):
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return sorted(tuple(row.values()) for row in rows)


@pytest.mark.parametrize("size", [None, 0])
def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, tmp_path, plain_ids, size
):
    rng = random.Random(0)
    benchmark_text = generate_random_text(rng, 30)
    clean = [
        generate_random_text(rng, 900),
        *(generate_random_text(rng, 60) for _ in range(19)),
    ]
    dropped = [None, "", "123 456", clean[1].upper(), f"{clean[0]} more"]
    dropped += [f"{generate_random_text(rng, 40)} {benchmark_text}"]
    # The email address is fictional.
    texts = [*clean, "write to someone@example.org today", *dropped, clean[2], clean[3]]
    docs = {
        "doc_id": [*range(len(texts) - 2), 2, None],
        "text": texts,
        "lang": [None, *["xx"] * (len(texts) - 1)],
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": [text and len(text) or None for text in texts],
    }
    benchmark = pa.table({"item_id": [0], "text": [benchmark_text]})
    tables = {"documents": pa.table(docs)[:size], "benchmark": benchmark}
    pieces = corpus_pipeline.run(spark, write_tables(tmp_path, tables)).orderBy(
        "doc_id", "start"
    )

    ids_by_doc = {}
    for piece in pieces.collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, TOKEN_ID_DTYPE)
        )
    assert ids_by_doc == dict(
        enumerate(map(plain_ids, [*clean, "write to <EMAIL> today"][:size]))
    )


def test_stored_and_packed_checksums_match_reference_token_ids(
    spark, small_dir, plain_ids
):
    ids_by_doc = {
        row[0]: np.array(plain_ids(row[1]), TOKEN_ID_DTYPE)
        for row in table(small_dir, "documents")
    }
    starts = np.cumsum([0, *map(len, ids_by_doc.values())])
    assert sorted(queries.stored_tokens(spark, small_dir).collect()) == [
        (doc_id, start, len(token_ids), zlib.crc32(token_ids))
        for (doc_id, token_ids), start in zip(ids_by_doc.items(), starts)
    ]
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert sum(piece.length for piece in pieces) == starts[-1]
    assert all(
        p.ids_crc32 == zlib.crc32(ids_by_doc[p.doc_id][p.start :][: p.length])
        for p in pieces
    )


def test_main_text_matches_article_element(spark, medium_dir):
    def extract_article(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = [
        (*page[:2], extract_article(page[2])) for page in table(medium_dir, "pages")
    ]
    results = sorted(queries.page_main_text(spark, medium_dir).collect())
    assert results == [(*page, len(page[2])) for page in pages]


def test_identifies_license_families_in_sample_documents(spark, medium_dir):
    family_by_keyword = {
        "BY-NC": "cc-by-nc",
        "GNU": "gpl",
        "Apache": "apache",
        "MIT Lic": "mit",
    }
    family_by_keyword["rights reserved"] = "proprietary"
    results = sorted(queries.document_licenses(spark, medium_dir).collect())
    assert [row.families for row in results] == [
        ",".join(
            sorted(
                family
                for keyword, family in family_by_keyword.items()
                if keyword in doc[1]
            )
        )
        for doc in table(medium_dir, "documents")
    ]
