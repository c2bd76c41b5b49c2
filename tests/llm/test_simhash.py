"""Tests comparing SimHash fingerprints and near-duplicate groups with brute-force results."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from loamline.llm import pigeonhole, queries
from loamline.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicate_groups,
)
from tests.llm.corpora import make_documents, generate_random_text
from tests.samples import make_dataframe


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_close_pairs(codes, max_distance):
    pairs = itertools.combinations(codes, 2)
    return [
        (a, b) for a, b in pairs if (codes[a] ^ codes[b]).bit_count() <= max_distance
    ]


@settings(deadline=None)
@given(st.text("aB É\t\n\x0b\x1c\xa0😀", max_size=40))
def test_fingerprints_match_reference_implementation(text):
    assert compute_simhash(text.encode(), 3) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("distance, partitions", [(3, None), (3, 2), (3, 3), (5, 4)])
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, partitions
):
    monkeypatch.setattr(pigeonhole, "_CELL_SIZE", 64)
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(40)] + [
        rng.getrandbits(17) for _ in range(300)
    ]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(distance - 1, distance + 1))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    codes = dict(enumerate(set(values)))
    signed_rows = [
        (code_id, code - (code >> 63 << 64)) for code_id, code in codes.items()
    ]
    codes_df = make_dataframe(spark, signed_rows, "id long, value long")
    edges_df = pigeonhole.find_hamming_edges(codes_df, distance, partitions)
    assert find_connected_components(
        codes, edges_df.collect()
    ) == find_connected_components(codes, find_close_pairs(codes, distance))


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 50, 4)).cumsum(axis=2)
    thresholds, min_costs = pigeonhole.allocate_thresholds(costs)
    valid_allocations = [
        t for t in itertools.product(range(-1, 4), repeat=3) if sum(t) == 3 - 3 + 1
    ]
    for code, allocation in enumerate(thresholds.T):
        totals = {
            t: sum(costs[p, code, t[p]] for p in range(3) if t[p] >= 0)
            for t in valid_allocations
        }
        assert totals[tuple(allocation)] == min_costs[code] == min(totals.values())


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(2, size=(500, 4))[:, np.arange(64) % 4]
    bits = np.c_[bits, np.ones(500)]
    groups = pigeonhole.group_correlated_bits(bits.T @ bits, 4)
    assert sorted(map(sorted, groups)) == [[*range(first, 64, 4)] for first in range(4)]


def test_deduplication_handles_exact_and_near_duplicates_and_edge_cases(spark):
    rng = random.Random(2)
    original = generate_random_text(rng, 400)
    long_text = generate_random_text(rng, 70_000)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        long_text,
        f"{long_text} end",
        *[original] * 30,
    ]
    texts += [f"{original} {generate_random_text(rng, 6)}" for _ in range(60)]
    texts += [generate_random_text(rng, 30) for _ in range(9)]
    rows = [*enumerate(texts), (3, "one"), (4, "ONE"), (None, "anonymous")]
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts)
    }
    roots = find_connected_components(fingerprints, find_close_pairs(fingerprints, 3))

    docs = make_documents(spark, rows)
    results = sorted(find_near_duplicate_groups(docs).collect())
    assert [(r[0], r[1] % 2**64, r[2]) for r in results] == [
        (n, fingerprints[n], roots[n]) for n in fingerprints
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        rows[n] for n in sorted({*roots.values()})
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_documents(spark, small_dir):
    docs = sorted(queries.read_documents(spark, small_dir).collect())
    fingerprints = {doc.doc_id: reference_fingerprint(doc.text) for doc in docs}
    roots = find_connected_components(fingerprints, find_close_pairs(fingerprints, 3))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in fingerprints
    ]
    assert sorted(queries.simhash_groups(spark, small_dir).collect()) == expected
