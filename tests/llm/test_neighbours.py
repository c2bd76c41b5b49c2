"""Tests comparing approximate nearest neighbour search with brute-force results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loamline.llm import queries
from loamline.llm.cells import partition_into_cells
from loamline.llm.neighbours import (
    CrossPolytopeHash,
    NeighbourIndex,
    _cap_duplicate_vectors,
    hadamard_transform,
)
from tests.llm.corpora import get_executed_plan, with_clashing_columns
from tests.samples import make_dataframe


def table(spark, rows, element_type="double"):
    return with_clashing_columns(
        make_dataframe(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    columns = np.random.default_rng(0).normal(size=(16, 5))
    assert hadamard_transform(columns) == pytest.approx(matrix @ columns)


def test_probes_start_at_primary_bucket_and_visit_each_bucket_once():
    hasher = CrossPolytopeHash.draw(np.zeros(6), 1.0, bits=6, tables=2, seed=0)
    vectors = np.random.default_rng(0).normal(size=(20, 6))
    probe_order = hasher.buckets(vectors, probes=64)
    assert np.array_equal(probe_order[..., :1], hasher.buckets(vectors, probes=1))
    assert np.array_equal(probe_order[..., :5], hasher.buckets(vectors, probes=5))
    assert (np.sort(probe_order.reshape(20, -1)) == np.arange(128)).all()


@pytest.mark.parametrize("shape", ["uniform", "clustered"])
def test_recall_and_exact_distances(spark, shape):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 24))
    if shape == "clustered":
        centres = rng.normal(5, 4, (60, 24)) * rng.uniform(0.2, 3, (60, 1))
        points += centres[rng.integers(60, size=len(points))]
    points[::3] = points[0]
    vectors = table(spark, list(enumerate(points.tolist())))
    index = NeighbourIndex.build(vectors, bucket_size=16)
    neighbours = (
        index.search(vectors.where("vec_id % 50 = 0"))
        .orderBy("query_id", "rank")
        .collect()
    )

    distances = np.sqrt(((points[::50, None] - points) ** 2).sum(axis=2))
    distances[np.arange(60), np.arange(0, 3000, 50)] = np.inf
    ground_truth = np.argsort(distances, kind="stable")[:, :10]
    assert [row.rank for row in neighbours] == [*range(1, 11)] * 60
    assert all(
        row.score == distances[row.query_id // 50, row.vec_id] for row in neighbours
    )
    assert (
        np.mean([row.vec_id in ground_truth[row.query_id // 50] for row in neighbours])
        >= 0.93
    )
    assert [row.vec_id for row in neighbours[:10]] == [*range(3, 33, 3)]
    assert index.probes < index.hashing.bucket_count / (2 if shape == "uniform" else 10)


def test_search_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (1, [1.0, -2.0]),
        (3, [4.0]),
    ]
    vectors = table(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)], "float"
    )
    neighbours = NeighbourIndex.build(vectors).search(vectors).collect()
    assert sorted(neighbours)[:3] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 3.0)]
    assert len(neighbours) == 4 * 3


@pytest.mark.parametrize("rows", [[], [(0, [1.0]), (0, [1.0])]])
def test_search_returns_no_neighbours_without_other_vectors(spark, rows):
    assert (
        NeighbourIndex.build(table(spark, rows)).search(table(spark, rows)).collect()
        == []
    )


def test_caps_duplicate_vectors_and_deduplicates_rows_in_one_shuffle(spark):
    rows = [(n % 5, [1.0, 2.0]) for n in range(300)] + [(0, [3.0]), (0, [3.0])]
    capped_df = _cap_duplicate_vectors(
        make_dataframe(spark, rows, "id long, value array<float>"), k=1
    )
    assert get_executed_plan(capped_df).count("Exchange hashpartitioning") == 1
    assert sorted(capped_df.collect()) == [(0, [1, 2]), (0, [3]), (1, [1, 2])]


def test_splits_skewed_bucket_and_pairs_each_probe_with_each_entry_once(spark):
    def make_skewed_df(count):
        return spark.range(count).select(
            "id", F.lit(0).alias("value"), F.lit([7]).alias("buckets")
        )

    cells = partition_into_cells(
        make_skewed_df(300), make_skewed_df(100), cell_size=40
    ).toPandas()
    pairs = cells[cells.is_probe].merge(cells[~cells.is_probe], on="cell")
    assert len(pairs) == len(pairs.drop_duplicates(["id_x", "id_y"])) == 300 * 100
    assert cells.groupby(["cell", "is_probe"]).size().max() < 60


def test_query_meets_recall_target_on_sample_embeddings(spark, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/embeddings.parquet").collect()
    points = {row.vec_id: row.embedding for row in rows}
    ground_truth = {
        (query_id, neighbour_id)
        for query_id in points
        if query_id % 100 == 0
        for _, neighbour_id in sorted(
            (math.dist(points[query_id], points[n]), n) for n in points
        )[1:11]
    }
    neighbours = (
        queries.nearest_neighbours(spark, medium_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(neighbours) == len(ground_truth) and len(
        ground_truth.intersection(neighbours)
    ) >= 0.9 * len(ground_truth)
