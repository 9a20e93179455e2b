from collections import defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfwave.llm.centroids import CentroidGraph, fit_balanced_centroids
from shelfwave.llm.neighbours import PostingIndex, PruningSettings
from shelfwave.llm.queries import nearest_neighbours
from tests.llm.corpora import read_sample_rows


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.withColumns({"list_no": lit("extra"), "rank": lit("extra")})


def group_by_query(results_df) -> dict[int, list]:
    by_query = defaultdict(list)
    for row in sorted(results_df.collect()):
        by_query[row.query_id].append(row)
        assert row.rank == len(by_query[row.query_id])
    return by_query


def recall(results: dict[int, list], rows: list, k: int) -> float:
    """Validate the scores and their order, and return the mean recall@k."""
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows])
    recalls = []
    for query_id, hits in results.items():
        scores = dict(zip(ids, (matrix * matrix[ids == query_id]).sum(axis=1)))
        del scores[query_id]
        true_top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        assert len(hits) == len(true_top_k)
        assert all(
            hit.score == pytest.approx(scores[hit.vec_id], 1e-12) for hit in hits
        )
        assert hits == sorted(hits, key=lambda hit: (-hit.score, hit.vec_id))
        recalls.append(
            len({hit.vec_id for hit in hits} & set(true_top_k)) / len(true_top_k)
        )
    return mean(recalls)


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(30, 16))[np.arange(count) % 30] + rng.normal(
        0, 0.3, (count, 16)
    )


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroid():
    points = make_clustered_vectors(6000)
    centroids = fit_balanced_centroids(points, 200, seed=0)
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.bincount(nearest).max() < 2.5 * 6000 / 200
    candidates = CentroidGraph.of(centroids).search(points, beam=12)
    assert (candidates.centroid[::12] == nearest).mean() > 0.98


def test_recall_with_varying_norms_and_heavily_duplicated_vector(spark):
    matrix = make_clustered_vectors(3000) * np.random.default_rng(1).uniform(
        0.5, 2, (3000, 1)
    )
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    df = make_vectors_df(spark, rows)
    index = PostingIndex.build(df)
    queries_df = df.where("vec_id % 4 = 0")
    assert (
        index.postings.select("vec_id").distinct().count()
        == 3000
        < index.postings.count()
    )
    pruning = index.calibrate(queries_df, k=10, recall=0.96)
    assert pruning.beam < len(index.graph.centroids)
    results = group_by_query(
        index.search(queries_df, k=10, pruning=pruning, part_rows=20)
    )
    assert len(results) == 750 and recall(results, rows, 10) >= 0.9


def test_search_skips_invalid_rows_and_fills_incomplete_results(spark):
    valid_rows = [(i, [float(i % 3 + 1), float(i % 2), 0.0]) for i in range(12)]
    edge_cases = [
        (20, None),
        (21, []),
        (22, [0.0, -0.0, 0.0]),
        (23, [1.0, None, 1.0]),
        (None, [1.0] * 3),
    ]
    edge_cases += [
        (24, [float("nan"), 1.0, 1.0]),
        (25, [float("-inf"), 1.0, 1.0]),
        valid_rows[0],
    ]
    df = make_vectors_df(spark, [*valid_rows, *edge_cases, (12, [5.0])])
    results = group_by_query(
        PostingIndex.build(df).search(df, k=20, pruning=PruningSettings(1, 1.0))
    )
    assert sorted(results) == list(range(13))
    assert recall(results, [*valid_rows, (12, [5.0, 0.0, 0.0])], 20) == 1


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    df = make_vectors_df(spark, rows)
    assert PostingIndex.build(df).search(df, k=3).collect() == []


def test_sample_data(spark, larger_sample_dir):
    rows = read_sample_rows(larger_sample_dir, "embeddings", "vec_id", "embedding")
    results = group_by_query(nearest_neighbours(spark, larger_sample_dir))
    assert sorted(results) == sorted(vec_id for vec_id, _ in rows if vec_id % 20 == 0)
    assert recall(results, rows, 20) >= 0.9
