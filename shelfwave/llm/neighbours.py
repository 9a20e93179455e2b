"""Approximate nearest neighbour search by inner product, over balanced posting lists.

Centroids are held in memory and searched through a graph; the posting lists are a table. A vector
near a boundary is replicated to several lists, and a query probes the lists whose centroids are
within a ratio of its distance to the nearest (Chen et al., "SPANN: Highly-efficient Billion-scale
Approximate Nearest Neighbor Search", 2021). An extra dimension gives all vectors the same norm,
so that the largest inner product corresponds to the smallest distance.

Vectors are rows of ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if
its id is null, or its vector is null, zero or has a null or non-finite component. Shorter vectors
are treated as zero-padded, and rows are deduplicated.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from shelfwave.frames import top_n_per_group
from shelfwave.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    rank_in_run,
    run_bounds,
)
from shelfwave.llm.centroids import CentroidGraph, Nearby, fit_balanced_centroids
from shelfwave.llm.grouping import with_group_totals
from shelfwave.llm.sampling import bounded_sample
from shelfwave.llm.staging import stage

_BLOCK_ROWS = 256
_POSTING_BEAM = 12
_CANDIDATE_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
_RANKED_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class PruningSettings:
    """A query probes its ``beam`` nearest lists, if they are within ``ratio`` of the nearest."""

    beam: int
    ratio: float


@dataclass(frozen=True)
class PostingIndex:
    """An index of vectors with their ``list_no`` and ``copy_no``. If empty, ``graph`` is None."""

    postings: DataFrame
    graph: CentroidGraph | None
    max_norm: float

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 32_768,
        max_lists: int = 4096,
        replicas: int = 4,
        boundary_ratio: float = 1.15,
        seed: int = 0,
    ) -> "PostingIndex":
        """Index every vector, with centroids fitted on at most ``sample_rows`` of them.

        The number of lists is the square root of the row count, capped at ``max_lists`` to bound
        the graph sent to tasks. A vector is assigned to its ``replicas`` nearest centroids,
        provided their squared distance is within ``boundary_ratio`` of the nearest.
        """
        vectors = stage(filter_valid_vectors(vectors))
        squared_norm = aggregate(
            "embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        n_vectors, dim, max_norm = vectors.agg(
            count("*"), F.max(size("embedding")), sqrt(F.max(squared_norm))
        ).first()
        if not n_vectors:
            return cls(
                vectors.withColumns({"copy_no": lit(0), "list_no": lit(0)}), None, 0.0
            )

        sample = _to_matrix(
            _collect_sample(vectors, sample_rows, seed)["embedding"], dim
        )
        n_lists = min(math.isqrt(n_vectors), max_lists)
        graph = CentroidGraph.of(
            fit_balanced_centroids(
                _augment_to_unit_sphere(sample, max_norm), n_lists, seed
            )
        )

        def find_nearest_lists(embeddings: pa.Array) -> Nearby:
            points = _augment_to_unit_sphere(_to_matrix(embeddings, dim), max_norm)
            nearby = graph.search(points, max(_POSTING_BEAM, replicas))
            is_close = nearby.ratio() <= boundary_ratio
            return nearby.where(is_close & (rank_in_run(nearby.point) < replicas))

        return cls(
            stage(_assign_to_lists(vectors, find_nearest_lists)), graph, max_norm
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.96,
        pruning: PruningSettings | None = None,
        part_rows: int = 4096,
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        A query never matches the vector with its own id. Scores are exact inner products in double
        precision, and ties go to the smaller id. Unless ``pruning`` is given, it is calibrated for
        ``recall``. A query with fewer than ``k`` results falls back to probing all lists. Lists are
        scanned in parts of about ``part_rows``. An empty index or no queries give an empty result.
        """
        queries = stage(filter_valid_vectors(queries))
        if self.graph is None or queries.isEmpty():
            return queries.sparkSession.createDataFrame([], _RANKED_SCHEMA)
        pruning = pruning or self.calibrate(queries, k, recall)

        # Ties go to smaller ids, so only the first k + 1 identical vectors can appear in a result.
        duplicate_keys = ["list_no", "embedding"]
        candidates = top_n_per_group(
            self.postings, duplicate_keys, ["vec_id"], k + 1
        ).drop("rank")
        aggregations = {"n_parts": ceil(count("*") / part_rows)}
        postings = stage(
            with_group_totals(stage(candidates), ["list_no"], aggregations, ["vec_id"])
        )

        results = stage(
            _search_posting_lists(postings, self._probes(queries, pruning), k)
        )
        complete_ids = results.where(col("rank") == k).select("query_id")
        incomplete_queries = queries.join(
            complete_ids, col("vec_id") == col("query_id"), "left_anti"
        )
        if incomplete_queries.isEmpty():
            return results
        no_pruning = PruningSettings(len(self.graph.centroids), math.inf)
        return results.join(complete_ids, "query_id", "left_semi").union(
            _search_posting_lists(
                postings, self._probes(incomplete_queries, no_pruning), k
            )
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, n_samples: int = 256
    ) -> PruningSettings:
        """Return the tightest pruning that achieves ``recall`` on ``n_samples`` sampled queries."""
        sample_queries = _collect_sample(
            filter_valid_vectors(queries), n_samples, seed=1
        )
        ground_truth = (
            find_exact_neighbours(
                self.postings.where(col("copy_no") == 0), sample_queries, k
            )
            .join(self.postings, "vec_id")
            .groupBy("query_id", "vec_id")
            .agg(collect_set("list_no").alias("lists"))
            .collect()
        )
        index_by_id = {
            query_id: i
            for i, query_id in enumerate(sample_queries["vec_id"].to_pylist())
        }
        n_lists = len(self.graph.centroids)
        points = _normalize_queries(sample_queries["embedding"], self.graph)

        beam = 4
        while True:
            beam = min(2 * beam, n_lists)
            nearby = self.graph.search(points, beam)
            ratios = np.full((len(points), n_lists), np.inf)
            ratios[nearby.point, nearby.centroid] = nearby.ratio()
            required_ratios = np.sort(
                [
                    ratios[index_by_id[row.query_id], row.lists].min()
                    for row in ground_truth
                ]
            )
            if not len(required_ratios):
                return PruningSettings(beam, math.inf)
            if np.isfinite(required_ratios).mean() >= (1 + recall) / 2:
                return PruningSettings(
                    beam,
                    float(
                        required_ratios[math.ceil(recall * len(required_ratios)) - 1]
                    ),
                )

    def _probes(self, queries: DataFrame, pruning: PruningSettings) -> DataFrame:
        graph = self.graph

        def find_lists_to_probe(embeddings: pa.Array) -> Nearby:
            nearby = graph.search(_normalize_queries(embeddings, graph), pruning.beam)
            return nearby.where(nearby.ratio() <= pruning.ratio)

        return _assign_to_lists(queries, find_lists_to_probe)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the distinct ``vec_id`` and ``embedding`` of the valid rows."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return (
        vectors.where(is_valid)
        .select(col("vec_id").cast("long"), "embedding")
        .distinct()
    )


def find_exact_neighbours(
    vectors: DataFrame, queries: pa.RecordBatch, k: int
) -> DataFrame:
    """Return the exact top ``k`` for a small batch of queries, in one pass over valid vectors."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (_compute_top_k(batch, queries, k) for batch in batches)

    return _merge_top_k(
        map_batches(
            vectors.select("vec_id", "embedding"), score_batches, _CANDIDATE_SCHEMA
        ),
        k,
    )


def _collect_sample(vectors: DataFrame, n_rows: int, seed: int) -> pa.RecordBatch:
    return pa.concat_batches(
        bounded_sample(vectors, "vec_id", n_rows, seed).toArrow().to_batches()
    )


def _to_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Convert embeddings to a matrix of doubles, truncated or zero-padded to ``dim`` columns."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(dim, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dim]


def _augment_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _normalize_queries(embeddings: pa.Array, graph: CentroidGraph) -> np.ndarray:
    queries = _to_matrix(embeddings, graph.centroids.shape[1] - 1)
    norms = np.linalg.norm(queries, axis=1, keepdims=True)
    return np.column_stack(
        [queries / np.where(norms > 0, norms, 1), np.zeros(len(queries))]
    )


def _assign_to_lists(
    vectors: DataFrame, select_lists: Callable[[pa.Array], Nearby]
) -> DataFrame:
    """Replicate each vector to every selected ``list_no``, with a zero-based ``copy_no``."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _slice_batches(batches):
            nearby = select_lists(block["embedding"])
            lists = to_list_array(
                nearby.centroid, np.bincount(nearby.point, minlength=len(block))
            )
            yield {
                "vec_id": block["vec_id"],
                "embedding": block["embedding"],
                "lists": lists,
            }

    vector_type = vectors.schema["embedding"].dataType.simpleString()
    routed = map_batches(
        vectors,
        route_batches,
        f"vec_id long, embedding {vector_type}, lists array<long>",
    )
    return routed.select(
        posexplode("lists").alias("copy_no", "list_no"), "vec_id", "embedding"
    )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            yield batch.slice(start, _BLOCK_ROWS)


def _search_posting_lists(postings: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Search the probed lists, buffering one part at a time and streaming its queries."""
    # Safe to broadcast: there is one row per list, and at most ``max_lists`` lists.
    part_counts = broadcast(postings.select("list_no", "n_parts").distinct())
    posting_rows = postings.withColumns(
        {"part": pmod(xxhash64("vec_id"), "n_parts"), "is_query": lit(False)}
    )
    query_rows = (
        probes.join(part_counts, "list_no")
        .withColumn("part", explode(sequence(lit(0).cast("long"), col("n_parts") - 1)))
        .withColumn("is_query", lit(True))
    )
    copartitioned = (
        posting_rows.unionByName(query_rows)
        .repartition("list_no", "part")
        .sortWithinPartitions("list_no", "part", "is_query")
        .select(
            xxhash64("list_no", "part").alias("part"), "is_query", "vec_id", "embedding"
        )
    )
    return _merge_top_k(
        map_batches(copartitioned, partial(_search_list_parts, k=k), _CANDIDATE_SCHEMA),
        k,
    )


def _search_list_parts(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[Columns]:
    current_part, buffered = None, []
    for batch in batches:
        parts = batch["part"].to_numpy()
        is_query = batch["is_query"].to_numpy(False)
        for start, end in pairwise(np.union1d(run_bounds(parts), run_bounds(is_query))):
            if parts[start] != current_part:
                current_part, buffered = parts[start], []
            run = batch.slice(start, end - start)
            if not is_query[start]:
                buffered = [pa.concat_batches([*buffered, run])]
            elif buffered:
                yield from (
                    _compute_top_k(buffered[0], queries, k)
                    for queries in _slice_batches([run])
                )


def _compute_top_k(vectors: pa.RecordBatch, queries: pa.RecordBatch, k: int) -> Columns:
    """Return each query's top ``k`` within a batch of vectors.

    Matrix multiplication can round identical vectors differently, so it only selects candidates,
    with a tolerance. These are rescored in a fixed summation order, which makes ties exact.
    """
    dim = int(vectors["embedding"].value_lengths().to_numpy().max())
    query_matrix = _to_matrix(queries["embedding"], dim)
    vector_matrix = _to_matrix(vectors["embedding"], dim)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()

    is_not_self = query_ids[:, None] != vec_ids
    approx_scores = np.where(is_not_self, query_matrix @ vector_matrix.T, -np.inf)
    kth = max(len(vec_ids) - k, 0)
    tolerance = (
        1e-12
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(vector_matrix, axis=1).max()
    )
    cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, vector_idx = np.nonzero(is_not_self & (approx_scores >= cutoff[:, None]))

    scores = np.zeros(len(query_idx))
    for query_column, vector_column in zip(
        query_matrix.T.copy(), vector_matrix.T.copy()
    ):
        scores += query_column[query_idx] * vector_column[vector_idx]
    order = np.lexsort((vec_ids[vector_idx], -scores, query_idx))
    order = order[rank_in_run(query_idx[order]) < k]
    counts = np.bincount(query_idx[order], minlength=len(query_ids))
    return {
        "query_id": query_ids,
        "vec_ids": to_list_array(vec_ids[vector_idx[order]], counts),
        "scores": to_list_array(scores[order], counts),
    }


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    by_query = candidates.repartition("query_id").sortWithinPartitions("query_id")
    return map_batches(by_query, partial(_rank_candidates, k=k), _RANKED_SCHEMA)


def _rank_candidates(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[Columns]:
    """Yield each query's global top ``k``, buffering just ``k`` rows if a query spans batches."""
    buffered = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]

    def to_ranked_columns(
        query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> Columns:
        ranks = rank_in_run(query_ids) + 1
        return {
            "query_id": query_ids,
            "rank": ranks,
            "vec_id": vec_ids,
            "score": scores,
        }

    for batch in batches:
        batch_query_ids = batch["query_id"].to_numpy()
        batch_columns = [
            np.repeat(batch_query_ids, batch["vec_ids"].value_lengths().to_numpy()),
            *(batch[name].flatten().to_numpy() for name in ("vec_ids", "scores")),
        ]
        query_ids, vec_ids, scores = columns = [
            np.concatenate(pair) for pair in zip(buffered, batch_columns)
        ]
        order = np.lexsort((vec_ids, -scores, query_ids))
        order = order[
            np.union1d(run_bounds(query_ids[order]), run_bounds(vec_ids[order]))[:-1]
        ]
        order = order[rank_in_run(query_ids[order]) < k]
        is_last_query = query_ids[order] == batch_query_ids[-1]
        yield to_ranked_columns(*(values[order[~is_last_query]] for values in columns))
        buffered = [values[order[is_last_query]] for values in columns]
    yield to_ranked_columns(*buffered)
