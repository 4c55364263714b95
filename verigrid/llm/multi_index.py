"""Approximate nearest neighbours by cosine similarity, using an inverted multi-index (Babenko and Lempitsky 2012).

Each half of a unit vector is quantised with its own codebook, and the pair of codes identifies its cell.
A query probes cells in order of summed distance to their two centroids until it has `depth` candidates,
which are then reranked exactly. The depth needed for a target recall depends on the data, so it is
calibrated when the index is built.
"""

import heapq
import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verigrid.llm import arrays
from verigrid.llm.corpus import keyed
from verigrid.llm.vectors import is_finite_nonzero_vector, row_norms, to_scaled_matrix
from verigrid.runtime import materialize, spread

# Sample sizes for codebook training and depth calibration. All rows are indexed regardless of sampling.
TRAINING_ROWS = 16_384
CALIBRATION_ROWS = 256

TARGET_RECALL = 0.98
TARGET_CELL_SIZE = 16
MAX_CENTROIDS = 1024

# Approximate maximum number of entries and queries per reranking task.
BLOCK_ENTRIES = 8192
BLOCK_QUERIES = 8192

_QUERY_CHUNK_SIZE = 128
_ROUNDING_TOLERANCE = 1e-12
_SCORES_SCHEMA = "query_key long, query_id long, key long, vec_id long, score double"


class Cells(NamedTuple):
    """The two codebooks and the entry count for each pair of codes."""

    codebooks: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray


class MultiIndex(NamedTuple):
    """An index of equal-dimension vectors. `entries` has `key`, `vec_id`, `vector`, `first_code` and `second_code`."""

    entries: DataFrame
    cells: Cells
    depth: int


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame | Column,
    k: int = 5,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Build and search one index per vector dimension, since cosine similarity is undefined across dimensions.

    Empty input returns no rows.
    """
    results = (
        search(index, queries, k)
        for index in build_indexes(embeddings, k, recall).values()
    )
    return reduce(
        DataFrame.union,
        results,
        _rank_top_k(
            embeddings.sparkSession.createDataFrame([], _SCORES_SCHEMA).limit(0), k
        ),
    )


def build_indexes(
    embeddings: DataFrame,
    k: int = 5,
    recall: float = TARGET_RECALL,
    max_centroids: int = MAX_CENTROIDS,
) -> dict[int, MultiIndex]:
    """Index (`vec_id`, `embedding`) rows by dimension, calibrating the search depth to the target `recall` at `k`.

    Vectors that are null, zero, or contain null or non-finite values are skipped. Rows with null or duplicate
    ids are indexed normally. Each codebook has at most `max_centroids` centroids, so up to `max_centroids**2`
    cell sizes are broadcast to every task. Once that limit is reached, cells grow larger instead.
    """
    vectors = keyed(_filter_valid_vectors(embeddings), "vec_id", "vector")
    return {
        dimension: _index(
            vectors.where(F.size("vector") == dimension),
            n_rows,
            k,
            recall,
            max_centroids,
        )
        for dimension, n_rows in vectors.groupBy(F.size("vector")).count().collect()
    }


def search(index: MultiIndex, queries: DataFrame | Column, k: int = 5) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    `queries` is either a predicate on `vec_id` that selects indexed entries (self-matches are excluded)
    or a DataFrame of `vec_id` and `embedding`. The score is the double-precision cosine similarity of
    the original vectors, with ties broken by the smaller id. Queries with invalid vectors return no rows.
    """
    query_cells = materialize(
        _with_probed_cells(
            _prepare_queries(index, queries), index.cells, max(index.depth, k + 1)
        )
    )
    probes = query_cells.select("*", F.inline("visits")).drop("visits")
    n_probes = np.zeros(len(index.cells.sizes), np.int64)
    probe_counts = probes.groupBy("first_code").count().toArrow()
    n_probes[probe_counts["first_code"].to_numpy()] = probe_counts["count"].to_numpy()

    def rerank(entries: pa.Table, probes: pa.Table) -> pa.Table:
        return _rerank(entries, probes, k)

    # A block pairs one split of a first code's entries with one tile of the queries probing that code. Entries
    # are therefore replicated only once per query tile of their code, and unprobed codes are not read.
    n_splits, n_tiles = (
        F.lit(-(-counts // block_size))[F.col("first_code").cast("int")]
        for counts, block_size in (
            (index.cells.sizes.sum(axis=1), BLOCK_ENTRIES),
            (n_probes, BLOCK_QUERIES),
        )
    )
    entries = index.entries.where(
        F.col("first_code").isin(np.flatnonzero(n_probes).tolist())
    )
    probes = probes.select(
        "*", _hash_salt(n_tiles, "tile"), _explode_salts(n_splits, "split")
    )
    entries = entries.select(
        "*", _hash_salt(n_splits, "split"), _explode_salts(n_tiles, "tile")
    )
    block_keys = ("first_code", "split", "tile")
    blocks = (
        spread(entries, *block_keys)
        .groupBy(*block_keys)
        .cogroup(spread(probes, *block_keys).groupBy(*block_keys))
    )
    return _rank_top_k(blocks.applyInArrow(rerank, _SCORES_SCHEMA), k)


def measure_recall(index: MultiIndex, queries: DataFrame | Column, k: int = 5) -> float:
    """Measure the recall at `k` of `search`, counting entries that tie with a true neighbour as hits.

    The ground truth comes from an exhaustive search that compares every query with every entry, in blocks.
    """
    exhaustive_index = index._replace(depth=int(index.cells.sizes.sum()))
    ground_truth = search(exhaustive_index, queries, k).groupBy("query_id")
    ground_truth = ground_truth.agg(
        F.min("score").alias("least"), F.count("*").alias("n_true")
    )
    results = (
        search(index, queries, k)
        .groupBy("query_id")
        .agg(F.collect_list("score").alias("scores"))
    )
    n_hits = F.size(F.filter("scores", lambda score: score >= F.col("least")))
    recall = (
        ground_truth.join(results, "query_id")
        .agg(F.sum(n_hits) / F.sum("n_true"))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def traverse_cells(
    first: np.ndarray, second: np.ndarray, sizes: list[list[int]], depth: int
) -> list[tuple[int, int]]:
    """Return non-empty cells in ascending order of summed distance until they cover `depth` entries.

    Uses the multi-sequence algorithm, where a heap tracks the frontier of the visited cells.
    """
    rows = np.argsort(first, kind="stable").tolist()
    columns = np.argsort(second, kind="stable").tolist()
    row_distances = first[rows].tolist()
    column_distances = second[columns].tolist()
    heap = [(row_distances[0] + column_distances[0], 0, 0)]
    visited = []
    while heap and depth > 0:
        _, i, j = heapq.heappop(heap)
        if size := sizes[rows[i]][columns[j]]:
            visited.append((rows[i], columns[j]))
            depth -= size
        if j + 1 < len(columns):
            heapq.heappush(heap, (row_distances[i] + column_distances[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (row_distances[i + 1] + column_distances[0], i + 1, 0))
    return visited


def _index(
    vectors: DataFrame, n_rows: int, k: int, recall: float, max_centroids: int
) -> MultiIndex:
    n_centroids = min(max_centroids, math.ceil(math.sqrt(n_rows / TARGET_CELL_SIZE)))
    training_sample = _sample_vectors(
        vectors, n_rows, max(TRAINING_ROWS, TARGET_CELL_SIZE * n_centroids), seed=0
    )
    codebooks = tuple(
        _fit_k_means(subvectors, n_centroids)
        for subvectors in _split_subvectors(to_scaled_matrix(training_sample))
    )
    broadcast_codebooks = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 8 * _QUERY_CHUNK_SIZE):
                chunk = batch.slice(start, 8 * _QUERY_CHUNK_SIZE)
                distances = _compute_centroid_distances(
                    to_scaled_matrix(chunk), broadcast_codebooks.value
                )
                first_codes, second_codes = (
                    pa.array(matrix.argmin(axis=1)) for matrix in distances
                )
                yield chunk.append_column("first_code", first_codes).append_column(
                    "second_code", second_codes
                )

    output_template = vectors.withColumns(
        {name: F.lit(None).cast("long") for name in ("first_code", "second_code")}
    )
    entries = materialize(vectors.mapInArrow(quantise, output_template.schema))
    cell_counts = entries.groupBy("first_code", "second_code").count().toArrow()
    sizes = np.zeros([len(codebook) for codebook in codebooks], np.int64)
    sizes[cell_counts["first_code"], cell_counts["second_code"]] = cell_counts["count"]
    cells = Cells(codebooks, sizes)
    sample_queries = _sample_vectors(entries, n_rows, CALIBRATION_ROWS, seed=1)
    return MultiIndex(
        entries,
        cells,
        _calibrate_search_depth(entries, cells, sample_queries, k, recall),
    )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    valid_rows = embeddings.where(is_finite_nonzero_vector())
    return valid_rows.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")
    )


def _prepare_queries(index: MultiIndex, queries: DataFrame | Column) -> DataFrame:
    if isinstance(queries, Column):
        return index.entries.where(queries).select(
            "key", "vec_id", "vector", F.lit(True).alias("indexed")
        )
    dimension = sum(codebook.shape[1] for codebook in index.cells.codebooks)
    valid_queries = keyed(
        _filter_valid_vectors(queries).where(F.size("vector") == dimension),
        "vec_id",
        "vector",
    )
    return valid_queries.withColumn("indexed", F.lit(False))


def _with_probed_cells(queries: DataFrame, cells: Cells, depth: int) -> DataFrame:
    """Add a `visits` column listing the cells each query probes, as `second_codes` grouped by `first_code`."""
    broadcast_cells = queries.sparkSession.sparkContext.broadcast(tuple(cells))

    def probe_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = broadcast_cells.value[0]
        sizes = broadcast_cells.value[1].tolist()
        for batch in batches:
            for start in range(0, len(batch), _QUERY_CHUNK_SIZE):
                chunk = batch.slice(start, _QUERY_CHUNK_SIZE)
                distances = _compute_centroid_distances(
                    to_scaled_matrix(chunk), codebooks
                )
                probed_cells = [
                    np.array(traverse_cells(*query_distances, sizes, depth))
                    for query_distances in zip(*distances)
                ]
                query_indices = np.repeat(
                    np.arange(len(probed_cells)), list(map(len, probed_cells))
                )
                first_codes, second_codes = np.concatenate(
                    [pairs[np.argsort(pairs[:, 0])] for pairs in probed_cells]
                ).T
                run_offsets = arrays.run_offsets(query_indices, first_codes)
                codes = [
                    pa.array(first_codes[run_offsets[:-1]]),
                    arrays.to_binary_array(second_codes.astype(np.uint16), run_offsets),
                ]
                code_groups = pa.StructArray.from_arrays(
                    codes, ["first_code", "second_codes"]
                )
                query_offsets = np.searchsorted(
                    query_indices[run_offsets[:-1]], np.arange(len(chunk) + 1)
                )
                yield chunk.append_column(
                    "visits", arrays.to_list_array(code_groups, query_offsets)
                )

    typed_null = F.lit(None).cast("array<struct<first_code long, second_codes binary>>")
    return spread(queries, "key").mapInArrow(
        probe_cells, queries.withColumn("visits", typed_null).schema
    )


def _sample_vectors(vectors: DataFrame, n_rows: int, size: int, seed: int) -> pa.Table:
    sample_hash = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 12)
    return (
        vectors.where(sample_hash < 2**52 * (1.25 * size + 64) / n_rows)
        .orderBy(sample_hash, "key")
        .limit(size)
        .toArrow()
    )


def _hash_salt(count: Column | int, name: str) -> Column:
    return F.pmod(F.xxhash64("key", F.lit(name)), count).alias(name)


def _explode_salts(count: Column | int, name: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count).cast("long") - 1)).alias(name)


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_key").orderBy(F.desc("score"), "key")
    )
    top_k = scores.withColumn("rank", rank).where(F.col("rank") <= k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _calibrate_search_depth(
    entries: DataFrame, cells: Cells, sample_queries: pa.Table, k: int, recall: float
) -> int:
    """Return the search depth at which `sample_queries` reach the target `recall`.

    The brute-force search uses each query's row index and each entry's flattened cell index as their ids.
    """
    probes = sample_queries.select(["key", "vector"]).append_column(
        "indexed", pa.repeat(True, len(sample_queries))
    )
    probes = probes.append_column("vec_id", pa.array(np.arange(len(sample_queries))))
    all_codes = np.arange(cells.sizes.shape[1], dtype=np.uint16).tobytes()
    probes = probes.append_column(
        "second_codes", pa.repeat(all_codes, len(sample_queries))
    )
    broadcast_probes = entries.sparkSession.sparkContext.broadcast(probes)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(pa.table(batch), broadcast_probes.value, k).to_batches()

    cell_entries = entries.withColumn(
        "vec_id", F.col("first_code") * cells.sizes.shape[1] + F.col("second_code")
    )
    ground_truth = _rank_top_k(
        cell_entries.mapInArrow(brute_force_search, _SCORES_SCHEMA), k
    ).toArrow()
    first_distances, second_distances = _compute_centroid_distances(
        to_scaled_matrix(sample_queries), cells.codebooks
    )
    depths = [0]
    for query_idx, cell_idx in zip(
        ground_truth["query_id"].to_pylist(), ground_truth["vec_id"].to_pylist()
    ):
        distances = np.add.outer(
            first_distances[query_idx], second_distances[query_idx]
        )
        depths.append(
            cells.sizes[distances <= distances.flat[cell_idx]].sum()
            - cells.sizes.flat[cell_idx]
            + 1
        )
    return int(np.quantile(depths, recall, method="higher"))


def _rerank(entries: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return the `k` nearest entries within each probe's `second_codes`, using `_SCORES_SCHEMA`."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(entries) and len(probes):
        entries = _drop_excess_duplicates(
            entries.sort_by([("second_code", "ascending"), ("key", "ascending")]), k
        )
        vectors = to_scaled_matrix(entries)
        keys = entries["key"].to_numpy()
        codes = entries["second_code"].to_numpy()
        for start in range(0, len(probes), _QUERY_CHUNK_SIZE):
            query_idx, entry_idx, scores = _find_nearest_entries(
                probes.slice(start, _QUERY_CHUNK_SIZE), vectors, keys, codes, k
            )
            results.append((start + query_idx, entry_idx, scores))
    query_idx, entry_idx, scores = map(np.concatenate, zip(*results))
    ids = [
        table[name].take(rows)
        for table, rows in ((probes, query_idx), (entries, entry_idx))
        for name in ("key", "vec_id")
    ]
    return pa.table([*ids, scores], ["query_key", "query_id", "key", "vec_id", "score"])


def _drop_excess_duplicates(entries: pa.Table, k: int) -> pa.Table:
    """Keep the first `k + 1` copies of each vector: only `k` can be returned, and one may be a self-match."""
    vectors = to_scaled_matrix(entries)
    vector_bytes = arrays.to_binary_array(
        vectors.ravel(), np.arange(len(vectors) + 1) * vectors.shape[1]
    )
    group_ids = vector_bytes.dictionary_encode().indices.to_numpy()
    order = np.argsort(group_ids, kind="stable")
    offsets = arrays.run_offsets(group_ids[order])
    return entries.take(
        np.sort(
            order[
                np.arange(len(order)) - offsets[arrays.offsets_to_row_indices(offsets)]
                <= k
            ]
        )
    )


def _find_nearest_entries(
    probes: pa.Table, vectors: np.ndarray, keys: np.ndarray, codes: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the probe indices, entry indices and cosine similarities of each probe's top `k` matches.

    Matrix products select candidates from each cell. Their floating-point rounding varies by position,
    so candidates are rescored pairwise to give identical vectors identical scores.
    """
    queries, (probed_codes, offsets) = to_scaled_matrix(probes), arrays.flat(
        probes["second_codes"], np.uint16
    )
    query_norms = row_norms(queries)
    entry_norms = row_norms(vectors)
    probe_rows = arrays.offsets_to_row_indices(offsets)
    cosines = np.full((len(queries), len(vectors)), -np.inf)
    cell_offsets = arrays.run_offsets(codes)
    for start, end in zip(cell_offsets[:-1], cell_offsets[1:]):
        rows = probe_rows[probed_codes == codes[start]]
        cosines[rows, start:end] = (
            queries[rows]
            @ vectors[start:end].T
            / np.outer(query_norms[rows], entry_norms[start:end])
        )
    cosines[
        (probes["key"].to_numpy()[:, None] == keys)
        & probes["indexed"].to_numpy()[:, None]
    ] = -np.inf
    kth = max(0, len(vectors) - k)
    query_idx, entry_idx = np.nonzero(
        cosines
        >= np.partition(cosines, kth)[:, kth, None].clip(-2) - _ROUNDING_TOLERANCE
    )
    scores = np.zeros(len(query_idx))
    for chunk in np.array_split(np.arange(len(query_idx)), len(query_idx) // 4096 + 1):
        dot_products = (queries[query_idx[chunk]] * vectors[entry_idx[chunk]]).sum(
            axis=1
        )
        scores[chunk] = dot_products / (
            query_norms[query_idx[chunk]] * entry_norms[entry_idx[chunk]]
        )
    order = np.lexsort((keys[entry_idx], -scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_k], entry_idx[top_k], scores[top_k]


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors / row_norms(vectors)[:, None], 2, axis=1)


def _compute_centroid_distances(
    vectors: np.ndarray, codebooks: tuple[np.ndarray, ...]
) -> list[np.ndarray]:
    return [
        _squared_distances(subvectors, codebook)
        for subvectors, codebook in zip(_split_subvectors(vectors), codebooks)
    ]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _fit_k_means(
    points: np.ndarray, n_centroids: int, n_iterations: int = 20
) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ initialisation, which avoids wasting centroids on dense clusters."""
    rng = np.random.default_rng(0)
    centroids = points[:1]
    min_distances = ((points - points[0]) ** 2).sum(axis=1)
    while len(centroids) < n_centroids and min_distances.any():
        centroids = np.vstack(
            [
                centroids,
                points[rng.choice(len(points), p=min_distances / min_distances.sum())],
            ]
        )
        min_distances = np.minimum(
            min_distances, ((points - centroids[-1]) ** 2).sum(axis=1)
        )
    for _ in range(n_iterations):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(counts > 0, sums / counts.clip(1), centroids)
    return centroids
