"""Cluster near-duplicate embeddings using `cross_polytope` LSH buckets and exact cosine similarity.

Two vectors are a candidate pair if the one with the larger key probes a home bucket of the other. Candidates are
prefiltered on short sketches, and only entries with a close sketch are joined to their vectors for verification. Pairs
are never materialized as rows: a task returns, for each vector, a link count and one edge that preserves connectivity.

Identical vectors are deduplicated into one weighted vector. An oversized bucket is split into tiles, and vectors that
fit in a cone of half the threshold angle form a clique, whose links are guaranteed and are counted without comparison.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from verigrid.llm import arrays
from verigrid.llm.corpus import keyed
from verigrid.llm.cross_polytope import (
    MAX_PROBES,
    Tables,
    padded_width,
    max_sketch_distance,
)
from verigrid.llm.vectors import is_finite_nonzero_vector, row_norms, to_scaled_matrix
from verigrid.operators.arrow import sum_arrays_by_key
from verigrid.operators.components import local_connected_components, with_components
from verigrid.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    releasing_stages,
    spread,
)

COSINE_THRESHOLD = 0.98
TARGET_RECALL = 0.9999

# A bucket with more entries than this is oversized, and is split into tiles of about this size.
TILE_ENTRIES = 512

_N_SALTS = 1024
_CHUNK_SIZE = 1 << 17
_ROUNDING_TOLERANCE = 1e-9
_LINKS_SCHEMA = "key long, n_found long, linked_to long"


@releasing_stages
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    within: str | None = "label",
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row of `vec_id` and `embedding`.

    Rows are linked if they match on the `within` column, if given, and their double-precision cosine similarity is at
    least `threshold`. There are no false positives, and a link exactly at the threshold is found with probability
    `recall` at any scale. `component_id` is the smallest id in the connected component, and only that row is `kept`.

    A row has no links if its `within` value is null, or its vector is null, is zero or contains a null or non-finite
    value. Vectors of different lengths are never linked. Null ids sort last, and among rows with duplicate ids one is
    treated as the first. Empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    label = F.col(within).cast("string") if within else F.lit("")
    vector = F.when(label.isNotNull() & is_finite_nonzero_vector(), F.col("embedding"))
    rows_df = embeddings.select(
        F.col("vec_id").cast("long"), label.alias("label"), vector.alias("vector")
    )
    digest = F.unhex(F.md5(F.concat(F.col("vector").cast("string"), "label")))
    rows_df = keyed(rows_df, "vec_id", "vector").withColumns(
        {"digest": digest, "salt": F.pmod(F.xxhash64("key"), _N_SALTS)}
    )
    rows_df = materialize(rows_df)

    deduplicated = rows_df.where(F.isnotnull("digest")).groupBy("digest", "label")
    deduplicated = deduplicated.agg(
        F.min("key").alias("key"),
        F.count("*").alias("weight"),
        F.first("vector").alias("vector"),
    )
    vectors_df = materialize(
        _with_lsh_hashes(deduplicated, _plan_hash_tables(rows_df, threshold, recall))
    )
    links_df = materialize(_find_links(vectors_df, threshold))

    link_counts_df = links_df.groupBy("key").agg(F.sum("n_found").alias("n_found"))
    linked_df = vectors_df.select("key", "digest", "weight").join(
        link_counts_df, "key", "left"
    )
    linked_df = linked_df.withColumn(
        "n_links", F.zeroifnull("n_found") + F.col("weight") - 1
    ).where("n_links > 0")
    linked_df = with_components(
        linked_df,
        "key",
        links_df.where("key <> linked_to").selectExpr("key AS a", "linked_to AS b"),
    )
    component_ids = rows_df.selectExpr("key AS component", "vec_id AS component_id")
    component_ids = materialize_with_count(
        component_ids.join(
            linked_df.select("component").distinct(), "component", "left_semi"
        )
    )
    linked_df = linked_df.drop("key", "weight", "n_found").join(
        broadcast_if_small(*component_ids), "component"
    )
    # A vector can have a very large number of exact duplicates, so salt the join key to avoid skew.
    salted_results = materialize_with_count(
        rows_df.select("digest", "salt").distinct().join(linked_df, "digest")
    )
    result_df = rows_df.withColumn("digest", F.coalesce("digest", F.lit(b""))).join(
        broadcast_if_small(*salted_results), ["digest", "salt"], "left"
    )
    return result_df.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component", "key") == F.col("key")).alias("kept"),
    )


def _plan_hash_tables(
    df: DataFrame, threshold: float, recall: float
) -> dict[int, Tables]:
    """Plan LSH tables for each padded width, sized for its largest label. Widths are powers of two, so there are few."""
    bits = F.length(F.bin(F.size("vector") - 1)).alias("bits")
    sizes_df = (
        df.where(F.isnotnull("digest"))
        .groupBy(bits, "label")
        .count()
        .groupBy("bits")
        .max("count")
    )
    max_size_by_width = {
        padded_width(1 << bits): size
        for bits, size in sorted(sizes_df.collect(), key=lambda row: row[1])
    }
    return {
        width: Tables.planned(width, size, threshold, recall)
        for width, size in max_size_by_width.items()
    }


def _with_lsh_hashes(
    vectors_df: DataFrame, tables_by_width: Mapping[int, Tables]
) -> DataFrame:
    """Add each vector's `sketch` and `probes`, with buckets namespaced by label and vector length."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                length_batch = batch.filter(lengths == length)
                tables = tables_by_width[padded_width(length)]
                for start in range(
                    0, len(length_batch), step := -(-_CHUNK_SIZE // tables.width)
                ):
                    yield with_hashes(length_batch.slice(start, step), tables)

    def with_hashes(batch: pa.RecordBatch, tables: Tables) -> pa.RecordBatch:
        vectors = to_scaled_matrix(batch)
        row_bounds = np.arange(len(batch) + 1)
        unit_vectors = vectors / row_norms(vectors)[:, None]
        sketches = tables.sketches(unit_vectors)
        probes = (
            tables.probes(unit_vectors).reshape(len(batch), -1).view(np.int64)
            ^ batch["space"].to_numpy()[:, None]
        )
        batch = batch.append_column(
            "sketch",
            arrays.to_binary_array(sketches.ravel(), row_bounds * sketches.shape[1]),
        )
        return batch.append_column(
            "probes", arrays.to_list_array(probes.ravel(), row_bounds * probes.shape[1])
        )

    vectors_df = vectors_df.withColumn("space", F.xxhash64("label", F.size("vector")))
    hash_schema = StructType.fromDDL("sketch binary, probes array<long>")
    return vectors_df.mapInArrow(
        hash_vectors, StructType([*vectors_df.schema, *hash_schema])
    ).drop("space")


def _find_links(vectors_df: DataFrame, threshold: float) -> DataFrame:
    """Return links as `_LINKS_SCHEMA` rows. A key's `n_found` values sum to the weight of all other vectors linked to it."""
    is_home = F.col("place") % MAX_PROBES == 0
    entries_df = vectors_df.select(
        "key", "sketch", "probes", F.posexplode("probes").alias("place", "bucket")
    )
    entries_df = entries_df.where(
        is_home | F.expr(f"bucket <> probes[place - place % {MAX_PROBES}]")
    )
    entries_df = entries_df.select("bucket", "key", is_home.alias("home"), "sketch")
    pivot = F.min_by("key", F.when(F.col("home"), F.xxhash64("key"))).alias("pivot")
    oversized_df = (
        entries_df.groupBy("bucket")
        .agg(F.count("*").alias("size"), pivot)
        .where(F.col("size") > TILE_ENTRIES)
    )
    oversized_df, n_oversized = materialize_with_count(oversized_df)
    entries_df = entries_df.join(
        broadcast_if_small(oversized_df, n_oversized), "bucket", "left"
    )

    candidates_df = _filter_by_sketch(entries_df.where(F.isnull("size")), threshold)
    candidates_df = candidates_df.withColumns(
        {"meeting": F.col("bucket"), "side": F.lit(None).cast("boolean")}
    )
    if not n_oversized:
        return _verified(
            candidates_df,
            vectors_df.withColumn("clique", F.lit(None).cast("long")),
            threshold,
        )
    oversized_entries_df = materialize(
        entries_df.where(F.isnotnull("pivot")).select("bucket", "key", "pivot")
    )
    cliques_df, n_members = materialize_with_count(
        _find_cliques(oversized_entries_df, vectors_df, threshold)
    )
    members_df = broadcast_if_small(cliques_df.select("key", "clique"), n_members)
    candidates_df = candidates_df.unionByName(
        _assign_tile_pairs(oversized_entries_df.join(members_df, "key", "left"))
    )
    clique_links_df = cliques_df.select(
        "key", "n_found", F.col("first").alias("linked_to")
    )
    return _verified(
        candidates_df, vectors_df.join(members_df, "key", "left"), threshold
    ).unionByName(clique_links_df)


def _filter_by_sketch(entries_df: DataFrame, threshold: float) -> DataFrame:
    """Return the `bucket` and `key` of entries in a candidate pair whose sketches are close in Hamming distance."""
    max_distance = max_sketch_distance(threshold)

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.align_batches_to_groups(batches, "bucket"):
            sketches = (
                arrays.flat(batch["sketch"], np.uint64)[0].reshape(len(batch), -1).T
            )
            is_home = np.asarray(batch["home"])
            bucket_offsets = arrays.run_offsets(batch["bucket"].to_numpy())
            home_indices = np.flatnonzero(is_home)
            n_homes_before = arrays.lengths_to_offsets(is_home)
            first_home = n_homes_before[
                bucket_offsets[arrays.offsets_to_row_indices(bucket_offsets)]
            ]
            n_candidates = n_homes_before[:-1] - first_home
            has_close_pair = np.zeros(len(batch), bool)
            for start, end in arrays.split_by_weight(n_candidates, _CHUNK_SIZE):
                later = np.repeat(np.arange(start, end), n_candidates[start:end])
                earlier = home_indices[
                    arrays.ranges(first_home[start:end], n_candidates[start:end])
                ]
                is_close = (
                    sum(
                        np.bitwise_count(bits[later] ^ bits[earlier])
                        for bits in sketches
                    )
                    <= max_distance
                )
                has_close_pair[later[is_close]] = has_close_pair[earlier[is_close]] = (
                    True
                )
            yield batch.select(["bucket", "key"]).filter(has_close_pair)

    sorted_df = spread(
        entries_df.select("bucket", "key", "home", "sketch"), "bucket"
    ).sortWithinPartitions("bucket", "key")
    return sorted_df.mapInArrow(filter_partition, "bucket long, key long")


def _find_cliques(
    entries_df: DataFrame, vectors_df: DataFrame, threshold: float
) -> DataFrame:
    """Return each clique member's `key`, `clique`, the clique's `first` member, and `n_found`, the others' total weight.

    Each oversized bucket samples a pivot. A vector is assigned to the linked pivot with the lowest hash, so a dense
    cluster agrees on one. Vectors within half the threshold angle of their centroid are within the full angle of each other.
    """
    (max_dim,) = vectors_df.agg(F.max(F.size("vector"))).first()

    def prepare_clique_lookup(df: DataFrame) -> DataFrame:
        materialized_df, n_rows = materialize_with_count(df)
        return broadcast_if_small(materialized_df, n_rows * -(-max_dim // 4))

    pivot_sets_df = entries_df.groupBy("key").agg(
        F.collect_set("pivot").alias("pivots")
    )
    normalized_df = materialize(
        pivot_sets_df.join(vectors_df, "key").select(
            "key", "weight", "pivots", _l2_normalize("vector").alias("unit")
        )
    )
    pivots_df = normalized_df.where(
        F.array_contains("pivots", F.col("key"))
    ).selectExpr("key AS clique", "unit AS centre")
    candidates_df = normalized_df.withColumn("clique", F.explode("pivots")).join(
        prepare_clique_lookup(pivots_df), "clique"
    )
    assignments = candidates_df.where(_cosine_to_centre() >= threshold).groupBy("key")
    assignments = assignments.agg(
        F.min_by("clique", F.xxhash64("clique")).alias("clique")
    )
    assigned_df = materialize(normalized_df.drop("pivots").join(assignments, "key"))

    centroids_df = sum_arrays_by_key(assigned_df, ["clique"], "unit").select(
        "clique", _l2_normalize("unit").alias("centre")
    )
    is_in_cone = (
        _cosine_to_centre() >= math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    )
    members_df = assigned_df.join(prepare_clique_lookup(centroids_df), "clique").where(
        is_in_cone
    )
    clique_stats_df = members_df.groupBy("clique").agg(
        F.sum("weight").alias("total"), F.min("key").alias("first")
    )
    return members_df.join(prepare_clique_lookup(clique_stats_df), "clique").selectExpr(
        "key", "clique", "first", "total - weight AS n_found"
    )


def _assign_tile_pairs(entries_df: DataFrame) -> DataFrame:
    """Replicate each entry of an oversized bucket to every tile pair (`meeting`) that can yield new links for it.

    A large clique gets its own section of the bucket, whose tiles need not be compared with each other. `side`
    distinguishes the two tiles of a pair, and is null when a tile is paired with itself.
    """
    large_cliques_df = (
        entries_df.groupBy("bucket", "clique")
        .count()
        .where(F.col("count") > TILE_ENTRIES // 4)
    )
    large_cliques_df = broadcast_if_small(
        *materialize_with_count(
            large_cliques_df.selectExpr("bucket", "clique", "clique AS section")
        )
    )
    entries_df = entries_df.join(large_cliques_df, ["bucket", "clique"], "left")
    sections = entries_df.groupBy("bucket", F.struct("section").alias("own"))
    sections = materialize(
        sections.agg(F.ceil(F.count("*") / TILE_ENTRIES).alias("n_tiles"))
    )
    section_pairs_df = sections.join(
        sections.toDF("bucket", "other", "n_others"), "bucket"
    )
    section_pairs_df = broadcast_if_small(
        *materialize_with_count(
            section_pairs_df.where("own <> other OR own.section IS NULL")
        )
    )

    candidates_df = entries_df.withColumn("own", F.struct("section")).join(
        section_pairs_df, ["bucket", "own"]
    )
    candidates_df = candidates_df.withColumn(
        "other_tile", F.expr("explode(sequence(0, n_others - 1))")
    )
    tile_id = F.xxhash64(
        F.isnull("own.section"),
        "own",
        F.pmod(F.xxhash64("key", "bucket"), F.col("n_tiles")),
    )
    other_tile_id = F.xxhash64(F.isnull("other.section"), "other", "other_tile")
    tile_pair_id = F.xxhash64(
        "bucket", F.least(tile_id, other_tile_id), F.greatest(tile_id, other_tile_id)
    ).alias("meeting")
    return candidates_df.select(
        "bucket",
        "key",
        tile_pair_id,
        F.when(tile_id != other_tile_id, tile_id < other_tile_id).alias("side"),
    )


def _verified(
    candidates_df: DataFrame, vectors_df: DataFrame, threshold: float
) -> DataFrame:
    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.align_batches_to_groups(batches, "meeting"):
            namespace_keys = (
                batch["label"].dictionary_encode().indices,
                batch["vector"].value_lengths(),
            )
            offsets = arrays.run_offsets(
                *(
                    column.to_numpy()
                    for column in (batch["meeting"], batch["bucket"], *namespace_keys)
                )
            )
            links = [
                _find_tile_pair_links(batch[start:end], threshold)
                for start, end in zip(offsets[:-1], offsets[1:])
            ]
            yield pa.record_batch(
                list(np.hstack(links)), ["key", "n_found", "linked_to"]
            )

    joined_df = candidates_df.join(
        vectors_df.select("key", "weight", "clique", "label", "vector", "probes").hint(
            "merge"
        ),
        "key",
    )
    sorted_df = spread(joined_df, "meeting").sortWithinPartitions(
        "meeting", "bucket", "label", F.size("vector"), "key"
    )
    return sorted_df.mapInArrow(verify_partition, _LINKS_SCHEMA)


def _find_tile_pair_links(tile_pair: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Return the `_LINKS_SCHEMA` columns for one tile pair. A link counts only in the first table where its vectors collide."""
    vectors = to_scaled_matrix(tile_pair)
    keys = tile_pair["key"].to_numpy()
    weights = tile_pair["weight"].to_numpy()
    norms = row_norms(vectors)
    later, earlier = np.nonzero(
        np.tril(vectors @ vectors.T / np.outer(norms, norms) >= threshold, -1)
    )
    for name in ("clique", "side"):
        codes = tile_pair[name].dictionary_encode().indices.fill_null(-1).to_numpy()
        is_new = (codes[later] != codes[earlier]) | (codes[later] < 0)
        later, earlier = later[is_new], earlier[is_new]

    probes = (
        pc.list_flatten(tile_pair["probes"])
        .to_numpy()
        .reshape(len(tile_pair), -1, MAX_PROBES)
    )
    is_first_collision = np.zeros(len(later), bool)
    pending = np.arange(len(later))
    for table_probes in probes.swapaxes(0, 1):
        home_buckets = table_probes[earlier[pending], :1]
        collides = (table_probes[later[pending]] == home_buckets).any(axis=1)
        is_first_collision[pending[collides]] = (
            home_buckets[collides, 0] == tile_pair["bucket"][0].as_py()
        )
        if not len(pending := pending[~collides]):
            break
    later = later[is_first_collision]
    earlier = earlier[is_first_collision]
    n_found = np.zeros(len(keys), np.int64)
    np.add.at(n_found, np.r_[later, earlier], weights[np.r_[earlier, later]])
    return np.stack(
        [keys, n_found, keys[local_connected_components(len(keys), later, earlier)]]
    )[:, n_found > 0]


def _l2_normalize(col_name: str) -> Column:
    """Normalize a vector to unit length, first scaling by its largest absolute value to avoid overflow and underflow."""

    def divide(vector: Column, divisor: Column) -> Column:
        return F.transform(
            F.array(divisor), lambda scalar: F.transform(vector, lambda x: x / scalar)
        )[0]

    scaled = divide(
        F.col(col_name), F.array_max(F.transform(col_name, lambda x: F.abs(x)))
    )
    return divide(
        scaled, F.sqrt(F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x))
    )


def _cosine_to_centre() -> Column:
    return F.expr(
        "aggregate(zip_with(unit, centre, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    )
