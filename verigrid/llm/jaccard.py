"""Near-duplicate detection using an exact Jaccard join on word shingles with multiple global orderings.

Two similar sets share a prefix token under any global token ordering, so a pair is a candidate only
if it passes the prefix filter under several orderings (Rong et al. 2013). The first ordering puts
rare shingles first and drives the equi-join, with the positional filter of Xiao et al. (2008). The
others are seeded hashes, applied as additional prefix filters before a pair's sets are compared.

Shingles are stored as 64-bit hashes. Shingles unique to one document sort first in every ordering
and cannot appear in an intersection, so they are counted but never stored.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verigrid.llm import arrays, postings
from verigrid.llm.corpus import (
    alias_passthrough_columns,
    keyed,
    compute_num_partitions,
    restore_columns,
    to_utf8_bytes,
)
from verigrid.operators.components import connected_components, with_component_labels
from verigrid.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    releasing_stages,
)

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
N_TOKEN_ORDERINGS = 3

# Approximate number of documents per tile when splitting a token's posting list.
TILE_DOCUMENTS = 256

# Approximate number of pairs evaluated per unresolved posting in one iteration.
PAIRS_PER_POSTING = 256

_WHITESPACE = b" \t\n\v\f\r"


class JaccardJoinResult(NamedTuple):
    """`members` has each row's `doc_id`, `n_shingles` and `class_id` (the smallest id with the same shingle set).

    `pairs` has one row per pair of similar classes: `class_a`, `class_b`, `n_common` and `jaccard`.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_join(
    docs: DataFrame,
    n_words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    n_orders: int = N_TOKEN_ORDERINGS,
) -> JaccardJoinResult:
    """Find all similar pairs of distinct shingle sets, using the matching rules of `near_duplicate_groups`.

    Identical sets form one class, but n distinct near-duplicates can produce n^2 / 2 pairs. To deduplicate,
    use `near_duplicate_groups`, which avoids generating most of those pairs.
    """
    digests, classes, sets = _prepare_shingle_sets(
        keyed(docs.select("doc_id", "text")), n_words, percent
    )
    postings_df = _build_prefix_postings(sets, percent)
    # The smaller set of a matching pair always has reach >= size.
    pairs = _verified(
        _generate_candidate_pairs(postings_df.where("reach >= size"), postings_df),
        sets,
        percent,
        n_orders,
        every_link=True,
    )
    for side in "ab":
        pairs = pairs.join(
            classes.selectExpr(
                f"key AS {side}", f"doc_id AS class_{side}", f"size AS n_{side}"
            ),
            side,
        )
    members = digests.join(
        classes.select("digest", F.col("doc_id").alias("class_id")), "digest", "left"
    )
    return JaccardJoinResult(
        members.selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(class_id, doc_id) AS class_id"
        ),
        pairs.selectExpr(
            "class_a",
            "class_b",
            "n_common",
            "n_common / (n_a + n_b - n_common) AS jaccard",
        ),
    )


@releasing_stages
def near_duplicate_groups(
    docs: DataFrame,
    n_words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    n_orders: int = N_TOKEN_ORDERINGS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component).

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text's shingle set contains its
    distinct sequences of `n_words` words, or a single shingle if the text is shorter. Two texts match if
    their Jaccard similarity is at least `percent` percent. Null texts and texts without words never match.
    Rows that share an id are separate documents; a group with only null ids has a null `component_id`.
    Empty input returns no rows.
    """
    members = _assign_groups(
        keyed(docs.select("doc_id", "text")), n_words, percent, n_orders
    )
    return members.select("doc_id", F.col("size").alias("n_shingles"), "component_id")


@releasing_stages
def drop_near_duplicates(
    docs: DataFrame,
    n_words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    n_orders: int = N_TOKEN_ORDERINGS,
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each group found by `near_duplicate_groups`."""
    rows = keyed(alias_passthrough_columns(docs))
    duplicate_keys = materialize(
        _assign_groups(rows, n_words, percent, n_orders)
        .where("key <> component")
        .select("key")
    )
    return restore_columns(rows.join(duplicate_keys, "key", "left_anti"), docs)


@releasing_stages
def drop_former_near_duplicates(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Deduplicate `docs` by the `near_duplicate_groups` of their `originals`, keeping the smallest id per group.

    Line deduplication strips the shared content from a near-duplicate, so the remainder no longer matches. A row maps
    to an original that has the same id and contains all its lines. Unmatched rows, including null ids, are kept.
    """
    rows = keyed(alias_passthrough_columns(docs))
    original_rows = keyed(originals.select("doc_id", "text"))
    members = materialize(
        _assign_groups(
            original_rows, SHINGLE_WORDS, MIN_SIMILARITY_PERCENT, N_TOKEN_ORDERINGS
        ).where("key <> component")
    )
    members = members.select("key", "component").union(
        members.select("component", "component").distinct()
    )
    members = original_rows.join(
        broadcast_if_small(*materialize_with_count(members)), "key"
    )

    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    original_rows = materialize(
        members.select("doc_id", "component", line_hashes.alias("former_lines"))
    )
    matched = rows.select("key", "doc_id", line_hashes.alias("lines")).join(
        original_rows.hint("merge"), "doc_id"
    )
    matched = materialize(
        matched.where("size(array_except(lines, former_lines)) = 0").select(
            "key", "component"
        )
    )
    representatives = matched.groupBy("component").agg(F.min("key").alias("key"))
    duplicates_with_count = materialize_with_count(
        matched.join(representatives, ["key", "component"], "left_anti").select("key")
    )
    return restore_columns(
        rows.join(broadcast_if_small(*duplicates_with_count), "key", "left_anti"), docs
    )


def _prepare_shingle_sets(
    rows: DataFrame, n_words: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row set digests, the first row of each class of identical sets, and their shared shingle sets."""
    if n_words < 1 or not 0 < percent <= 100:
        raise ValueError("n_words must be positive, and percent from 1 to 100")
    texts = rows.select(
        "key", F.col("doc_id").cast("long").alias("doc_id"), to_utf8_bytes()
    )
    digests, metrics = materialize_with_metrics(
        _compute_set_digests(texts, n_words), n_shingles=F.sum("size")
    )

    # Deduplicate identical sets so that each enters the join only once.
    classes = digests.where("size > 0").groupBy("digest", "size")
    classes = materialize(
        classes.agg(F.min("key").alias("key"), F.min("doc_id").alias("doc_id"))
    )
    return (
        digests,
        classes,
        materialize(
            _build_shared_shingle_sets(
                texts, classes, metrics["n_shingles"] or 0, n_words, percent
            )
        ),
    )


def _assign_groups(
    rows: DataFrame, n_words: int, percent: int, n_orders: int
) -> DataFrame:
    """Return each row's `key`, `doc_id` and `size`, with the key (`component`) and id of its group's first row."""
    digests, classes, sets = _prepare_shingle_sets(rows, n_words, percent)
    labelled = with_component_labels(
        classes.select("key", "digest"),
        "key",
        _label_components(sets, percent, n_orders),
    )
    representatives = classes.select(
        F.col("key").alias("component"), F.col("doc_id").alias("component_id")
    )
    labelled = materialize(labelled.drop("key").join(representatives, "component"))
    component_columns = {
        "component": F.coalesce("component", "key"),
        "component_id": F.coalesce("component_id", "doc_id"),
    }
    return digests.join(labelled, "digest", "left").withColumns(component_columns)


def _compute_shingle_sets(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, with their row indices."""
    words = arrays.split_words(*arrays.flat(texts), _WHITESPACE)
    encoded = words.values.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that a short text still produces one full shingle.
    word_counts = np.diff(words.offsets)
    starts = arrays.lengths_to_offsets(word_counts + n_words)
    padded = np.zeros(starts[-1] + n_words, np.uint64)
    padded[arrays.ranges(starts[:-1], word_counts)] = hashes[encoded.indices.to_numpy()]
    shingles = padded[: starts[-1]]
    for position in range(1, n_words):
        shingles = arrays.mix64(shingles) + padded[position : starts[-1] + position]
    n_shingles = np.maximum(word_counts - n_words + 1, word_counts > 0)
    shingles = shingles[arrays.ranges(starts[:-1], n_shingles)].view(np.int64)
    offsets = arrays.lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    row_indices = arrays.offsets_to_row_indices(offsets)
    first_occurrences = arrays.run_starts(row_indices, shingles)
    return shingles[first_occurrences], row_indices[first_occurrences]


def _compute_set_digests(texts: DataFrame, n_words: int) -> DataFrame:
    """Compute the `size` and 128-bit `digest` of each text's shingle set."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            shingles, row_indices = _compute_shingle_sets(batch["text"], n_words)
            offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
            digests = [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, offsets[1:-1])
            ]
            columns = [
                batch["key"],
                batch["doc_id"],
                np.diff(offsets),
                pa.array(digests),
            ]
            yield pa.record_batch(columns, ["key", "doc_id", "size", "digest"])

    return texts.mapInArrow(
        hash_batches, "key long, doc_id long, size long, digest binary"
    )


def _build_shared_shingle_sets(
    texts: DataFrame, classes: DataFrame, n_shingles: int, n_words: int, percent: int
) -> DataFrame:
    """Return the classes that share enough shingles with other classes to possibly match.

    Each row includes the `shared` shingles, rarest first, and the frequencies (`counts`) of those in its `prefix`.
    """

    def build_sorted_sets(block: pa.Table, shared_postings: pa.Table) -> pa.Table:
        block = block.sort_by("key")
        keys = block["key"].to_numpy()
        sizes = block["size"].to_numpy()
        shingles, doc_keys, counts = postings.unpack_postings(shared_postings)
        in_block = np.isin(doc_keys, keys)
        shingles = shingles[in_block]
        row_indices = np.searchsorted(keys, doc_keys[in_block])
        counts = counts[in_block]
        n_shared = np.bincount(row_indices, minlength=len(keys))
        n_prefix = _prefix_length(n_shared, sizes, percent)
        can_match = n_prefix > 0
        order = np.flatnonzero(can_match[row_indices])
        order = order[np.lexsort((shingles[order], counts[order], row_indices[order]))]
        offsets = arrays.lengths_to_offsets(n_shared[can_match])
        n_prefix = n_prefix[can_match]
        prefix = order[arrays.ranges(offsets[:-1], n_prefix)]
        return pa.table(
            {
                "key": keys[can_match],
                "size": sizes[can_match],
                "n_shared": n_shared[can_match],
                "shared": arrays.to_binary_array(shingles[order], offsets),
                "prefix": arrays.to_list_array(
                    shingles[prefix], arrays.lengths_to_offsets(n_prefix)
                ),
                "counts": arrays.to_list_array(
                    counts[prefix], arrays.lengths_to_offsets(n_prefix)
                ),
            }
        )

    n_blocks = compute_num_partitions(n_shingles, postings.BUCKET_POSTINGS)
    extract_shingles = partial(_compute_shingle_sets, n_words=n_words)
    blocks = postings.cogroup_shared_postings(
        classes.select("key", "size"), texts, extract_shingles, n_shingles, n_blocks
    )
    schema = "key long, size long, n_shared long, shared binary, prefix array<long>, counts array<long>"
    return blocks.applyInArrow(build_sorted_sets, schema)


def _prefix_length(
    n_shared: np.ndarray | int, size: np.ndarray | int, percent: int
) -> np.ndarray | int:
    """Return the number of shared shingles in a prefix: `n_shared` - minimum required overlap + 1."""
    return n_shared - (size * percent + 99) // 100 + 1


def _label_components(sets: DataFrame, percent: int, n_orders: int) -> DataFrame:
    """Compute the `connected_components` of the similarity graph, skipping pairs that are already connected.

    First, the sets in each prefix token's posting list are compared with its most central set, which connects
    most of a near-duplicate group. Then the sets outside a token's largest component are compared with all
    its sets in other components. If there are many such pairs, they are processed in increasing fractions,
    because the edges found in one iteration prune most pairs from the next.
    """
    postings_df = _build_prefix_postings(sets, percent)
    centrality = F.struct(F.col("reach") - F.col("size"), "key")
    central_postings = postings_df.groupBy("token").agg(
        F.max_by(F.struct(*postings_df.columns), centrality).alias("leader")
    )
    pivots = materialize(central_postings.select("leader.*"))
    edge_batches = []
    fraction = 0.0
    while True:
        edge_batches.append(
            materialize_with_count(
                _verified(
                    _generate_candidate_pairs(pivots, postings_df),
                    sets,
                    percent,
                    n_orders,
                )
            )
        )
        edge_dfs, edge_counts = zip(*edge_batches)
        labels = connected_components(
            reduce(DataFrame.union, edge_dfs), sum(edge_counts)
        )
        if fraction == 1:
            return labels
        remaining = (
            postings_df.where(~_is_pivot(fraction)).drop("n_rivals")
            if fraction
            else postings_df
        )
        postings_df, metrics = materialize_with_metrics(
            _filter_unresolved_postings(
                with_component_labels(remaining.drop("component"), "key", labels)
            ),
            n_postings=F.count("*"),
            n_pairs=F.sum(F.col("n_rivals").cast("double")),
        )
        if not metrics["n_pairs"]:
            return labels
        fraction = min(
            1.0,
            max(
                8 * fraction,
                PAIRS_PER_POSTING * metrics["n_postings"] / metrics["n_pairs"],
            ),
        )
        pivots = postings_df.where(_is_pivot(fraction))


def _build_prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per prefix `token`. `reach` is the maximum size of a match whose first common token is this one."""
    exploded = sets.select(
        "*", F.posexplode(F.arrays_zip("prefix", "counts")).alias("place", "posting")
    )
    return exploded.select(
        F.col("posting.prefix").alias("token"),
        F.ceil(F.col("posting.counts") / TILE_DOCUMENTS).alias("n_tiles"),
        "key",
        F.col("key").alias("component"),
        "size",
        F.expr(f"(n_shared - place) * {100 + percent} div {percent} - size").alias(
            "reach"
        ),
    )


def _filter_unresolved_postings(postings_df: DataFrame) -> DataFrame:
    """Keep postings that could still connect two components. `n_rivals` is nonzero outside a token's largest component."""
    component_stats = postings_df.groupBy("token", "component").agg(
        F.count("*").alias("n"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    token_stats = component_stats.groupBy("token").agg(
        F.count("*").alias("n_components"),
        F.sum("n").alias("n_holders"),
        F.max(F.struct("n", "component"))["component"].alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    # Materialize first, because AQE only splits a skewed join when both inputs are plain shuffles.
    unresolved_tokens = materialize(
        token_stats.where("n_components > 1 AND least_size <= most_reach")
    )
    candidates = postings_df.join(unresolved_tokens, "token").where(
        "least_size <= reach AND size <= most_reach"
    )
    return candidates.select(
        *postings_df.columns,
        F.expr("IF(component = largest, 0, n_holders)").alias("n_rivals"),
    )


def _is_pivot(fraction: float) -> Column:
    return (F.col("n_rivals") > 0) & (
        F.shiftrightunsigned(F.xxhash64("key"), 12) < fraction * 2**52
    )


def _generate_candidate_pairs(pivots: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Return distinct pairs (`a`, `b`) from different components that pass the first ordering's filters.

    A pair's `batch` is a hash of one of its tokens and both documents' tiles, so each batch has few
    documents and the pairs among near-duplicates fall into few batches.
    """

    def assign_tile(key: Column, n_tiles_col: str) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(1)), F.col(n_tiles_col))

    columns = ("token", "n_tiles", "key", "component", "size", "reach")
    pivots = pivots.select(
        *columns, F.explode(F.expr("sequence(0, n_tiles - 1)")).alias("tile")
    )
    postings_df = postings_df.select(
        *columns, assign_tile(F.col("key"), "n_tiles").alias("tile")
    )
    joined = pivots.alias("p").join(postings_df.alias("h"), ["token", "tile"])
    joined = joined.where(
        "p.component <> h.component AND p.size <= h.reach AND h.size <= p.reach"
    )
    a = F.least("p.key", "h.key")
    b = F.greatest("p.key", "h.key")
    batch_id = F.xxhash64(
        "token", assign_tile(a, "p.n_tiles"), assign_tile(b, "p.n_tiles")
    )
    return joined.groupBy(a.alias("a"), b.alias("b")).agg(
        F.min(batch_id).alias("batch")
    )


def _verified(
    candidates: DataFrame,
    sets: DataFrame,
    percent: int,
    n_orders: int,
    every_link: bool = False,
) -> DataFrame:
    """Return candidate pairs that meet the threshold: all if `every_link`, otherwise enough to preserve connectivity.

    Each set is shuffled once per batch that needs it rather than once per pair.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.align_batches_to_groups(
            arrays.slice_batches(batches, "shared", 4 << 20), "batch"
        ):
            edges = np.array(
                list(_verify_candidate_pairs(batch, percent, n_orders, every_link)),
                np.int64,
            ).reshape(-1, 3)
            yield pa.record_batch(list(edges.T.copy()), ["a", "b", "n_common"])

    endpoints = candidates.selectExpr(
        "batch", "stack(2, a, b, b, NULL) AS (key, partner)"
    )
    adjacency_lists = materialize(
        endpoints.groupBy("batch", "key").agg(
            F.collect_list("partner").alias("partners")
        )
    )
    joined = adjacency_lists.join(
        sets.select("key", "size", "shared").hint("merge"), "key"
    )
    batched = joined.repartition("batch").sortWithinPartitions("batch", "key")
    return batched.mapInArrow(verify_batches, "a long, b long, n_common long")


def _verify_candidate_pairs(
    batch: pa.RecordBatch, percent: int, n_orders: int, every_link: bool
) -> Iterator[tuple[int, int, int]]:
    """Check the Jaccard threshold for pairs that also pass the prefix filter under every additional ordering."""
    shingles, offsets = arrays.flat(batch["shared"], np.int64)
    keys = batch["key"].to_pylist()
    sizes = dict(zip(keys, batch["size"].to_pylist()))
    shared = dict(zip(keys, np.split(shingles, offsets[1:-1])))
    seeds = np.arange(1, n_orders)[:, None]
    prefixes = {
        key: np.sort(arrays.mix64(shingle_set + seeds))[
            :, : _prefix_length(len(shingle_set), sizes[key], percent)
        ]
        for key, shingle_set in shared.items()
    }
    parents = {key: key for key in keys}

    def find_root(key: int) -> int:
        while parents[key] != key:
            parents[key] = key = parents[parents[key]]
        return key

    for a, neighbours in zip(keys, batch["partners"].to_pylist()):
        for b in neighbours:
            if (every_link or find_root(a) != find_root(b)) and all(
                map(_intersection_size, prefixes[a], prefixes[b])
            ):
                n_common = _intersection_size(shared[a], shared[b])
                if 100 * n_common >= percent * (sizes[a] + sizes[b] - n_common):
                    parents[find_root(a)] = find_root(b)
                    yield a, b, n_common


def _intersection_size(one: np.ndarray, other: np.ndarray) -> int:
    return len(np.intersect1d(one, other, assume_unique=True))
