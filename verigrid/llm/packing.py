"""Batch token sequences by length, using bucket boundaries that minimise padding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verigrid.llm import arrays
from verigrid.llm.corpus import keyed, compute_num_partitions, to_utf8_bytes
from verigrid.llm.tokens import END_ID, WORD_MEMORY, TokenEncoder, append_end_ids
from verigrid.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    releasing_stages,
)

MAX_LENGTH = 2048
N_BUCKETS = 16
TOKEN_BUDGET = 32_768

# Buckets are split into hash ranges for row numbering: minimum range count and maximum tokens per range.
MIN_HASH_RANGES = 1000
TOKENS_PER_RANGE = 1 << 22


@releasing_stages
def packed_sequences(
    docs: DataFrame,
    end_id: int = END_ID,
    pad_id: int = END_ID,
    vocabulary: str | None = None,
    max_length: int = MAX_LENGTH,
    n_buckets: int = N_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    word_memory: int = WORD_MEMORY,
) -> DataFrame:
    """Tokenize documents and pack all tokens into batches of at most `token_budget` tokens, including padding.

    Each document's tokens, followed by `end_id`, are split into sequences of up to `max_length`. Each sequence
    is padded to its bucket's upper bound, and the bounds minimise padding across the corpus. Sequences are
    assigned to batches in hash order, and only the last batch in a bucket can be partial.

    Returns one row per sequence: `doc_id`, `start` and `n_tokens` within the document, `bucket`,
    `padded_length`, `batch_id` (contiguous from 0), `batch_row` and the padded `token_ids`. Partitions are
    sorted by batch and row. Null or empty text yields one token, rows with null or duplicate ids are
    packed normally, and empty input returns no rows. `word_memory` only trades memory for speed.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1 or end_id < 0:
        raise ValueError(
            "there must be a bucket and an end id, and a batch must hold a sequence of max_length"
        )

    def pad_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "tokens"):
            offsets = arrays.lengths_to_offsets(batch["padded_length"].to_numpy())
            ids = np.full(offsets[-1], pad_id, np.int32)
            for start, n_tokens, tokens in zip(
                offsets, batch["n_tokens"].to_pylist(), batch["tokens"].to_pylist()
            ):
                ids[start : start + n_tokens] = np.frombuffer(
                    tokens, f"u{len(tokens) // n_tokens}"
                )
            yield batch.drop_columns("tokens").append_column(
                "token_ids", arrays.to_list_array(ids, offsets)
            )

    texts = keyed(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), to_utf8_bytes())
    )
    sequences = materialize(
        _tokenize_sequences(
            texts,
            TokenEncoder(docs.sparkSession, vocabulary, word_memory),
            max_length,
            end_id,
        )
    )
    batched = _assign_batches(sequences, n_buckets, token_budget)
    return batched.mapInArrow(
        pad_sequences,
        f"{batched.drop('tokens').schema.toNullable().toDDL()}, token_ids array<int>",
    )


def to_batch_matrices(sequences: DataFrame) -> DataFrame:
    """Aggregate `packed_sequences` to one row per batch: `batch_id`, `doc_ids`, `lengths` and a `token_ids` matrix."""
    row = F.struct("batch_row", "doc_id", "n_tokens", "token_ids")
    batches = sequences.groupBy("batch_id").agg(
        F.array_sort(F.collect_list(row)).alias("rows")
    )
    matrices = batches.select(
        "batch_id", "rows.doc_id", "rows.n_tokens", "rows.token_ids"
    )
    return matrices.toDF("batch_id", "doc_ids", "lengths", "token_ids")


def compute_optimal_bounds(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Compute up to `n_buckets` bucket upper bounds that minimise padding for a histogram of sorted `lengths`.

    Uses dynamic programming: `min_cost[j]` is the minimum padded token count for the j shortest lengths
    with the buckets used so far. Each additional bucket covers the lengths from the optimal split point up to j.
    """
    prefix_counts = arrays.lengths_to_offsets(counts)
    min_cost = prefix_counts * np.append(0, lengths)
    backpointers = [np.zeros(len(prefix_counts), int)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        prev_cost = min_cost.copy()
        best_split = np.zeros(len(prefix_counts), int)
        for j in range(1, len(prefix_counts)):
            costs = (
                prev_cost[:j] + (prefix_counts[j] - prefix_counts[:j]) * lengths[j - 1]
            )
            best_split[j], min_cost[j] = costs.argmin(), costs.min()
        backpointers.append(best_split)
    bounds, j = [], len(lengths)
    while j:
        bounds.append(lengths[j - 1])
        j = backpointers.pop()[j]
    return np.array(bounds[::-1], np.int64)


def _tokenize_sequences(
    texts: DataFrame, encoder: TokenEncoder, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize and split each text into sequences, storing `tokens` in the smallest unsigned integer type that fits."""

    def split_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, *tokens in encoder.encoded(batches):
            ids, offsets = append_end_ids(*tokens, end_id)
            doc_lengths = np.diff(offsets)
            sequence_offsets = arrays.lengths_to_offsets(-(-doc_lengths // max_length))
            row_indices = arrays.offsets_to_row_indices(sequence_offsets)
            starts = (
                np.arange(len(row_indices)) - sequence_offsets[row_indices]
            ) * max_length
            lengths = np.minimum(doc_lengths[row_indices] - starts, max_length)
            token_bytes = arrays.to_binary_array(
                ids.astype(np.min_scalar_type(ids.max())),
                arrays.lengths_to_offsets(lengths),
            )
            columns = {
                name: batch[name].take(row_indices) for name in ("key", "doc_id")
            }
            yield pa.record_batch(
                columns | {"start": starts, "n_tokens": lengths, "tokens": token_bytes}
            )

    return texts.mapInArrow(
        split_sequences,
        "key long, doc_id long, start long, n_tokens long, tokens binary",
    )


def _assign_batches(
    sequences: DataFrame, n_buckets: int, token_budget: int
) -> DataFrame:
    """Assign a bucket, batch and row to each materialized sequence, shuffling the tokens only once.

    Buckets are ordered by a uniform hash, so its leading bits split each bucket into balanced ranges. Range sizes
    are counted without reading the tokens, and sequences are then numbered independently within each range.
    """
    # The histogram has at most max_length rows regardless of corpus size.
    histogram = sequences.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    lengths = histogram["n_tokens"].to_numpy()
    counts = histogram["count"].to_numpy()
    bounds = compute_optimal_bounds(lengths, counts, n_buckets)
    bucket_sizes = np.diff(
        arrays.lengths_to_offsets(counts)[
            np.searchsorted(lengths, np.append(0, bounds), "right")
        ]
    )
    batch_sizes = token_budget // bounds
    batch_offsets = arrays.lengths_to_offsets(-(-bucket_sizes // batch_sizes))

    n_bits = max(
        compute_num_partitions(int(lengths @ counts), TOKENS_PER_RANGE), MIN_HASH_RANGES
    ).bit_length()
    sort_hash = F.xxhash64("key", "start")
    bucket = F.size(F.filter(F.lit(bounds), lambda bound: bound < F.col("n_tokens")))
    bucketed = sequences.withColumns(
        {"bucket": bucket, "range": F.shiftright(sort_hash, 64 - n_bits)}
    )
    offset = F.sum("count").over(Window.partitionBy("bucket").orderBy("range")) - F.col(
        "count"
    )
    range_offsets = (
        bucketed.groupBy("bucket", "range")
        .count()
        .select("bucket", "range", offset.alias("before"))
    )
    with_offsets = bucketed.join(
        broadcast_if_small(*materialize_with_count(range_offsets)), ["bucket", "range"]
    )
    row_in_range = F.row_number().over(
        Window.partitionBy("bucket", "range").orderBy(sort_hash, "key", "start")
    )
    bound, batch_size, first_batch_id = (
        F.lit(values)[F.col("bucket")]
        for values in (bounds, batch_sizes, batch_offsets)
    )
    return with_offsets.withColumn("place", F.col("before") + row_in_range - 1).select(
        *sequences.drop("key").columns,
        "bucket",
        bound.alias("padded_length"),
        (first_batch_id + F.call_function("div", F.col("place"), batch_size)).alias(
            "batch_id"
        ),
        (F.col("place") % batch_size).alias("batch_row"),
    )
