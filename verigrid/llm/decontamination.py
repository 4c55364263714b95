"""Detect and remove benchmark contamination by streaming texts through a suffix automaton of the benchmark items.

Texts are tokenized into runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
match qualifies if it is at least `window` words long, or covers the whole of a shorter item.
"""

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from verigrid.llm import arrays, suffix_automaton
from verigrid.llm.corpus import (
    alias_passthrough_columns,
    evenly_grouped,
    keyed,
    compute_num_partitions,
    restore_with_updated_text,
    to_utf8_bytes,
)
from verigrid.llm.suffix_automaton import SuffixAutomaton
from verigrid.llm.window_routes import route_texts_to_shards
from verigrid.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    releasing_stages,
    spread,
)

WINDOW_WORDS = 10

# Approximate amount of text per automaton. Each one is about 40 MB when broadcast.
SHARD_BYTES = 2 << 20

# Broadcast up to this many automata. Beyond that, route texts to the shards, at about ROUTED_BYTES per task.
MAX_BROADCAST_SHARDS = 4
ROUTED_BYTES = 32 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MATCHES_SCHEMA = (
    "n_words long, longest_match long, hits array<struct<start long, end long>>, "
    "item_ids array<string>, item_coverage double"
)


@releasing_stages
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Measure each document's overlap with the items (`item_id`, `text`) of a benchmark.

    Returns `doc_id`, `n_words`, `n_hit` (the number of words in qualifying matches), `hits` (their maximal
    spans, as word offsets), `longest_match` (0 if none qualifies), `item_ids` (as sorted strings) and
    `item_coverage`, the largest fraction of any item's distinct windows found in the text.

    A null text has no words, and an item without words matches nothing. An item with a null id produces
    hits but is not listed; duplicate item ids are listed once. Every row of `docs` gets
    a result regardless of its id, and empty input returns no rows.
    """
    matches_df = _with_matches(
        docs.select("doc_id", "text"), benchmark, window, ["doc_id"]
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        "hits",
        "longest_match",
        "item_ids",
        "item_coverage",
    )


@releasing_stages
def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: float = 0.5,
) -> DataFrame:
    """Remove the spans reported by `find_contamination` from `docs`.

    A row is dropped if the spans cover more than `max_coverage` of its words, or of an item, in which
    case it likely contains the item's answer too. Rows without hits keep their text, even if it is null.
    """
    aliased_df = alias_passthrough_columns(docs)
    cleaned_df = _with_matches(aliased_df, benchmark, window, aliased_df.columns)
    within_limit = (F.col("n_hit") <= F.col("n_words") * max_coverage) & (
        F.col("item_coverage") <= max_coverage
    )
    return restore_with_updated_text(cleaned_df.where(within_limit), docs)


def _with_matches(
    rows: DataFrame, benchmark: DataFrame, window: int, kept: list[str]
) -> DataFrame:
    """Return the `kept` columns plus the match columns. If `text` is in `kept`, its matched spans are removed.

    Automata are built on the executors. A small benchmark needs one scan and no shuffle of the texts. A large one needs
    three scans regardless of its size, and only the texts that share a window with it are shuffled.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    items_df = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), to_utf8_bytes()
    ).distinct()
    n_shards = compute_num_partitions(
        items_df.agg(F.sum(F.octet_length("text") + 16)).first()[0], SHARD_BYTES
    )
    items_df, indexes = (
        items_df.withColumn(
            "shard", F.pmod(F.xxhash64("item_id", "text"), n_shards).cast("int")
        ),
        [],
    )
    if n_shards <= MAX_BROADCAST_SHARDS:
        indexes_df = evenly_grouped(items_df, "shard", n_shards).applyInArrow(
            lambda shard: pa.table({"index": [pickle.dumps(_index(shard, window))]}),
            "index binary",
        )
        indexes = [
            rows.sparkSession.sparkContext.broadcast(pickle.loads(index))
            for (index,) in indexes_df.collect()
        ]
    else:
        rows = keyed(rows)
        rows = rows.join(
            _find_sharded_matches(rows.select("key", "text"), items_df, window),
            "key",
            "left",
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _scan_batches(batches, [index.value for index in indexes], kept)

    matches_df = rows.mapInArrow(
        scan_partition,
        StructType([*rows.select(kept).schema, *StructType.fromDDL(_MATCHES_SCHEMA)]),
    )
    n_hit = F.aggregate(
        "hits", F.lit(0).cast("long"), lambda acc, hit: acc + hit["end"] - hit["start"]
    )
    return matches_df.withColumns(
        {"n_hit": n_hit, "item_ids": F.array_sort(F.array_distinct("item_ids"))}
    )


def _find_sharded_matches(
    texts_df: DataFrame, items_df: DataFrame, window: int
) -> DataFrame:
    """Collect the per-shard match results into an `earlier` column, for each `key` that has any.

    To handle skew, a hot shard is split across as many tasks as its texts need, and each task builds its own automaton.
    """

    def scan_shard(shard_texts: pa.Table, shard_items: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _scan_batches(
                shard_texts.to_batches(), [_index(shard_items, window)], ["key"]
            )
        )

    routes_df = route_texts_to_shards(
        texts_df,
        items_df,
        window,
        lambda column: arrays.split_words(*_flatten_texts(column), _SEPARATORS),
    )
    routed_df = materialize(
        texts_df.join(broadcast_if_small(*materialize_with_count(routes_df)), "key")
    )
    task_counts_df = routed_df.groupBy("shard").agg(
        F.ceil(F.sum(F.octet_length("text")) / ROUTED_BYTES).alias("n_tasks")
    )
    routed_df = routed_df.join(
        broadcast_if_small(*materialize_with_count(task_counts_df)), "shard"
    )
    routed_df = routed_df.withColumn(
        "task", F.pmod(F.xxhash64("key"), F.col("n_tasks"))
    )
    task_keys = ("shard", "task")
    shards_df = items_df.join(
        materialize(routed_df.select(*task_keys).distinct()), "shard"
    ).withColumn("shard", F.col("shard"))
    cogrouped = (
        spread(routed_df, *task_keys)
        .groupBy(*task_keys)
        .cogroup(spread(shards_df, *task_keys).groupBy(*task_keys))
    )
    matches_df = cogrouped.applyInArrow(scan_shard, f"key long, {_MATCHES_SCHEMA}")
    aggregated_df = matches_df.groupBy("key").agg(
        F.collect_list(F.struct(*matches_df.columns)).alias("earlier")
    )
    aggregated_df, metrics = materialize_with_metrics(
        aggregated_df,
        n_entries=F.expr(
            "sum(aggregate(earlier, 0, (n, own) -> n + size(own.hits) + size(own.item_ids) + 4))"
        ),
    )
    return broadcast_if_small(aggregated_df, metrics["n_entries"] or 0)


def _scan_batches(
    batches: Iterable[pa.RecordBatch], indexes: list[dict], kept: list[str]
) -> Iterator[pa.RecordBatch]:
    """Match texts against `indexes`, merge in any `earlier` results, and yield the `kept` and `_MATCHES_SCHEMA` columns."""
    for batch in arrays.slice_batches(batches, n_bytes=2 << 20):
        data, offsets = _flatten_texts(batch["text"])
        words = arrays.split_words(data, offsets, _SEPARATORS)
        accumulator = _MatchAccumulator(len(batch))
        for index in indexes:
            accumulator.add_matches(index, words)
        if "earlier" in batch.schema.names:
            accumulator.add_earlier(batch["earlier"])
        columns = {name: batch[name] for name in kept} | accumulator.columns(
            np.diff(words.offsets)
        )
        if "text" in kept:
            span_rows, span_starts, span_ends = accumulator.spans()
            byte_starts = words.starts[words.offsets[span_rows] + span_starts]
            byte_ends = words.ends[words.offsets[span_rows] + span_ends - 1]
            cleaned_texts = arrays.remove_spans(
                data, offsets, byte_starts, byte_ends
            ).view(pa.string())
            columns["text"] = pc.if_else(batch["text"].is_valid(), cleaned_texts, None)
        yield pa.record_batch(columns)


def _flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return arrays.flat(texts.cast(pa.large_binary()).fill_null(b""))


def _index(items: pa.Table, window: int) -> dict:
    """Build a shard's vocabulary, its automaton and, for each window length, an inverted index from windows to items.

    A state represents at most one string of each length, so a state and a length uniquely identify a window.
    """
    words = arrays.split_words(*arrays.flat(items["text"]), _SEPARATORS)
    encoded = words.values.dictionary_encode()
    tokens = encoded.indices.to_numpy()
    item_indices = arrays.offsets_to_row_indices(words.offsets)
    automaton = suffix_automaton.build_automaton(
        item_tokens.tolist() for item_tokens in np.split(tokens, words.offsets[1:-1])
    )
    lengths, states = suffix_automaton.find_longest_matches(
        automaton, tokens, words.offsets
    )
    window_sizes = np.diff(words.offsets).clip(max=window)[item_indices]
    windows = {}
    n_windows = np.zeros(len(items), np.int64)
    for window_size in np.unique(window_sizes).tolist():
        suffixes = suffix_automaton.suffix_states(automaton, window_size)
        is_window_end = (window_sizes == window_size) & (lengths >= window_size)
        postings = np.unique(
            suffixes[states[is_window_end]].astype(np.int64) << 32
            | item_indices[is_window_end]
        )
        windows[window_size] = suffixes, postings >> 32, postings & 0xFFFFFFFF
        n_windows += np.bincount(postings & 0xFFFFFFFF, minlength=len(items))
    return {
        "vocabulary": encoded.dictionary,
        "automaton": tuple(automaton),
        "windows": windows,
        "n_windows": n_windows,
        "item_ids": items["item_id"].combine_chunks().cast(pa.string()),
    }


class _MatchAccumulator:
    """Accumulates hits and matched items for a batch of texts, from automata and from precomputed results."""

    def __init__(self, n_rows: int):
        self.longest = np.zeros(n_rows, np.int64)
        self.coverage = np.zeros(n_rows)
        self.hits = [np.zeros((3, 0), np.int64)]
        self.item_rows = [np.zeros(0, np.int64)]
        self.item_ids = [pa.array([], pa.string())]

    def add_matches(self, index: dict, words: arrays.TokenizedTexts) -> None:
        """Record the matches against one index, scanning only runs of in-vocabulary words that can fit a window."""
        tokens = pc.index_in(words.values, index["vocabulary"]).fill_null(-1).to_numpy()
        rows = arrays.offsets_to_row_indices(words.offsets)
        run_offsets = arrays.run_offsets(tokens >= 0, rows)
        is_candidate = (tokens[run_offsets[:-1]] >= 0) & (
            np.diff(run_offsets) >= min(index["windows"], default=1)
        )
        run_lengths = np.diff(run_offsets)[is_candidate]
        positions = arrays.ranges(run_offsets[:-1][is_candidate], run_lengths)
        automaton = SuffixAutomaton(*index["automaton"])
        lengths, states = suffix_automaton.find_longest_matches(
            automaton, tokens[positions], arrays.lengths_to_offsets(run_lengths)
        )
        for window_size, (suffixes, posting_states, posting_items) in index[
            "windows"
        ].items():
            window_ends = np.flatnonzero(lengths >= window_size)
            window_ends = window_ends[
                np.isin(suffixes[states[window_ends]], posting_states)
            ]
            hit_rows = rows[positions[window_ends]]
            hit_ends = positions[window_ends] + 1 - words.offsets[hit_rows]
            self.hits.append(np.stack([hit_rows, hit_ends - window_size, hit_ends]))
            np.maximum.at(self.longest, hit_rows, lengths[window_ends])
            self._add_owners(
                index,
                np.unique(hit_rows << 32 | suffixes[states[window_ends]]),
                posting_states,
                posting_items,
            )

    def add_earlier(self, shard_matches: pa.ListArray) -> None:
        rows = _get_parent_indices(shard_matches)
        matches = shard_matches.flatten()
        np.maximum.at(self.longest, rows, matches.field("longest_match").to_numpy())
        np.maximum.at(self.coverage, rows, matches.field("item_coverage").to_numpy())
        hits = matches.field("hits")
        item_ids = matches.field("item_ids")
        self.hits.append(
            np.stack(
                [
                    rows[_get_parent_indices(hits)],
                    *(field.to_numpy() for field in hits.flatten().flatten()),
                ]
            )
        )
        self.item_rows.append(rows[_get_parent_indices(item_ids)])
        self.item_ids.append(item_ids.flatten())

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return arrays.merge_spans(*np.concatenate(self.hits, axis=1))

    def columns(self, n_words: np.ndarray) -> dict:
        row_bounds = np.arange(len(n_words) + 1)
        rows, starts, ends = self.spans()
        matched_items = pa.record_batch(
            {
                "row": np.concatenate(self.item_rows),
                "id": pa.concat_arrays(self.item_ids),
            }
        )
        matched_items = matched_items.drop_null().sort_by("row")
        return {
            "n_words": n_words,
            "longest_match": self.longest,
            "hits": arrays.to_span_list_array(
                starts, ends, np.searchsorted(rows, row_bounds)
            ),
            "item_ids": arrays.to_list_array(
                matched_items["id"],
                np.searchsorted(matched_items["row"].to_numpy(), row_bounds),
            ),
            "item_coverage": self.coverage,
        }

    def _add_owners(
        self,
        index: dict,
        matched_windows: np.ndarray,
        posting_states: np.ndarray,
        posting_items: np.ndarray,
    ) -> None:
        """Record the items that contain the distinct `matched_windows` (`row << 32 | state`) and update coverage."""
        posting_starts = np.searchsorted(posting_states, matched_windows & 0xFFFFFFFF)
        n_postings = (
            np.searchsorted(posting_states, matched_windows & 0xFFFFFFFF, "right")
            - posting_starts
        )
        row_offsets = arrays.run_offsets(matched_windows >> 32)
        # A window can occur in a very large number of items, so process rows in chunks to bound memory.
        for start, end in arrays.split_by_weight(
            np.diff(arrays.lengths_to_offsets(n_postings)[row_offsets]), 1 << 20
        ):
            chunk = slice(row_offsets[start], row_offsets[end])
            row_item_pairs = np.repeat(
                matched_windows[chunk] >> 32 << 32, n_postings[chunk]
            )
            row_item_pairs |= posting_items[
                arrays.ranges(posting_starts[chunk], n_postings[chunk])
            ]
            distinct_pairs, n_matched = np.unique(row_item_pairs, return_counts=True)
            rows = distinct_pairs >> 32
            items = distinct_pairs & 0xFFFFFFFF
            np.maximum.at(self.coverage, rows, n_matched / index["n_windows"][items])
            self.item_rows.append(rows)
            self.item_ids.append(index["item_ids"].take(items))


def _get_parent_indices(list_array: pa.ListArray) -> np.ndarray:
    return arrays.offsets_to_row_indices(
        arrays.lengths_to_offsets(list_array.value_lengths().fill_null(0).to_numpy())
    )
