"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

A variant of a line contains one gap per allowed edit, either replacing a character or inserted between
two characters (based on Bocek et al. 2007). Two lines are within the edit distance threshold if and only
if they share a variant. Because gap positions are preserved, all lines sharing a variant are within the
threshold of each other, so each only needs to be compared with the earliest one.

Variant generation is expensive, so two lossless filters run first. Exact duplicates are removed, and
variants are generated only for lines that share a segment with another line: k edits leave at least one
of k + 1 segments unchanged (Li et al. 2011).
"""

from collections.abc import Callable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verigrid.llm import arrays
from verigrid.llm.corpus import (
    alias_passthrough_columns,
    keyed,
    restore_with_updated_text,
)
from verigrid.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    releasing_stages,
    spread,
)

MAX_EDITS = 1

# Maximum number of variants to prefilter within one task for a group of lines sharing a segment.
# Larger groups send all their variants to the join unfiltered.
VARIANTS_PER_TASK = 1 << 21

_CHUNK_SIZE = 1 << 16
_GAP_SYMBOL = 2**21 - 1
_VARIANTS_SCHEMA = "variant long, key long, line_no int"


@releasing_stages
def deduplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_length: int = 1
) -> DataFrame:
    """Remove exact and near-duplicate lines within and across documents.

    Returns one row per input row with `doc_id`, the remaining `text`, `n_lines`, `n_removed`, and
    `n_near` (the number of removed lines that were near duplicates).

    Text is split on line feeds. A line is removed if an earlier input line is within a Levenshtein distance
    of `max_edits`, regardless of length. Lines are ordered by document id, then by position in the
    document. Blank lines are kept. Set `min_length` to restrict shorter lines to exact matching.
    The cost of a line with a near match grows as its length to the power `max_edits`.

    Null text stays null and has zero lines. Null ids sort last, and one of any set of duplicate rows
    is treated as the earliest. Empty input returns no rows.
    """
    deduplicated_df = _remove_duplicate_lines(
        keyed(docs.select("doc_id", "text")), max_edits, min_length
    )
    return deduplicated_df.select("doc_id", "text", "n_lines", "n_removed", "n_near")


@releasing_stages
def drop_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_length: int = 1
) -> DataFrame:
    """Return `docs` with text from `deduplicate_lines`, dropping rows that lost all their non-blank lines."""
    deduplicated_df = _remove_duplicate_lines(
        keyed(alias_passthrough_columns(docs)), max_edits, min_length, drop_emptied=True
    )
    return restore_with_updated_text(deduplicated_df, docs)


def _remove_duplicate_lines(
    rows: DataFrame, max_edits: int, min_length: int, drop_emptied: bool = False
) -> DataFrame:
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    first_occurrences_df = materialize(
        _find_first_occurrences(rows, max_edits, min_length)
    )
    near_duplicates_df = _find_near_duplicates(
        materialize(_find_candidate_lines(rows, first_occurrences_df, max_edits)),
        max_edits,
    )
    line_markers_df = first_occurrences_df.select("key", "line_no").unionByName(
        near_duplicates_df, allowMissingColumns=True
    )
    doc_summary_df = line_markers_df.groupBy("key").agg(
        F.array_except(F.collect_list("line_no"), F.collect_set("near_line")).alias(
            "new_lines"
        ),
        F.size(F.collect_set("near_line")).alias("n_near"),
    )
    joined_df = rows.join(materialize(doc_summary_df), "key", "left")
    unique_indices = F.coalesce("new_lines", F.array())
    if drop_emptied:
        joined_df = joined_df.where(
            (F.size(unique_indices) > 0) | _is_blank(F.coalesce("text", F.lit("")))
        )

    def rebuild_text(lines: Column) -> Column:
        blank_indices = F.array_compact(
            F.transform(lines, lambda line, index: F.when(_is_blank(line), index))
        )
        retained_indices = F.sort_array(F.concat(unique_indices, blank_indices))
        text = F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )
        return F.struct(
            text.alias("text"),
            F.size(lines).alias("n_lines"),
            F.size(retained_indices).alias("n_kept"),
        )

    n_lines, n_kept = (
        F.when(F.isnotnull("text"), F.col(f"left.{name}"))
        for name in ("n_lines", "n_kept")
    )
    counts = {
        "n_lines": n_lines,
        "n_removed": n_lines - n_kept,
        "n_near": F.col("n_near"),
    }
    counts = {name: F.zeroifnull(count).cast("long") for name, count in counts.items()}
    return joined_df.withColumn("left", _apply_to_lines(rebuild_text)).withColumns(
        {"text": F.col("left.text"), **counts}
    )


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _apply_to_lines(func: Callable[[Column], Column]) -> Column:
    """Apply `func` to the array of lines in `text`, splitting only once however often it is referenced."""
    return F.transform(F.array(F.split("text", "\n")), func)[0]


def _find_first_occurrences(
    rows: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return the first occurrence of each distinct line, with its `length` and hashed `segments`."""
    lines_df = rows.select(
        "key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines_df = lines_df.where(~_is_blank(F.col("line"))).withColumn(
        "length", F.length("line")
    )
    segments = F.when(
        F.col("length") >= min_length, F.array(*_generate_segments(max_edits))
    ).alias("segments")
    occurrence = F.struct("key", "line_no", "length", segments).alias("occurrence")
    hashed_df = lines_df.select(F.unhex(F.md5("line")).alias("digest"), occurrence)
    return (
        hashed_df.groupBy("digest")
        .agg(F.min("occurrence").alias("first"))
        .select("first.*")
    )


def _generate_segments(max_edits: int) -> Iterator[Column]:
    """Yield hashes of a line's own `max_edits` + 1 segments, followed by its probe substrings.

    Probes cover every position where a segment from a line of equal or shorter length could match.
    """
    n_segments = max_edits + 1
    probes = [
        (length_diff, shift, segment)
        for length_diff in range(n_segments)
        for segment in range(n_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    for length_diff, shift, segment in sorted(
        probes, key=lambda probe: probe[:2] != (0, 0)
    ):
        start, end = (
            F.expr(f"int((length - {length_diff}L) * {boundary} div {n_segments})")
            for boundary in (segment, segment + 1)
        )
        content = F.substring("line", start + shift + 1, end - start)
        yield F.xxhash64(F.col("length") - length_diff, F.lit(segment), content)


def _find_candidate_lines(
    rows: DataFrame, first_occurrences_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return the lines that share a segment, along with their text.

    `segments` lists the shared segments whose groups fit within `VARIANTS_PER_TASK`, and `crowded`
    indicates whether any of the line's segment groups exceeds that limit.
    """
    segments_df = first_occurrences_df.select(
        "key", "line_no", "length", F.posexplode("segments").alias("place", "segment")
    )
    segment_stats_df = segments_df.groupBy("segment").agg(
        ((F.count("*") > 1) & F.bool_or(F.col("place") <= max_edits)).alias("shared"),
        (F.sum(F.pow(F.col("length") * 2.0 + 1, max_edits)) > VARIANTS_PER_TASK).alias(
            "crowded"
        ),
    )
    shared_segments_df = broadcast_if_small(
        *materialize_with_count(segment_stats_df.where("shared").drop("shared"))
    )
    candidates_df, n_candidates = materialize_with_count(
        segments_df.join(shared_segments_df, "segment")
    )
    lines_df = candidates_df.groupBy("key", "line_no").agg(
        F.collect_set(F.when(~F.col("crowded"), F.col("segment"))).alias("segments"),
        F.bool_or("crowded").alias("crowded"),
    )
    doc_candidates_df = lines_df.groupBy("key").agg(
        F.collect_list(F.struct("line_no", "segments", "crowded")).alias("wanted")
    )

    def attach_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda candidate: candidate.withField("line", lines[candidate["line_no"]]),
        )

    return rows.join(broadcast_if_small(doc_candidates_df, n_candidates), "key").select(
        "key", F.inline(_apply_to_lines(attach_line_text))
    )


def _find_near_duplicates(candidates_df: DataFrame, max_edits: int) -> DataFrame:
    """Return each candidate's `key` and `near_line`, once per verified match with an earlier line."""

    def generate_all_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "line"):
            for rows, variants in _generate_variant_hashes(
                _decode_lines(batch["line"]), max_edits
            ):
                yield _build_variant_batch(batch, rows, variants)

    def generate_filtered_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.align_batches_to_groups(
            arrays.slice_batches(batches, "line"), "segment"
        ):
            lines, group_offsets = _decode_lines(batch["line"]), arrays.run_offsets(
                batch["segment"].to_numpy()
            )
            weights = np.add.reduceat(
                [(2 * len(line) + 1) ** max_edits for line in lines], group_offsets[:-1]
            )
            for start, end in arrays.split_by_weight(weights, _CHUNK_SIZE):
                rows, variants = find_shared_variants(
                    lines[group_offsets[start] : group_offsets[end]],
                    group_offsets[start : end + 1],
                )
                yield _build_variant_batch(batch, group_offsets[start] + rows, variants)

    def find_shared_variants(
        lines: list[str], group_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows, variants = map(
            np.concatenate, zip(*_generate_variant_hashes(lines, max_edits))
        )
        group_variant_keys = (
            variants + arrays.offsets_to_row_indices(group_offsets)[rows]
        )
        sorted_keys = np.sort(group_variant_keys)
        is_shared = np.isin(
            group_variant_keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
        )
        return rows[is_shared], variants[is_shared]

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "line"):
            pairs = zip(_decode_lines(batch["line"]), _decode_lines(batch["earlier"]))
            matches = batch.filter(
                [
                    _is_within_edit_distance(line, earlier, max_edits)
                    for line, earlier in pairs
                ]
            )
            yield pa.record_batch(
                {"key": matches["key"], "near_line": matches["line_no"]}
            )

    skewed_df = spread(
        candidates_df.where("crowded").select("key", "line_no", "line"),
        "key",
        "line_no",
    )
    partitioned_df = spread(
        candidates_df.select(
            "key", "line_no", "line", F.explode("segments").alias("segment")
        ),
        "segment",
    )
    filtered_variants_df = partitioned_df.sortWithinPartitions("segment").mapInArrow(
        generate_filtered_variants, _VARIANTS_SCHEMA
    )
    variants_df = materialize(
        skewed_df.mapInArrow(generate_all_variants, _VARIANTS_SCHEMA).union(
            filtered_variants_df
        )
    )

    line_position = F.struct("key", "line_no")
    earliest_df = variants_df.groupBy("variant").agg(
        F.min(line_position).alias("first"), F.count("*").alias("n")
    )
    joined_df = variants_df.join(
        broadcast_if_small(*materialize_with_count(earliest_df.where("n > 1"))),
        "variant",
    )
    pairs_df = materialize(
        joined_df.where(F.col("first") < line_position)
        .select("key", "line_no", "first")
        .distinct()
    )
    pairs_df = pairs_df.join(
        candidates_df.select(
            line_position.alias("first"), F.col("line").alias("earlier")
        ),
        "first",
    )
    pairs_df = pairs_df.join(
        candidates_df.select("key", "line_no", "line"), ["key", "line_no"]
    )
    return pairs_df.drop("first").mapInArrow(verify_pairs, "key long, near_line int")


def _generate_variant_hashes(
    lines: list[str], n_gaps: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (line indices, variant hashes) covering every variant of `lines`.

    A variant's hash is the sum of its (symbol, position) hashes, so it can be computed in constant
    time from prefix sums. Inserting a gap between two characters shifts later positions by one.
    """

    def hash_symbols(symbols: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        return arrays.mix64(positions << 21 | symbols).view(np.int64)

    def extend_variants(
        row, cursor, shift, prefix_hash, remaining_gaps
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all completions of partial variants whose `prefix_hash` covers the characters before `cursor`."""
        if not remaining_gaps:
            yield row, prefix_hash + prefix_sums[shift, offsets[row + 1]] - prefix_sums[
                shift, cursor
            ]
            return
        for deleted in (1, 0):
            choice_offsets = arrays.lengths_to_offsets(
                offsets[row + 1] - cursor + 1 - deleted
            )
            for start in range(0, choice_offsets[-1], _CHUNK_SIZE):
                choice = np.arange(start, min(start + _CHUNK_SIZE, choice_offsets[-1]))
                parent = np.searchsorted(choice_offsets, choice, "right") - 1
                gap = cursor[parent] + choice - choice_offsets[parent]
                line_index = row[parent]
                parent_shift = shift[parent]
                hash_delta = (
                    prefix_sums[parent_shift, gap]
                    - prefix_sums[parent_shift, cursor[parent]]
                    + hash_symbols(
                        _GAP_SYMBOL, gap - offsets[line_index] + parent_shift
                    )
                )
                yield from extend_variants(
                    line_index,
                    gap + deleted,
                    parent_shift + 1 - deleted,
                    prefix_hash[parent] + hash_delta,
                    remaining_gaps - 1,
                )

    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    zeros = np.zeros(len(lines), np.int64)
    offsets = arrays.lengths_to_offsets([len(line) for line in lines])
    positions = arrays.ranges(zeros, np.diff(offsets))
    prefix_sums = np.stack(
        [
            arrays.lengths_to_offsets(hash_symbols(code_points, positions + shift))
            for shift in range(n_gaps + 1)
        ]
    )
    return extend_variants(np.arange(len(lines)), offsets[:-1], zeros, zeros, n_gaps)


def _build_variant_batch(
    batch: pa.RecordBatch, rows: np.ndarray, variants: np.ndarray
) -> pa.RecordBatch:
    return (
        batch.select(["key", "line_no"])
        .take(rows)
        .add_column(0, "variant", pa.array(variants))
    )


def _decode_lines(lines: pa.Array) -> list[str]:
    return [
        line.decode(errors="replace")
        for line in lines.cast(pa.large_binary()).to_pylist()
    ]


def _is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or not max_edits:
        return left == right
    prefix_length = len(commonprefix([left, right]))
    return any(
        _is_within_edit_distance(
            left[prefix_length + i :], right[prefix_length + j :], max_edits - 1
        )
        for i, j in ((1, 1), (1, 0), (0, 1))
    )
