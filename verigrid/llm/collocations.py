"""Collocation mining from exact phrase counts, computed with one FM-index per shard.

A shard is a few megabytes of text. Its index extends phrases one word at a time, alternating between left and
right, so each distinct phrase is emitted once with its count. These partial counts are summed across shards,
keyed on the phrase's bytes. A phrase has at most one entry per shard regardless of its frequency.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verigrid.llm import arrays
from verigrid.llm.corpus import evenly_grouped, compute_num_partitions, to_utf8_bytes
from verigrid.llm.fm_index import SENTINEL, LEFT, RIGHT, FmIndex
from verigrid.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    releasing_stages,
)

MAX_WORDS = 3
MIN_COUNT = 10
COVERED_PERCENT = 50
UNDETERMINED_LANG = "und"

# Indexing a shard needs about 40x its size in memory; aggregating a bucket needs about 15x its share of the text.
SHARD_BYTES = 3 << 20
BUCKET_BYTES = 6 << 20

# Maximum number of high-frequency phrases to broadcast for lookup without a shuffle.
COMMON_PHRASES = 100_000

_SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_WORD_SEPARATORS = b" \t"
_SCORE_SCALE = 1_000_000
_RANKING_PARTITIONS = 256
_PHRASE_KEYS = ["lang", "phrase"]


@releasing_stages
def mine_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    covered_percent: int = COVERED_PERCENT,
) -> DataFrame:
    """Count the phrases in `docs` with `count_phrases`, then score them with `scored_phrases`."""
    return scored_phrases(
        materialize(count_phrases(docs, max_words, min_count)), covered_percent
    )


def count_phrases(
    docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return `lang`, `phrase` and `count` for phrases of up to `max_words` words occurring at least `min_count` times.

    Text is ASCII-lowercased, split into segments on line breaks and . , ; : ! ? and then tokenized on spaces and
    tabs. Phrases never cross segments, their words are joined with single spaces, and overlapping occurrences are
    counted. The empty phrase holds the total word count for its language.

    A null `lang` becomes `und`, null text has no words, and duplicate rows are each counted. IDs are ignored, and
    empty input returns no rows.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANG)).alias(
            "lang"
        ),
        to_utf8_bytes(),
    )
    n_buckets = compute_num_partitions(
        texts.agg(F.sum(F.octet_length("text"))).first()[0],
        BUCKET_BYTES * 9 // max_words**2,
    )
    n_buckets = max(n_buckets, docs.sparkSession.sparkContext.defaultParallelism)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, n_bytes=SHARD_BYTES):
            yield from _EncodedShards(batch).packed_counts(max_words, n_buckets)

    partial_counts = texts.mapInArrow(
        compute_partial_counts, "bucket int, lang string, phrases binary, counts binary"
    )
    buckets = evenly_grouped(partial_counts, "bucket", n_buckets)
    return buckets.applyInArrow(
        lambda bucket: _merge_partial_counts(bucket, min_count),
        "lang string, phrase string, count long",
    )


@releasing_stages
def scored_phrases(
    counts: DataFrame, covered_percent: int = COVERED_PERCENT
) -> DataFrame:
    """Score multi-word phrases from materialized `count_phrases` output, dropping those covered by a longer phrase.

    Splitting a phrase with count `a` gives subphrases with counts `l` and `r`. Each split scores
    floor(1,000,000 * a * a / (l * r)), computed exactly. The phrase's `score` is the minimum, with ties going to the
    first split. A phrase is covered if a one-word extension on either side has at least `covered_percent` percent of
    its count. The output also includes `n`, the language's total word count, and `n_left` and `n_right`, the number
    of frequent extensions on each side.
    """
    candidates = counts.where(F.col("phrase").contains(" ")).select(
        *_PHRASE_KEYS, F.col("count").alias("a")
    )
    candidates = candidates.withColumn("n_words", F.size(F.split("phrase", " ")))
    splits = candidates.withColumn("cut", F.expr("explode(sequence(1, n_words - 1))"))
    # `taken` is the subphrase length in words: positive for a prefix, negative for a suffix.
    subphrases = splits.withColumn(
        "taken", F.expr("explode(array(cut, cut - n_words))")
    )
    subphrases = subphrases.withColumn(
        "part", F.expr("substring_index(phrase, ' ', taken)")
    )

    count_aggs = map(F.expr, ("max_by(count, taken) AS l", "min_by(count, taken) AS r"))
    score = F.expr(
        f"CAST(a AS decimal(19)) * a * {_SCORE_SCALE} div (CAST(l AS decimal(19)) * r)"
    ).alias("score")
    split_counts = (
        _join_subphrase_counts(subphrases, counts)
        .repartition(*_PHRASE_KEYS)
        .groupBy(*_PHRASE_KEYS, "a", "cut")
        .agg(*count_aggs)
    )
    min_scores = split_counts.groupBy(*_PHRASE_KEYS, "a").agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    )

    # Checking one-word extensions is enough: any longer extension contains one that is at least as frequent.
    extensions = subphrases.where("abs(taken) = n_words - 1 AND n_words > 2").groupBy(
        "lang", F.col("part").alias("phrase")
    )
    extensions = extensions.agg(
        F.max("a").alias("longer"),
        F.expr("count_if(taken < 0) AS n_left"),
        F.expr("count_if(taken > 0) AS n_right"),
    )
    is_covered = F.expr(
        f"CAST(longer AS decimal(19)) * 100 >= CAST(a AS decimal(19)) * {covered_percent}"
    )
    totals = materialize_with_count(
        counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    )
    return (
        min_scores.join(extensions.hint("merge"), _PHRASE_KEYS, "left")
        .where(F.isnull("longer") | ~is_covered)
        .join(broadcast_if_small(*totals), "lang")
        .select(
            *_PHRASE_KEYS,
            "a",
            "weakest.l",
            "weakest.r",
            "n",
            "weakest.score",
            "n_left",
            "n_right",
        )
        .fillna(0, ["n_left", "n_right"])
    )


def select_top_phrases(scored: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` phrases per language with a 1-based `rank`, ordered by score, count, then phrase bytes."""
    sort_keys = (F.desc("score"), F.desc("a"), "phrase")
    for partition_keys in (
        ["lang", F.pmod(F.xxhash64("phrase"), _RANKING_PARTITIONS)],
        ["lang"],
    ):
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*sort_keys)
        )
        scored = scored.withColumn("rank", rank).where(F.col("rank") <= top_n)
    return scored.select(
        "lang", F.col("rank").cast("long"), *scored.drop("lang", "rank").columns
    )


class _EncodedShards:
    """Texts encoded as segments of token IDs. Each ID maps to a (language, word) pair and is greater than `SENTINEL`."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = arrays.flat(batch["text"])
        words = arrays.split_words(
            data, offsets, _SEGMENT_DELIMITERS + _WORD_SEPARATORS
        )
        languages = batch["lang"].dictionary_encode()
        encoded_words = words.values.dictionary_encode()
        lang_ids = np.repeat(
            languages.indices.to_numpy().astype(np.int64), np.diff(words.offsets)
        )
        encoded_tokens = pa.array(
            lang_ids << 32 | encoded_words.indices.to_numpy()
        ).dictionary_encode()
        self.language, word_ids = np.divmod(
            encoded_tokens.dictionary.to_numpy(), 1 << 32
        )
        self.languages = languages.dictionary
        self.words = encoded_words.dictionary.take(word_ids)
        self.hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.words.to_numpy(zero_copy_only=False)),
            np.uint64,
        )

        is_delimiter = np.frombuffer(
            data.tobytes().translate(
                bytes(byte in _SEGMENT_DELIMITERS for byte in range(256))
            ),
            bool,
        )
        segment_offsets = np.union1d(
            np.searchsorted(words.starts, np.flatnonzero(is_delimiter)), words.offsets
        )
        self.text = np.insert(
            encoded_tokens.indices.to_numpy() + 1, segment_offsets[1:], SENTINEL
        )
        self.pieces = segment_offsets + np.arange(len(segment_offsets))

    def packed_counts(self, max_words: int, n_buckets: int) -> Iterator[pa.RecordBatch]:
        """Yield packed partial counts for all phrases. Very long texts are sharded at segment boundaries."""
        for start, end in arrays.split_by_weight(
            np.diff(self.pieces), SHARD_BYTES // 3
        ):
            index = FmIndex.of(self.text[self.pieces[start] : self.pieces[end]])
            patterns = index.empty_pattern()
            for n_words in range(max_words):
                patterns = index.extended(patterns, RIGHT if n_words % 2 else LEFT)
                token_ids = patterns.words - 1
                yield self._packed(
                    token_ids,
                    self.language[token_ids[:, 0]],
                    patterns.counts,
                    n_buckets,
                )
        totals = np.bincount(self.language[self.text[self.text != SENTINEL] - 1])
        yield self._packed(
            np.zeros((len(totals), 0), np.int32),
            np.arange(len(totals)),
            totals,
            n_buckets,
        )

    def _packed(
        self,
        token_ids: np.ndarray,
        lang_ids: np.ndarray,
        counts: np.ndarray,
        n_buckets: int,
    ) -> pa.RecordBatch:
        """Pack newline-terminated `phrases` and their `counts` into one row per bucket and language."""
        hashes = np.zeros(len(token_ids), np.uint64)
        for column in token_ids.T:
            hashes = arrays.mix64(hashes + self.hashes[column])
        group_keys = lang_ids * n_buckets + (hashes % n_buckets).astype(np.int64)
        order = np.argsort(
            group_keys.astype(np.min_scalar_type(len(self.languages) * n_buckets)),
            kind="stable",
        )
        group_keys, token_ids = group_keys[order], token_ids[order]
        decoded_words = [self.words.take(column) for column in token_ids.T] or [
            pa.repeat(b"", len(token_ids))
        ]
        parts = [part for word in decoded_words for part in (word, b" ")]
        data, offsets = arrays.flat(
            pc.binary_join_element_wise(*parts[:-1], b"\n", b"")
        )
        group_offsets = arrays.run_offsets(group_keys)
        return pa.record_batch(
            {
                "bucket": (group_keys[group_offsets[:-1]] % n_buckets).astype(np.int32),
                "lang": self.languages.take(
                    group_keys[group_offsets[:-1]] // n_buckets
                ),
                "phrases": arrays.to_binary_array(data, offsets[group_offsets]),
                "counts": arrays.to_binary_array(
                    counts[order].astype(np.uint32), group_offsets
                ),
            }
        )


def _merge_partial_counts(partial_counts: pa.Table, min_count: int) -> pa.Table:
    """Sum one bucket's partial counts by language and phrase, keeping phrases that reach `min_count`."""
    results = []
    languages = partial_counts["lang"].combine_chunks().dictionary_encode()
    order = np.argsort(languages.indices.to_numpy())
    for row_indices in np.split(
        order, arrays.run_starts(languages.indices.to_numpy()[order])[1:]
    ):
        lang_group = partial_counts.take(row_indices)
        (data, _), (counts, _) = arrays.flat(lang_group["phrases"]), arrays.flat(
            lang_group["counts"], np.uint32
        )
        phrases = arrays.to_binary_array(
            data, np.append(0, np.flatnonzero(data == ord("\n")) + 1)
        ).dictionary_encode()
        totals = np.zeros(len(phrases.dictionary), np.int64)
        np.add.at(totals, phrases.indices.to_numpy(), counts.astype(np.int64))
        frequent_indices = np.flatnonzero(totals >= max(min_count, 1))
        frequent_phrases = pc.binary_slice(
            phrases.dictionary.take(frequent_indices), 0, -1
        ).view(pa.string())
        lang = pa.repeat(lang_group["lang"][0], len(frequent_phrases))
        results.append(
            pa.table(
                {
                    "lang": lang,
                    "phrase": frequent_phrases,
                    "count": totals[frequent_indices],
                }
            )
        )
    arrays.release_memory()
    return pa.concat_tables(results)


def _join_subphrase_counts(subphrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Join each subphrase (`part`) to its `count`.

    Common words appear in many phrases and would skew the join. Fewer than `COMMON_PHRASES` phrases can each exceed
    1 / `COMMON_PHRASES` of the total count, so these are broadcast, leaving no hot keys in the sort-merge join.
    """
    (total,) = counts.agg(F.zeroifnull(F.sum("count"))).first()
    counts = counts.withColumnRenamed("phrase", "part")
    is_common = (F.col("count") > total // COMMON_PHRASES) & (
        F.octet_length(F.concat("lang", "part")) <= 100
    )
    common_counts = broadcast_if_small(counts.where(is_common), COMMON_PHRASES)
    rare_counts = counts.where(~is_common).hint("merge")
    common_joined = subphrases.join(common_counts, ["lang", "part"], "left")
    rare_joined = (
        common_joined.where(F.isnull("count"))
        .drop("count")
        .join(rare_counts, ["lang", "part"])
    )
    return common_joined.where(F.isnotnull("count")).unionByName(rare_joined)
