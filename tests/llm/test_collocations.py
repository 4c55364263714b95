import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_tables_equal, run_duckdb_query, rows
from tests.llm.samples import sort_rows, create_documents_df, make_edge_case_rows
from verigrid.llm import collocations, definitions, queries
from verigrid.llm.fm_index import SENTINEL, LEFT, RIGHT, FmIndex

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def brute_force_collocations(docs, max_words, min_count):
    counts = Counter()
    for _, text, lang in docs:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            lang, words = "und" if lang is None else lang, re.findall(
                r"[^ \t]+", segment
            )
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, tuple(words[i : i + size]))
                    for i in range(len(words) - size + 1)
                )
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    max_superphrase_count = Counter()
    n_left = Counter()
    n_right = Counter()
    result = []
    for (lang, words), freq in candidates.items():
        n_left[lang, words[1:]] += 1
        n_right[lang, words[:-1]] += 1
        for subphrase in {
            words[i:j] for i in range(len(words)) for j in range(i, len(words) + 1)
        } - {words}:
            max_superphrase_count[lang, subphrase] = max(
                max_superphrase_count[lang, subphrase], freq
            )
    for (lang, words), freq in candidates.items():
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            split_counts, key=lambda pair: 10**6 * freq * freq // (pair[0] * pair[1])
        )
        if 100 * max_superphrase_count[lang, words] < 50 * freq:
            metrics = (
                counts[lang, ()],
                10**6 * freq * freq // (left * right),
                n_left[lang, words],
                n_right[lang, words],
            )
            result.append((lang, " ".join(words), freq, left, right, *metrics))
    return sort_rows(result)


@pytest.mark.parametrize(
    "max_words, shard_bytes, n_common",
    [(3, collocations.SHARD_BYTES, 100_000), (4, 3000, 200)],
)
def test_collocations_match_brute_force_across_shard_sizes(
    spark, monkeypatch, max_words, shard_bytes, n_common
):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(collocations, "COMMON_PHRASES", n_common)
    rng = random.Random(0)
    words = ["a", "A", "b", "É", "é", "x-y", "\0", "\xa0", "new york city", "a a a a a"]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "?!", "\r\n", "\x0b", " ; :"]

    def make_text():
        return "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randrange(150))
        )

    docs = [
        (n, make_text(), rng.choice(["aa", "aa", "", "und", None])) for n in range(150)
    ]
    docs += [(*row, "bb") for row in make_edge_case_rows()] + [(1, None, "cc")]
    result_df = collocations.mine_collocations(
        create_documents_df(spark, docs, DOCUMENTS_SCHEMA), max_words, min_count=4
    )
    assert rows(result_df) == brute_force_collocations(docs, max_words, 4)


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    scale = 10**15
    counts = {
        "": 9 * scale,
        "a": 2 * scale,
        "b": 2 * scale + 1,
        "c": 2 * scale,
        "a b": scale,
        "a c": scale,
    }
    counts |= {"x": 100, "y": 100, "z": 50, "x y": 60, "y z": 30, "x y z": 15}
    counts_df = spark.createDataFrame(
        [("aa", *row) for row in counts.items()],
        "lang string, phrase string, count long",
    )
    top_phrases_df = collocations.select_top_phrases(
        collocations.scored_phrases(counts_df), 4
    )
    assert rows(top_phrases_df, "rank", "phrase", "l", "r", "score") == [
        (1, "x y", 100, 100, 360_000),
        (2, "a c", 2 * scale, 2 * scale, 250_000),
        (3, "a b", 2 * scale, 2 * scale + 1, 249_999),
        (4, "x y z", 100, 30, 75_000),
    ]


@pytest.mark.parametrize(
    "docs", [[], [(1, None, None), (2, " . ", "aa")], [(1, "one", "aa")]]
)
def test_input_without_phrases_returns_no_rows(spark, docs):
    assert (
        rows(
            collocations.mine_collocations(
                create_documents_df(spark, docs, DOCUMENTS_SCHEMA), min_count=1
            )
        )
        == []
    )


def test_top_collocations_matches_sql_definition(spark, small_data):
    expected = run_duckdb_query(
        definitions.load_sql_statement("top_collocations"), small_data
    )
    assert_tables_equal(
        queries.top_collocations(spark, small_data).select(expected.column_names),
        expected,
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(1, 3), min_size=1, max_size=20), min_size=1, max_size=6
    ),
    st.lists(st.sampled_from([LEFT, RIGHT]), max_size=7),
)
def test_fm_index_intervals_stay_in_sync_for_any_extension_order(segments, directions):
    index = FmIndex.of(
        np.array(
            [word for segment in segments for word in (*segment, SENTINEL)], np.int32
        )
    )
    patterns = index.empty_pattern()
    for size, direction in enumerate(directions, 1):
        patterns = index.extended(patterns, direction)
        expected = Counter(
            tuple(segment[i : i + size])
            for segment in segments
            for i in range(len(segment) - size + 1)
        )
        assert sorted(
            zip(map(tuple, patterns.words.tolist()), patterns.counts)
        ) == sorted(expected.items())
