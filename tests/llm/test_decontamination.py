import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import rows
from tests.llm.samples import (
    sort_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from verigrid.llm import decontamination, queries, suffix_automaton

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_matches(docs, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )
    result = []
    for doc_id, text in docs:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return sort_rows(result)


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 800, 120, 30])
def test_hit_counts_and_item_ids_match_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(decontamination, "ROUTED_BYTES", 8000)
    rng = random.Random(0)

    def make_text(min_words, max_words):
        return "".join(
            rng.choice("aABé") + rng.choice([" ", ", ", "_\n"])
            for _ in range(rng.randint(min_words, max_words))
        )

    items = [(item_id, make_text(4, 25)) for item_id in range(25)]
    items += [
        (None, "12 34"),
        (3, generate_text(901, 40)),
        (30, None),
        (31, "?"),
        (32, "end"),
        items[0],
        (100, items[0][1]),
    ]
    docs = [(doc_id, make_text(0, 200)) for doc_id in range(60)] + make_edge_case_rows()
    matches_df = decontamination.find_contamination(
        create_documents_df(spark, docs),
        create_documents_df(spark, items, BENCHMARK_SCHEMA),
        window=6,
    )
    assert rows(
        matches_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == brute_force_matches(docs, items, 6)


def test_benchmark_overlap_counts_and_item_hashes_match_brute_force(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 2000)
    docs = rows(spark.read.parquet(f"{small_data}/documents.parquet"), "doc_id", "text")
    items = rows(
        spark.read.parquet(f"{small_data}/benchmark.parquet"), "item_id", "text"
    )
    assert rows(
        queries.benchmark_overlap(spark, small_data).drop(
            "longest_match", "item_coverage"
        )
    ) == [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force_matches(docs, items, 10)
    ]


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    item_words = [f"w{i}" for i in range(40)]
    filler = generate_text(1, 60)
    excerpt = " ".join(item_words[5:17])
    texts = [
        f"{filler} ({excerpt.upper()}) end",
        f"{filler} {' '.join(item_words)}",
        f"see {excerpt}",
        " ".join(item_words[:9]),
        None,
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    benchmark_df = create_documents_df(
        spark, [(1, " ".join(item_words))], BENCHMARK_SCHEMA
    )
    clean_df = decontamination.decontaminate(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id", "text") == [
        (0, f"{filler} () end"),
        (3, texts[3]),
        (4, None),
    ]
    matches_df = decontamination.find_contamination(docs_df, benchmark_df)
    actual = rows(matches_df, "doc_id", "hits", "longest_match", "item_coverage")
    assert actual[:2] == [(0, [(60, 72)], 12, 3 / 31), (1, [(60, 100)], 40, 1.0)]


def test_handles_empty_benchmark_or_corpus(spark):
    docs_df = create_documents_df(spark, [(1, "a b")])
    benchmark_df = create_documents_df(spark, [(1, "a b")], BENCHMARK_SCHEMA)
    assert rows(decontamination.find_contamination(docs_df, benchmark_df.limit(0))) == [
        (1, 2, 0, [], 0, [], 0.0)
    ]
    assert rows(decontamination.decontaminate(docs_df.limit(0), benchmark_df)) == []


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text("ab", max_size=30), max_size=4), st.text("ab", max_size=40))
def test_automaton_tracks_longest_match_across_chunks(items, noise):
    items = ["a", "b", *items, *(item * 9 for item in items[:1])]
    stream = noise + items[-1] + noise
    automaton = suffix_automaton.build_automaton(item.encode() for item in items)
    tokens = np.array(list(stream.encode()), int)
    lengths, _ = suffix_automaton.find_longest_matches(
        automaton, tokens, np.array([0, len(stream)])
    )
    for end, length in enumerate(lengths, 1):
        assert any(stream[end - length : end] in item for item in items)
        assert length == end or not any(
            stream[end - length - 1 : end] in item for item in items
        )
