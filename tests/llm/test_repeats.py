import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tests.compare import rows
from tests.llm.samples import (
    sort_rows,
    create_documents_df,
    replace_random_words,
    sort_by_id,
    make_edge_case_rows,
    generate_text,
)
from verigrid.llm import postings, queries, repeats, suffix_sort


def brute_force_remove_repeats(docs, width):
    seen, result = set(), []
    for doc_id, text in sort_by_id(docs):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - width + 1):
            if data[offset : offset + width] in seen:
                removal_mask[offset : offset + width] = b"\1" * width
            seen.add(data[offset : offset + width])
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"\1+", removal_mask)],
                deduped_bytes,
            )
        )
    return sort_rows(result)


def make_repeated_passages():
    shared_text = generate_text(1, 60)
    texts = [
        generate_text(seed, seed)
        + shared_text[seed : 95 + 2 * seed]
        + generate_text(-seed - 99, 9)
        for seed in range(2, 40)
    ]
    texts += [
        replace_random_words(generate_text(50, 300), seed, seed) for seed in range(12)
    ]
    texts += [
        "ab" * 400,
        "é" * 120,
        "z" * 99,
        "y" * 100,
        "x" * 101,
        shared_text[:60],
        shared_text[60:],
        shared_text,
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_remove_repeats_matches_brute_force(spark):
    docs = make_repeated_passages() + make_edge_case_rows()
    assert rows(
        repeats.remove_repeats(create_documents_df(spark, docs))
    ) == brute_force_remove_repeats(docs, 100)


def test_repeated_passages_counts_and_hashes_match_brute_force(spark, tmp_path):
    docs = make_repeated_passages() + [(900, None)]
    create_documents_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(queries.repeated_passages(spark, str(tmp_path))) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in brute_force_remove_repeats(
            docs, 100
        )
    ]


@pytest.mark.parametrize("width", [2, 11, 100])
def test_small_blocks_and_skewed_anchors_do_not_change_results(
    spark, monkeypatch, width
):
    monkeypatch.setattr(postings, "CROWD", 8)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 20_000)
    rng = random.Random(width)
    docs = make_repeated_passages() + [
        (100 + n, "".join(rng.choices("a\0", k=rng.randrange(150)))) for n in range(30)
    ]
    assert rows(
        repeats.remove_repeats(create_documents_df(spark, docs), width)
    ) == brute_force_remove_repeats(docs, width)


def test_repeat_detection_relies_on_suffix_sort_when_anchors_are_not_skewed(
    spark, monkeypatch
):
    monkeypatch.setattr(
        repeats,
        "sort_suffixes",
        lambda suffixes, _: (np.arange(len(suffixes)), np.zeros(len(suffixes), int)),
    )
    assert not any(
        spans
        for (spans,) in rows(
            repeats.remove_repeats(
                create_documents_df(spark, make_repeated_passages())
            ),
            "spans",
        )
    )


def test_empty_table(spark):
    assert rows(repeats.remove_repeats(create_documents_df(spark, []))) == []


def test_suffix_sort_retries_on_hash_collision(monkeypatch):
    original_prefix_hashes = suffix_sort._prefix_hashes
    bases = []

    def collide_on_first_call(suffixes, base):
        bases.append(base)
        return original_prefix_hashes(suffixes, base) % (
            3 if len(bases) == 1 else suffix_sort.MODULUS
        )

    monkeypatch.setattr(suffix_sort, "_prefix_hashes", collide_on_first_call)
    suffixes = np.random.default_rng(0).integers(0, 2, (300, 9), np.uint8)
    group_offsets = np.array([0, 1, 3, 70, 300])
    order, lcp_lengths = suffix_sort.sort_suffixes(suffixes, group_offsets)
    assert len(set(bases)) == 2
    for start, end in zip(group_offsets, group_offsets[1:]):
        assert order[start:end].tolist() == sorted(
            range(start, end), key=lambda row: suffixes[row].tobytes()
        )
        byte_matches = (
            suffixes[order[start + 1 : end]] == suffixes[order[start : end - 1]]
        )
        assert lcp_lengths[start:end].tolist() == [
            0,
            *byte_matches.cumprod(axis=1).sum(axis=1),
        ]


def test_duplicate_suffixes_add_no_comparisons(monkeypatch):
    original_common_extension = suffix_sort._common_extension
    comparison_counts = []

    def count_comparisons(hashes, a, b):
        comparison_counts.append(len(a))
        return original_common_extension(hashes, a, b)

    monkeypatch.setattr(suffix_sort, "_common_extension", count_comparisons)
    suffixes = np.tile(np.array([[2, 1], [1, 5], [2, 0]], np.uint8), (5000, 1))
    order, lcp_lengths = suffix_sort.sort_suffixes(suffixes, np.array([0, 15_000]))
    assert order.tolist() == [
        *range(1, 15_000, 3),
        *range(2, 15_000, 3),
        *range(0, 15_000, 3),
    ]
    assert lcp_lengths.tolist() == [
        length for first_lcp in (0, 0, 1) for length in [first_lcp] + [2] * 4999
    ]
    assert sum(comparison_counts) < 10


def test_tasks_process_multiple_buckets(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 500)
    original_evenly_grouped = repeats.evenly_grouped
    buckets_per_task = []

    def record_buckets_per_task(df, bucket_col, n_tasks):
        buckets_per_task.append(df.agg({bucket_col: "max"}).first()[0] / n_tasks)
        return original_evenly_grouped(df, bucket_col, n_tasks)

    monkeypatch.setattr(repeats, "evenly_grouped", record_buckets_per_task)
    assert rows(
        repeats.remove_repeats(create_documents_df(spark, make_repeated_passages()))
    ) == brute_force_remove_repeats(make_repeated_passages(), 100)
    assert buckets_per_task[0] > 4
