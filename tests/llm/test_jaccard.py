import random
from itertools import combinations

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
from verigrid.llm import jaccard, postings


def brute_force_duplicate_groups(docs, n_words=5, threshold_percent=75):
    docs = sort_by_id(docs)
    tokenized_docs = [(text or "").encode().lower().split() for _, text in docs]
    shingle_sets = [
        {
            tuple(words[k : k + n_words])
            for k in range(max(len(words) - n_words + 1, bool(words)))
        }
        for words in tokenized_docs
    ]
    labels = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return sort_rows(
        [
            (doc_id, len(shingles), docs[label][0])
            for (doc_id, _), shingles, label in zip(docs, shingle_sets, labels)
        ]
    )


def make_near_duplicate_docs():
    """Build near duplicates above and below the threshold, with and without their original, and a transitive chain."""
    texts = [
        replace_random_words(generate_text(cluster, 150), seed, seed % 7 + cluster % 2)
        for cluster in range(4)
        for seed in range(25)
    ]
    words = generate_text(10, 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        generate_text(11, 80) + " " + generate_text(seed, seed)
        for seed in range(12, 40)
    ]
    texts += [
        "one two",
        "ONE\ttwo ",
        "one two three",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force(spark):
    docs = make_near_duplicate_docs() + make_edge_case_rows()
    assert rows(
        jaccard.near_duplicate_groups(create_documents_df(spark, docs))
    ) == brute_force_duplicate_groups(docs)


def test_skew_and_partitioning_settings_do_not_change_groups(
    spark, monkeypatch, nothing_is_small
):
    for module, name, value in [
        (postings, "CROWD", 20),
        (postings, "BUCKET_POSTINGS", 3000),
        (jaccard, "TILE_DOCUMENTS", 8),
        (jaccard, "PAIRS_PER_POSTING", 1),
    ]:
        monkeypatch.setattr(module, name, value)
    assert rows(
        jaccard.near_duplicate_groups(
            create_documents_df(spark, make_near_duplicate_docs())
        )
    ) == brute_force_duplicate_groups(make_near_duplicate_docs())


def test_small_dense_sets_match_brute_force_at_custom_threshold(spark):
    rng = random.Random(1)
    docs = [
        (n, " ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(3, 10))))
        for n in range(250)
    ]
    groups_df = jaccard.near_duplicate_groups(
        create_documents_df(spark, docs), n_words=1, percent=60, n_orders=5
    )
    assert rows(groups_df) == brute_force_duplicate_groups(docs, 1, 60)


def test_jaccard_join_returns_each_similar_pair_of_distinct_sets_once(spark):
    rng = random.Random(2)
    sets = [set(rng.sample("abcdefghijkl", rng.randint(1, 11))) for _ in range(200)]
    join_result = jaccard.jaccard_join(
        create_documents_df(spark, list(enumerate(map(" ".join, sets)))), n_words=1
    )
    assert rows(join_result.members) == [
        (n, len(tokens), sets.index(tokens)) for n, tokens in enumerate(sets)
    ]
    pairs = combinations(sorted(set(map(sets.index, sets))), 2)
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in pairs
    ]
    assert rows(join_result.pairs) == [pair for pair in scored_pairs if pair[3] >= 0.75]


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    texts = [
        "a b c d e f g h",
        "a b c d e f g",
        "k l m n o p q",
        "k l m n o p",
        None,
        None,
    ]
    docs_df = create_documents_df(spark, [*enumerate(texts), (2, texts[2])])
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and rows(
        deduplicated_df, "doc_id"
    ) == [(0,), (2,), (3,), (4,), (5,)]


def test_large_near_duplicate_group_generates_few_candidate_pairs(spark, monkeypatch):
    original_verify = jaccard._verified
    pair_counts = []

    def count_and_verify(candidates, *args):
        pair_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    docs_df = create_documents_df(
        spark,
        [
            (seed, replace_random_words(generate_text(0, 200), seed, 2))
            for seed in range(1500)
        ],
    )
    assert set(rows(jaccard.near_duplicate_groups(docs_df), "component_id")) == {(0,)}
    assert sum(pair_counts) < 20 * 1500


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert rows(jaccard.near_duplicate_groups(create_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="percent"):
        jaccard.near_duplicate_groups(create_documents_df(spark, []), percent=0)
