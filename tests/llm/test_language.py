from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.samples import (
    sort_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from verigrid.llm import language, queries

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "sch ü berg ein st", "cc": "ño ció el ar ue"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def profile(texts, size):
    counts = Counter()
    for text in texts:
        for is_word, letters in groupby((text or "").lower(), str.isalpha):
            word = f" {''.join(letters)} " if is_word else ""
            counts.update(
                word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def find_nearest_language(text, profiles, size):
    doc_profile = profile([text], size)
    penalty = max(size, *map(len, profiles.values()))
    if not doc_profile:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                (
                    abs(lang_profile.index(ngram) - rank)
                    if ngram in lang_profile
                    else penalty
                )
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, lang_profile in profiles.items()
    )
    return lang, round(1 - distance / (penalty * len(doc_profile)), 9)


@pytest.fixture(scope="module")
def labelled():
    docs = [
        (seed, generate_text(seed, 3 + seed, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(12)
    ]
    return docs + [
        (*row, "aa" if row[0] == 9007 else None) for row in make_edge_case_rows()
    ]


def test_profiles_and_scores_match_brute_force(spark, labelled):
    docs_df = create_documents_df(spark, labelled, LABELLED_SCHEMA)
    profiles = language.learn_profiles(docs_df, size=60)
    assert profiles == {
        lang: profile([row[1] for row in labelled if row[2] == lang], 60)
        for lang in SYLLABLES
    }
    predictions_df = language.identify_language(docs_df, profiles, size=25).withColumn(
        "score", F.round("score", 9)
    )
    assert rows(predictions_df) == sort_rows(
        [
            (doc_id, *find_nearest_language(text, profiles, 25))
            for doc_id, text, _ in labelled
        ]
    )


def test_ties_break_alphabetically_and_long_texts_are_not_truncated(spark):
    profiles = {
        "zz": profile(["ab"], 9),
        "yy": profile(["ab"], 9),
        "xx": profile(["cd"], 9),
    }
    docs_df = create_documents_df(
        spark, [(1, "ab"), (2, "ab " * 100_000 + "cd " * 100_001)]
    )
    assert rows(language.identify_language(docs_df, profiles, size=7), "lang_pred") == [
        ("xx",),
        ("yy",),
    ]


def test_filter_keeps_rows_unchanged_and_rejects_unknown_scripts(spark, labelled):
    docs_df = create_documents_df(
        spark,
        [*labelled[:36], (50, "日本語", None), (51, None, "aa"), (52, "1 2", "aa")],
        LABELLED_SCHEMA,
    )
    profiles = language.learn_profiles(docs_df)
    filtered_df = language.filter_by_language(docs_df, profiles)
    assert filtered_df.columns == docs_df.columns and rows(filtered_df) == rows(
        docs_df.where("doc_id < 50")
    )
    assert set(
        rows(language.filter_by_language(docs_df, profiles, languages=["bb"]), "lang")
    ) == {("bb",)}


def test_language_is_undetermined_without_labels(spark):
    assert (
        language.learn_profiles(create_documents_df(spark, [], LABELLED_SCHEMA)) == {}
    )
    assert rows(
        language.identify_language(create_documents_df(spark, [(1, "words")]), {})
    ) == [(1, "und", 0.0)]


def test_held_out_accuracy_exceeds_95_percent(spark, small_data):
    predictions_df = queries.document_languages(spark, small_data).where("held_out")
    evaluation_df = predictions_df.join(
        spark.read.parquet(f"{small_data}/documents.parquet"), "doc_id"
    )
    assert evaluation_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.95


def test_held_out_labels_do_not_leak_into_predictions(spark, tiny_data, tmp_path):
    docs_df = spark.read.parquet(f"{tiny_data}/documents.parquet")
    corrupted_label = F.when(
        F.expr("crc32(binary(string(doc_id))) % 5 = 0"), "xx"
    ).otherwise(F.col("lang"))
    docs_df.withColumns({"lang": corrupted_label, "source": F.lit("")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows(queries.document_languages(spark, str(tmp_path))) == rows(
        queries.document_languages(spark, tiny_data)
    )
