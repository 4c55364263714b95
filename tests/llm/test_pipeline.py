import pytest

import corpus_pipeline
from tests.compare import assert_tables_equal, run_duckdb_query, rows
from tests.llm.samples import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from verigrid.llm import definitions, queries
from verigrid.runtime import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(50, 30))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return data_dir


def test_each_stage_removes_only_expected_documents(spark, data):
    texts = [
        f"{generate_text(0, 200)}\nAll rights reserved.",
        f"{generate_text(1, 200)}\nAll rights reserved!",
        "日本語",
        generate_text(0, 200),
        replace_random_words(generate_text(1, 200), 4, 2),
        f"{generate_text(5, 200)} {generate_text(50, 30)}",
    ]
    labelled_rows = [
        (doc_id, text, "aa" if doc_id == 0 else None, None, None)
        for doc_id, text in enumerate(texts)
    ]
    docs_df, removed_ids = (
        create_documents_df(
            spark,
            labelled_rows + [(*row, None, None, None) for row in make_edge_case_rows()],
            DOCUMENTS_SCHEMA,
        ),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data))
        assert output_df.dtypes == docs_df.dtypes
        removed_ids[name], docs_df = [
            n
            for (n,) in rows(
                docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        ], output_df
    assert removed_ids == {
        "language_id": [None, 2, 9001, 9002, 9003, 9004],
        "line_dedup": [3, 9006, 2**63 - 1],
        "near_duplicates": [4],
        "decontamination": [5],
    }
    assert rows(docs_df.where("doc_id = 1"), "text", "n_chars") == [
        (generate_text(1, 200), len(generate_text(1, 200)))
    ]
    assert set(
        rows(corpus_pipeline.pack_into_batches(spark, docs_df, data), "doc_id")
    ) == set(rows(docs_df, "doc_id"))


def test_failed_run_resumes_after_last_completed_stage_and_preserves_text(
    spark, data, tmp_path, monkeypatch
):
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    started_stages = []
    spark.read.parquet(f"{data}/benchmark.parquet").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    docs_df = spark.createDataFrame(
        [(n, generate_text(n, 30), "aa", None, None) for n in (1, 50)], DOCUMENTS_SCHEMA
    )
    docs_df.write.parquet(f"{input_dir}/documents.parquet")

    def clean(*args):
        started_stages.append("clean")
        return corpus_pipeline.remove_benchmark_passages(*args)

    def pack(*args):
        started_stages.append("pack")
        batches_df = corpus_pipeline.pack_into_batches(*args)
        return (
            batches_df
            if started_stages.count("pack") > 1
            else batches_df.where("isnull(assert_true(doc_id < 0, 'stopped'))")
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("clean", clean), ("pack", pack)])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, input_dir, output_dir)
    assert rows(corpus_pipeline.run(spark, input_dir, output_dir), "doc_id") == [(1,)]
    assert started_stages == ["clean", "pack", "pack"]
    assert rows(spark.read.parquet(f"{output_dir}/1_clean"), "text") == [
        (generate_text(1, 30),)
    ]
    docs_df.write.parquet(f"{input_dir}/documents.parquet", "append")
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run(spark, input_dir, output_dir)


def test_near_duplicates_are_removed_after_line_dedup_strips_shared_lines(
    spark, tmp_path
):
    shared_lines = [generate_text(n, 40) for n in range(12)]
    texts = [
        "\n".join(shared_lines),
        "\n".join([*shared_lines, generate_text(20, 30)]),
        "\n".join([generate_text(21, 30), *shared_lines]),
        generate_text(22, 30),
    ]
    original_df = spark.createDataFrame(
        [(n, text, "aa", None, None) for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    original_df.write.parquet(f"{tmp_path}/documents.parquet")
    line_deduped_df = materialize(
        corpus_pipeline.remove_repeated_lines(spark, original_df, str(tmp_path))
    )
    unrelated_df = spark.createDataFrame(
        [(1, generate_text(23, 30), None, None, None)], DOCUMENTS_SCHEMA
    )
    deduped_df = corpus_pipeline.keep_first_of_near_copies(
        spark, line_deduped_df.union(unrelated_df), str(tmp_path)
    )
    assert line_deduped_df.count() == 4 and rows(deduped_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, generate_text(23, 30)),
        (3, texts[3]),
    ]


def test_unlabelled_corpus_is_kept_with_warning(spark, data):
    texts = [generate_text(1, 50), generate_text(2, 50), "12 34", None]
    docs_df = spark.createDataFrame(
        [(n, text, None, None, None) for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    with pytest.warns(UserWarning, match="no text is labelled"):
        assert rows(
            corpus_pipeline.keep_known_languages(spark, docs_df, data), "doc_id"
        ) == [(0,), (1,)]


def test_empty_corpus_produces_no_batches(spark, data):
    assert rows(corpus_pipeline.run(spark, data)) == []


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_components, queries.benchmark_overlap]
)
def test_queries_match_reference_sql(spark, small_data, query):
    expected = run_duckdb_query(
        definitions.load_sql_statement(query.__name__), small_data
    )
    assert_tables_equal(
        query(spark, small_data).select(expected.column_names), expected
    )
