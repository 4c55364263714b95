"""Results must not change when shuffle output is lost and Spark recomputes it."""

import threading
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.samples import create_documents_df, replace_random_words, generate_text
from verigrid.llm import (
    collocations,
    embedding_dedup,
    jaccard,
    lines,
    merkle,
    packing,
    repeats,
    sharding,
)


@contextmanager
def losing_shuffle_output(spark):
    """Simulate losing the worker that holds all shuffle output each time a job starts."""
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    scheduler = jvm_context.dagScheduler()
    host = jvm_context.env().blockManager().blockManagerId().host()

    def simulate_worker_loss():
        n_jobs = scheduler.numTotalJobs()
        while not stop_event.wait(0.002):
            if n_jobs != (n_jobs := scheduler.numTotalJobs()):
                scheduler.workerRemoved("worker", host, "lost for the test")

    fault_injector = threading.Thread(target=simulate_worker_loss)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def manifest(docs):
    return sharding.shard_manifest(docs, [1.0, 2.0, 1.0])


def proofs(docs):
    return merkle.build_manifest(
        docs.withColumn("source", F.col("doc_id") % 2), ["doc_id", "text"]
    )


def phrases(docs):
    return collocations.mine_collocations(
        docs.withColumn("lang", F.lit("aa")), min_count=3
    )


OPERATORS = [
    jaccard.near_duplicate_groups,
    lines.deduplicate_lines,
    repeats.remove_repeats,
    packing.packed_sequences,
]


@pytest.mark.parametrize("operator", [*OPERATORS, manifest, proofs, phrases])
def test_results_are_unchanged_after_shuffle_output_loss(spark, operator):
    texts = [
        f"{replace_random_words(generate_text(n % 20, 120), n, 1)}\nA closing line, number {n % 7}"
        for n in range(60)
    ]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (None, texts[0]), (3, texts[4])]
    )
    expected = rows(operator(docs_df))
    with losing_shuffle_output(spark):
        assert rows(operator(docs_df)) == expected


def test_embedding_groups_are_unchanged_after_shuffle_output_loss(spark):
    rng = np.random.default_rng(0)
    vectors = np.tile(rng.normal(size=(20, 32)), (3, 1)) + rng.normal(0, 0.01, (60, 32))
    labelled_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())
    ]
    embeddings_df = spark.createDataFrame(
        labelled_rows, "vec_id long, embedding array<double>, label int"
    )
    with losing_shuffle_output(spark):
        groups = rows(embedding_dedup.near_duplicate_vectors(embeddings_df))
    assert groups == [(vec_id, 2, vec_id % 20, vec_id < 20) for vec_id in range(60)]
