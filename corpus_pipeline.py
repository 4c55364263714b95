"""Build training batches from raw documents: language filtering, deduplication, decontamination and packing.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages
except packing preserve the input columns, regardless of their names. Empty input produces empty output.
"""

import argparse
import logging
from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from verigrid.llm import decontamination, jaccard, language, lines, packing
from verigrid.llm.corpus import table
from verigrid.llm.stage_tables import register_inputs, stored_once
from verigrid.runtime import build_session, new_temp_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Executors retain some memory from each stage, so the pipeline uses smaller buffers than a standalone operator.
_TOKENIZER_CACHE_BYTES = 14 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def _with_small_arrow_batches(stage: Stage) -> Stage:
    """Run a stage with small Arrow batches unless a size is already configured. The setting persists after the call."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_BYTES))
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_arrow_batches
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from the labelled documents.

    Rows with a null `lang` are filtered the same way. If no row is labelled, the corpus is treated as one language.
    """
    return language.filter_by_language(docs, language.learn_profiles(docs))


@_with_small_arrow_batches
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents that contain only such lines.

    Null and blank texts are kept. Null ids sort last, and one copy of a duplicated row keeps its lines.
    """
    return lines.drop_repeated_lines(docs)


@_with_small_arrow_batches
def keep_first_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Documents are compared on their current text, then on their text from before line deduplication. Texts that are
    null or have no words are always kept. Null ids sort last, and one copy of a duplicated row is kept.
    """
    return jaccard.drop_former_near_duplicates(
        jaccard.drop_near_duplicates(docs), table(spark, sf_dir, "documents")
    )


@_with_small_arrow_batches
def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages, and drop documents that are mostly contaminated or contain most of a benchmark item.

    Null texts are kept, and each row is evaluated independently, regardless of its id.
    """
    return decontamination.decontaminate(docs, table(spark, sf_dir, "benchmark"))


@_with_small_arrow_batches
def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the length bucket, batch and padded token ids for each sequence of each document.

    A null or empty text is encoded as just the end token. Rows with null or duplicate ids are all packed.
    """
    return packing.packed_sequences(docs, word_memory=_TOKENIZER_CACHE_BYTES)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_first_of_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to `documents`, writing each result as Parquet and reading it back.

    Results are stored as `1_language_id` and so on under `output`, which defaults to a new folder in the shared
    temp directory. Rerunning with the same `output` resumes after the last completed stage, and fails if the
    input files have changed.
    """
    docs = table(spark, sf_dir, "documents")
    output_dir = output or new_temp_path(spark, "corpus")
    if output:
        register_inputs(spark, output, docs, table(spark, sf_dir, "benchmark"))
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        docs = stored_once(
            spark,
            f"{output_dir}/{stage_number}_{name}",
            partial(stage, spark, docs, sf_dir),
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table of each stage"
    )
    options = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    logging.getLogger("verigrid").setLevel(logging.INFO)
    run(build_session(), options.data, options.output)
