"""Queries that run each operator with its production settings on a full table from a data directory."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verigrid.llm import (
    collocations,
    decontamination,
    embedding_dedup,
    extraction,
    jaccard,
    language,
    lines,
    merkle,
    multi_index,
    packing,
    repeats,
    sharding,
    token_store,
)
from verigrid.llm.corpus import table
from verigrid.llm.tokens import END_ID
from verigrid.runtime import new_temp_path
from verigrid.sources.locations import DataSource

N_SHARDS = 16


def document_languages(spark: SparkSession, data: DataSource) -> DataFrame:
    """Predict each document's language, excluding the 20% marked `held_out` from profile training."""
    docs = table(spark, data, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    predictions = language.identify_language(
        docs, language.learn_profiles(docs.where(fold != 0))
    )
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, data: DataSource) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return jaccard.near_duplicate_groups(table(spark, data, "documents"))


def document_shards(
    spark: SparkSession, data: DataSource, n_shards: int = N_SHARDS
) -> DataFrame:
    """Return each document's shard and slot among equally weighted shards, and its shard after adding one more."""
    manifest = sharding.shard_manifest(
        table(spark, data, "documents"), [1.0] * n_shards
    )
    rebalanced_shard = sharding.document_shard([1.0] * (n_shards + 1)).alias(
        "grown_shard"
    )
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard,
    )


def nearest_embeddings(
    spark: SparkSession, data: DataSource, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours by cosine similarity for each embedding whose id is divisible by `every`."""
    return multi_index.find_nearest_neighbours(
        table(spark, data, "embeddings"), F.col("vec_id") % every == 0, k
    )


def repeated_passages(spark: SparkSession, data: DataSource) -> DataFrame:
    """Remove repeats of at least 100 bytes, returning per-document removal counts and a hash of the remaining text."""
    return repeats.remove_repeats(table(spark, data, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def stored_tokens(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to Parquet, then read them back and return row metadata with checksums."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = [
                zlib.crc32(ids.values.to_numpy().astype("<u4"))
                for ids in batch["token_ids"]
            ]
            yield batch.drop_columns("token_ids").append_column(
                "ids_crc32", pa.array(np.array(checksums, np.int64))
            )

    path = output or new_temp_path(spark, "tokens")
    token_store.write_tokens(table(spark, data, "documents"), path, END_ID, vocabulary)
    output_schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return token_store.read_tokens(spark, path).mapInArrow(
        compute_checksums, output_schema
    )


def deduplicated_lines(spark: SparkSession, data: DataSource) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    return lines.deduplicate_lines(table(spark, data, "documents"))


def length_bucket_batches(
    spark: SparkSession, data: DataSource, vocabulary: str | None = None
) -> DataFrame:
    """Return the length bucket, batch and padded token ids for each sequence in each document."""
    return packing.packed_sequences(
        table(spark, data, "documents"), vocabulary=vocabulary
    )


def page_texts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extraction.extract_main_text(table(spark, data, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_lines", "n_shared")


def benchmark_overlap(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matching benchmark items."""
    contamination = decontamination.find_contamination(
        table(spark, data, "documents"), table(spark, data, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        "item_coverage",
    )


def verified_manifest(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build the Merkle manifest and verify each proof after stripping line feeds from half of the documents."""
    docs = table(spark, data, "documents")
    is_tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    actual = F.when(is_tampered, F.replace("text", F.lit("\n"))).otherwise(
        F.col("text")
    )
    fields = [F.col(name) for name in merkle.LEAF_FIELDS[:-1]]
    expected, actual = (
        merkle.leaf_digest(*fields, text) for text in (F.col("text"), actual)
    )
    manifest = merkle.with_proofs(
        docs.select(
            "doc_id", "source", expected.alias("leaf"), actual.alias("presented")
        )
    )
    return manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        merkle.folded_root(F.col("presented"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def embedding_components(spark: SparkSession, data: DataSource) -> DataFrame:
    """Link and group near-duplicate embeddings within each label, using a cosine similarity threshold of 0.98."""
    return embedding_dedup.near_duplicate_vectors(table(spark, data, "embeddings"))


def top_collocations(
    spark: SparkSession, data: DataSource, n_best: int = 2000
) -> DataFrame:
    """Return the top-scoring bigram and trigram collocations for each language."""
    return collocations.select_top_phrases(
        collocations.mine_collocations(table(spark, data, "documents")), n_best
    )
