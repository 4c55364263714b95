import math
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.samples import (
    sort_rows,
    create_documents_df,
    sort_by_id,
    make_edge_case_rows,
)
from verigrid.llm import queries, sharding


def compute_shard_assignments(spark, weights):
    return [
        shard
        for (shard,) in spark.range(20_000)
        .select(sharding.rendezvous_shard(F.col("id"), weights))
        .collect()
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(compute_shard_assignments(spark, [1, 2, 0, 5]))
    assert [counts[shard] / 20_000 for shard in range(4)] == pytest.approx(
        [1 / 8, 2 / 8, 0, 5 / 8], abs=0.01
    )


def test_rebalancing_only_moves_keys_to_or_from_changed_shard(spark):
    baseline = compute_shard_assignments(spark, [1, 1, 1])

    def get_reassignments(weights):
        return {
            (old, new)
            for old, new in zip(baseline, compute_shard_assignments(spark, weights))
            if old != new
        }

    assert get_reassignments([1, 1, 1, 1]) == {(0, 3), (1, 3), (2, 3)}
    assert get_reassignments([1, 3, 1]) == {(0, 1), (2, 1)}
    assert get_reassignments([0, 1, 1]) == {(0, 1), (0, 2)}


def test_manifest_lists_each_row_once_with_contiguous_slots_in_id_order(
    spark, tmp_path
):
    docs = [(n, "é" * n) for n in range(200)] + make_edge_case_rows()
    manifest = rows(
        sharding.shard_manifest(create_documents_df(spark, docs), [1, 1, 6])
    )
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert [row[:3] for row in manifest] == sort_rows(
        [(n, len(data) + 1, zlib.crc32(data)) for n, data in encoded_docs]
    )
    for shard in range(3):
        shard_rows = sorted(
            (row for row in manifest if row[3] == shard), key=lambda row: row[4]
        )
        assert [row[4] for row in shard_rows] == list(
            range(len(shard_rows))
        ) and shard_rows == sort_by_id(shard_rows)

    sharding.write_shards(
        create_documents_df(spark, docs), [1, 1, 6], f"{tmp_path}/shards"
    )
    written_rows = rows(spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "shard")
    assert written_rows == [(row[0], row[3]) for row in manifest]


def test_document_shards_matches_reference_rendezvous_hashing(spark, tiny_data):
    def assign_shard(doc_id, n_shards):
        seed = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
        hashes = [
            xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed)
            for shard in range(n_shards)
        ]
        return max(
            range(n_shards),
            key=lambda shard: math.log(((hashes[shard] >> 12) + 0.5) / 2**52),
        )

    expected, shard_counts = [], Counter()
    for doc_id, text in rows(
        spark.read.parquet(f"{tiny_data}/documents.parquet"), "doc_id", "text"
    ):
        data, shard = text.encode(), assign_shard(doc_id, 16)
        expected.append(
            (
                doc_id,
                len(data) + 1,
                zlib.crc32(data),
                "key",
                shard,
                shard_counts[shard],
                assign_shard(doc_id, 17),
            )
        )
        shard_counts[shard] += 1
    assert rows(queries.document_shards(spark, tiny_data)) == expected
    assert {row[6] for row in expected if row[6] != row[4]} == {16}


def test_empty_table_and_invalid_weights(spark):
    assert rows(sharding.shard_manifest(create_documents_df(spark, []), [1])) == []
    for weights in ([], [0], [1, -1], [float("nan")]):
        with pytest.raises(ValueError, match="weights"):
            sharding.document_shard(weights)
