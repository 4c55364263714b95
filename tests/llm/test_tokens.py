import os
import random
import zlib
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import rows
from tests.llm.samples import (
    sort_rows,
    create_documents_df,
    sort_by_id,
    make_edge_case_rows,
    generate_text,
)
from verigrid.llm import packing, queries, token_store, tokens


def get_vocabulary_path(name=tokens.DEFAULT_VOCABULARY):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_with_reference_tokenizer(docs, name=tokens.DEFAULT_VOCABULARY):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    return [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
        for doc_id, text in docs
    ]


@pytest.mark.parametrize("name", [tokens.DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_stored_token_ids_match_reference_tokenizer(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(tokens, "WORD_MEMORY", 20_000)
    rng = random.Random(0)
    fragments = [
        *"   \n\n\t\r\x1c\x85\xa0 　'.!<éíà×ж日😀_7",
        "the",
        "s",
        "ll",
        "'re",
        "<|endoftext|>",
    ]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25)))) for n in range(3000)
    ] + make_edge_case_rows()
    token_store.write_tokens(
        create_documents_df(spark, docs),
        f"{tmp_path}/store",
        2,
        get_vocabulary_path(name),
    )
    stored_rows = rows(
        token_store.read_tokens(spark, f"{tmp_path}/store"),
        "start",
        "doc_id",
        "token_ids",
        "n_tokens",
    )
    assert sort_rows([row[1:3] for row in stored_rows]) == sort_rows(
        encode_with_reference_tokenizer(docs, name)
    )
    assert [row[1] for row in stored_rows] == [doc_id for doc_id, _ in sort_by_id(docs)]
    assert [row[0] + row[3] for row in stored_rows] == list(
        accumulate(len(row[2]) for row in stored_rows)
    )


def test_parquet_layout_supports_selective_reads(spark, tmp_path):
    docs = [(n, generate_text(n, 300)) for n in range(400)]
    path = f"{tmp_path}/store"
    token_store.write_tokens(
        create_documents_df(spark, docs),
        path,
        2,
        layout=token_store.StorageLayout(30_000, 8000, 16),
    )
    footers = [
        pq.read_metadata(file) for file in Path(path, "documents").glob("*.parquet")
    ]
    assert max(footer.num_row_groups for footer in footers) > 1
    doc_id_metadata, token_ids_metadata = (
        footers[0].row_group(0).column(index) for index in (1, 4)
    )
    assert (
        "DELTA_BINARY_PACKED" in doc_id_metadata.encodings
        and "RLE_DICTIONARY" in token_ids_metadata.encodings
    )
    assert doc_id_metadata.has_column_index and token_ids_metadata.has_offset_index

    stream = [
        token for _, ids in encode_with_reference_tokenizer(docs) for token in ids
    ]
    for start, end in [
        (0, 1),
        (5000, 150_000),
        (len(stream) - 3, len(stream) + 9),
        (10**9, 10**9 + 1),
    ]:
        chunks = rows(
            token_store.read_token_range(spark, path, start, end), "start", "token_ids"
        )
        assert [token for _, ids in chunks for token in ids] == stream[start:end]


def test_stored_tokens_reports_offsets_lengths_and_checksums(spark, tiny_data):
    expected = encode_with_reference_tokenizer(
        rows(spark.read.parquet(f"{tiny_data}/documents.parquet"), "doc_id", "text")
    )
    offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    assert rows(queries.stored_tokens(spark, tiny_data)) == [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(expected, offsets)
    ]


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_bounds_minimize_padding(histogram, n_buckets):
    def compute_padded_size(bounds):
        return sum(
            count * min(bound for bound in bounds if bound >= n)
            for n, count in histogram.items()
        )

    lengths = sorted(histogram)
    bounds = packing.compute_optimal_bounds(
        np.array(lengths), np.array([histogram[n] for n in lengths]), n_buckets
    )
    candidates = combinations(lengths[:-1], min(n_buckets, len(lengths)) - 1)
    assert len(bounds) <= n_buckets and compute_padded_size(bounds) == min(
        compute_padded_size([*candidate, lengths[-1]]) for candidate in candidates
    )


def test_batches_contain_each_token_once_within_token_budget(spark):
    docs = [(n, generate_text(n, n % 50)) for n in range(300)] + make_edge_case_rows()
    settings = {"max_length": 100, "n_buckets": 4, "token_budget": 512}
    sequences_df = packing.packed_sequences(
        create_documents_df(spark, docs), 2, -1, **settings
    )
    sequences_pdf = sequences_df.toPandas()
    batches = rows(packing.to_batch_matrices(sequences_df))
    assert (
        [batch[0] for batch in batches]
        == sorted(set(sequences_pdf.batch_id))
        == list(range(len(batches)))
    )

    actual_chunks, n_partial_batches = [], 0
    for (_, doc_ids, lengths, matrix), (_, batch_pdf) in zip(
        batches, sequences_pdf.sort_values("batch_row").groupby("batch_id")
    ):
        (width,) = set(map(len, matrix)) | set(batch_pdf.padded_length)
        assert len(matrix) * width <= 512 and lengths == list(batch_pdf.n_tokens)
        assert all(set(ids[n:]) <= {-1} for ids, n in zip(matrix, lengths))
        n_partial_batches += (len(matrix) + 1) * width <= 512
        actual_chunks += [
            (doc_id, ids[:n]) for doc_id, ids, n in zip(doc_ids, matrix, lengths)
        ]
    expected_chunks = [
        (doc_id, ids[offset : offset + 100])
        for doc_id, ids in encode_with_reference_tokenizer(docs)
        for offset in range(0, len(ids), 100)
    ]
    assert n_partial_batches <= sequences_pdf.bucket.nunique() == 4 and sort_rows(
        actual_chunks
    ) == sort_rows(expected_chunks)


def test_length_bucket_batches_round_trip_all_documents(spark, tiny_data):
    packed_pdf = (
        queries.length_bucket_batches(spark, tiny_data).toPandas().sort_values("start")
    )
    assert (packed_pdf.token_ids.map(len) == packed_pdf.padded_length).all()
    assert (
        packed_pdf.groupby("batch_id").padded_length.sum().max() <= packing.TOKEN_BUDGET
    )
    assert all(
        sorted(row_indices) == list(range(len(row_indices)))
        for _, row_indices in packed_pdf.groupby("batch_id").batch_row
    )
    assert encode_with_reference_tokenizer(
        rows(spark.read.parquet(f"{tiny_data}/documents.parquet"), "doc_id", "text")
    ) == [
        (
            doc_id,
            [
                token
                for ids, n in zip(doc_pdf.token_ids, doc_pdf.n_tokens)
                for token in ids[:n]
            ],
        )
        for doc_id, doc_pdf in packed_pdf.groupby("doc_id")
    ]


def test_empty_table(spark, tmp_path):
    token_store.write_tokens(create_documents_df(spark, []), f"{tmp_path}/store", 2)
    assert rows(token_store.read_tokens(spark, f"{tmp_path}/store")) == []
    assert rows(packing.packed_sequences(create_documents_df(spark, []))) == []
