import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.samples import (
    sort_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from verigrid.llm import merkle, queries

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def hash_parts(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return hash_parts(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def build_merkle_tree(nodes, fanout):
    """Return the Merkle root and each leaf's proof: its (left, right) sibling hashes at every level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fanout
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + fanout]),
                )
            )
        nodes = [
            hash_parts(nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return nodes[0], proofs


def brute_force_manifest(docs, fanout=3):
    """Return each row with its position, subroot, root and inclusion proof."""
    sources = sorted(
        {row[1] for row in docs},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_docs = sorted(docs, key=lambda row: (row[0] is None, row[0] or 0, leaf(row)))
    source_groups = [
        [row for row in sorted_docs if row[1] == source] for source in sources
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf, group)), fanout) for group in source_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (row, position, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for position, (row, proof) in enumerate(zip(group, proofs))
    ]


def make_sample_documents():
    """Return documents whose sources cover the tree-size and sort-order edge cases.

    Sizes include a single row, a full tree and a full tree plus one row. Source names exercise bytewise ordering.
    """
    sizes = {
        None: 2,
        "": 1,
        "a": 3,
        "B": 4,
        "é": 9,
        "\uffff": 10,
        "😀": 28,
        "hot": 244,
        "+": 82,
        "z": 27,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs = [
        (n * 7919 % 1009, source, "aa", n, f"{generate_text(n, 5)}\n")
        for n, source in enumerate(sources)
    ]
    return docs + [
        (doc_id, "odd", None, None, text) for doc_id, text in make_edge_case_rows()
    ]


@pytest.mark.parametrize(
    "fanout, block_nodes", [(3, merkle.BLOCK_NODES), (3, 9), (2, 8)]
)
def test_manifest_matches_brute_force(
    spark, monkeypatch, nothing_is_small, fanout, block_nodes
):
    monkeypatch.setattr(merkle, "BLOCK_NODES", block_nodes)
    docs = make_sample_documents()
    manifest_df = merkle.build_manifest(
        create_documents_df(spark, docs, DOCUMENTS_SCHEMA), fanout=fanout
    )
    assert rows(manifest_df) == sort_rows(
        [
            (*row[:2], leaf(row), *rest)
            for row, *rest in brute_force_manifest(docs, fanout)
        ]
    )


def test_manifest_handles_single_row_and_empty_table(spark):
    row = (None,) * 5
    assert rows(
        merkle.build_manifest(create_documents_df(spark, [row], DOCUMENTS_SCHEMA)),
        "root",
        "proof",
    ) == [(hash_parts("-----"), [])]
    assert (
        rows(merkle.build_manifest(create_documents_df(spark, [], DOCUMENTS_SCHEMA)))
        == []
    )


def test_with_proofs_preserves_extra_columns_despite_name_collisions(spark):
    leaves_df = create_documents_df(
        spark, [(1, "s", hash_parts("x"))], "doc_id long, source string, leaf string"
    )
    leaves_df = leaves_df.withColumns(
        {name: F.lit(name) for name in ("row", "tree", "n_places", "root")}
    )
    assert rows(merkle.with_proofs(leaves_df)) == [
        (*leaves_df.drop("root").first(), 0, hash_parts("x"), hash_parts("x"), [])
    ]


def test_audit_distinguishes_changed_rows_from_forged_manifest(spark):
    # The altered text and the forged entry are synthetic test data.
    docs = [(doc_id, "s", "aa", 1, "text") for doc_id in (None, 1, 2, 3, 4, 5)]
    modified_docs = [
        docs[0],
        (1, "s", "aa", 1, "altered"),
        docs[3],
        docs[3],
        (4, "s", "aa", 1, "forged"),
        docs[5],
    ]
    modified_docs += [(6, "s", "aa", 1, "text")]
    manifest_df = merkle.build_manifest(
        create_documents_df(spark, docs, DOCUMENTS_SCHEMA)
    )
    forged_df = manifest_df.withColumn(
        "leaf",
        F.when(F.col("doc_id") == 4, leaf(modified_docs[4])).otherwise(F.col("leaf")),
    )
    statuses = rows(
        merkle.audit_dataset(
            forged_df,
            create_documents_df(spark, modified_docs, DOCUMENTS_SCHEMA),
            manifest_df.first().root,
        )
    )
    assert statuses == list(
        zip(
            (None, *range(1, 7)),
            "intact changed missing changed forged intact added".split(),
        )
    )


def test_verified_manifest_flags_only_tampered_documents(spark, tiny_data):
    docs = rows(
        spark.read.parquet(f"{tiny_data}/documents.parquet"), *merkle.LEAF_FIELDS
    )
    expected = []
    for row, _, subroot, root, proof in brute_force_manifest(docs):
        is_tampered = zlib.crc32(str(row[0]).encode()) % 2 == 0
        computed_root = leaf(
            (*row[:4], row[4].replace("\n", "")) if is_tampered else row
        )
        for left, right in proof:
            computed_root = hash_parts([left, computed_root, right])
        is_intact = not (is_tampered and "\n" in row[4])
        expected.append(
            (
                row[0],
                leaf(row),
                subroot,
                root,
                hash_parts(map("".join, proof)),
                computed_root,
                is_intact,
            )
        )
    assert rows(queries.verified_manifest(spark, tiny_data)) == sorted(expected)
    assert {row[-1] for row in expected} == {True, False}


def test_root_check_detects_dropped_or_duplicated_manifest_rows(spark):
    docs_df = spark.range(7).selectExpr(
        "id AS doc_id", "nullif(string(id % 3), '0') AS source", "'text ' || id AS text"
    )
    fields = docs_df.columns
    manifest_df = merkle.build_manifest(docs_df, fields)
    root = manifest_df.first().root
    assert merkle.is_whole(manifest_df, root)
    for tamper in (
        lambda df: df.where("doc_id <> 4"),
        lambda df: df.where("source IS NOT NULL"),
        lambda df: df.union(df.where("doc_id = 6")),
        lambda df: df.limit(0),
    ):
        assert (
            merkle.audit_dataset(tamper(manifest_df), tamper(docs_df), root, fields)
            .where("status <> 'intact'")
            .isEmpty()
        )
        assert not merkle.is_whole(tamper(manifest_df), root)
