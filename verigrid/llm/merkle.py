"""A Merkle manifest of a dataset, with a proof for every row, in SQL functions alone.

Nodes are cut into aligned blocks, and a block keeps each of its levels as one string of hex digests. Digests have
a fixed width, so a parent is the hash of a substring, and a node's siblings are the substrings on either side of it.
The blocks' own roots are the nodes of the next tier. So no task holds more than a block, however large a group is.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verigrid.functions.values import verbatim
from verigrid.operators.ranking import with_row_index
from verigrid.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    releasing_stages,
)

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 3

# A block is the largest whole subtree with no more nodes than this.
BLOCK_NODES = 256

_DIGEST_HEX_LENGTH = 64
_PROOF_TYPE = "array<struct<before string, after string>>"

# A proof takes about the room of this many narrow rows.
_PROOF_ROWS = 64


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS, fanout: int = FANOUT
) -> DataFrame:
    """For each row: `doc_id`, `source`, the `leaf` of its `fields`, and what `with_proofs` adds."""
    leaf = leaf_digest(*map(verbatim, fields)).alias("leaf")
    return with_proofs(docs.select("doc_id", "source", leaf), fanout)


def leaf_digest(*fields: Column) -> Column:
    """The hash of some values, each as `-` if null and else as its count of UTF-8 bytes, a colon and its text."""
    texts = (field.cast("string") for field in fields)
    framed = (
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return _sha256_concat(*framed)


@releasing_stages
def with_proofs(leaves: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Add `position`, `subroot`, `root` and `proof` to narrow rows that have a `doc_id`, a `source` and a `leaf`.

    A source's leaves ascend by id. While it has several nodes, every `fanout` successive ones become their hash, the
    last run too, however short. What remains is its subroot. The subroots, in the byte order of their sources, give
    the root in the same way. A proof lists, from the leaf upwards, the siblings `before` and `after` each node.

    A null source is a source, and the first. Null ids come last, rows that share an id are in the order of their
    leaves, and each copy of a row has a position of its own. An empty table gives no rows. Other columns are
    carried along, unless they have the name of an added one.
    """
    if not 2 <= fanout <= BLOCK_NODES:
        raise ValueError(f"fanout must be from 2 to {BLOCK_NODES}")

    def above_subroots(subroots: DataFrame) -> DataFrame:
        nodes = _build_indexed_nodes(subroots, F.lit(b""), "digest", F.col("tree"))
        return _attach_proofs(nodes, fanout, above_root).withColumn(
            "subroot", F.col("digest")
        )

    def above_root(root: DataFrame) -> DataFrame:
        return root.withColumns(
            {
                "subroot": F.col("digest"),
                "root": F.col("digest"),
                "proof": F.array().cast(_PROOF_TYPE),
            }
        )

    tree = F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("")
    ).cast("binary")
    leaves = materialize(leaves.drop("position", "subroot", "root", "proof"))
    return _attach_proofs(
        _build_indexed_nodes(leaves, tree, "leaf", F.isnull("doc_id"), F.col("doc_id")),
        fanout,
        above_subroots,
    )


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to. It is the manifest's root only if the leaf is the listed one."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, siblings: _sha256_concat(
            siblings["before"], node, siblings["after"]
        ),
    )


def proof_digest(proof: Column) -> Column:
    """One hash of all siblings of a proof, level by level and left to right."""
    return _sha256_concat(
        F.array_join(
            F.transform(proof, lambda level: F.concat(level["before"], level["after"])),
            "",
        )
    )


def audit_dataset(
    manifest: DataFrame, docs: DataFrame, root: str, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Hold a dataset to a stored manifest and a trusted `root`. Returns each `doc_id`, null too, with a `status`.

    It is `forged` if the manifest's own entry does not lead to the root, `added` or `missing` if only one side has
    the id, `changed` if the rows with that id differ in content or number, and otherwise `intact`. A row that was
    dropped or doubled in the manifest as well is found only by `is_whole`.
    """
    is_forged = ~folded_root(F.col("leaf"), F.col("proof")).eqNullSafe(root)
    listed = manifest.select(
        "doc_id", "leaf", F.lit(1).alias("listed"), is_forged.alias("forged")
    )
    present = docs.select(
        "doc_id", leaf_digest(*map(verbatim, fields)), F.lit(0), F.lit(False)
    )
    copies = listed.union(present).groupBy("doc_id", "leaf")
    copies = copies.agg(
        *map(
            F.expr,
            (
                "sum(listed) AS listed",
                "sum(1 - listed) AS present",
                "any(forged) AS forged",
            ),
        )
    )
    status = (
        F.when(F.bool_or("forged"), "forged")
        .when(F.sum("listed") == 0, "added")
        .when(F.sum("present") == 0, "missing")
        .when(F.bool_or(F.expr("listed <> present")), "changed")
        .otherwise("intact")
    )
    return copies.groupBy("doc_id").agg(status.alias("status"))


@releasing_stages
def is_whole(manifest: DataFrame, root: str, fanout: int = FANOUT) -> bool:
    """Whether a manifest lists all leaves of a trusted `root`, and each only as often as the tree has it.

    A proof shows that its row belongs to the tree, not that the other rows are still there. So the tree is built
    again from the listed leaves, which needs no text. An empty manifest has no root and is never whole.
    """
    rebuilt = (
        with_proofs(manifest.select("doc_id", "source", "leaf"), fanout)
        .select("root")
        .first()
    )
    return rebuilt is not None and rebuilt.root == root


def _build_indexed_nodes(
    rows: DataFrame, tree: Column, digest: str, *order: Column
) -> DataFrame:
    """Make each `row` a node with a `digest` and a `place` among the `n_places` of its `tree`."""
    keys = {
        f"order_{n}": key
        for n, key in enumerate(
            (*order, F.col(digest), F.monotonically_increasing_id())
        )
    }
    named = {"row": F.struct("*"), "tree": tree, "digest": F.col(digest), **keys}
    return with_row_index(
        rows.select(*(value.alias(name) for name, value in named.items())),
        list(keys),
        ["tree"],
    )


def _attach_proofs(
    nodes: DataFrame, fanout: int, above_top: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Each node's `row` with its proof. `above_top` carries that on from the last node of each tree."""
    height = max(
        level
        for level in range(BLOCK_NODES.bit_length())
        if fanout**level <= BLOCK_NODES
    )
    size = fanout**height
    blocks, sizes = materialize_with_metrics(
        _build_subtree_blocks(nodes, fanout, height),
        n=F.count("*"),
        most=F.max("n_places"),
    )
    tops = blocks.select("tree", "block", "n_places", "digest")
    if (sizes["most"] or 0) > size:
        tier = (
            "struct(tree, block) AS row",
            "block AS place",
            f"(n_places - 1) div {size} + 1 AS n_places",
        )
        above = _attach_proofs(
            tops.selectExpr("tree", "digest", *tier), fanout, above_top
        )
    else:
        above = above_top(tops)
    above = materialize(above.select("tree", "block", "subroot", "root", "proof"))

    def proved(row: Column, index: Column) -> Column:
        inside = F.slice(
            F.array(*(_get_siblings(index, level, fanout) for level in range(height))),
            1,
            F.col("n_levels"),
        )
        return F.struct(
            row.alias("row"),
            (F.col("block") * size + index).alias("position"),
            inside.alias("inside"),
        )

    blocks = blocks.join(
        broadcast_if_small(above, sizes["n"] * _PROOF_ROWS), ["tree", "block"]
    )
    rows = blocks.select(
        "subroot", "root", "proof", F.inline(F.transform("rows", proved))
    )
    return rows.select(
        "row.*",
        "position",
        "subroot",
        "root",
        F.concat("inside", "proof").alias("proof"),
    )


def _build_subtree_blocks(nodes: DataFrame, fanout: int, height: int) -> DataFrame:
    """Each block's `rows`, the strings `level_0` and so on, and the `digest` that its `n_levels` end in."""
    members = F.expr(
        "array_sort(collect_list(struct(place, digest, row)), (a, b) -> int(a.place - b.place))"
    )
    blocks = nodes.groupBy(
        "tree", "n_places", F.expr(f"place div {fanout**height}").alias("block")
    )
    blocks = blocks.agg(members.alias("members")).withColumns(
        {
            "rows": F.col("members.row"),
            "n_levels": sum(
                (F.col("n_places") > fanout**level).cast("int")
                for level in range(height)
            ),
            # Binary, as substrings of text are found by counting characters from its start.
            "level_0": F.array_join("members.digest", "").cast("binary"),
        }
    )
    for level in range(height):
        blocks = blocks.withColumn(
            f"level_{level + 1}", _compute_parent_level(F.col(f"level_{level}"), fanout)
        )
    top = F.elt(
        F.col("n_levels") + 1, *(f"level_{level}" for level in range(height + 1))
    )
    return blocks.withColumn("digest", top.cast("string")).drop(
        "members", f"level_{height}"
    )


def _compute_parent_level(level: Column, fanout: int) -> Column:
    run = fanout * _DIGEST_HEX_LENGTH
    starts = F.sequence(F.lit(1), F.length(level), F.lit(run))
    return F.array_join(
        F.transform(
            starts, lambda start: _sha256_concat(F.substring(level, start, run))
        ),
        "",
    ).cast("binary")


def _get_siblings(index: Column, level: int, fanout: int) -> Column:
    """On one level of a block, the rest of the run that holds the ancestor of node `index`."""
    node = (index / fanout**level).cast("int")
    digests = F.col(f"level_{level}")
    n_before = node % fanout
    before = F.substring(
        digests,
        (node - n_before) * _DIGEST_HEX_LENGTH + 1,
        n_before * _DIGEST_HEX_LENGTH,
    )
    after = F.substring(
        digests,
        (node + 1) * _DIGEST_HEX_LENGTH + 1,
        (fanout - 1 - n_before) * _DIGEST_HEX_LENGTH,
    )
    return F.struct(
        before.cast("string").alias("before"), after.cast("string").alias("after")
    )


def _sha256_concat(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)
