"""A Merkle tree over a table, with a version of the tree for every changed row.

Each row is a leaf. The leaves of a language, in order of their ids, form a tree
in which two neighbours become one node (a last one without neighbour becomes a
node alone); the languages' roots form the top tree in the same way.

Trees are persistent: a changed leaf makes a new version that shares every node it
does not touch and copies only the leaf's ancestors. Leaves are dealt to tasks in
aligned blocks, each a whole subtree. A version copies its ancestors inside the
block first. Above the block it goes on in the same task, with the shared nodes
beside its path, which are the same for the whole block. So no task holds more
than a block, whatever the size of a language.

Rows with equal language and id follow each other by their leaf; null ids come
first, and null is a language of its own. An empty table has no leaves and gives
no rows.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.llm.tables import read, stored

#: Levels of the tree in one block: 1,024 leaves.
BLOCK_LEVELS = 10
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
NODES = "tree string, position long, digest string, n long"
#: ``before`` and ``after`` hold, level by level, the digest left and right of the path ('' if there is none).
PATHS = "tree string, position long, before array<string>, after array<string>, root string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(**changed: Column) -> Column:
    """The digest of a row's fields, each with its length, so that no two rows read alike."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def subtree(leaves: list[str], levels: int) -> list[list[str]]:
    """All levels of nodes, from the leaves up."""
    nodes = [leaves]
    for _ in range(levels):
        below = nodes[-1]
        nodes.append([digest("".join(below[k : k + 2])) for k in range(0, len(below), 2)])
    return nodes


def beside(nodes: list[list[str]], leaf: int) -> tuple[list[str], list[str]]:
    """The digests left and right of a leaf's path to the top, level by level."""
    before, after = [], []
    for level in nodes[:-1]:
        before.append(level[leaf - 1] if leaf % 2 else "")
        after.append(level[leaf + 1] if leaf % 2 == 0 and leaf + 1 < len(level) else "")
        leaf //= 2
    return before, after


def copied_path(leaf: str, before: list[str], after: list[str]) -> list[str]:
    """The nodes that a version with this leaf does not share with the others: the leaf and its ancestors."""
    nodes = [leaf]
    for left, right in zip(before, after):
        nodes.append(digest(left + nodes[-1] + right))
    return nodes


def _block(table: pa.Table, column: str, levels: int) -> tuple[pa.Table, list[list[str]]]:
    """A block in order, and its nodes: ``levels`` levels, or as many as a smaller tree has."""
    table = table.sort_by("position")
    n = table.column("n")[0].as_py()
    return table, subtree(table.column(column).to_pylist(), min(levels, (n - 1).bit_length()))


def _top(levels: int, table: pa.Table) -> pa.Table:
    """A block's top node, as a leaf of the tree above."""
    table, nodes = _block(table, "digest", levels)
    tree, block, n = (table.column(c)[0].as_py() for c in ("tree", "block", "n"))
    return pa.table({"tree": [tree], "position": [block], "digest": nodes[-1], "n": [-(-n >> levels)]})


def _paths_below(levels: int, table: pa.Table, above: pa.Table) -> pa.Table:
    """The path of each node of a block, continued by the block's own."""
    table, nodes = _block(table, "digest", levels)
    up = above.to_pylist()[0]
    paths = [beside(nodes, k) for k in range(len(table))]
    return pa.table({
        "tree": table.column("tree"),
        "position": table.column("position"),
        "before": pa.array([b + up["before"] for b, _ in paths], pa.list_(pa.string())),
        "after": pa.array([a + up["after"] for _, a in paths], pa.list_(pa.string())),
        "root": [up["root"]] * len(table),
    })


def paths(nodes: DataFrame, levels: int) -> DataFrame:
    """The path to the root for every leaf (tree, position, digest, n) of each tree."""
    if (nodes.agg(F.max("n")).first()[0] or 0) <= 1:
        nothing = F.array().cast("array<string>")
        return nodes.select("tree", "position", nothing.alias("before"), nothing.alias("after"), F.col("digest").alias("root"))
    return _with_path(nodes, paths(block_tops(nodes, levels), levels), _paths_below, PATHS, levels)


def block_tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The top node of every block, as leaves of the trees above."""
    return stored(_in_blocks(nodes, levels).applyInArrow(lambda table: _top(levels, table), NODES), "block-tops")


def _in_blocks(nodes: DataFrame, levels: int):
    return nodes.withColumn("block", F.shiftright("position", levels)).groupBy("tree", "block")


def _with_path(nodes: DataFrame, above: DataFrame, function, schema: str, levels: int) -> DataFrame:
    """Run ``function`` on each block and the path of its top node."""
    blocks = _in_blocks(nodes, levels).cogroup(above.groupBy("tree", "position"))
    return blocks.applyInArrow(lambda table, path: function(levels, table, path), schema)


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position``, gapless from 0 within each ``tree``, and the tree's number of leaves ``n``.

    Rows are sorted over all tasks; a row's position is its place in its task plus what the tasks before it hold.
    """
    in_order = stored(leaves.orderBy("tree", *order).withColumn("__at", F.monotonically_increasing_id()), "leaves")
    in_order = in_order.withColumn("__task", F.shiftright("__at", 33))
    earlier = Window.partitionBy("tree").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    counts = in_order.groupBy("tree", "__task").agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__rows")).select(
        "tree", "__task", "__first",
        F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"), F.sum("__rows").over(Window.partitionBy("tree")).alias("n"),
    )
    placed = in_order.join(counts, ["tree", "__task"])
    return placed.withColumn("position", F.col("__at") - F.col("__first") + F.col("__before")).select(*leaves.columns, "position", "n")


def _verified(levels: int, table: pa.Table, above: pa.Table) -> pa.Table:
    """Proof and refolded root of every leaf of a block; the leaf found now may differ from the recorded one."""
    table, nodes = _block(table, "leaf", levels)
    up = above.to_pylist()[0]
    proofs, folded = [], []
    for k, found in enumerate(table.column("found").to_pylist()):
        before, after = beside(nodes, k)
        in_block = copied_path(found, before, after)
        folded.append(copied_path(in_block[-1], up["before"], up["after"])[-1])
        proofs.append(digest("".join(left + right for left, right in zip(before + up["before"], after + up["after"]))))
    return pa.table({
        "doc_id": table.column("doc_id"),
        "leaf": table.column("leaf"),
        "subroot": [up["subroot"]] * len(table),
        "root": [up["root"]] * len(table),
        "proof_sha256": proofs,
        "folded_root": folded,
        "verified": [f == up["root"] for f in folded],
    })


def verified_rows(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check each row (doc_id long, lang, leaf, found) against the tree of all recorded leaves.

    ``leaf`` is the recorded digest, ``found`` the one to check. Returns doc_id, leaf,
    subroot (its language's root), root, proof_sha256 (of the digests beside its
    path), folded_root (from ``found`` and that path) and verified. A block has
    2 ** ``levels`` leaves.
    """
    # Null sorts before every language, the empty one included.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    placed = stored(numbered(leaves.select(tree.alias("tree"), "doc_id", "leaf", "found"), ["doc_id", "leaf"]), "placed-leaves")
    within = stored(paths(block_tops(placed.withColumnRenamed("leaf", "digest"), levels), levels), "paths")
    subroots = within.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("member"), F.col("root").alias("digest"))
    subroots = stored(numbered(subroots, ["member"]), "subroots")
    top = paths(subroots, levels).join(subroots.select("position", "member"), "position").select(
        F.col("member").alias("tree"), F.col("before").alias("top_before"), F.col("after").alias("top_after"), F.col("root").alias("top")
    )
    above = within.join(top, "tree").select(
        "tree", "position", F.concat("before", "top_before").alias("before"), F.concat("after", "top_after").alias("after"),
        F.col("root").alias("subroot"), F.col("top").alias("root"),
    )
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _with_path(placed, above, _verified, schema, levels)


def tampered_documents(spark: SparkSession, tables_dir: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check every document against the manifest after one in seven, chosen by the checksum of its id, had its length altered."""
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    changed = F.when(tampered & F.col("n_chars").isNotNull(), leaf_of(n_chars=F.try_add("n_chars", F.lit(1))))
    docs = read(spark, tables_dir, "documents").select("doc_id", "lang", leaf_of().alias("leaf"), changed.alias("changed"))
    return verified_rows(docs.select(F.col("doc_id").cast("long"), "lang", "leaf", F.coalesce("changed", "leaf").alias("found")), levels)
