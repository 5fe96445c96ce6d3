"""A Merkle manifest of the documents: one root that proves every row, and a proof for each.

Every document is a leaf, and eight neighbouring nodes at a time are hashed into one. The
leaves of a language form a tree of their own, and the roots of the languages form the
tree above them.

Trees are cut into aligned subtrees of ``BLOCK_LEVELS`` levels. A block holds its nodes in
one array in van Emde Boas order: the upper half of its levels first, then the subtrees
below one after the other, each laid out the same way. ``address`` finds a node from its
level and index alone, both to build a block and to fetch siblings. The roots of the
blocks are the leaves of the next pass, so a tree of any size takes one pass per
``BLOCK_LEVELS`` levels, and no task ever holds more than one block of it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundmart.functions.joins import lookup_join
from fundmart.llm.corpus import read_corpus, stored

FANOUT = 8
BLOCK_LEVELS = 4
BLOCK_LEAVES = FANOUT**BLOCK_LEVELS
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


# -- layout of one block -------------------------------------------------------


def size(levels: int) -> int:
    """Nodes of a full tree with ``levels`` levels above its leaves."""
    return (FANOUT ** (levels + 1) - 1) // (FANOUT - 1)


@lru_cache(maxsize=None)
def address(levels: int, level: int, index: int) -> int:
    """Place of a node in the array of a full tree with ``levels`` levels above its leaves.

    ``level`` counts from the leaves, ``index`` from the left within the level.
    """
    if levels == 0:
        return 0
    lower = levels // 2  # the subtrees below have this many levels above their leaves
    upper = levels - lower - 1
    if level > lower:
        return address(upper, level - lower - 1, index)
    width = FANOUT ** (lower - level)
    return size(upper) + index // width * size(lower) + address(lower, level, index % width)


def build(leaves: list[str], levels: int) -> list[str | None]:
    """The array of a block over up to ``FANOUT ** levels`` leaves; missing nodes are None.

    A last run of fewer than eight nodes, even one, is hashed like any other.
    """
    nodes: list[str | None] = [None] * size(levels)
    for index, leaf in enumerate(leaves):
        nodes[address(levels, 0, index)] = leaf
    count = len(leaves)
    for level in range(1, levels + 1):
        for parent in range(-(-count // FANOUT)):
            children = (nodes[address(levels, level - 1, c)] for c in range(parent * FANOUT, min(count, (parent + 1) * FANOUT)))
            nodes[address(levels, level, parent)] = sha256("".join(children).encode()).hexdigest()
        count = -(-count // FANOUT)
    return nodes


def siblings(nodes: list[str | None], levels: int, index: int) -> Iterator[tuple[str, str]]:
    """For a leaf and each node above it but the root: the siblings to its left and to its right, joined."""
    for level in range(levels):
        first = index // FANOUT * FANOUT
        run = [nodes[address(levels, level, i)] or "" for i in range(first, first + FANOUT)]
        yield "".join(run[: index - first]), "".join(run[index - first + 1:])
        index //= FANOUT


# -- trees as tables -----------------------------------------------------------


def _numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` in their tree and its number of leaves, ``total``.

    Rows are sorted over all tasks. A tree's rows in one sorted partition follow each other,
    so a position is a place within the partition plus the rows of earlier partitions,
    and only one count per tree and partition is gathered.
    """
    ordered = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    ordered = stored(ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")))
    parts = ordered.groupBy(tree, "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(tree).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        tree, "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy(tree)).alias("total"))
    found = lookup_join(ordered, parts, [tree, "part"], "inner", materialize=True)
    return found.select(*rows.columns, (F.col("place") - F.col("first") + F.col("before")).alias("position"), "total")


def _levels(total: Column) -> Column:
    """Levels above ``total`` leaves: the least h with ``FANOUT ** h >= total``."""
    bits = F.length(F.bin(total - 1))  # exact for any count, unlike a logarithm
    return F.when(total <= 1, 0).otherwise(F.ceil(bits / 3)).cast("int")


def _build_block(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("position")
    levels = min(int(block["levels"].iloc[0]), BLOCK_LEVELS)
    nodes = build(block["node"].tolist(), levels)
    tree, number, left = block[["tree", "block", "levels"]].iloc[0]
    return pd.DataFrame({
        "tree": [tree], "block": [number], "height": [levels], "levels": [left - levels], "root": [nodes[address(levels, levels, 0)]],
        "nodes": [nodes]})


def build_trees(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every tree, pass by pass, and each tree's root.

    ``leaves`` has the ``tree``, never null, the ``position`` in it, the ``levels`` above and the
    digest ``node``. Each pass reduces its nodes 4,096 to one; the root of a lone leaf is the leaf.
    """
    schema = "tree string, block bigint, height int, levels int, root string, nodes array<string>"
    passes, roots, nodes = [], [], leaves
    while not passes or not nodes.isEmpty():
        blocks = nodes.select("tree", "position", "levels", "node", F.floor(F.col("position") / BLOCK_LEAVES).alias("block"))
        blocks = stored(blocks.groupBy("tree", "block").applyInPandas(_build_block, schema))
        passes.append(blocks)
        roots.append(blocks.where("levels = 0").select("tree", "root"))
        nodes = blocks.where("levels > 0").select("tree", F.col("block").alias("position"), "levels", F.col("root").alias("node"))
    return passes, stored(reduce(DataFrame.unionByName, roots))


def _block_paths(members: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
    """Each member of a block with the siblings from its own level up to the top of everything."""
    nodes, levels, above = block["nodes"].iloc[0].tolist(), int(block["height"].iloc[0]), block["above"].iloc[0].tolist()
    first = int(block["block"].iloc[0]) * BLOCK_LEAVES
    members = members.copy()
    members["above"] = [
        [side for pair in siblings(nodes, levels, position - first) for side in pair] + above for position in members["position"]]
    return members


def _prove_leaves(members: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
    """Each leaf's proof digest and the root that its digest on arrival leads to."""
    members = _block_paths(members, block)
    proofs, folded = [], []
    for node, path in zip(members["arrived"], members["above"]):
        proofs.append(sha256("".join(path).encode()).hexdigest())
        for left, right in zip(path[::2], path[1::2]):
            node = sha256((left + node + right).encode()).hexdigest()
        folded.append(node)
    return members.assign(proof_sha256=proofs, folded_root=folded)[["doc_id", "leaf", "tree", "proof_sha256", "folded_root"]]


def _with_blocks(members: DataFrame, blocks: DataFrame, function, schema: str) -> DataFrame:
    members = members.withColumn("block", F.floor(F.col("position") / BLOCK_LEAVES))
    return members.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInPandas(function, schema)


def _paths_of_blocks(passes: list[DataFrame], above_trees: DataFrame) -> list[DataFrame]:
    """The blocks of every pass, each with the siblings above its root; worked out from the top down."""
    done: list[DataFrame] = []
    for number in range(len(passes) - 1, -1, -1):
        blocks = passes[number]
        tops = lookup_join(blocks.where("levels = 0"), above_trees, "tree", "inner")
        if number + 1 < len(passes):
            inner = blocks.where("levels > 0").select("tree", F.col("block").alias("position"))
            paths = _with_blocks(inner, done[0], lambda m, b: _block_paths(m, b)[["tree", "position", "above"]], "tree string, position bigint, above array<string>")
            tops = tops.unionByName(blocks.join(paths.withColumnRenamed("position", "block"), ["tree", "block"]))
        done.insert(0, stored(tops.select("tree", "block", "height", "nodes", "above")))
    return done


# -- the manifest of the documents ----------------------------------------------


def _digest(docs: DataFrame, text: Column) -> Column:
    values = [text if c == "text" else F.col(c).cast("string") for c in LEAF_COLUMNS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def prove_documents(docs: DataFrame, arrived: DataFrame | Column | None = None) -> DataFrame:
    """The manifest of ``docs``, and for every row whether the text that arrived still matches it.

    ``arrived`` is the text to hold against the manifest, by default the text itself. Returns each
    row's ``leaf``, the root of its language and of everything, a digest of its proof (all
    siblings up to the root), the root that its text on arrival leads to, and whether
    that is the right one. Any column may be null, and null and empty texts differ. Rows
    of a language are ordered by id and, where ids repeat, by digest. Other columns are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))  # never null, and in the order of the languages with null first
    leaf = _digest(docs, F.col("text"))
    on_arrival = leaf if arrived is None else _digest(docs, arrived)
    rows = docs.select("doc_id", tree.alias("tree"), leaf.alias("leaf"), on_arrival.alias("arrived"))
    rows = stored(_numbered(rows, "tree", ["doc_id", "leaf"]).withColumn("levels", _levels(F.col("total"))))

    passes, subroots = build_trees(rows.select("tree", "position", "levels", F.col("leaf").alias("node")))
    top = _numbered(subroots.select(F.lit("top").alias("all"), "tree", "root"), "all", ["tree"])
    top = stored(top.select(F.col("all").alias("tree"), F.col("tree").alias("member"), "position", _levels(F.col("total")).alias("levels"), "root"))
    top_passes, roots = build_trees(top.select("tree", "position", "levels", F.col("root").alias("node")))

    nothing_above = top.select("tree").distinct().withColumn("above", F.array().cast("array<string>"))
    top_blocks = _paths_of_blocks(top_passes, nothing_above)[0]
    above_trees = stored(_with_blocks(
        top.select("tree", "member", "position"), top_blocks, lambda m, b: _block_paths(m, b)[["member", "above"]].set_axis(["tree", "above"], axis=1), "tree string, above array<string>"))

    leaves = rows.select(F.col("doc_id").cast("string"), "tree", "position", "leaf", "arrived")
    schema = "doc_id string, leaf string, tree string, proof_sha256 string, folded_root string"
    proven = _with_blocks(leaves, _paths_of_blocks(passes, above_trees)[0], _prove_leaves, schema)

    root = roots.first()
    root = F.lit(root["root"] if root else None).cast("string")
    named = lookup_join(proven, subroots.withColumnRenamed("root", "subroot"), "tree", "inner")
    return named.select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document of a folder, a third of them after their text was lower-cased on the way."""
    docs = read_corpus(spark, tables_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return prove_documents(docs, F.when(tampered, lowered).otherwise(F.col("text")))
