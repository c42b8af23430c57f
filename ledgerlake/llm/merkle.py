"""A Merkle manifest of a dataset: one root hash, and a short proof for every row.

Rows of a group (say, a language) are the leaves of a tree in key order, and the
groups' roots are the leaves of one more tree.  An aligned block of a level
is one string of hex digests, each 64 characters wide.  Fixed-width substrings of
it hash to the parents, the substrings beside a node are its siblings, and
the tops of all blocks are the next nodes, until one is left.  A block holds a
bounded number of nodes, so a group may hold any share of all rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored, with_row_numbers

WIDTH = 64  # hex characters of a SHA-256 digest


def leaf_hash(docs: DataFrame, columns: list[str]) -> Column:
    """SHA-256 over the columns: each as its length in bytes, a colon and its text, or a dash if null."""
    text = lambda c: docs[c].cast("string")
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text(c)), F.lit(":"), text(c)), F.lit("-"))
                             for c in columns]), 256)


@dataclass
class Shape:
    """How many children a node has, and how many levels a block spans."""

    arity: int = 2
    depth: int = 8

    @property
    def block(self) -> int:
        return self.arity ** self.depth


def _parents(level: Column, arity: int) -> Column:
    """The next level's string: a hash of every ``arity`` digests, and of what is left at the end."""
    run = WIDTH * arity
    at = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / run).cast("int"))
    return F.array_join(F.transform(at, lambda i: F.sha2(F.substring(level, i * run + 1, F.lit(run)), 256)), "")


def _blocks(nodes: DataFrame, shape: Shape) -> DataFrame:
    """Blocks of nodes (tree, at, node, size) with the string of each level that has parents, and their top."""
    blocks = (nodes.groupBy("tree", F.floor(F.col("at") / shape.block).alias("block"), "size")
              .agg(F.array_sort(F.collect_list(F.struct("at", "node"))).alias("nodes"))
              .withColumn("_0", F.array_join(F.transform("nodes", lambda n: n["node"]), "")).drop("nodes"))
    whole = F.col("size") <= shape.block  # a tree in one block ends at its root
    for k in range(shape.depth):
        level = F.col(f"_{k}")
        blocks = blocks.withColumn(f"_{k + 1}", F.when(~whole | (F.length(level) > WIDTH), _parents(level, shape.arity)))
    levels = [F.when(F.col(f"_{k + 1}").isNotNull(), F.col(f"_{k}")) for k in range(shape.depth)]
    return blocks.select("tree", "block", "size", F.array_compact(F.array(*levels)).alias("levels"),
                         F.coalesce(*[F.col(f"_{k}") for k in range(shape.depth, -1, -1)]).alias("top"))


def _siblings(levels: Column, at: Column, shape: Shape) -> Column:
    """What stands left and right of a node among its parent's children, from its level up."""
    def beside(level: Column, k: Column) -> Column:
        node = F.floor(at % shape.block / F.pow(F.lit(float(shape.arity)), k)).cast("int")
        first = node - node % shape.arity
        cut = lambda start, count: F.substring(level, start * WIDTH + 1, count * WIDTH)
        return F.struct(cut(first, node - first).alias("left"),
                        cut(node + 1, first + shape.arity - 1 - node).alias("right"))
    return F.transform(levels, beside)


def _grow(nodes: DataFrame, largest: int, shape: Shape) -> list[DataFrame]:
    """All tiers of blocks from the leaves up; the last has one block for each tree."""
    tiers = [stored(_blocks(nodes, shape), "merkle-blocks")]
    while largest > shape.block:
        largest = -(-largest // shape.block)
        nodes = tiers[-1].select("tree", F.col("block").alias("at"), F.col("top").alias("node"),
                                 F.ceil(F.col("size") / shape.block).alias("size"))
        tiers.append(stored(_blocks(nodes, shape), "merkle-blocks"))
    return tiers


def _with_paths(tiers: list[DataFrame], above: DataFrame, shape: Shape) -> DataFrame:
    """The lowest tier with ``path``: the siblings of each block's top, up to the root.

    ``above`` has the path of each tree's own root, and what else goes with the tree.
    """
    paths = tiers[-1].join(above, "tree")
    for tier in reversed(tiers[:-1]):
        parents = paths.withColumnsRenamed({"block": "_parent", "levels": "_levels"}).drop("top", "size")
        paths = (tier.withColumn("_parent", F.floor(F.col("block") / shape.block)).join(parents, ["tree", "_parent"])
                 .withColumn("path", F.concat(_siblings(F.col("_levels"), F.col("block"), shape), "path"))
                 .drop("_parent", "_levels"))
    return paths


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of its path."""
    return F.reduce(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


@dataclass
class Manifest:
    """Stored leaves (key, leaf, tree, at) and blocks (with path, subroot and root) of a dataset."""

    leaves: DataFrame
    blocks: DataFrame
    columns: list[str]
    key: str
    shape: Shape

    def verify(self, docs: DataFrame) -> DataFrame:
        """Check each row of ``docs``, which may have changed since, against the manifest.

        Returns the key, leaf (as in the manifest), subroot, root, path
        (siblings left and right, from the leaf up), folded_root (from the row as
        it is now) and verified.  A row whose key the manifest lacks is not
        verified and has nulls.  Among leaves with one key, a row is held against
        the one equal to it, or else against the first.
        """
        now = docs.select(docs[self.key].alias("_key"), leaf_hash(docs, self.columns).alias("_now"))
        equal = self.leaves.groupBy("key", "leaf").agg(F.min(F.struct("tree", "at")).alias("_equal"))
        first = self.leaves.groupBy("key").agg(F.min(F.struct("tree", "at", "leaf")).alias("_first"))
        placed = (now.join(equal, now["_key"].eqNullSafe(equal["key"]) & (F.col("_now") == F.col("leaf")), "left")
                  .drop("key", "leaf"))
        placed = placed.join(first, placed["_key"].eqNullSafe(first["key"]), "left").select(
            "_key", "_now", F.when(F.col("_equal").isNotNull(), F.col("_now")).otherwise(F.col("_first")["leaf"]).alias("leaf"),
            F.coalesce(F.col("_equal")["tree"], F.col("_first")["tree"]).alias("tree"),
            F.coalesce(F.col("_equal")["at"], F.col("_first")["at"]).alias("at"))
        found = (placed.withColumn("block", F.floor(F.col("at") / self.shape.block))
                 .join(self.blocks, ["tree", "block"], "left")
                 .withColumn("path", F.concat(_siblings(F.col("levels"), F.col("at"), self.shape), "path"))
                 .select(F.col("_key").alias(self.key), "leaf", "subroot", "root", "path",
                         fold(F.col("_now"), F.col("path")).alias("folded_root")))
        return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def build_manifest(docs: DataFrame, columns: list[str], key: str = "doc_id", group: str = "lang",
                   shape: Shape = Shape()) -> Manifest:
    """Hash every row and build the tree over them.

    Leaves of a group stand in the order of their keys, null first, and rows
    with one key in the order of their hashes.  Groups stand in the order of
    their names, null first.  While several nodes are left on a level, every
    ``shape.arity`` successive ones, or what is left at the end, become one.  An
    empty table has no leaves and no root.
    """
    rows = docs.select(docs[group].alias("_group"), docs[key].alias("key"), leaf_hash(docs, columns).alias("leaf"),
                       F.monotonically_increasing_id().alias("_tie"))  # splits a key that many rows share
    rows = with_row_numbers(rows, ["_group", "key", "leaf", "_tie"])
    groups = stored(rows.groupBy("_group").agg(F.min("row").alias("tree"), F.count("*").alias("size"))
                    .withColumnRenamed("_group", "_name"), "merkle-groups")
    leaves = stored(rows.join(groups, F.col("_group").eqNullSafe(F.col("_name")))
                    .select("key", "leaf", "tree", (F.col("row") - F.col("tree")).alias("at"), "size"), "merkle-leaves")
    tiers = _grow(leaves.withColumnRenamed("leaf", "node"), groups.agg(F.max("size")).first()[0] or 0, shape)

    # The groups' roots are the leaves of the last tree; a group is named by its first row, which keeps their order.
    count = groups.count()
    roots = with_row_numbers(tiers[-1].select(F.col("tree").alias("_tree"), F.col("top").alias("node")), ["_tree"])
    roots = roots.select("_tree", "node", F.lit(0).cast("long").alias("tree"), F.col("row").alias("at"), F.lit(count).cast("long").alias("size"))
    upper = _grow(roots, count, shape)
    root = upper[-1].select("tree", F.col("top").alias("root"),
                            F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    above = (roots.withColumn("block", F.floor(F.col("at") / shape.block)).drop("size")
             .join(_with_paths(upper, root, shape), ["tree", "block"])
             .select(F.col("_tree").alias("tree"), F.col("node").alias("subroot"), "root",
                     F.concat(_siblings(F.col("levels"), F.col("at"), shape), "path").alias("path")))
    blocks = stored(_with_paths(tiers, above, shape).select("tree", "block", "levels", "path", "subroot", "root"), "merkle-paths")
    return Manifest(leaves.select("key", "leaf", "tree", "at"), blocks, columns, key, shape)
