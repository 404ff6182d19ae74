"""A Merkle tree over a table: one digest for the whole dataset and a short proof for every row.

Each row is a leaf. The rows of a group, in the order of their key, are the leaves of a
tree in which every two consecutive nodes are hashed into one (a last lone one too). The
roots of the groups are the leaves of one more tree, whose root stands for the dataset.

An aligned block of 2**LEVELS nodes is one row, and each of its levels one string of
64 hexadecimal digits a node. Fixed-width substrings of a level are hashed into the next
one, and the substring beside a node is its segment of the proof. The roots of the blocks
are nodes again, with places of their own, until one node is left. So no task holds more
than a block, whatever the size of a group, and only the count of the largest group
reaches the driver.

A null field is ``-`` in its leaf, any other its size in bytes, a colon and its value, so
no two different rows give the same input. Null keys come first, and rows with equal keys
follow their digests. Null groups form a group of their own, before all others. Texts of
any length are hashed where they are read and never shuffled. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.combine import join_group_table
from tessera.operators.order import row_index
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 10
DIGEST = 64  # hexadecimal digits of a node


def leaf_digest(fields: Sequence[str | Column]) -> Column:
    """The digest of a row with these fields."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def hash_levels(nodes: str, steps: str) -> Column:
    """The levels of a block, from its own nodes (an array) ``steps`` levels up, each as one string of bytes."""
    parents = (f"transform(sequence(0, (length(low) - 1) div {2 * DIGEST}),"
               f" i -> sha2(substring(low, cast(i * {2 * DIGEST} + 1 as int), {2 * DIGEST}), 256))")
    return F.expr(f"aggregate(array_repeat(0, {steps}), array(cast(array_join({nodes}, '') as binary)), (levels, _) -> concat(levels,"
                  f" transform(slice(levels, -1, 1), low -> cast(array_join({parents}, '') as binary))))")


def segments(place: str) -> Column:
    """What is hashed before and after the node at ``place`` of a block, level by level."""
    def part(way: int) -> str:
        return f"cast(substring(level, cast((shiftright({place}, k) + {way}) * {DIGEST} + 1 as int), {DIGEST}) as string)"
    return F.expr(f"transform(slice(levels, 1, size(levels) - 1), (level, k) -> if(shiftright({place}, k) % 2 = 1,"
                  f" struct({part(-1)} as before, '' as after), struct('' as before, {part(1)} as after)))")


def add_proofs(nodes: DataFrame, most: int, levels: int = LEVELS, crown: bool = False) -> DataFrame:
    """Add ``proof``, ``subroot`` and ``root`` to the nodes of trees: tree (a number), at (place from 0), n (nodes of
    the tree, ``most`` at most), node (digest), row.

    A proof holds, from the leaf up, what is hashed before and after the node on each level: an array of (before, after).
    """
    if most <= 1 and crown:
        return nodes.withColumns({"proof": F.expr("cast(array() as array<struct<before: string, after: string>>)"),
                                  "subroot": F.col("node"), "root": F.col("node")})
    if most <= 1:
        # Every tree is down to its root; these are the leaves of the last tree.
        trees = row_index(nodes.select("tree", "node"), ["tree"], "at")
        n = trees.count()
        above = add_proofs(trees.select(F.lit(0).cast("long").alias("tree"), "at", F.lit(n).cast("long").alias("n"), "node",
                                        F.struct("tree").alias("row")), n, levels, True)
        return nodes.join(above.select("row.tree", "proof", "root"), "tree").withColumn("subroot", F.col("node"))
    size = 1 << levels
    steps = f"if(n > 1, least({levels}, length(bin(n - 1))), 0)"  # bits of n - 1: how often n nodes are halved until one is left
    blocks = nodes.groupBy("tree", "n", F.expr(f"at div {size}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "node", "row"))).alias("members"))
    blocks = blocks.withColumn("levels", hash_levels("members.node", steps)).checkpoint()
    tops = blocks.select("tree", F.col("block").alias("at"), F.expr(f"(n + {size - 1}) div {size}").alias("n"),
                         F.element_at("levels", -1).cast("string").alias("node"), F.lit(None).cast("int").alias("row"))
    above = add_proofs(tops, -(-most // size), levels, crown).select(
        "tree", F.col("at").alias("block"), F.col("proof").alias("higher"), "subroot", "root")
    members = blocks.join(above, ["tree", "block"]).select(
        "tree", "n", "block", "levels", "higher", "subroot", "root", F.explode("members").alias("member")).select("*", "member.*")
    return members.select("tree", "at", "n", "node", "row", F.concat(segments(f"(at - block * {size})"), "higher").alias("proof"), "subroot", "root")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof give."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest for all segments of a proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def build_manifest(table: DataFrame, fields: Sequence[str], group: str, key: str, carried: Sequence[str] = (),
                   levels: int = LEVELS) -> DataFrame:
    """Every row's key, ``leaf``, ``proof``, ``subroot`` (of its group), ``root`` and the ``carried`` columns."""
    spark = table.sparkSession
    checkpoint_root(spark)
    leaves = table.select(F.struct(key, *carried).alias("row"), F.col(group).alias("tree_name"), leaf_digest(fields).alias("node"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = row_index(leaves, ["tree_name", F.col("row")[key], "node"], "place", partitions)
    # A group is known by the place of its first row, so that null groups need no care and groups keep their order.
    groups = placed.groupBy("tree_name").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("n")).checkpoint()
    most = groups.agg(F.max("n")).first()[0] or 0
    nodes = join_group_table(placed, groups, ["tree_name"]).select(
        "tree", (F.col("place") - F.col("tree")).alias("at"), "n", "node", "row")
    return add_proofs(nodes, most, levels).select("row.*", F.col("node").alias("leaf"), "proof", "subroot", "root")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, and for each whether its proof still leads to the root after a trial change.

    One document in seven, chosen by a checksum of its id, is changed: its number of characters grows by one.
    """
    docs = read_table(spark, root, "documents")
    chosen = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    changed = leaf_digest([F.col(f) + 1 if f == "n_chars" else f for f in FIELDS])
    rows = build_manifest(docs.withColumn("changed_leaf", F.when(chosen, changed)), FIELDS, "lang", "doc_id", ["changed_leaf"])
    folded = rows.withColumn("folded_root", fold(F.coalesce("changed_leaf", "leaf"), F.col("proof")))
    return folded.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
