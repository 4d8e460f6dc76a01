"""A Merkle manifest of a table: one root digest, and for every row a proof that it belongs to it.

Rows are leaves. Within each group (a language, say) eight neighbours at a time
become one node, until one is left: the group's subroot. The subroots, in order of
their groups, become the root in the same way.

Only every second level is stored. To extract proofs, each stored node's 64
descendants on the stored level below are read together; the eight nodes between
are computed again from them, give their siblings to the proofs and are dropped. So
a proof needs one join for two levels, and no task sees more than 64 nodes of a
subtree at once, however large a group is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.scratch import stored

FANOUT = 8
#: Descendants of a stored node on the stored level below it.
BLOCK = FANOUT**2
#: A proof has one of these for each level: the hashes left and right of the node, each side joined.
STEPS = "array<struct<before:string,after:string>>"


def row_digest(values: Sequence[str | Column]) -> Column:
    """SHA-256 of a row, as lower-case hexadecimal text.

    Each value enters as ``-`` if null, else as its length in UTF-8 bytes, a colon and its text.
    """
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _run(hashes: Column, i: Column) -> Column:
    """The eight neighbours among which the ``i``-th hash of an array stands, or as many as are left."""
    return F.slice(hashes, i - i % FANOUT + 1, F.lit(FANOUT))


def _parents(hashes: Column) -> Column:
    firsts = F.sequence(F.lit(0), F.size(hashes) - 1, F.lit(FANOUT))
    return F.transform(firsts, lambda i: F.sha2(F.array_join(_run(hashes, i), ""), 256))


def _siblings(hashes: Column, i: Column) -> Column:
    """The step of a proof for the ``i``-th hash of an array."""
    before = F.slice(_run(hashes, i), F.lit(1), i % FANOUT)
    after = F.slice(_run(hashes, i), i % FANOUT + 2, F.lit(FANOUT))
    return F.array(F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after")))


def in_order(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``place``, their number from 0 within each tree by ascending key; equal keys follow their hashes.

    Leaves are dealt out and counted by ranges of tree and key, so a large tree
    spreads over many tasks.
    """
    ordered = leaves.repartitionByRange("tree", "key", "hash").sortWithinPartitions("tree", "key", "hash")
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()))
    piece = F.shiftright("at", 33).alias("piece")  # the task that wrote the row
    # A row for each task, and for each tree that begins in it.
    counts = ordered.groupBy("tree", piece).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("tree").orderBy("piece")) - F.col("n")
    starts = stored(counts.select("tree", "piece", (earlier - F.col("first")).alias("shift")))
    placed = ordered.withColumn("piece", piece).join(starts, ["tree", "piece"])
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("at", "piece", "shift")


def grow_trees(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels of all trees, lowest first, and the top (tree, hash) of each.

    ``leaves`` has tree, place, hash and any other columns. A level has a row for
    each 64 neighbours: tree, block, n (the tree's nodes on that level) and nodes.
    """
    levels, tops = [], []
    while True:
        nodes = F.sort_array(F.collect_list(F.struct("place", *[c for c in leaves.columns if c not in ("tree", "place")])))
        blocks = leaves.groupBy("tree", F.floor(F.col("place") / BLOCK).cast("long").alias("block")).agg(nodes.alias("nodes"))
        levels.append(stored(blocks.join(stored(leaves.groupBy("tree").agg(F.count("*").alias("n"))), "tree")))
        hashes = F.col("nodes.hash")
        top = F.when(F.col("n") == 1, hashes[0]).when(F.col("n") <= FANOUT, _parents(hashes)[0]).otherwise(_parents(_parents(hashes))[0])
        above = stored(levels[-1].select("tree", F.col("block").alias("place"), top.alias("hash"), "n"))
        tops.append(above.filter(F.col("n") <= BLOCK).select("tree", "hash"))
        leaves = above.filter(F.col("n") > BLOCK).drop("n")
        if leaves.isEmpty():
            return levels, reduce(DataFrame.union, tops)


def extract_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of ``levels`` (as ``grow_trees`` gives them) with ``steps``, their siblings from the lowest level up.

    ``tops`` has tree and the steps that follow above each tree.
    """
    proofs = None
    for level in reversed(levels):
        ends = level.filter(F.col("n") <= BLOCK).select("tree", "block").join(tops, "tree")
        known = ends if proofs is None else ends.union(stored(proofs.select("tree", F.col("place").alias("block"), "steps")))
        hashes = F.col("nodes.hash")
        between = level.join(known, ["tree", "block"]).select("*", hashes.alias("lower"), _parents(hashes).alias("upper"))
        each = between.select("tree", "n", "steps", "lower", "upper", F.posexplode("nodes").alias("i", "node"))
        lower = F.when(F.col("n") > 1, _siblings(F.col("lower"), F.col("i"))).otherwise(F.array().cast(STEPS))
        upper = F.when(F.col("n") > FANOUT, _siblings(F.col("upper"), F.floor(F.col("i") / FANOUT).cast("int"))).otherwise(F.array().cast(STEPS))
        proofs = each.select("tree", "node.*", F.concat(lower, upper, "steps").alias("steps"))
    return proofs


def folded(leaf: str | Column, steps: str | Column) -> Column:
    """The root that follows from a leaf and its proof; another one than the manifest's if the row has changed."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def merkle_manifest(
    rows: DataFrame, values: Sequence[str | Column], *, key_col: str = "doc_id", group_col: str = "lang", more: Mapping[str, Column] | None = None
) -> DataFrame:
    """key_col, leaf, subroot, root and steps (the proof) of every row.

    ``values`` are what a leaf covers. Leaves ascend by ``key_col`` within each value
    of ``group_col``; groups ascend as UTF-8 text, null first. Repeated rows have a
    leaf each. An empty table has no rows here either. ``more`` names further columns
    to compute from ``rows`` and carry along.
    """
    more = more or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    carried = F.struct(F.lit(0), *(column.alias(name) for name, column in more.items())).alias("more")
    leaves = stored(rows.select(tree.alias("tree"), F.col(key_col).alias("key"), row_digest(values).alias("hash"), carried))
    levels, subroots = grow_trees(in_order(leaves))
    subroots = stored(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "hash"))
    upper_levels, root = grow_trees(in_order(subroots))
    upper = extract_proofs(upper_levels, root.select("tree", F.array().cast(STEPS).alias("steps")))
    upper = stored(upper.join(root.withColumnRenamed("hash", "root"), "tree").select(F.col("key").alias("tree"), F.col("hash").alias("subroot"), "root", "steps"))
    proofs = extract_proofs(levels, upper.select("tree", "steps")).join(upper.drop("steps"), "tree")
    return proofs.select(F.col("key").alias(key_col), F.col("hash").alias("leaf"), "subroot", "root", "steps", *(F.col(f"more.{name}").alias(name) for name in more))
