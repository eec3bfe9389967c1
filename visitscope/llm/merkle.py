"""A manifest that fixes the content of a dataset: a Merkle tree over its rows, with a proof for each.

Every group of rows (a source) has its own tree, whose leaves stand in the order of their ids; the roots of
the groups are the leaves of one more tree.  Sixteen neighbours at a time become their common digest.

The place of a leaf comes from a bitmap, not from a sort: every task marks the ids it meets in 64-bit
words, equal words are merged, empty ones never exist, and a directory of running popcounts over the words
turns an id into its rank.  Digests then go to the slot that their rank names, 4096 slots to a task, which
reduces three levels at once.  No task ever holds more than that, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Children of a node, and levels that one task reduces.
FANOUT, LEVELS = 16, 3
#: Bits of a node's place that these levels take up.
STEP = 4 * LEVELS
#: Bits of a word's number that one part of the popcount directory covers.
PART = 16

PATH = "array<struct<before: string, after: string>>"


def record_digest(*columns: Column) -> Column:
    """The SHA-256 of a row's values: each its size in UTF-8 bytes, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def path_digest(path: Column) -> Column:
    """The SHA-256 of all digests in a proof, in their order."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof; null without a proof."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def running_counts(counts: DataFrame, group: str, bits: int) -> DataFrame:
    """``counts`` (group, at, n) with the sum of n at smaller places of the group, and over all of it.

    Places of a group differ in their last ``bits`` bits.  Sums run over parts of 2**16 places at most.
    """
    smaller = lambda w: F.coalesce(F.sum("n").over(w.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if bits <= PART:
        w = Window.partitionBy(group)
        return counts.select("*", smaller(w).alias("before"), F.sum("n").over(w).alias("total"))
    part = F.shiftright("at", PART)
    sums = counts.groupBy(group, part.alias("at")).agg(F.sum("n").alias("n"))
    above = running_counts(sums, group, bits - PART).select(group, F.col("at").alias("part"), F.col("before").alias("earlier"), "total")
    inside = counts.withColumn("part", part)
    inside = inside.withColumn("before", smaller(Window.partitionBy(group, "part")))
    return inside.join(above, [group, "part"]).withColumn("before", F.col("before") + F.col("earlier")).drop("part", "earlier")


def ranked(rows: DataFrame, group: str, id_col: str) -> DataFrame:
    """``rows`` with the rank of each id in its group (``at``, from 0) and the size of the group (``total``).

    Ids are longs, distinct within their group.
    """
    mark = F.expr(f"shiftleft(1L, cast({id_col} & 63 AS int))")
    words = rows.groupBy(group, F.shiftright(id_col, 6).alias("word")).agg(F.bit_or(mark).alias("marks")).checkpoint()
    low, high = words.agg(F.min("word"), F.max("word")).first()
    bits = 0 if low is None else next((b for b in range(58) if low >> b == high >> b), 58)
    counts = words.select(group, F.col("word").alias("at"), F.bit_count("marks").cast("long").alias("n"))
    directory = running_counts(counts, group, bits).select(group, F.col("at").alias("word"), "before", "total")
    below = F.expr(f"cast(bit_count(marks & ~shiftleft(-1L, cast({id_col} & 63 AS int))) AS long)")
    return (
        rows.withColumn("word", F.shiftright(id_col, 6))
        .join(words.join(directory, [group, "word"]), [group, "word"])
        .withColumn("at", F.col("before") + below)
        .drop("word", "marks", "before")
    )


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_above(nodes: list[str], depth: int) -> list[list[str]]:
    """The nodes and what they become on each of the next levels: ``depth`` more, three at most."""
    levels = [nodes]
    for _ in range(min(depth, LEVELS)):
        last = levels[-1]
        levels.append([digest("".join(last[i : i + FANOUT])) for i in range(0, len(last), FANOUT)])
    return levels


def reduced(nodes: DataFrame) -> DataFrame:
    """The nodes three levels up: tree, at, node and depth, the levels left above each."""

    def run(key, rows):
        rows = rows.sort_by("at")
        depth = rows["depth"][0].as_py()
        top = levels_above(rows["node"].to_pylist(), depth)[-1]
        return pa.table({"tree": [key[0].as_py()], "at": [key[1].as_py()], "node": top, "depth": [max(0, depth - LEVELS)]})

    return nodes.select("tree", "at", "node", "depth").groupBy("tree", F.shiftright("at", STEP).alias("up")).applyInArrow(
        run, "tree string, at long, node string, depth long"
    )


def proven(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their paths, given those of the nodes three levels up (tree, at, path, subroot)."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema) + f", path {PATH}, subroot string"

    def run(key, rows, up):
        rows = rows.sort_by("at")
        rest = up["path"][0].as_py()
        levels = levels_above(rows["node"].to_pylist(), rows["depth"][0].as_py())[:-1]
        beside = []
        for level in levels:
            runs = [level[i : i + FANOUT] for i in range(0, len(level), FANOUT)]
            beside.append([("".join(r[:i]), "".join(r[i + 1 :])) for r in runs for i in range(len(r))])
        tail = [(s["before"], s["after"]) for s in rest]
        steps = [s for i in range(len(rows)) for s in [*(level[i >> 4 * n] for n, level in enumerate(beside)), *tail]]
        each = len(beside) + len(tail)
        offsets = pa.array(range(0, each * len(rows) + 1, each) if each else [0] * (len(rows) + 1), pa.int32())
        sides = [pa.array([s[side] for s in steps], pa.string()) for side in (0, 1)]
        path = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(sides, ["before", "after"]))
        subroot = pa.array([up["subroot"][0].as_py()] * len(rows), pa.string())
        return rows.append_column("path", path).append_column("subroot", subroot)

    return (
        nodes.groupBy("tree", F.shiftright("at", STEP).alias("up"))
        .cogroup(above.groupBy("tree", "at"))
        .applyInArrow(run, schema)
    )


def with_depth(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the levels above a tree's leaves, from their number ``total``, as ``depth``."""
    levels = [(F.col("total") > FANOUT**n).cast("long") for n in range(15)]
    return nodes.withColumn("depth", sum(levels[1:], levels[0])).drop("total")


def climb(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, then the nodes at every third level, up to one node per tree."""
    floors = [leaves]
    while (floors[-1].agg(F.max("depth")).first()[0] or 0) > 0:
        floors.append(reduced(floors[-1]).checkpoint())
    return floors


def descend(floors: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves that ``floors`` begins with and their paths, given those of the trees (tree, at, path, subroot)."""
    for nodes in reversed(floors[:-1]):
        found = proven(nodes, above)
        above = found if nodes is floors[0] else found.select("tree", "at", "path", "subroot")
    return above if len(floors) > 1 else floors[0].join(above.drop("at"), "tree")


def build_manifest(
    docs: DataFrame, leaf: str = "leaf", id_col: str = "doc_id", group_col: str = "source", carried: Sequence[str] = ()
) -> DataFrame:
    """The Merkle tree over rows whose digests are in the column ``leaf``, and a proof for every row.

    Leaves of a group ascend by id (a long), groups by name, null first.  A lone leaf is its tree's root.
    Returns one row per input row: id and group as they are, leaf, subroot (of its group), root, path
    (from the leaf up, the siblings before and after it on each level), then the columns named in
    ``carried``, which must follow from the row's content.  Other columns are ignored.

    A row that is repeated is one leaf, and each copy gets its proof.  Ids must tell rows apart: a row without
    an id, or whose id belongs to different rows of its group, has no place in the tree; it is returned
    with a null subroot and path.  An empty table has no root and returns nothing.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    names = [f"carried_{i}" for i in range(len(carried))]
    values = F.struct(F.col(leaf).alias("node"), *[F.col(c).alias(n) for c, n in zip(carried, names)])
    rows = docs.select(tree.alias("tree"), F.col(id_col).cast("long").alias("key"), F.col(group_col).alias("name"), values.alias("v"))
    # One row per id, however often it is repeated.
    ids = (
        rows.where("key IS NOT NULL").groupBy("tree", "key", "name")
        .agg(F.min("v").alias("v"), F.max("v.node").alias("other"), F.count(F.lit(1)).alias("copies"))
        .checkpoint()
    )
    placed = ids.where("v.node = other").select("tree", "key", "name", "copies", "v.*")
    leaves = with_depth(ranked(placed, "tree", "key")).checkpoint()
    floors = climb(leaves)
    tops = floors[-1].select("tree", "node")

    # The trees in order of their names; their number is that of the groups.
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ordered = (
        tops.withColumnsRenamed({"tree": "name", "node": "subroot"}).repartitionByRange("name").sortWithinPartitions("name")
        .select("name", "subroot", F.spark_partition_id().alias("part"), place.alias("place")).checkpoint()
    )
    parts = ordered.groupBy("part").count()
    first = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    forest = ordered.join(parts.select("part", first.alias("first")), "part").select(
        F.lit("").alias("tree"), (F.col("first") + F.col("place")).alias("at"), F.col("subroot").alias("node"), "name",
        F.lit(ordered.count()).alias("total"),
    )
    trunk = climb(with_depth(forest).checkpoint())
    top = trunk[-1].select("node").first()
    root = F.lit(top.node if top else None).cast("string")
    start = trunk[-1].select("tree", "at", F.expr(f"cast(array() AS {PATH})").alias("path"), F.lit("").alias("subroot"))
    trees = descend(trunk, start).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "path", F.col("node").alias("subroot"))

    found = descend(floors, trees)
    result = [F.col("key").alias(id_col), F.col("name").alias(group_col), F.col("node").alias("leaf"), "subroot", root.alias("root"), "path"]
    result += [F.col(n).alias(c) for c, n in zip(carried, names)]
    inside = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*result)
    clashing = ids.where("v.node <> other").select("tree", "key")
    outside = rows.where("key IS NULL").unionByName(rows.join(clashing, ["tree", "key"], "left_semi").select(rows.columns))
    outside = outside.select("key", "name", "v.*", F.lit(None).cast("string").alias("subroot"), F.lit(None).cast(PATH).alias("path"))
    return inside.union(outside.select(*result))
