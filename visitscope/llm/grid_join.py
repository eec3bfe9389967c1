"""Linking near-duplicate vectors with an epsilon grid order join.

On vectors of length 1 a cosine is a distance.  They are projected on their leading principal directions, laid
on a grid whose cells are as wide as the largest distance of a link, and sorted by cell.  The sorted sequence is
cut into blocks.  Intervals of it are then joined recursively: two intervals whose boxes lie further apart than
a link can reach are dropped with everything in them, others are split, down to single blocks, whose vectors
are compared at once.

Blocks are written once to a shared folder and read where they are compared, so they are never copied
through a shuffle.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitscope.llm.components import connected_components
from visitscope.llm.token_store import open_folder, open_ids

#: Vectors in a block, leading directions, and bits by which an interval is longer than its parts.
BLOCK, DIRECTIONS, SPLIT = 2048, 7, 4
#: Pairs of blocks compared by one task.
PAIRS = 12


def unit_vectors(classes: DataFrame) -> DataFrame:
    """id, copies and v, scaled to length 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                v = batch["v"].flatten().to_numpy().reshape(len(batch), -1)
                v = v / np.abs(v).max(axis=1, keepdims=True)  # keeps squares of huge and tiny values in range
                v = v / np.sqrt((v * v).sum(axis=1, keepdims=True))
                ends = pa.array(np.arange(0, v.size + 1, v.shape[1]), pa.int32())
                yield pa.RecordBatch.from_arrays([batch["id"], batch["copies"], pa.ListArray.from_arrays(ends, v.ravel())], names=["id", "copies", "v"])

    return classes.select("id", "copies", "v").mapInArrow(run, "id long, copies long, v array<double>")


def write_blocks(units: DataFrame, directions: np.ndarray, reach: float, folder: str, block: int) -> DataFrame:
    """Sort the vectors by grid cell and write them in blocks: at (in order), file, place, rows, low_i, high_i."""
    width, sides = directions.shape[0], directions.shape[1] + 1
    edges = [f"{side}_{i}" for side in ("low", "high") for i in range(sides)]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(batch["v"].flatten().to_numpy().reshape(len(batch), width) @ directions / reach)
            ends = pa.array(np.arange(0, cells.size + 1, sides - 1), pa.int32())
            cell = pa.ListArray.from_arrays(ends, pa.array(cells.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, cell], names=[*batch.schema.names, "cell"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path)
        name, place, nth, held = f"{uuid.uuid4().hex}.bin", 0, 0, []
        with system.open_output_stream(f"{path}/{name}") as sink:

            def put(table: pa.Table) -> pa.RecordBatch:
                nonlocal place, nth
                v = table["v"].combine_chunks().flatten().to_numpy().reshape(len(table), width)
                data = b"".join([table["id"].to_numpy().tobytes(), table["copies"].to_numpy().tobytes(), v.tobytes()])
                sink.write(data)
                along = v @ directions
                # What the leading directions leave of a vector is one more coordinate.
                rest = np.sqrt(np.maximum(0, 1 - (along * along).sum(axis=1, keepdims=True)))
                along = np.hstack([along, rest])
                row = [table["part"][0].as_py(), nth, name, place, len(table), *along.min(axis=0).tolist(), *along.max(axis=0).tolist()]
                place, nth = place + len(data), nth + 1
                return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=["part", "nth", "file", "place", "rows", *edges])

            for batch in batches:
                held.append(batch)
                while sum(map(len, held)) >= block:
                    table = pa.Table.from_batches(held)
                    yield put(table.slice(0, block))
                    held = table.slice(block).to_batches()
            if sum(map(len, held)):
                yield put(pa.Table.from_batches(held))

    schema = "part long, nth long, file string, place long, rows long" + "".join(f", {e} double" for e in edges)
    parts = max(1, -(-units.count() // (8 * block)))
    sequence = (
        units.mapInArrow(locate, "id long, copies long, v array<double>, cell array<int>")
        .repartitionByRange(parts, "cell", "id").sortWithinPartitions("cell", "id")
        .select("id", "copies", "v", F.spark_partition_id().cast("long").alias("part"))
    )
    blocks = sequence.mapInArrow(write, schema).checkpoint()
    sizes = blocks.groupBy("part").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return blocks.join(sizes.select("part", before.alias("before")), "part").withColumn("at", F.col("before") + F.col("nth")).drop("part", "nth", "before")


def near_blocks(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks (a, b; a <= b) that may hold a link, found by splitting intervals of the sequence."""
    edges = [c for c in blocks.columns if c.startswith(("low_", "high_"))]
    levels, count = [blocks.select("at", *edges)], blocks.count()
    while count > 1 << SPLIT:
        wider = [F.min(c).alias(c) if c.startswith("low_") else F.max(c).alias(c) for c in edges]
        levels.append(levels[-1].groupBy(F.shiftright("at", SPLIT).alias("at")).agg(*wider).checkpoint())
        count = -(-count >> SPLIT)

    def side(boxes: DataFrame, name: str) -> DataFrame:
        return boxes.select(F.col("at").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in edges])

    gaps = [F.greatest(F.lit(0.0), F.col(f"a_low_{i}") - F.col(f"b_high_{i}"), F.col(f"b_low_{i}") - F.col(f"a_high_{i}")) for i in range(len(edges) // 2)]
    apart = sum((g * g for g in gaps[1:]), gaps[0] * gaps[0])
    pairs = blocks.sparkSession.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    for boxes in reversed(levels):
        parts = lambda c: F.explode(F.sequence(F.shiftleft(c, SPLIT), F.shiftleft(c, SPLIT) + ((1 << SPLIT) - 1)))
        split = pairs.select("b", parts("a").alias("x")).select("x", parts("b").alias("y")).where("x <= y")
        split = split.select(F.col("x").alias("a"), F.col("y").alias("b"))
        near = split.join(side(boxes, "a"), "a").join(side(boxes, "b"), "b").where(apart <= reach * reach)
        pairs = near.select("a", "b").checkpoint()
    return pairs


def connecting_links(near: np.ndarray) -> tuple[list[int], list[int]]:
    """Few of the links in a boolean matrix, row and column, that connect the same rows and columns."""
    rows, columns = near.any(axis=1), near.any(axis=0)
    found: tuple[list[int], list[int]] = ([], [])
    for start in np.flatnonzero(rows):
        if not rows[start]:
            continue
        rows[start], reach = False, [(int(start), True)]
        while reach:
            at, is_row = reach.pop()
            new = np.flatnonzero(near[at] & columns if is_row else near[:, at] & rows)
            (columns if is_row else rows)[new] = False
            new = new.tolist()
            found[0].extend([at] * len(new) if is_row else new)
            found[1].extend(new if is_row else [at] * len(new))
            reach.extend((n, not is_row) for n in new)
    return found


def compare_blocks(pairs: DataFrame, folder: str, width: int, least: float) -> DataFrame:
    """Links of blocks: rows (id, other) that connect what is linked, and rows (id, null, links) that count."""

    def load(file: str, place: int, rows: int) -> tuple[np.ndarray, ...]:
        source = open_ids(f"{folder}/{file}")
        source.seek(place)
        data = source.read(rows * (16 + 8 * width))
        ids, copies = np.frombuffer(data, np.int64, 2 * rows).reshape(2, rows)
        return ids, copies, np.frombuffer(data, np.float64, offset=16 * rows).reshape(rows, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, None
        for batch in batches:
            for a, b, *places in zip(*(batch[c].to_pylist() for c in ("a", "b", "a_file", "a_place", "a_rows", "b_file", "b_place", "b_rows"))):
                if a != last:
                    last, held = a, load(*places[:3])
                ids, copies, v = held
                other_ids, other_copies, w = held if a == b else load(*places[3:])
                near = v @ w.T >= least
                if a == b:
                    np.fill_diagonal(near, False)
                if not near.any():
                    continue
                left, right = connecting_links(near)
                counts = [(ids, near @ other_copies)] + ([] if a == b else [(other_ids, copies @ near)])
                counts = [(i[n > 0], n[n > 0]) for i, n in counts]
                one = np.concatenate([ids[left], *(i for i, _ in counts)])
                two = np.concatenate([other_ids[right], *(np.zeros(len(i), np.int64) for i, _ in counts)])
                links = np.concatenate([np.zeros(len(left), np.int64), *(n for _, n in counts)])
                columns = [pa.array(one), pa.array(two, mask=links > 0), pa.array(links)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "other", "links"])

    tasks = max(1, -(-pairs.count() // PAIRS))
    return pairs.repartitionByRange(tasks, "a", "b").sortWithinPartitions("a", "b").mapInArrow(run, "id long, other long, links long")


def usable(v: Column) -> Column:
    """Whether an array holds a direction: only finite components, not all zero."""
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def linked_vectors(
    vectors: DataFrame, folder: str, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding", block: int = BLOCK
) -> DataFrame:
    """Link all vectors whose cosine, in double precision, is at least ``least`` (above 0), and group them.

    ``folder`` is a new folder, shared by all executors, for the sorted blocks.  Vectors of different lengths
    are never linked, nor are those that are null, zero, or hold a null or non-finite component.  Equal
    vectors are compared once, however many there are.  Rows should have ids of their own: those that share
    one are a single vector with the links of all, and rows without an id are linked with nothing.

    Returns one row per input row: the id, n_links (other rows linked directly) and component_id (the
    smallest id reachable over links).  Other columns are ignored.
    """
    v = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v"))
    rows = rows.withColumn("v", F.when(usable(F.col("v")) & F.col("id").isNotNull(), F.col("v")))
    keys = {"h1": F.when(F.col("v").isNotNull(), F.xxhash64("v")), "h2": F.xxhash64(F.lit(7), "v")}
    rows = rows.withColumns(keys)
    classes = (
        rows.where("h1 IS NOT NULL").groupBy("h1", "h2")
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.any_value("v").alias("v"))
        .checkpoint()
    )
    found = vectors.sparkSession.createDataFrame([], "id long, other long, links long")
    for (width,) in classes.select(F.size("v")).distinct().collect():  # one, unless vectors of several models are mixed
        units = unit_vectors(classes.where(F.size("v") == width).withColumnRenamed("first_id", "id")).checkpoint()
        if units.count() > 1:
            found = found.union(links_of_width(units, width, f"{folder}/{width}", least, block))
    found = found.checkpoint()
    counts = found.where("other IS NULL").groupBy(F.col("id").alias("first_id")).agg(F.sum("links").alias("links"))
    components = connected_components(found.where("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b")))
    judged = (
        classes.drop("v").join(counts, "first_id", "left").join(components.withColumnRenamed("vertex", "first_id"), "first_id", "left")
        .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    )
    return rows.drop("v").join(judged, ["h1", "h2"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def links_of_width(units: DataFrame, width: int, folder: str, least: float, block: int) -> DataFrame:
    """The links among vectors of one length, as ``compare_blocks`` returns them."""
    reach = math.sqrt(2 - 2 * least) + 1e-9
    model = PCA(k=min(DIRECTIONS, width), inputCol="x", outputCol="y").fit(units.select(array_to_vector("v").alias("x")))
    blocks = write_blocks(units, model.pc.toArray(), reach, folder, block)
    files = lambda name: blocks.select(F.col("at").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("file", "place", "rows")])
    pairs = near_blocks(blocks, reach).join(files("a"), "a").join(files("b"), "b")
    return compare_blocks(pairs, folder, width, least)
