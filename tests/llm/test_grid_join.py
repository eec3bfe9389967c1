"""The grid join against all pairs of small tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitscope.llm import grid_join


def expected(vectors: dict[int, np.ndarray], least: float) -> dict[int, tuple[int, int]]:
    ids = sorted(vectors)
    unit = np.array([vectors[i] / np.linalg.norm(vectors[i]) for i in ids])
    near = unit @ unit.T >= least
    np.fill_diagonal(near, False)
    low = np.arange(len(ids))
    while True:
        new = np.minimum(low, np.where(near, low, len(ids)).min(axis=1))
        if (new == low).all():
            return {i: (int(near[n].sum()), ids[low[n]]) for n, i in enumerate(ids)}
        low = new


@pytest.mark.parametrize(("width", "block"), [(6, 20), (24, 64), (3, 2048)])
def test_links_match_all_pairs(spark, scratch, width, block):
    rng = np.random.default_rng(width)
    centres = rng.standard_normal((60, width))
    vectors = np.vstack([rng.standard_normal((400, width)), centres[rng.integers(0, 60, 300)] + 0.15 * rng.standard_normal((300, width))])
    vectors[50:80] = vectors[4]
    vectors[90], vectors[91] = 1e200 * vectors[6], 1e-200 * vectors[6]
    rows = {3 * i + 1: v for i, v in enumerate(vectors)}
    odd = [(-1, None), (-2, [0.0] * width), (-3, [float("nan")] * width), (-4, [None] * width), (-5, []), (-6, [1.0] * (width + 1)), (None, vectors[4].tolist())]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()] + odd, "vec_id long, embedding array<double>")
    table = table.withColumns({c: F.lit("other") for c in ("id", "v", "h1", "copies", "component", "label")}).repartition(5)
    found = grid_join.linked_vectors(table, f"{scratch}/blocks", block=block).collect()
    scaled = {i: v / np.abs(v).max() for i, v in rows.items()}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found if r.vec_id and r.vec_id > 0} == expected(scaled, 0.9)
    assert all((r.n_links, r.component_id) == (0, r.vec_id) for r in found if not r.vec_id or r.vec_id < 0)
    assert len(found) == len(rows) + len(odd)


def test_distant_blocks_are_never_compared(spark, scratch):
    rng = np.random.default_rng(0)
    angle = np.sort(rng.uniform(0, np.pi, 4000))
    rows = [(i, [float(np.cos(a)), float(np.sin(a)), 0.0]) for i, a in enumerate(angle)]
    units = grid_join.unit_vectors(spark.createDataFrame(rows, "id long, v array<double>").withColumn("copies", F.lit(1).cast("long")))
    reach = 0.1
    blocks = grid_join.write_blocks(units, np.eye(3)[:, :2], reach, f"{scratch}/blocks", 50).checkpoint()
    pairs = grid_join.near_blocks(blocks, reach)
    n = blocks.count()
    assert n >= 80 and n <= pairs.count() < n * n / 8


def test_empty_and_single_vectors(spark, scratch):
    table = spark.createDataFrame([(7, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert list(map(tuple, grid_join.linked_vectors(table, f"{scratch}/one").collect())) == [(7, 0, 7)]
    assert grid_join.linked_vectors(table.limit(0), f"{scratch}/none").collect() == []
