"""Approximate nearest neighbours by cosine with a forest of sorted hash strings.

Vectors are dealt out to blocks.  In a block every tree hashes each vector to a long string of bits, one
for each of its hyperplanes, and keeps the strings sorted.  A query descends to its longest matches in all
trees, then ascends in all of them at once, a bit at a time, until they hold enough candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block, and queries that visit it together.
BLOCK, QUERIES = 8192, 8192
BITS = 32


class HashForest:
    """Sorted hash strings of the rows of ``unit`` (vectors of length 1), one array per tree."""

    def __init__(self, unit: np.ndarray, trees: int):
        rng, width = np.random.default_rng(5), unit.shape[1]
        self.unit, self.planes, self.order, self.strings = unit, [], [], []
        for _ in range(trees):
            # Hyperplanes at right angles to each other tell more than independent ones.
            bases = [np.linalg.qr(rng.standard_normal((width, width)))[0] for _ in range(-(-BITS // width))]
            self.planes.append(np.hstack(bases)[:, :BITS])
            strings = self.hash(unit, self.planes[-1])
            self.order.append(np.argsort(strings, kind="stable"))
            self.strings.append(strings[self.order[-1]])

    @staticmethod
    def hash(unit: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return (unit @ planes > 0) @ (1 << np.arange(BITS, dtype=np.int64)[::-1])

    def candidates(self, queries: np.ndarray, enough: int):
        """For each query the rows whose strings match it best, at least ``enough`` over all trees."""
        low = np.zeros((len(self.planes), len(queries)), dtype=np.int64)
        high = np.zeros_like(low)
        strings = [self.hash(queries, p) for p in self.planes]
        going = np.arange(len(queries))
        for length in range(BITS, -1, -1):
            span = 1 << (BITS - length)
            for t, tree in enumerate(self.strings):
                prefix = strings[t][going] & -span
                low[t, going] = np.searchsorted(tree, prefix)
                high[t, going] = np.searchsorted(tree, prefix + span)
            going = going[(high - low)[:, going].sum(axis=0) < enough]
            if not len(going):
                break
        for q in range(len(queries)):
            found = np.zeros(len(self.unit), dtype=bool)
            for order, a, b in zip(self.order, low[:, q], high[:, q]):
                found[order[a:b]] = True
            yield np.flatnonzero(found)


def cosine_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    trees: int = 40,
    visited: float = 0.75,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest vectors found for every query, by cosine in double precision.

    A query visits prefix matches adding up to ``visited`` times a block's vectors over all trees; more
    raises recall and cost.  Blocks smaller than a few hundred vectors are visited whole.  Vectors that are
    null, zero, or hold a null or non-finite component take no part on either side, and only vectors of
    equal length are compared.  Equal vectors are searched as one, so any number of copies costs nothing;
    a query's own id is left out, and ties go to the smaller id.  Ids should be distinct; rows with a
    null id are ignored.

    Columns: query_id, rank (from 1), vec_id, score.  Other input columns are ignored.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = df.where(F.col(id_col).isNotNull() & finite & F.exists(v, lambda x: x != 0))
        return rows.select(F.col(id_col).cast("long").alias("id"), v.alias("v"), F.size(v).alias("width"))

    base, asked = usable(vectors), usable(queries)
    blocks = max(1, -(-vectors.count() // BLOCK))
    rounds = max(1, -(-queries.count() // QUERIES))
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = base.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("round", everywhere(rounds))
    sent = asked.withColumn("round", F.pmod(F.xxhash64("id"), F.lit(rounds)).cast("int")).withColumn("block", everywhere(blocks))

    def search(rows, queries):
        out = ([], [], [])
        if len(rows) and len(queries):
            ids = rows["id"].to_numpy()
            matrix = lambda t: np.stack(t["v"].to_numpy())
            # Of equal vectors only the k + 1 smallest ids can be among the k nearest of another id.
            distinct, same = np.unique(matrix(rows), axis=0, return_inverse=True)
            order = np.lexsort((ids, same := same.ravel()))
            ends = np.searchsorted(same[order], np.arange(len(distinct) + 1))
            norms = np.sqrt((distinct * distinct).sum(axis=1))
            unit, q = distinct / norms[:, None], matrix(queries)
            lengths = np.sqrt((q * q).sum(axis=1))
            found = HashForest(unit, trees).candidates(q / lengths[:, None], max(400, int(visited * len(unit))))
            for query, vector, length, at in zip(queries["id"].to_pylist(), q, lengths, found):
                near = unit[at] @ (vector / length)
                if len(at) > k + 1:
                    at = at[near >= np.partition(near, -k - 1)[-k - 1] - 1e-9]
                scores = (distinct[at] * vector).sum(axis=1) / (norms[at] * length)
                best = sorted(
                    (-s, i) for s, d in zip(scores.tolist(), at) for i in ids[order[ends[d] : ends[d + 1]][: k + 1]].tolist() if i != query
                )[:k]
                for column, values in zip(out, ([query] * len(best), [i for _, i in best], [-s for s, _ in best])):
                    column.extend(values)
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(x, kind) for x, kind in zip(out, kinds)], names=["query_id", "vec_id", "score"])

    keys = ["width", "block", "round"]
    found = held.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
