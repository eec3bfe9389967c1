"""A blocked Bloom filter: one memory block of 256 bits answers each lookup.

The filter is built by Spark (keys are OR-ed together block by block before anything reaches the
driver) and has a fixed largest size, so it can always be broadcast.  Once it is full it lets more keys
through; callers follow it with an exact join, so their results never depend on it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 4


class BlockedBloom:
    """Membership of 64-bit key hashes, with false positives and no false negatives."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def might_contain(self, hashes: np.ndarray) -> np.ndarray:
        h = np.asarray(hashes).astype(np.int64, copy=False).view(np.uint64)
        block = ((h >> np.uint64(32)) % np.uint64(len(self.words))).astype(np.int64)
        found = np.ones(len(h), dtype=bool)
        for i in range(WORDS):
            bit = (h >> np.uint64(6 * i)) & np.uint64(63)
            found &= ((self.words[block, i] >> bit) & np.uint64(1)).astype(bool)
        return found


def build_bloom(keys: DataFrame, column: str, bits_per_key: int = 16, max_bytes: int = 8 << 20) -> BlockedBloom:
    """The filter over the 64-bit hashes in ``column`` (nulls are skipped), at most ``max_bytes`` large.

    An empty table gives a filter that contains nothing.
    """
    # Read twice, so written once: the keys may take a pass over the corpus to find.
    h = keys.select(F.col(column).cast("long").alias("h")).where("h IS NOT NULL").checkpoint()
    blocks = int(min(max_bytes // (8 * WORDS), max(1, -(-h.count() * bits_per_key // (64 * WORDS)))))
    masks = [
        F.expr(f"shiftleft(1L, cast(shiftrightunsigned(h, {6 * i}) & 63 AS int))").alias(f"w{i}") for i in range(WORDS)
    ]
    rows = (
        h.select((F.shiftrightunsigned("h", 32) % blocks).alias("block"), *masks)
        .groupBy("block")
        .agg(*[F.expr(f"bit_or(w{i})").alias(f"w{i}") for i in range(WORDS)])
        .toArrow()
    )
    words = np.zeros((blocks, WORDS), dtype=np.uint64)
    at = rows["block"].to_numpy()
    for i in range(WORDS):
        words[at, i] = rows[f"w{i}"].to_numpy().view(np.uint64)
    return BlockedBloom(words)
