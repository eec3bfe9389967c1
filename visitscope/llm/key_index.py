"""Minimal perfect hashing: n distinct keys take the slots 0 to n - 1, found in constant time."""

from __future__ import annotations

import numpy as np


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Another well-mixed 64-bit hash of 64-bit keys for every seed."""
    h = keys.astype(np.int64, copy=False).view(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class PerfectHash:
    """Levels of bit arrays.

    A key sets its bit in the first level where no other remaining key wants the same one; its slot is
    the number of bits set before it.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        ranks = np.concatenate([[0], np.cumsum(np.concatenate(levels))]) if levels else np.zeros(1, dtype=np.int64)
        self.ranks, self.begins = ranks, np.cumsum([0, *map(len, levels)])

    @classmethod
    def build(cls, keys: np.ndarray, spread: float = 1.5) -> PerfectHash:
        """The hash of distinct 64-bit keys."""
        levels = []
        while len(keys):
            at = (mix(keys, len(levels)) % np.uint64(max(2, int(spread * len(keys))))).astype(np.int64)
            alone = np.bincount(at, minlength=max(2, int(spread * len(keys)))) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that was not built in gets -1 or the slot of another."""
        slot, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for n, level in enumerate(self.levels):
            at = (mix(keys[left], n) % np.uint64(len(level))).astype(np.int64)
            hit = level[at]
            slot[left[hit]] = self.ranks[self.begins[n] + at[hit]]
            left = left[~hit]
        return slot

    def to_bytes(self) -> tuple[list[int], bytes]:
        """The size of each level, and all their bits."""
        bits = np.packbits(np.concatenate(self.levels)).tobytes() if self.levels else b""
        return [len(x) for x in self.levels], bits

    @classmethod
    def from_bytes(cls, sizes: list[int], bits: bytes) -> PerfectHash:
        flat = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=int(sum(sizes))).astype(bool)
        return cls(np.split(flat, np.cumsum(sizes)[:-1]) if len(sizes) else [])
