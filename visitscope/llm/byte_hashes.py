"""Hashes of many byte strings at once, from running sums over the data that holds them."""

from __future__ import annotations

import functools
import hashlib

import numpy as np

from visitscope.llm.key_index import mix

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
BYTE_VALUES = mix(np.arange(256), 11)
OTHER_VALUES = mix(np.arange(256), 14)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out)


#: Bytes of data for which the powers are kept; those for longer data would take too much memory.
KEPT = 1 << 21


@functools.cache
def kept_powers() -> tuple[np.ndarray, np.ndarray]:
    return powers(BASE, KEPT), powers(INVERSE, KEPT + 1)


def running_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse for data of ``size`` bytes."""
    return kept_powers() if size <= KEPT else (powers(BASE, size), powers(INVERSE, size + 1))


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of ``data[begin:end]`` for every begin and end; other ``values`` give another hash."""
    up, down = running_powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[begins]) * down[begins]
    return mix(hashes + (ends - begins).astype(np.uint64), 12)


def piece_keys(data: np.ndarray, cuts: np.ndarray, long: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes, together as good as equality, of every piece between neighbouring ``cuts``."""
    begins, ends = cuts[:-1], cuts[1:]
    keys = span_hashes(data, begins, ends), span_hashes(data, begins, ends, OTHER_VALUES)
    for at in np.flatnonzero(ends - begins > long):  # running sums tell long pieces of few letters badly apart
        digest = np.frombuffer(hashlib.blake2b(data[begins[at] : ends[at]], digest_size=16).digest(), dtype=np.uint64)
        keys[0][at], keys[1][at] = digest
    return keys


class PieceTable:
    """Two numbers for every piece seen, remembered in 32 bytes each, for up to ``most`` pieces between calls."""

    def __init__(self, most: int):
        self.most = most
        self.forget()

    def forget(self) -> None:
        #: In order of the first: two hashes of each piece, then its numbers.
        self.known = np.zeros((4, 0), dtype=np.uint64)

    @property
    def full(self) -> bool:
        return self.known.shape[1] > self.most

    def find(self, keys: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of each piece, and whether it is known."""
        size = self.known.shape[1]
        if not size:
            return np.zeros((2, len(keys[0])), dtype=np.uint64), np.zeros(len(keys[0]), dtype=bool)
        at = np.minimum(np.searchsorted(self.known[0], keys[0]), size - 1)
        return self.known[2:, at], (self.known[0][at] == keys[0]) & (self.known[1][at] == keys[1])

    def add(self, keys: tuple[np.ndarray, np.ndarray], numbers: tuple[np.ndarray, np.ndarray]) -> None:
        """Remember new pieces, given in order of their first hash."""
        rows = np.stack([*keys, *(n.astype(np.uint64) for n in numbers)])
        self.known = np.insert(self.known, np.searchsorted(self.known[0], keys[0]), rows, axis=1)


def distinct_pieces(data: np.ndarray, cuts: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray]:
    """The keys of the distinct pieces between ``cuts``, one place of each, and which of them every piece is."""
    first, second = piece_keys(data, cuts)
    first, example, piece = np.unique(first, return_index=True, return_inverse=True)
    return (first, second[example]), example, piece


def piece_bytes(data: np.ndarray, cuts: np.ndarray, at: np.ndarray) -> list[bytes]:
    """The bytes of the pieces with the numbers ``at``."""
    raw = data.tobytes()
    return [raw[a:b] for a, b in zip(cuts[at].tolist(), cuts[at + 1].tolist())]
