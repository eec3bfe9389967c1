"""Turning texts into token ids, encoding every distinct word once.

Tokenizers that split on white space and between letters and marks before merging give a text the ids of
its words in order.  A text is cut before each run of white space and before marks that follow a letter,
equal pieces are found by their hashes, and only pieces not seen before go to the tokenizer.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from visitscope.llm.byte_hashes import PieceTable, distinct_pieces, piece_bytes

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
MARK = np.zeros(256, dtype=bool)
MARK[list(b"!#$%&()*+,-./:;<=>?@[]^_{|}~")] = True


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``max_bytes`` of text; a longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        before = ends[at] - sizes[at]
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and where each begins (and the last ends)."""
    flat = pc.fill_null(texts, "").cast(pa.large_binary())
    if flat.offset:
        flat = pa.concat_arrays([flat])
    offsets = np.frombuffer(flat.buffers()[1], dtype=np.int64)[flat.offset : flat.offset + len(flat) + 1]
    data = np.frombuffer(flat.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start : start + size]`` for every start and size, one after another."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]


def all_places(end: int, *places: np.ndarray) -> np.ndarray:
    """The distinct places from 0 to ``end`` that occur in any of the arrays, in order."""
    found = np.zeros(end + 1, dtype=bool)
    for some in places:
        found[some] = True
    return np.flatnonzero(found)


class WordEncoder:
    """Encodes texts as a tokenizers file does, remembering up to ``max_words`` pieces between calls.

    A text in which a special token of the file is written out is encoded whole, so the token gets its own id.
    """

    def __init__(self, path: str, max_words: int = 1_500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known, self.ids = PieceTable(max_words), np.zeros(0, dtype=np.uint32)

    def learn(self, keys: tuple[np.ndarray, np.ndarray], words: list[str]) -> None:
        sizes, ids = [], [self.ids]
        for at in range(0, len(words), 20_000):  # the tokenizer's own results are many times larger than the ids
            found = [e.ids for e in self.tokenizer.encode_batch(words[at : at + 20_000], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), dtype=np.int64, count=len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(sizes[-1].sum())))
        size = np.concatenate(sizes)
        self.known.add(keys, (len(self.ids) + np.cumsum(size) - size, size))
        self.ids = np.concatenate(ids)

    def whole(self, texts: pa.Array) -> np.ndarray:
        """Which texts hold a special token."""
        found = np.zeros(len(texts), dtype=bool)
        for token in self.special:
            found |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has; null counts as empty."""
        data, offsets = text_bytes(texts)
        starts, whole = word_starts(data), self.whole(texts)
        if whole.any():
            starts = starts[~whole[np.searchsorted(offsets, starts, side="right") - 1]]
        cuts = all_places(len(data), starts, offsets)
        keys, example, piece = distinct_pieces(data, cuts)
        if self.known.full:
            self.known.forget()
            self.ids = self.ids[:0]
        new = ~self.known.find(keys)[1]
        if new.any():
            self.learn((keys[0][new], keys[1][new]), [w.decode() for w in piece_bytes(data, cuts, example[new])])
        starts, sizes = self.known.find(keys)[0].astype(np.int64)[:, piece]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return gather(self.ids, starts, sizes), np.diff(before[np.searchsorted(cuts, offsets)])


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where white space or a mark begins right after a letter, or white space after any ASCII character.

    Only letters of ASCII and of the Latin letters in two bytes count.  White space and marks beyond ASCII
    are left inside their piece, so that no run of either is ever cut.
    """
    white, letter = WHITE[data], LETTER[data]
    # U+00C0 to U+017F but for the signs of multiplication and division
    letter[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xC5) & ~((data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7)))
    start = np.zeros(len(data), dtype=bool)
    start[1:] = (white[1:] & ~white[:-1] & (data[:-1] < 0x80)) | ((white[1:] | MARK[data[1:]]) & letter[:-1])
    return np.flatnonzero(start)


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per tokenizer file and Python worker."""
    return WordEncoder(path)


def with_end(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after every text."""
    return np.insert(ids, np.cumsum(sizes), np.uint32(end_id)), sizes + 1
