"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from visitscope.llm.byte_hashes import BASE, span_hashes
from visitscope.llm.key_index import mix
from visitscope.llm.text_ids import WHITE, text_bytes


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, A-Z lower-cased, and the number of the text it is in.

    Words are runs of bytes other than ASCII white space.
    """
    lower = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    letter = ~WHITE[data]
    begin, end = letter.copy(), letter.copy()
    first = offsets[:-1][np.diff(offsets) > 0]
    begin[1:] &= ~letter[:-1]
    begin[first] = letter[first]
    end[:-1] &= ~letter[1:]
    end[first[1:] - 1] = letter[first[1:] - 1]
    begins, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return span_hashes(lower, begins, ends), np.searchsorted(offsets, begins, side="right") - 1


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the distinct ``words``-word shingles of each text, and the number of the text.

    A text with fewer words has one shingle of all its words; one without words has none.  Hashes are in
    ascending order within each text.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes, doc = word_hashes(data, offsets)
    counts = np.bincount(doc, minlength=len(offsets) - 1)
    firsts = np.cumsum(counts) - counts
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    place = np.arange(len(hashes)) - firsts[doc]
    left = counts[doc] - place
    shingle = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        shingle += np.where(left > i, padded[i : i + len(hashes)] * np.uint64(pow(BASE, i + 1, 2**64)), np.uint64(0))
    whole = (left >= words) | (place == 0)
    shingle, doc = mix(shingle[whole], 13), doc[whole]
    order = np.lexsort((shingle, doc))
    shingle, doc = shingle[order], doc[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (doc[1:] != doc[:-1])
    return shingle[new], doc[new]
