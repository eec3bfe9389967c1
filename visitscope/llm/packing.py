"""Packing documents into fixed-length training sequences without changing their order.

The ids of a partition's documents form one stream.  Dynamic programming chooses where to cut it, at
document or sentence ends where possible, so that padding plus penalties for cut documents is smallest.
"""

from __future__ import annotations

import functools
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitscope.llm.text_ids import all_places, text_slices, with_end, word_encoder

SENTENCE_ENDS = (".", "!", "?", "\n", "。", "！", "？")
#: Cost, in padding ids, of ending a sequence at a document's end, at a sentence's end, or elsewhere.
DOCUMENT_CUT, SENTENCE_CUT, OTHER_CUT = 0, 2, 8
#: Sentences longer than this may also be cut every so many ids.
LONG_SENTENCE = 16

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


@functools.lru_cache(maxsize=2)
def sentence_end_ids(path: str) -> np.ndarray:
    """For each id of the tokenizer, whether its text ends a sentence."""
    tokenizer = word_encoder(path).tokenizer
    size = tokenizer.get_vocab_size()
    return np.array([tokenizer.decode([i], skip_special_tokens=False).endswith(SENTENCE_ENDS) for i in range(size)])


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, in order, and the cost of each cut; the stream's end is the last."""
    sentences = np.flatnonzero(ends_sentence[ids]) + 1
    natural = all_places(len(ids), sentences, doc_ends)
    gaps = np.diff(natural, prepend=0)
    extra = (gaps - 1) // LONG_SENTENCE
    nth = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    places = all_places(len(ids), natural, np.repeat(natural - gaps, extra) + nth * LONG_SENTENCE)
    cost = np.full(len(places), OTHER_CUT)
    cost[np.searchsorted(places, sentences)] = SENTENCE_CUT
    cost[np.searchsorted(places, doc_ends)] = DOCUMENT_CUT
    return places, cost


def best_cuts(places: list[int], costs: list[int], width: int) -> list[int]:
    """The ends of the sequences, none longer than ``width``, with the least padding plus cut costs.

    With ``least[j]`` the smallest total cost of a stream cut at place j, plus that place's position, the
    padding formula turns into ``least[j] = min(least[i]) + width + costs[j]`` over the places i at most
    ``width`` before j: a minimum over a sliding window, which a monotone queue gives in constant time.
    """
    places, costs = [0, *places], [0, *costs]
    least, came_from = [0] * len(places), [0] * len(places)
    queue: deque[int] = deque()
    for j in range(1, len(places)):
        while queue and least[queue[-1]] >= least[j - 1]:
            queue.pop()
        queue.append(j - 1)
        while places[queue[0]] < places[j] - width:
            queue.popleft()
        came_from[j] = queue[0]
        least[j] = least[queue[0]] + width + costs[j]
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = came_from[j]
    return cuts[::-1]


def pack_stream(ids: np.ndarray, sizes: np.ndarray, ends_sentence: np.ndarray, width: int) -> dict[str, np.ndarray]:
    """The pieces into which documents of the given sizes fall: document and sequence by number, and where."""
    doc_ends = np.cumsum(sizes)
    places, costs = cut_places(ids, doc_ends, ends_sentence)
    cuts = np.array(best_cuts(places.tolist(), costs.tolist(), width), dtype=np.int64)
    ends = all_places(len(ids), cuts, doc_ends)
    begins = np.concatenate([[0], ends[:-1]])
    doc, sequence = np.searchsorted(doc_ends, begins, side="right"), np.searchsorted(cuts, begins, side="right")
    return {
        "doc": doc,
        "start": begins - (doc_ends - sizes)[doc],
        "length": ends - begins,
        "sequence": sequence,
        "offset": begins - np.concatenate([[0], cuts])[sequence],
        "begin": begins,
    }


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 0,
    width: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every document into sequences of at most ``width`` ids (``width`` at least 16).

    A document is the ids of its text under the ``tokenizers`` file at path ``tokenizer`` followed by
    ``end_id``; a null or empty text is that id alone.  Documents keep the order in which the table is
    read, each partition being packed for itself without a shuffle, in runs of a few million ids.  Every
    id lies in exactly one piece, whatever the length of its document; repeated rows are packed again.

    Returns one row per piece: its document, its place there (``start``, ``length``), its ids' crc32 as
    little-endian unsigned 32-bit integers, the document's size, and its sequence and place there.  Other
    input columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            for rows in text_slices(batch, "text"):
                ids, sizes = with_end(*word_encoder(tokenizer).encode(rows["text"]), end_id)
                p = pack_stream(ids, sizes, sentence_end_ids(tokenizer), width)
                raw = memoryview(ids.astype("<u4")).cast("B")
                bounds = zip((4 * p["begin"]).tolist(), (4 * (p["begin"] + p["length"])).tolist())
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"].take(pa.array(p["doc"])),
                        pa.array(p["start"]),
                        pa.array(p["length"]),
                        pa.array([zlib.crc32(raw[a:b]) for a, b in bounds], pa.int64()),
                        pa.array(sizes[p["doc"]]),
                        pa.array(p["sequence"] + done + (rows["part"][0].as_py() << 33)),
                        pa.array(p["offset"]),
                    ],
                    names=[c.split()[0] for c in PIECES.split(", ")],
                )
                done += int(p["sequence"][-1]) + 1

    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
        F.spark_partition_id().cast("long").alias("part"),
    )
    return rows.mapInArrow(pack, PIECES)
