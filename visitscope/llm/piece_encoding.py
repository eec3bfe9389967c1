"""SentencePiece encoding and decoding of whole texts with a model of merged pieces.

A text (spaces written as marks, with one more before it) is cut into marked words wherever two characters
meet that no piece of the model holds side by side, so no merge can cross a cut, and every distinct word is
encoded once.  Sorted, the words form a trie: each differs
from the one before only after their common beginning, whose forward states are kept.

The state of a beginning is the last piece of its encoding.  For models of merged pieces exactly one piece
fits: the one that stays whole when the merges run over it and the piece before it.  The Viterbi pass thus
asks for the piece that fits instead of the best sum of scores, which such models do not follow.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitscope.llm.text_ids import all_places, gather, text_bytes, text_slices

MARK = "▁"


class PieceModel:
    """A SentencePiece model file of merged pieces, without normalisation rules of its own."""

    def __init__(self, path: str, most_words: int = 500_000):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces = [(model.id_to_piece(i), i) for i in range(model.vocab_size())]
        usual = [(p, i) for p, i in pieces if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = dict(usual)
        self.scores = {p: model.get_score(i) for p, i in usual}
        self.longest: dict[str, int] = {}
        self.joined = np.zeros((256, 256), dtype=bool)
        for piece in self.ids:
            self.longest[piece[-1]] = max(len(piece), self.longest.get(piece[-1], 1))
            for written in (piece, piece.replace(MARK, " ")):  # a text may hold the mark itself
                data = np.frombuffer(written.encode(), dtype=np.uint8)
                self.joined[data[:-1], data[1:]] = True
        self.joined[0x20, MARK.encode()[0]] = self.joined[MARK.encode()[-1], 0x20] = True
        self.joined[:, 0x80:0xC0] = True  # inside a character
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        text = {i: p.replace(MARK, " ").encode() for p, i in usual} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        texts = [text.get(i, b"") for i in range(model.vocab_size())]
        self.texts = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.text_sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.fitting: dict[tuple[str, str], bool] = {}
        self.known: dict[str, list[int]] = {}
        self.most_words = most_words

    def merge(self, symbols: list[str]) -> list[str]:
        """Merge neighbours into the best-scored piece, leftmost first, until none is in the vocabulary."""
        while True:
            best = max(
                ((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in self.scores),
                default=None,
            )
            if best is None:
                return symbols
            at = -best[1]
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2 :]]

    def fits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` stays whole after the piece ``before`` (empty at the beginning of a word)."""
        found = self.fitting.get((before, piece))
        if found is None:
            found = self.merge([*before, *piece]) == ([before, piece] if before else [piece])
            self.fitting[before, piece] = found
        return found

    def piece_ids(self, piece: str) -> list[int]:
        found = self.ids.get(piece)
        return [self.byte_ids[b] for b in piece.encode()] if found is None else [found]

    def learn(self, words: list[str]) -> None:
        """Encode new words in sorted order, keeping the states of beginnings they share."""
        if len(self.fitting) > 2 * self.most_words:
            self.fitting = {}
        last, ids, previous = [""], [[]], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], ids[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for begin in range(max(0, end - self.longest.get(word[end - 1], 1)), end):
                    piece = word[begin:end]
                    if (piece in self.ids or begin == end - 1) and self.fits(last[begin], piece):
                        last.append(piece)
                        ids.append(ids[begin] + self.piece_ids(piece))
                        break
            self.known[word] = ids[-1]
            previous = word

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        filled = pc.fill_null(texts, "")
        data, offsets = text_bytes(pc.if_else(pc.equal(filled, ""), "", pc.binary_join_element_wise(" ", filled, "")))
        cuts = all_places(len(data), np.flatnonzero(~self.joined[data[:-1], data[1:]]) + 1, offsets)
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]
        ).dictionary_encode()
        words = [w.replace(" ", MARK) for w in pieces.dictionary.to_pylist()]
        if len(self.known) > self.most_words:  # before looking words up, so that none of this call is forgotten
            self.known = {}
        self.learn([w for w in words if w not in self.known])
        found = [self.known[w] for w in words]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        flat = np.fromiter(chain.from_iterable(found), dtype=np.int32, count=int(sizes.sum()))
        at = pieces.indices.to_numpy(zero_copy_only=False)
        before = np.concatenate([[0], np.cumsum(sizes[at])])
        return gather(flat, (np.cumsum(sizes) - sizes)[at], sizes[at]), np.diff(before[np.searchsorted(cuts, offsets)])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of ids cut at ``ends`` (the first is 0), without the mark before each text."""
        sizes = self.text_sizes[ids]
        data = gather(self.texts, self.text_starts[ids], sizes).tobytes()
        at = np.concatenate([[0], np.cumsum(sizes)])[ends].tolist()
        return [data[a:b].decode("utf-8", "replace")[1:] for a, b in zip(at[:-1], at[1:])]


@functools.lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """One model per file and Python worker."""
    return PieceModel(path)


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The piece ids of every whole text: doc_id, ids.

    A null or empty text has no ids; repeated rows are encoded again; other input columns are ignored.
    ``model`` is the path of a model file that every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text", 4 << 20):
                ids, sizes = piece_model(model).encode(rows["text"])
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32()))], names=["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>")


def encode_and_check(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode as ``encode_documents`` does and decode again: doc_id, n_ids, ids, same_text.

    ``same_text`` tells whether decoding gives the text back (an empty one for null).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text", 4 << 20):
                coder = piece_model(model)
                ids, sizes = coder.encode(rows["text"])
                ends = np.concatenate([[0], np.cumsum(sizes)])
                same = pa.array([a == (b or "") for a, b in zip(coder.decode(ids, ends), rows["text"].to_pylist())], pa.bool_())
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(sizes), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())), same],
                    names=["doc_id", "n_ids", "ids", "same_text"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_ids long, ids array<int>, same_text boolean")


def decode_documents(encoded: DataFrame, model: str, ids_col: str = "ids") -> DataFrame:
    """All columns of ``encoded`` and a column ``decoded`` with the text of its ids (null: empty)."""

    @F.pandas_udf("string")
    def decode(ids):
        rows = [np.zeros(0, np.int32) if x is None else x for x in ids]
        ends = np.cumsum([0, *map(len, rows)])
        return pd.Series(piece_model(model).decode(np.concatenate([*rows, np.zeros(0, np.int32)]), ends))

    return encoded.withColumn("decoded", decode(ids_col))
