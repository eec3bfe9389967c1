"""Ranked lexical search: the best documents for each of a set of short texts.

Postings stay with their documents, in shards of bounded size, and every shard is searched for all items.
The terms of an item fall into short and long posting lists.  Short lists are read term at a time: their
scores are summed into accumulators, one for every document they touch.  From then on the accumulators are a
single list with known bounds, which is read document at a time beside the long lists.  Blocks of documents in
which the bounds of all lists together cannot reach the results found so far are skipped.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitscope.llm.text_ids import text_bytes, text_slices

#: Bytes of terms: digits, letters and everything beyond ASCII.
TERM = np.zeros(256, dtype=bool)
TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: A list is long if it holds at least one in so many documents of its shard.
LONG = 16
#: Documents in a block, and blocks read between two looks at the bounds.
BLOCK, STRIDE = 64, 16
#: Postings in a shard, and bytes of items searched together.
SHARD, ITEM_BYTES = 2_000_000, 8 << 20
SCALE = 1_000_000_000


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of all texts one after another, only A-Z lower-cased, and the text each is in."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return pa.array([], pa.large_binary()), np.zeros(0, np.int64)
    inside = TERM[data]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    begin[first] = inside[first]
    begins = np.flatnonzero(begin)
    kept = data[inside]
    kept = kept + 32 * ((kept >= 65) & (kept <= 90)).astype(np.uint8)
    ends = np.append(np.cumsum(inside)[begins] - 1, len(kept)).astype(np.int64)
    terms = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(ends), pa.py_buffer(kept)])
    return terms, np.searchsorted(offsets, begins, side="right") - 1


class Items:
    """The items searched together: their ids, and the terms of each as numbers."""

    def __init__(self, rows: list[tuple[int, str | None]]):
        terms, item = split_terms(pa.array([t for _, t in rows], pa.string()))
        known = terms.dictionary_encode()
        self.terms = known.dictionary
        held = defaultdict(set)
        for i, term in zip(item.tolist(), known.indices.to_pylist()):
            held[rows[i][0]].add(term)
        self.ids = list(held)
        self.held = [np.array(sorted(held[i]), dtype=np.int64) for i in self.ids]


def count_terms(rows: pa.RecordBatch, terms: pa.Array) -> pa.RecordBatch:
    """For each text how many terms it has, and which of ``terms`` with how many occurrences."""
    found, doc = split_terms(rows["text"])
    pieces = found.dictionary_encode()
    place = pc.fill_null(pc.index_in(pieces.dictionary, value_set=terms), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    term = place[pieces.indices.to_numpy(zero_copy_only=False)]
    asked = term >= 0
    pairs, uses = np.unique(doc[asked] * max(1, len(terms)) + term[asked], return_counts=True)
    owner, term = np.divmod(pairs, max(1, len(terms)))
    ends = pa.array(np.searchsorted(owner, np.arange(len(rows) + 1)), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (term, uses)]
    size = pa.array(np.bincount(doc, minlength=len(rows)))
    return pa.RecordBatch.from_arrays([rows["doc_id"], size, *lists], names=["doc_id", "size", "terms", "uses"])


class Best:
    """The ``k`` best documents so far: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.scores, self.docs = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """What a document must score to count."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def offer(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, docs = np.concatenate([self.scores, scores[good]]), np.concatenate([self.docs, docs[good]])
            order = np.lexsort((docs, -scores))[: self.k]
            self.scores, self.docs = scores[order], docs[order]


def search_shard(docs: np.ndarray, doc: np.ndarray, term: np.ndarray, score: np.ndarray, items: Items, best: list[Best]) -> None:
    """Offer each item its best documents among ``docs``, given postings (document by number, term, score)."""
    order = np.argsort(term, kind="stable")
    doc, term, score = doc[order], term[order], score[order]
    ends = np.searchsorted(term, np.arange(len(items.terms) + 1))
    sizes = np.diff(ends)
    blocks = -(-len(docs) // BLOCK)
    long = np.flatnonzero(sizes * LONG >= len(docs))
    row = np.full(len(sizes), -1)
    row[long] = np.arange(len(long))
    # Long lists are laid out by document, with the highest score of each block.
    laid = np.zeros((len(long), blocks * BLOCK), dtype=np.int64)
    inside = row[term] >= 0
    laid[row[term[inside]], doc[inside]] = score[inside]
    peaks = laid.reshape(len(long), blocks, BLOCK).max(axis=2)
    summed = np.zeros(blocks * BLOCK, dtype=np.int64)
    for held, found in zip(items.held, best):
        short, rows = held[row[held] < 0], row[held][row[held] >= 0]
        summed[:] = 0
        for t in short.tolist():
            summed[doc[ends[t] : ends[t + 1]]] += score[ends[t] : ends[t + 1]]
        bounds = summed.reshape(blocks, BLOCK).max(axis=1) + peaks[rows].sum(axis=0)
        # Summed scores are lower bounds, so the best of them already rule out most blocks.
        floor = found.least
        if len(docs) > found.k:
            floor = max(floor, int(np.partition(summed[: len(docs)], len(docs) - found.k)[len(docs) - found.k]))
        left = np.flatnonzero(bounds >= floor)
        while len(left):
            some, left = left[:STRIDE], left[STRIDE:]
            places = (some[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            places = places[places < len(docs)]
            found.offer(summed[places] + laid[np.ix_(rows, places)].sum(axis=0), docs[places])
            left = left[bounds[left] >= found.least]


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents that score highest for every item of ``queries``, over all of ``docs``.

    Terms are runs of digits, letters and characters beyond ASCII, only A-Z lower-cased.  With N documents
    that have terms, L terms in all and df documents holding a term, its weight w is
    floor(1000 ln((2N + 2) / (2df + 1))).  A document of n terms, tf of them this one, scores
    w * (10**9 tf div (1000 tf + 8m)) for it, where m = 10 + (90nN div L).  An item's terms count once each;
    only scores above 0 are returned, ties by ascending id.

    Columns: the item's id, rank (from 1), doc_id, score.  Null and empty texts have no terms.  Rows of
    ``queries`` that repeat an id are one item with the terms of all; those without an id are left out.
    Documents without an id count for N, L and df but are not returned; repeated ones are ranked each for
    itself.  Other columns are ignored.
    """
    spark, sc = docs.sparkSession, docs.sparkSession.sparkContext
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = queries.where(F.col(query_id_col).isNotNull()).select(F.col(query_id_col).cast("long").alias("item"), F.col(query_text_col).alias("text"))
    rounds = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    found = spark.createDataFrame([], "item long, doc_id long, score long")
    for n in range(rounds):  # one as long as the items fit in a few megabytes
        some = asked.where(F.pmod(F.xxhash64("item"), F.lit(rounds)) == n)
        items = Items([tuple(r) for r in some.collect()])
        if items.ids:
            found = found.union(best_of_round(rows, sc.broadcast(items), k))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select(F.col("item").alias(query_id_col), "rank", "doc_id", "score")


def best_of_round(rows: DataFrame, items, k: int) -> DataFrame:
    """The best documents of every task for the broadcast ``items``: item, doc_id, score."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch, "text"):
                yield count_terms(some, items.value.terms)

    postings = rows.mapInArrow(index, "doc_id long, size long, terms array<int>, uses array<int>").checkpoint()

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(items.value.terms), dtype=np.int64)
        for batch in batches:
            held += np.bincount(batch["terms"].flatten().to_numpy(), minlength=len(held))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], names=["term", "docs"])

    totals = postings.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    counted, all_terms = totals
    counts = postings.select("terms").mapInArrow(frequencies, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    weights = np.zeros(len(items.value.terms), dtype=np.int64)
    for term, df in counts.collect():  # as many rows as the items have terms
        weights[term] = math.floor(1000 * math.log((2 * counted + 2) / (2 * df + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in items.value.ids]
        for batch in batches:
            sizes = np.cumsum(pc.list_value_length(batch["terms"]).to_numpy())
            cuts = [0, *(np.flatnonzero(np.diff(sizes // SHARD)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                some = batch.slice(a, b - a)
                doc = pc.list_parent_indices(some["terms"]).to_numpy()
                term, tf = (some[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "uses"))
                m = 10 + 90 * some["size"].to_numpy() * counted // max(1, all_terms)
                score = weights[term] * (SCALE * tf // (1000 * tf + 8 * m[doc]))
                search_shard(some["doc_id"].to_numpy(), doc, term, score, items.value, best)
        columns = [np.repeat(items.value.ids, [len(b.docs) for b in best]), *(np.concatenate([getattr(b, c) for b in best]) for c in ("docs", "scores"))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])

    return postings.where("doc_id IS NOT NULL").mapInArrow(search, "item long, doc_id long, score long")
