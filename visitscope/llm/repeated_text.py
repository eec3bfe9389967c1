"""Finding and removing byte strings that occur more than once in a corpus, however long its documents.

The corpus is parsed into phrases.  A phrase begins at a trigger, a place where a rolling hash is the
smallest of all within reach, so equal text is cut in equal places; it is taken together with the bytes
after it that strings beginning in it need.  The dictionary holds every distinct phrase once with its
number of uses.  Phrases whose trigger occurs only once in the corpus cannot repeat and never leave their
task.

All occurrences of a string begin before the same trigger, so the dictionary is sorted apart for every
trigger: prefix doubling gives the order of its suffixes, up to the length that counts.  Together with the
uses that is the order of the corpus itself, in which equal strings are neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitscope.llm.bloom import build_bloom
from visitscope.llm.byte_hashes import BASE, BYTE_VALUES, OTHER_VALUES, span_hashes
from visitscope.llm.key_index import mix
from visitscope.llm.text_ids import gather, text_bytes, text_slices

#: Bytes of text parsed, and of phrases sorted, at a time; both fit in a processor's cache.
PARSED, SORTED = 1 << 16, 1 << 18
#: Bits for a place among the phrases sorted at a time.
PLACE_BITS = 21
#: A trigger with more bytes of distinct phrases has its strings counted by Spark instead of sorted in one task.
DICTIONARY = 1_750_000
#: Phrases that a task remembers having sent.
SENT = 300_000


def rolling_hash(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from each place on."""
    power, hashed, step, out, done = 1, BYTE_VALUES[data], 1, None, 0
    while True:
        if width & step:
            if out is None:
                out = hashed
            else:
                n = min(len(out), len(hashed) - done)
                out = out[:n] * np.uint64(pow(BASE, step, 2**64)) + hashed[done : done + n]
            done += step
        step *= 2
        if step > width:
            return mix(out, 31)
        hashed = hashed[: -step // 2] * np.uint64(pow(BASE, step // 2, 2**64)) + hashed[step // 2 :]


def smallest_within(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of the ``reach`` values from each place on."""
    step = 1
    while 2 * step <= reach:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (reach - step)], values[reach - step :])


def parse(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The phrases of the texts: the hash of each trigger, the first string belonging to it, how many, and
    in how many places the trigger was met.

    Strings are counted by the place where they begin, and all have ``length`` bytes within one text.
    Neighbouring strings whose triggers have the same hash are one phrase, also where a text repeats itself.
    """
    key, count = max(1, length // 5), max(0, len(data) - length + 1)
    trigger, place = np.zeros(count, dtype=np.uint64), np.zeros(count, dtype=np.int64)
    for low in range(0, count, PARSED):
        hashes = rolling_hash(data[low : low + PARSED + length - 1], key)
        marked = (hashes & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(hashes), dtype=np.uint64)
        found = (smallest_within(marked, length - key + 1) & np.uint64(0xFFFFFF)).astype(np.int64)
        trigger[low : low + len(found)] = hashes[found]
        place[low : low + len(found)] = found + low
    # Strings may not run past the end of their text.
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    filled = np.diff(offsets) > 0
    np.add.at(edges, np.maximum(offsets[:-1], offsets[1:] - length + 1)[filled], 1)
    np.add.at(edges, offsets[1:][filled], -1)
    inside = np.cumsum(edges, dtype=np.int8)[:count] == 0
    other = np.ones(count + 1, dtype=bool)
    other[1:-1] = (trigger[1:] != trigger[:-1]) | ~inside[1:] | ~inside[:-1]
    first, last = np.flatnonzero(inside & other[:-1]), np.flatnonzero(inside & other[1:])
    moved = np.zeros(count + 1, dtype=np.int64)
    np.cumsum(place[1:] != place[:-1], out=moved[1:count])
    return trigger[first], first, last - first + 1, moved[last] - moved[first] + 1


def ranks(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The rank of every key, equal ones the same.  Keys are below 2**43, and there are at most 2**21 of them."""
    order = np.sort((keys << np.uint64(PLACE_BITS)) | places)
    at = (order & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    order >>= np.uint64(PLACE_BITS)
    new = np.zeros(len(order), dtype=np.uint64)
    new[1:] = order[1:] != order[:-1]
    out = np.empty_like(new)
    out[at] = np.cumsum(new)
    return out


def repeated_begins(bodies: list[bytes], uses: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of places in the phrases where a string used more than once begins: phrase, from, to."""
    data = np.frombuffer(b"".join(bodies), dtype=np.uint8)
    sizes = np.fromiter(map(len, bodies), dtype=np.int64, count=len(bodies))
    # The rank of the suffix at each place by its first 5, 10, 20 ... bytes; strings past the end of a
    # phrase are never asked for.
    places, step = np.arange(len(data), dtype=np.uint64), min(5, length)
    key = np.zeros(len(data), dtype=np.uint64)
    for i in range(step):
        key[: len(data) - i] |= data[i:].astype(np.uint64) << np.uint64(8 * (step - 1 - i))
    rank = ranks(key, places)
    while step < length:
        ahead = min(step, length - step)
        key = rank << np.uint64(PLACE_BITS)
        key[:-ahead] |= rank[ahead:]
        rank = ranks(key, places)
        step += ahead
    counts = sizes - length + 1
    begins = gather(np.arange(len(data)), np.cumsum(sizes) - sizes, counts)
    phrase = np.repeat(np.arange(len(bodies)), counts)
    same = rank[begins].astype(np.int64)
    many = np.bincount(same, weights=uses[phrase])[same] > 1
    place = np.arange(len(begins)) - np.repeat(np.cumsum(counts) - counts, counts)
    inner = np.concatenate([[False], many[1:] & many[:-1] & (phrase[1:] == phrase[:-1])])
    first = np.flatnonzero(many & ~inner)
    last = np.flatnonzero(many & ~np.concatenate([inner[1:], [False]]))
    return phrase[first], place[first], place[last] + 1


def cut_spans(text: bytes, begins: list[int], ends: list[int]) -> tuple[bytes, int]:
    """What is left of ``text`` without the spans, which may overlap, and how many runs that removes."""
    kept, at, runs = [], 0, 0
    for begin, end in sorted(zip(begins, ends)):
        if begin > at or not runs:
            kept.append(text[at:begin])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_text: bool = True,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also begins anywhere else.

    Texts are UTF-8 bytes; strings lie within one document, and one that occurs twice in the same document
    or overlaps itself counts.  All occurrences go, the first included, as judged on the input.  A null
    text is empty; texts shorter than ``length`` stay whole; a repeated row repeats all its strings.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes),
    kept_sha256 and, unless ``with_text`` is false, text (what is left; a character cut in two is
    dropped), then the input columns named in ``carried``, as they are.  Other input columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *carried
    )
    carried_schema = "".join(f", {c} {rows.schema[c].dataType.simpleString()}" for c in carried)
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))

    def triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch, "text"):
                found, _, _, places = parse(*text_bytes(some["text"]), length)
                trigger, at = np.unique(found, return_inverse=True)
                n = np.bincount(at, weights=places, minlength=len(trigger)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(trigger.view(np.int64)), pa.array(n)], names=["trigger", "n"])

    uses = rows.select("text").mapInArrow(triggers, "trigger long, n long").groupBy("trigger").agg(F.sum("n").alias("n"))
    repeated = uses.where("n > 1").checkpoint()
    known = sc.broadcast(build_bloom(repeated, "trigger"))

    def phrases(some: pa.RecordBatch, wanted) -> tuple[np.ndarray, ...]:
        """Phrases of the ``wanted`` triggers: trigger, row number, place in the text, and the bytes."""
        data, offsets = text_bytes(some["text"])
        trigger, begin, count, _ = parse(data, offsets, length)
        keep = wanted.value.might_contain(trigger)
        trigger, begin, size = trigger[keep], begin[keep], count[keep] + length - 1
        doc = np.searchsorted(offsets, begin, side="right") - 1
        ends = np.concatenate([[0], np.cumsum(size)])
        body = pa.Array.from_buffers(
            pa.large_binary(), len(size), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(gather(data, begin, size))]
        )
        return trigger.view(np.int64), doc, begin - offsets[doc], body

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[int, int] = {}
        for batch in batches:
            for some in text_slices(batch, "text"):
                trigger, _, _, body = phrases(some, known)
                body = body.dictionary_encode()
                _, first, n = np.unique(body.indices.to_numpy(zero_copy_only=False), return_index=True, return_counts=True)
                # Two uses tell that a phrase repeats; a task need not report more of them.
                hashes, uses = [hash(b) for b in body.dictionary.to_pylist()], n.tolist()
                new = np.array([sent.get(h, 0) < 2 for h in hashes], dtype=bool)
                sent = {} if len(sent) > SENT else sent
                for h, uses_here in zip(hashes, uses):
                    sent[h] = sent.get(h, 0) + uses_here
                columns = [pa.array(trigger[first]), body.dictionary.cast(pa.binary()), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["trigger", "body", "n"]).filter(pa.array(new))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch, "text"):
                trigger, doc, place, body = phrases(some, known)
                columns = [pa.array(trigger), some["row"].take(pa.array(doc)), pa.array(place), body.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["trigger", "row", "place", "body"])

    def merged(rows: list[pa.RecordBatch]) -> pa.Table:
        """Every phrase once with its uses."""
        table = pa.Table.from_batches(rows).group_by(["trigger", "body"]).aggregate([("n", "sum")])
        return table.select(["trigger", "body", "n_sum"]).rename_columns(["trigger", "body", "n"])

    def solve(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = merged(rows).combine_chunks()
        phrase, low, high = repeated_begins(table["body"].to_pylist(), table["n"].to_numpy(), length)
        trigger, body = (table[c].combine_chunks().take(pa.array(phrase)) for c in ("trigger", "body"))
        return pa.RecordBatch.from_arrays([trigger, body, pa.array(low), pa.array(high)], names=["trigger", "body", "low", "high"])

    def sort_dictionary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ranges of repeated strings in each phrase; a trigger with too many phrases returns its name only."""
        waiting: list[pa.RecordBatch] = []  # of complete triggers
        held: list[pa.RecordBatch] = []  # of the trigger being read
        last, size, total = None, 0, 0

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal waiting, held, size, total
            if size > DICTIONARY:
                columns = [pa.array([last]), *(pa.nulls(1, t) for t in (pa.binary(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["trigger", "body", "low", "high"])
            else:
                waiting, total = waiting + held, total + size
            held, size = [], 0
            if total > SORTED:
                yield solve(waiting)
                waiting, total = [], 0

        for batch in batches:
            trigger = batch["trigger"].to_numpy()
            ends = np.concatenate([[0], np.cumsum(pc.binary_length(batch["body"]).to_numpy().astype(np.int64))])
            cuts = [0, *(np.flatnonzero(np.diff(trigger)) + 1).tolist(), len(trigger)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if last is not None and trigger[a] != last:
                    yield from close()
                last = int(trigger[a])
                if size <= DICTIONARY:
                    held.append(batch.slice(a, b - a))
                    size += int(ends[b] - ends[a])
                    if size > DICTIONARY:
                        held = merged(held).to_batches()
                        size = sum(pc.sum(pc.binary_length(h["body"])).as_py() for h in held)
                        held = [] if size > DICTIONARY else held
        if last is not None:
            yield from close()
        if waiting:
            yield solve(waiting)

    ranges = (
        rows.select("text")
        .mapInArrow(entries, "trigger long, body binary, n long")
        .repartition("trigger")
        .sortWithinPartitions("trigger")
        .mapInArrow(sort_dictionary, "trigger long, body binary, low long, high long")
        .select("trigger", F.xxhash64("body").alias("phrase"), "low", "high")
        .checkpoint()
    )
    spans = (
        rows.select("row", "text").mapInArrow(occurrences, "trigger long, row long, place long, body binary")
        .select("trigger", F.xxhash64("body").alias("phrase"), "row", "place")
        .join(ranges.where("low IS NOT NULL"), ["trigger", "phrase"])
        .select("row", (F.col("place") + F.col("low")).alias("begin"), (F.col("place") + F.col("high") + length - 1).alias("end"))
    )
    crowded = ranges.where("low IS NULL").select("trigger")
    if not crowded.isEmpty():
        busy = sc.broadcast(build_bloom(crowded, "trigger"))

        def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for some in text_slices(batch, "text"):
                    data, offsets = text_bytes(some["text"])
                    trigger, begin, count, _ = parse(data, offsets, length)
                    keep = busy.value.might_contain(trigger)
                    at = gather(np.arange(len(data)), begin[keep], count[keep])
                    doc = np.searchsorted(offsets, at, side="right") - 1
                    ends = [span_hashes(data, at, at + length, v).view(np.int64) for v in (BYTE_VALUES, OTHER_VALUES)]
                    columns = [some["row"].take(pa.array(doc)), *map(pa.array, (at - offsets[doc], *ends))]
                    yield pa.RecordBatch.from_arrays(columns, names=["row", "begin", "h1", "h2"])

        hashed = rows.select("row", "text").mapInArrow(strings, "row long, begin long, h1 long, h2 long")
        twice = hashed.groupBy("h1", "h2").count().where("count > 1").select("h1", "h2")
        spans = spans.union(hashed.join(twice, ["h1", "h2"]).select("row", "begin", F.col("begin") + length))
    removed = (
        spans.groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
        .select("row", F.col("spans.begin").alias("begins"), F.col("spans.end").alias("ends"))
        .checkpoint()
    )

    # Only texts that lose something are shuffled.
    touched = sc.broadcast(build_bloom(removed, "row"))

    def losing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(touched.value.might_contain(batch["row"].to_numpy())))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, begins, ends in zip(*(batch[c].to_pylist() for c in ("text", "begins", "ends"))):
                text = text.encode()
                kept, runs = cut_spans(text, begins or [], ends or []) if begins else (text, 0)
                found.append((len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
            n_bytes, n_removed, n_spans, digest, kept = zip(*found) if found else [()] * 5
            columns = [batch["doc_id"], *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)), pa.array(digest, pa.string())]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            if with_text:
                columns, names = [*columns, pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string())], [*names, "text"]
            yield pa.RecordBatch.from_arrays([*columns, *(batch[c] for c in carried)], names=[*names, *carried])

    def cut_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = batch.filter(pa.array(~touched.value.might_contain(batch["row"].to_numpy())))
            none = pa.nulls(len(rest), pa.list_(pa.int64()))
            columns = [rest["doc_id"], rest["text"], none, none, *(rest[c] for c in carried)]
            yield from cut(iter([pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "begins", "ends", *carried])]))

    whole = rows.select("doc_id", "text", "row", *carried)
    shortened = whole.mapInArrow(losing, "doc_id long, text string, row long" + carried_schema).join(removed, "row", "left")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", text string" * with_text + carried_schema
    return rows.mapInArrow(cut_whole, schema).union(
        shortened.select("doc_id", "text", "begins", "ends", *carried).mapInArrow(cut, schema)
    )
