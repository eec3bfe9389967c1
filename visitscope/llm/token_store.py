"""Token-id files with keyed access.

A store is a folder with three parts:

* ``ids/*.bin``: the ids of consecutive documents, back to back, as little-endian unsigned integers of 16
  bits where the vocabulary allows it and 32 bits otherwise, in ascending order of document id;
* ``shards``: a small table naming each file, its place in that order, and the ids before it;
* ``index``: for every bucket of document ids a minimal perfect hash whose slots hold a fingerprint of the
  id, the shard, and the document's place in it, so one lookup finds any document.
"""

from __future__ import annotations

import functools
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitscope.llm.key_index import PerfectHash, mix
from visitscope.llm.text_ids import text_slices, with_end, word_encoder

FINGERPRINT_SEED = 101


def open_folder(uri: str):
    """The file system and path behind a folder's URI or absolute path."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


@functools.lru_cache(maxsize=64)
def open_ids(uri: str):
    """A shard opened for reading, kept open between the lookups of a Python worker."""
    system, path = open_folder(uri)
    return system.open_input_file(path)


def write_store(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    docs_per_bucket: int = 50_000,
) -> None:
    """Encode every text with the ``tokenizers`` file, add ``end_id``, and write a store into a new folder.

    A null or empty text is ``end_id`` alone.  Every row is stored.  Rows with a null id come first and are
    not indexed; of rows that repeat an id, the first is.  ``read_unkeyed`` finds the others.  Other columns
    are ignored.  A file counts only once its task has succeeded: lost or repeated tasks leave files that no
    table names.
    """
    width = 2 if word_encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(f"{folder}/ids")
        system.create_dir(path)
        name, at, sink, last = f"{uuid.uuid4().hex}.bin", 0, None, None
        for batch in batches:
            for rows in text_slices(batch, "text"):
                ids, sizes = with_end(*word_encoder(tokenizer).encode(rows["text"]), end_id)
                sink = sink or system.open_output_stream(f"{path}/{name}")
                sink.write(ids.astype(f"<u{width}").tobytes())
                n, keys = len(sizes), rows["doc_id"].to_pylist()
                # Equal ids stand side by side in one partition.
                keyed = [key is not None and key != before for key, before in zip(keys, [last, *keys])]
                last = keys[-1]
                columns = [rows["shard"], pa.array([name] * n), pa.array(at + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(keyed)]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], *columns], names=["doc_id", "shard", "file", "place", "size", "keyed"])
                at += len(ids)
        if sink:
            sink.close()

    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    entries = ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(
        write, "doc_id long, shard int, file string, place long, size long, keyed boolean"
    )
    entries.write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")

    # One row per file: a few thousand even for very large corpora.
    shards = entries.groupBy("shard", "file").agg(F.sum("size").alias("ids"), F.count(F.lit(1)).alias("docs"))
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards.select("shard", "file", "docs", "ids", F.coalesce(before, F.lit(0)).alias("before"), F.lit(width).alias("width")).write.parquet(
        f"{folder}/shards"
    )

    buckets = max(1, -(-entries.count() // docs_per_bucket))
    schema = "buckets int, bucket int, levels array<int>, bits binary, prints binary, shard binary, place binary, size binary"

    def index(key, rows):
        keys = rows["doc_id"].to_numpy()
        hashed = PerfectHash.build(keys)
        order = np.argsort(hashed.slots(keys))
        levels, bits = hashed.to_bytes()
        slots = [(mix(keys, FINGERPRINT_SEED) & np.uint64(0xFFFFFFFF)).astype("<u4")]
        slots += [rows[c].to_numpy().astype(kind) for c, kind in (("shard", "<i4"), ("place", "<i8"), ("size", "<i8"))]
        row = [buckets, key[0].as_py(), levels, bits, *[x[order].tobytes() for x in slots]]
        names = [c.split()[0] for c in schema.split(", ")]
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.int32()), *[pa.binary()] * 5]
        return pa.table([pa.array([x], kind) for x, kind in zip(row, kinds)], names=names)

    (
        entries.where("keyed").select("doc_id", "shard", "place", "size", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("bucket"))
        .groupBy("bucket")
        .applyInArrow(index, schema)
        .write.parquet(f"{folder}/index")
    )


def find(keys: np.ndarray, bucket: dict) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which keys a bucket of the index holds, and the shard, place and size of those."""
    slots = PerfectHash.from_bytes(bucket["levels"], bucket["bits"]).slots(keys)
    prints = np.frombuffer(bucket["prints"], dtype="<u4")
    held = (slots >= 0) & (prints[slots] == (mix(keys, FINGERPRINT_SEED) & np.uint64(0xFFFFFFFF)))
    kinds = (("shard", "<i4"), ("place", "<i8"), ("size", "<i8"))
    return held, [np.frombuffer(bucket[c], dtype=kind)[slots[held]].astype(np.int64) for c, kind in kinds]


def read_documents(spark: SparkSession, folder: str, keys: DataFrame, id_col: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Look up documents by id: one row for every distinct key that the store holds.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (over its ids as
    little-endian unsigned 32-bit integers) and, unless ``with_ids`` is false, ids.  A key that was never
    stored is found by mistake once in four billion times.
    """
    index = spark.read.parquet(f"{folder}/index")
    buckets = (index.select("buckets").first() or [1])[0]
    wanted = keys.select(F.col(id_col).cast("long").alias("doc_id")).where("doc_id IS NOT NULL").distinct()

    def locate(key, keys, bucket):
        ids = keys["doc_id"].to_numpy()
        held, at = np.zeros(len(ids), dtype=bool), [np.zeros(0, dtype=np.int64)] * 3
        if len(bucket) and len(ids):
            held, at = find(ids, bucket.to_pylist()[0])
        return pa.table([ids[held], *at], names=["doc_id", "shard", "place", "size"])

    places = (
        wanted.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("bucket"))
        .cogroup(index.groupBy("bucket"))
        .applyInArrow(locate, "doc_id long, shard long, place long, size long")
    )

    return read_places(spark, folder, places, with_ids)


def read_unkeyed(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """The documents that no key finds, stored without an id or after another with their id.

    Columns are those of ``read_documents``.
    """
    entries = spark.read.parquet(f"{folder}/entries").where("NOT keyed")
    return read_places(spark, folder, entries.select("doc_id", F.col("shard").cast("long").alias("shard"), "place", "size"), with_ids)


def read_places(spark: SparkSession, folder: str, places: DataFrame, with_ids: bool) -> DataFrame:
    """The documents at ``places`` (doc_id, shard, place, size)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                found = []
                for row in some.select(["file", "place", "size", "width"]).to_pylist():
                    source = open_ids(f"{folder}/ids/{row['file']}")
                    source.seek(row["place"] * row["width"])
                    found.append(np.frombuffer(source.read(row["size"] * row["width"]), dtype=f"<u{row['width']}").astype("<u4"))
                columns = [some["doc_id"], some["start"], some["size"], pa.array([zlib.crc32(x) for x in found], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array(found, pa.list_(pa.int32()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    shards = spark.read.parquet(f"{folder}/shards").select("shard", "file", "before", "width")
    return (
        places.join(shards, "shard")
        .select("doc_id", "file", "place", "size", "width", (F.col("before") + F.col("place")).alias("start"))
        .sortWithinPartitions("file", "place")
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)
    )
