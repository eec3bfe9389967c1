"""Jobs over a folder of tables: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitscope.llm import (
    exact_dedup,
    grid_join,
    lexical_search,
    merkle,
    packing,
    piece_encoding,
    repeated_text,
    token_store,
    toxicity,
    url_filter,
)
from visitscope.llm.nearest_neighbours import cosine_neighbours
from visitscope.plans.storage import work_folder

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run's own under the shared checkpoint folder."""
    return work_folder(spark, name, uuid.uuid4().hex)


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_duplicates(read(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the longest listed rule that its url matches, and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read(spark, folder, "pages"), rules)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files, then read every one back, by its key where it has one of its own."""
    docs, store = read(spark, folder, "documents"), new_folder(spark, "token-store")
    token_store.write_store(docs, store, tokenizer_file("word_bpe_49k.json"), end_id=1)
    keyed = token_store.read_documents(spark, store, docs, with_ids=False)
    return keyed.union(token_store.read_unkeyed(spark, store, with_ids=False))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the model on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity labels a model may learn from."""
    labels = read(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    return labels.where(~held_out(F.col("doc_id")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from labels of three quarters of the documents."""
    scores = toxicity.score_toxicity(read(spark, folder, "documents"), training_labels(spark, folder))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when 200-byte strings that occur more than once are removed."""
    return repeated_text.remove_repeats(read(spark, folder, "documents"), length=200, with_text=False)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read(spark, folder, "embeddings")
    return cosine_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives its text back."""
    docs, model = read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model")
    return piece_encoding.encode_and_check(docs, model)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf and proof in a Merkle tree, tried on a copy in which every fifth text is lower-cased."""
    docs = read(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    copy = F.when(altered, merkle.record_digest(*fields, exact_dedup.ascii_lower(F.col("text"))))
    rows = docs.select("doc_id", "source", merkle.record_digest(*fields, F.col("text")).alias("leaf"), copy.alias("copy"))
    proofs = merkle.build_manifest(rows, carried=["copy"])
    folded = proofs.withColumn("folded_root", merkle.fold_path(F.coalesce("copy", "leaf"), F.col("path")))
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    proof = merkle.path_digest(F.col("path")).alias("proof_sha256")
    return folded.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", verified.alias("verified"))


def item_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find test questions in training data."""
    return lexical_search.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with the number of others alike to 0.9, its group, and whether it stays for the group."""
    found = grid_join.linked_vectors(read(spark, folder, "embeddings"), new_folder(spark, "vector-blocks"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
