"""Exact deduplication by content hash, with the bytes compared inside each hash group."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def folded(text: Column) -> Column:
    """What two equal texts have in common: a null text is empty, and A-Z are lower-cased."""
    return ascii_lower(F.coalesce(text, F.lit("")))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", content_hash=F.md5
) -> DataFrame:
    """One row per input row: the group of equal texts it belongs to and whether it stays.

    Texts are equal when identical after lower-casing A-Z; a null text counts as empty.  Rows are grouped
    by a 128-bit content hash *and* the text itself, so two texts with the same hash stay apart and copies
    are counted in each task before the shuffle.  The largest id of a group stays.  Rows that repeat an
    id and its text are the same document and share its fate; a null id stays only if its group has no
    other.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.  Other input columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), folded(F.col(text_col)).alias("body"))
    groups = (
        rows.groupBy(content_hash("body").alias("content"), "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("content", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = rows.select("doc_id", content_hash("body").alias("content"), F.sha2("body", 256).alias("text_sha256"))
    return members.join(groups, ["content", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def one_row_each(docs: DataFrame, key: Column) -> DataFrame:
    """One whole row of ``docs`` for every value of ``key``: the greatest, compared column by column.

    A null is smaller than any value.  Rows are compared in each task before the shuffle, so a row that is
    repeated often costs no more than others.
    """
    rows = docs.groupBy(key.alias("key")).agg(F.max(F.struct(*docs.columns)).alias("row"))
    return rows.select("row.*")


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One whole row of each group of equal texts, as ``exact_duplicates`` defines them, with the largest id.

    Exactly one row stays even where rows repeat that id, and where no row of the group has an id.
    """
    first = [id_col, text_col]
    rows = docs.select(*first, *[c for c in docs.columns if c not in first])
    return one_row_each(rows, F.sha2(folded(F.col(text_col)), 256)).select(docs.columns)
