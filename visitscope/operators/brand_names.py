"""Finding the listed brand that an unlisted brand name probably means."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Unicode's white space characters.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def folded_name(name: str) -> str:
    """The name in lower case without accents, with single spaces between its words."""
    parts = unicodedata.normalize("NFD", name.lower())
    return WHITE_SPACE.sub(" ", "".join(c for c in parts if unicodedata.category(c) != "Mn")).strip(" ")


@F.pandas_udf(T.StringType())
def folded_names(names: pd.Series) -> pd.Series:
    return names.map(folded_name)


# Else Spark tests the folded name for NULL at the scan, once for every visit.
folded_names = folded_names.asNondeterministic()


def segment(length: Column, part: Column, parts: int) -> tuple[Column, Column]:
    """Where a part of a text of some length begins, from 0, and its size; later parts take what is left over."""
    size, longer = F.floor(length / parts).cast("int"), parts - length % parts
    return part * size + F.greatest(F.lit(0), part - longer), size + (part >= longer).cast("int")


def brand_name_matches(visits: DataFrame, top_list: DataFrame, brands: DataFrame, max_distance: int = 2) -> DataFrame:
    """For every brand name without a row in the brand table, the listed names fewest edits away.

    Names are compared in lower case, without accents and outer spaces; those more than ``max_distance`` edits
    from every listed brand are left out, and equally close ones are all returned.

    So many edits leave one of max_distance + 1 parts of the listed name whole and shift it by at most
    as many places.  Only names that share such a part are compared.
    """
    parts = max_distance + 1
    counts = visits.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("visits"))
    named = counts.unionByName(top_list.where(F.col("brand").isNotNull()).select("brand", F.lit(0).cast("long").alias("visits")))
    named = named.groupBy("brand").agg(F.sum("visits").alias("visits"))
    listed = brands.where(F.col("brand").isNotNull()).select("brand").distinct()
    unlisted = named.join(listed, "brand", "left_anti").withColumn("name", folded_names("brand"))
    known = listed.select(F.col("brand").alias("listed_brand"), folded_names("brand").alias("listed_name"))

    each = lambda low, high: F.explode(F.sequence(low, high))
    begin, size = segment(F.col("length"), F.col("part"), parts)
    whole = known.withColumn("length", F.length("listed_name")).withColumn("part", each(F.lit(0), F.lit(parts - 1)))
    whole = whole.withColumn("piece", F.substring("listed_name", begin + 1, size))
    size_here = F.length("name")
    tried = (
        unlisted.withColumn("length", each(F.greatest(F.lit(0), size_here - max_distance), size_here + max_distance))
        .withColumn("part", each(F.lit(0), F.lit(parts - 1)))
        .withColumn("shift", each(F.lit(-max_distance), F.lit(max_distance)))
        .withColumn("at", begin + F.col("shift"))
        .where((F.col("at") >= 0) & (F.col("at") + size <= size_here))
        .withColumn("piece", F.substring("name", F.col("at") + 1, size))
        .select("brand", "visits", "name", "length", "part", "piece").distinct()
    )
    pairs = tried.join(whole, ["length", "part", "piece"]).select("brand", "listed_brand", "visits", "name", "listed_name").distinct()
    close = pairs.withColumn("distance", F.levenshtein("name", "listed_name", max_distance).cast("long")).where("distance >= 0")
    least = F.min("distance").over(Window.partitionBy("brand"))
    return close.withColumn("_least", least).where("distance = _least").select("brand", "listed_brand", "distance", "visits")
