"""URL filtering against a list of hosts and path prefixes.

Every listed entry is a canonical URL prefix such as ``example.com/en/``.  A page matches an entry when
its host is the entry's host or a subdomain of it and its path starts with the entry's path.  A blocked
Bloom filter over the list passes possible hits; an exact hash join then removes false positives.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitscope.llm.bloom import build_bloom
from visitscope.llm.exact_dedup import ascii_lower


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """A verdict for every page: that of the longest matching rule, or ``default`` without one.

    ``rules`` has host, path and verdict ('allow' or 'block').  Where one entry is listed with both
    verdicts, block wins.  Entries with a null or empty host match nothing.  Repeated pages each get a row;
    a url that is null or has no ``://`` has an empty host and path and gets ``default``.

    Columns: page_id, host, path, rule, verdict.  Other input columns are ignored.
    """
    listed = (
        rules.where("host <> '' AND path IS NOT NULL AND verdict IS NOT NULL")
        .groupBy(F.concat(ascii_lower(F.col("host")), F.col("path")).alias("rule"), F.length("path").alias("n"))
        .agg(F.max("verdict").alias("verdict"))
    )
    # At most as many numbers as the longest listed path has characters.
    lengths = sorted(r.n for r in listed.select("n").distinct().collect())
    bloom = pages.sparkSession.sparkContext.broadcast(build_bloom(listed.select(F.xxhash64("rule").alias("h")), "h"))

    @F.pandas_udf("boolean")
    def maybe_listed(hashes: pd.Series) -> pd.Series:
        return pd.Series(bloom.value.might_contain(hashes.to_numpy()))

    urls = pages.select(F.col(url_col).alias("url")).where("url IS NOT NULL").distinct()
    labels = urls.select("url", F.split(url_host(F.col("url")), r"\.").alias("labels"), url_path(F.col("url")).alias("path"))
    domains = F.transform(
        F.sequence(F.lit(1), F.size("labels")), lambda i: F.array_join(F.slice("labels", i, F.size("labels")), ".")
    )
    prefixes = F.transform(
        F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    hits = (
        labels.select("url", F.explode(domains).alias("domain"), prefixes.alias("prefixes"))
        .where("domain <> ''")
        .select("url", F.explode("prefixes").alias("prefix"), "domain")
        .select("url", F.concat("domain", "prefix").alias("rule"))
        .where(maybe_listed(F.xxhash64("rule")))
        .join(listed, "rule")
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best"))
    )
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    return rows.join(hits, "url", "left").select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
