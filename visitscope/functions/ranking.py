"""Competition ranking ("1 plus the number of larger values") without a global sort of the groups.

``RANK() OVER (ORDER BY n DESC)`` over all groups moves every group into one
partition.  The rank of a group only depends on how many groups have a
larger count, so the groups are first reduced to a histogram of their
counts: one row per distinct count value.  A set of groups whose counts sum
to N rows has fewer than sqrt(2N) distinct counts, so the one-partition
running sum runs over a provably small table, and joining the ranks back is
an equi-join on the count value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, value: str, rank: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows of ``df`` with a larger ``value``.

    Ties share a rank and leave gaps, as SQL ``RANK()`` does.  ``value`` must
    be non-NULL (counts are).
    """
    larger_first = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    histogram = (
        df.groupBy(value)
        .agg(F.count(F.lit(1)).alias("_groups"))
        .select(
            value,
            (F.coalesce(F.sum("_groups").over(larger_first), F.lit(0)) + 1).cast("long").alias(rank),
        )
    )
    return df.join(histogram, value, "inner")
