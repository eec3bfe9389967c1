"""Ordering of SDK version strings.

Text order puts '4.9' above '4.10'.  Version order splits at dots and
compares the parts numerically: each part counts by its leading digits (a
part without any counts as -1), parts compare left to right, and a version
that runs out of parts first ranks lower ('5.0' < '5.0.1').  Spark compares
arrays element by element and then by length, which is exactly that rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PART = "decimal(38,0)"


def version_key(col: Column | str) -> Column:
    """An ``array<decimal(38,0)>`` whose natural order is version order; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(
        F.split(c, r"\."),
        lambda part: F.coalesce(
            F.regexp_extract(part, r"^(\d+)", 1).try_cast(_PART), F.lit(-1).cast(_PART)
        ),
    )
