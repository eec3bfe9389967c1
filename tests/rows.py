"""Building small input tables for unit tests from dicts, missing columns NULL."""

from __future__ import annotations

from visitscope.sources.schemas import TABLES


def table(spark, name: str, rows: list[dict]):
    schema = TABLES[name]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)
