"""A Spark session configured for these reports."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the reports rely on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions;
# shuffle partitions are coalesced towards the advisory size, so a large
# ``spark.sql.shuffle.partitions`` on a big cluster costs little on small
# inputs; timestamps are rendered in UTC; streams keep their state on disk, not in executor memory.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "visitscope", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
