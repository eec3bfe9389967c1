"""Store-visit and in-app survey analytics on Spark DataFrames.

The package is organised by layer:

* ``sources``   declared table schemas, table readers and month-sharded loads
* ``functions`` column expressions shared by many reports (periods, version
  order, ranking, answer buckets, clock arithmetic)
* ``operators`` the reports themselves, as functions from DataFrames and
  parameters to a DataFrame
* ``plans``     jobs that read a folder of tables and run one report, plus the
  multi-step jobs: stored tables, batch merges and the full question set
* ``streaming`` Structured Streaming versions of the reports that must stay
  current while deliveries arrive
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
