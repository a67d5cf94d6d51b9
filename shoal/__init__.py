"""shoal: clean, resolve and report on messy operational data with Spark DataFrames.

The package is organised by what a job does:

* ``shoal.functions`` - column expressions (text cleaning, time parsing, keys, state names, document matching).
* ``shoal.operators`` - DataFrame-in, DataFrame-out building blocks (checks, table changes, entity
  resolution, nesting, graph patterns).
* ``shoal.sources`` - readers and writers (CSV loads, JSON documents, seasonal staging, sinks, catalog).
* ``shoal.plans`` - complete jobs over named tables, each a function of ``(spark, root)``.
* ``shoal.streaming`` - incremental ingestion of arriving report files.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
