"""Spark-native real-time warehouse for an online shop.

The package turns a database change feed, cart and review messages and a web
access log into analysis-ready wide tables, keeping five dimension tables
current from the same change feed.  Every transform is a DataFrame function,
so the same code serves batch backfills and Structured Streaming jobs.

Layout:

* ``functions``  column expressions (number reading, IP keys, places, times)
* ``sources``    table and stream readers, change-envelope codec, JDBC scan
* ``operators``  DataFrame -> DataFrame steps (change capture, projections,
                 lookups, IP ranges, ingestion, dimensions)
* ``plans``      end-to-end jobs taking ``(spark, base_dir)``
* ``streaming``  sinks and long-running jobs built on ``foreachBatch``
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
