"""salesmart: an incremental sales warehouse on Apache Spark.

CSV sales reports land in a folder over time.  salesmart ingests each new
file once (bronze), measures it against data-quality rules, cleans it
(silver), keeps current-state (type 1) and full-history (type 2) tables,
assembles a star schema and answers business questions over it.  Everything
is expressed with DataFrames, Spark SQL, Structured Streaming and Parquet.

Layout:

- ``functions``: column expressions (parsing, keys, calendar, email rule).
- ``sources``: the landing folder (as tables or as CSV files) and table reads.
- ``operators``: reusable operators (quality rules, change capture, top-k,
  sketches, sampling, graph components, basket pairs).
- ``plans``: the warehouse layers (bronze, silver, dimensions, fact, reports,
  analytics, users, models).
- ``streaming``: Structured Streaming forms of the ingestion and reports.
- ``warehouse``: the refresh that keeps stored tables up to date.
- ``jobs``: one function per published query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
