"""feedlens: Spark jobs for short social-media posts.

The package captures keyword-tracked post feeds, decodes and explores JSON
archives of them, ranks mentions and languages, cleans post text and groups
posts by language with hashed character bigrams and k-means.

Layout:

* ``functions``  Column -> Column building blocks (text cleaning, mentions,
  n-grams, term matching, bucket hashing).
* ``sources``    Readers for parquet tables, JSON-lines archives and raw
  feed lines, with declared schemas.
* ``operators``  DataFrame -> DataFrame operators shared by batch and
  streaming code.
* ``plans``      Whole jobs taking ``(spark, root)``: they read the tables
  under ``root`` and return a result DataFrame.
* ``streaming``  Structured Streaming sources, idempotent sinks and the
  streaming jobs.
"""

__version__ = "0.1.0"
