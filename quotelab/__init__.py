"""quotelab: bid/ask spread analytics for exchange-traded instruments on Spark.

The package turns captured quote pages and archived collector CSV lines into a
typed, deduplicated quote history and derives spread statistics, quality
reports and chart tables from it, for any number of instruments at once.

Layout:

- ``sources``    fixed-schema readers for the input tables and the quote archive
- ``functions``  column expressions: number and time parsing, spreads, formatting
- ``operators``  DataFrame -> DataFrame building blocks (extraction, history,
                 venue calendars, statistics, quality checks, distributions)
- ``plans``      composite jobs that read tables, write outputs and return a
                 DataFrame; every job takes ``(spark, data_dir)``
- ``streaming``  Structured Streaming versions of ingestion and statistics

Importing the package has no side effects.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
