"""Spark jobs for movie moods and merged rating logs.

The package turns two raw movie-rating corpora and an optional streaming
catalogue into curated tables, a title crosswalk, one unified rating log,
sentiment-scored descriptions, k-means clusters, ranked playlists and the
queries behind an interactive explorer.

Layout:

* ``functions``  Column -> Column expressions (parsing, title keys, genres,
  moods, event times).
* ``sources``    declared schemas, readers for raw files and landed tables,
  Parquet and model sinks.
* ``operators``  DataFrame -> DataFrame building blocks.
* ``plans``      named jobs and reports, each a function of
  ``(spark, data_dir)``.
* ``streaming``  Structured Streaming versions of the ingest jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
