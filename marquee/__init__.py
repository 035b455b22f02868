"""marquee: movie-catalogue analytics on Apache Spark.

The package turns raw movie data into serving tables:

* ``functions``  column expressions (parsing, predicates, scores, JSON decoding)
* ``operators``  reusable DataFrame building blocks (explode, extremes, top-k, lookups)
* ``sources``    readers and writers at the edges (landed tables, raw-zone CSV, JDBC,
                 REST fetchers, message topics)
* ``plans``      batch jobs: cleaning, reports, enrichment, publishing (``plans.jobs``), and
                 each building block run on its own over the landed tables (``plans.blocks``)
* ``streaming``  Structured Streaming jobs over the movie message log

Every transform is a pure ``DataFrame -> DataFrame`` function; I/O lives in ``sources``
and in the job functions of ``plans.jobs`` and ``streaming.jobs``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "schemas", "session"]
