"""logweave: log, rating and event-stream analytics on Spark DataFrames.

The package turns raw text lines and broker records into typed tables and
reports: word counts, top-rated movies, search click-log rankings, IPv4
region enrichment, call filtering, device statistics, and running, windowed
and watermarked stream counts.  Every job is a composition of DataFrame
operations so Catalyst plans it and the same code serves batch and
streaming input wherever Spark allows.

Layout:
    functions/  column expressions (trimming, strict parsing, JSON, names)
    sources/    readers and writers (files, catalog tables, JDBC, cells, topics)
    operators/  reusable relational building blocks (top-k, range join, ...)
    plans/      the end-to-end jobs, one module per domain
    streaming/  stream sources, sinks and runners
"""

__version__ = "0.1.0"
