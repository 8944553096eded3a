"""Job-advert analytics on Spark.

The package turns a job board's stored search-result pages, advert pages and
daily snapshots into typed tables: it keys and de-duplicates listings, finds
new adverts, keeps master tables current in batch or as a stream, tracks each
advert's status, salary and timeline, and classifies titles by profession and
speciality from keyword dictionaries.

Layout:

* ``functions`` - column expressions (URL keys, dates, pay, text clean-up).
* ``sources``   - table scans, HTML extraction from stored pages, sinks.
* ``operators`` - DataFrame-to-DataFrame operators (keys, de-duplication,
  state, history, classification).
* ``plans``     - end-to-end jobs that read tables, run operators and write.
* ``streaming`` - Structured Streaming forms of the incremental loads.
* ``jobs``      - one ``(spark, tables_dir)`` entry point per named query.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
