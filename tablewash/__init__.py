"""tablewash: clean, enrich, validate and load HR employee tables with Spark.

The library is organised by what a piece of code works on:

* ``tablewash.functions``  - column rules (``Column -> Column``), all built-in
  Spark expressions so they stay inside whole-stage code generation.
* ``tablewash.operators``  - table operators (``DataFrame -> DataFrame``):
  deduplication, filters, profiles, reports, constraint checks, change-feed
  history, hierarchy traversal, merges.
* ``tablewash.sources``    - readers and writers: CSV (files or line tables),
  JDBC, and the file-based target table.
* ``tablewash.plans``      - end-to-end jobs that read named tables from a data
  folder and return a result DataFrame.
* ``tablewash.streaming``  - Structured Streaming versions of the feed and
  export-file jobs.
"""

DEFAULT_AS_OF = "2026-01-01"
DEFAULT_LOADED_AT = "2026-01-01 00:00:00"
