"""millrace: batch ELT analytics on Spark DataFrames.

The package turns raw shop, weather, transit, API and storage-listing tables
into staged models, marts, dashboard reports and data-quality results.

Layout:

* ``functions``  - ``Column -> Column`` helpers (rounding, bands, dates, names, JSON).
* ``operators``  - pure ``DataFrame -> DataFrame`` transforms, one module per domain.
* ``sources``    - readers and writers at the edges (files, tables, HTTP, JDBC).
* ``streaming``  - Structured Streaming jobs (file ingest, departure state, hourly delays).
* ``plans``      - end-to-end jobs ``(spark, root) -> DataFrame`` that read the raw
  tables under ``root`` and compose the operators, writing tables where the job
  calls for it.
"""

__version__ = "0.1.0"
