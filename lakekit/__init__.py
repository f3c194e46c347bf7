"""lakekit: lake-to-warehouse pipelines and operational log analytics on Spark.

The package is a set of plain functions over Spark DataFrames:

* ``sources``   - reading raw tables, landing batches, lake zones and warehouse tables;
* ``functions`` - column expressions (event JSON decoding, IPv4 parsing, map keys);
* ``operators`` - reusable DataFrame operators (quality checks, keyed reconciliation,
  ordered-series helpers, policy audits, telemetry rollups);
* ``plans``     - end-to-end jobs that read the raw tables and return a DataFrame;
* ``streaming`` - Structured Streaming versions of the ingest and monitoring jobs.
"""

__version__ = "0.1.0"
