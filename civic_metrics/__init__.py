"""Quarterly performance measures for code-enforcement and historic-district permit records.

The package is a set of plain functions from Spark DataFrames to DataFrames:

* ``functions`` - column expressions (calendar buckets, day counts, text matching, NULL-aware aggregates);
* ``operators`` - reusable relational building blocks (first/latest event per entity, strict previous
  event, exclusion joins, monthly adjustments, de-duplication, connected components);
* ``sources`` - typed readers for the source tables, JDBC snapshots, open-data and CSV inputs, sinks;
* ``plans`` - record-level datasets, the eight measures and the analyses built on them;
* ``streaming`` - Structured Streaming versions of the incremental jobs;
* ``jobs`` - one entry point per job, taking ``(spark, folder)``.
"""

__version__ = "0.1.0"
