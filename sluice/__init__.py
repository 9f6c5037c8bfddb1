"""sluice: batch and streaming analytics on delimited records, built on Spark SQL.

The library reads attendance logs, sales message streams and watched export
folders; parses and validates their records; and computes keyed counts,
distinct values, event-time window totals and data-quality reports.  Every
operator is a ``DataFrame -> DataFrame`` function composed with
``DataFrame.transform`` and runs unchanged on a laptop or a large cluster.
"""

__version__ = "0.1.0"
