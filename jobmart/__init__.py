"""Job-posting analytics on Spark.

Captured job-board search traffic is landed into an append-only raw posting
store (first version of each posting wins), turned into a typed staging table,
tagged against a skill dictionary, checked for quality and summarised into
marts: skill demand, salary by location and postings per day.

Every transform is a ``DataFrame -> DataFrame`` function so that Catalyst can
plan it end to end; only the sinks in :mod:`jobmart.sinks` write.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
