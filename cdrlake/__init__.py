"""cdrlake: telecom call-detail-record analytics on Spark.

The package lands call records and the subscriber roster as dated Parquet
snapshots, reports on revenue, usage, service performance and churn risk, and
evaluates operational monitoring queries over a table of metric samples.
Every operator is a function from DataFrame to DataFrame built on Spark's own
primitives, so Catalyst can prune, push down and plan the whole job.

Sub-packages:

* ``functions``  column expressions (money, time, text, labels, levels)
* ``operators``  DataFrame transformations (reports, conformance, metrics, ...)
* ``sources``    readers and writers (tables, JDBC, file listings, snapshots)
* ``plans``      end-to-end jobs and named queries over a folder of tables
* ``streaming``  Structured Streaming versions of the landing and reports
"""

__version__ = "0.1.0"
