"""End-to-end jobs and named queries over a folder of tables.

Job modules (``extract``, ``report``, ``monitoring``) take DataFrames and
output roots.  The ``*_queries`` modules hold one function per named query:
each takes ``(spark, folder)``, reads the tables it needs from ``folder`` and
returns the query's DataFrame with its parameters at their documented
defaults, next to a SQL statement of the expected result used by the tests.
"""
