"""Structured Streaming versions of landing and of the running reports.

Sources are folders of Parquet files read as a file stream (new files are
new data).  Every query keeps its progress, and its aggregation state where
it has one, in a checkpoint folder, so a stopped query restarts where it
left off: nothing is lost or counted twice.
"""
