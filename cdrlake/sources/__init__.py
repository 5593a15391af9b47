"""Readers and writers: tables, JDBC sources, file listings and snapshots."""
