"""Structured Streaming jobs for incoming CSV records and film revisions.

Jobs keep per-film state in Spark's state store and write each micro-batch's changes as a version
of their Parquet tables, so replaying a batch after a restart is idempotent.
"""
