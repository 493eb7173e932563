"""Streaming jobs that incrementally update stored tables.

These jobs accept arbitrarily late data, so no watermark can bound Spark's state store. They keep
their state in the target table instead. Every micro-batch is either idempotent or recorded in the
table it updates, so a restart neither loses nor duplicates data.
"""
