"""The bank's jobs and reports, each a function taking a SparkSession and the source data directory.

Jobs specify tables, columns and thresholds, and delegate most of the work to the operators, checks
and warehouse code. Dates and times are keyword parameters. Jobs write output tables under ``root``,
which defaults to a new directory under the session's checkpoint directory. Each module has a
companion ``<module>_sql`` with DuckDB queries that give the tests their expected results for the
default parameters.
"""
