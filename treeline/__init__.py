"""treeline: a tabular classification lifecycle on Apache Spark.

Ingest and profile labelled tables, publish keyed feature and target tables,
train and register decision trees with MLlib, score tables and streams of
JSON requests with stored trees, and export signed log records — all as
DataFrame jobs.

Subpackages: ``sources`` (tables and workspaces), ``functions`` (column
expressions), ``operators`` (DataFrame to DataFrame steps), ``plans`` (jobs
and named reports) and ``streaming`` (continuous jobs).
"""
