"""Ready-made report jobs.

Each report function takes ``(spark, data_dir)`` and reads the tables it needs
from ``<data_dir>/<table>.parquet``; ``*_job`` functions take file paths.
Reference SQL for a report sits beside it as a ``*_SQL`` constant.
"""
