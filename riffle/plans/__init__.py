"""End-to-end batch jobs.

Each job is ``job(spark, base) -> DataFrame`` where ``base`` is the folder
holding the tables (``<base>/<table>.parquet``).  Where a job's result can be
stated in plain SQL, the SQL sits beside it as a module constant; the test
suite runs it in DuckDB over the same tables and compares.
"""
