"""Jobs of ``(spark, tables_dir)``: read the stored tables, run one analysis
or load, and return its result as a DataFrame.

Constants ending in ``_SQL`` state what a job returns in plain SQL over the
same tables (DuckDB dialect); the test suite compares the jobs with them.
"""
