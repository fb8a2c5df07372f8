"""casavista: housing-market analytics on Apache Spark.

The package turns landed housing feeds (a wide home-value index, a market
tracker, mortgage-rate series and census payloads) into typed listing and
macro tables, and runs price reports, growth and share analyses,
correlations and per-region ARIMA forecasts over them.

Layout:

* ``functions``  - column expressions shared by the operators.
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``sources``    - readers of landed feeds and stored tables, and file sinks.
* ``plans``      - jobs of ``(spark, tables_dir)`` that read tables and run
  one analysis or load end to end.
* ``streaming``  - Structured Streaming jobs that apply arriving snapshots.
"""

__version__ = "0.1.0"
