"""martkit: a PySpark toolkit for loading and querying a dimensional arrivals warehouse.

Raw arrival records are decoded into a day-partitioned Parquet lake, enriched with lookup and
temperature data, loaded into a snowflake schema (five dimensions and one fact) with stable
surrogate keys, checked after each load, and queried through DataFrames and Spark SQL.

Subpackages:

- ``functions``  column expressions (day numbers, code decoding, calendar parts)
- ``sources``    readers and writers (input tables, CSV staging, lake sinks, SAS files, JDBC)
- ``operators``  reusable relational operators (latest per key, keyed inserts, numbering, checks)
- ``plans``      the arrivals jobs: lake, dimensions, facts, warehouse loads, reports, analytics
- ``streaming``  Structured Streaming versions of the lake and dimension jobs
"""

__version__ = "0.1.0"
