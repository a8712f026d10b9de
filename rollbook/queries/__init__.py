"""Built-in queries: functions that take a SparkSession and a data directory and return a DataFrame.

Where a query can be expressed in SQL, it is followed by a constant with a simple DuckDB reference
implementation, and the tests compare the two. Any tables and files a query writes go to a scratch
directory; to persist them, call the job in `rollbook.plans` with your own output path.
"""
