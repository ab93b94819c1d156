"""Named queries and jobs: each is a function of ``(spark, root)``.

``root`` is a folder holding the nine tables as ``<name>.parquet``.  Queries
return lazy DataFrames; jobs that write do so when called and return a
DataFrame that reports what they did.
"""
