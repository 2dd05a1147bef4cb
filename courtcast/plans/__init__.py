"""Named jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet``. Jobs that must
persist results write them under the shared folder named by the session's
``spark.checkpoint.dir`` and return what they wrote.
"""
