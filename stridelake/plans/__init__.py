"""End-to-end jobs. Each takes a SparkSession and a folder of input tables
(``<dir>/<table>.parquet``) and returns the job's result as a DataFrame.

Jobs that write (exports, new table versions, reports, the extraction log) write
below a fresh folder under the session's ``spark.checkpoint.dir`` and return what
they read back, so the result is what a later reader would see.
"""
