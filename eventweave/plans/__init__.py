"""Named analytics jobs over the event tables.

Every job is a function ``(spark, data_dir, **params) -> DataFrame`` that
reads its tables from ``data_dir`` (``<data_dir>/<table>.parquet``) and
returns a lazy DataFrame.  Jobs that publish datasets write them under the
shared folder named by ``spark.checkpoint.dir`` unless given explicit
locations, and return what they read back.  Beside each job, a constant
``<JOB>_SQL`` states the same result in plain SQL over the tables as
views; the test suite compares the two.
"""
