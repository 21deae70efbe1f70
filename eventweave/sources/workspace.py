"""Shared working folder for materialised results.

Checkpoints, round-trip datasets and streaming progress must live on
storage every executor and the driver can reach, never on one machine's
local disk.  The cluster names that folder in ``spark.checkpoint.dir``;
this module reads it from the session and hands out fresh run folders
beneath it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the session does not name one, rather than
    falling back to a machine-local path.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder on shared "
            "storage (for example an object-store or HDFS path)"
        )
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder ``<shared>/eventweave/<name>-<uuid>``.

    Nothing is created here; writers create it.  Each call returns a new
    path, so concurrent runs never overwrite each other's outputs.
    """
    return f"{shared_dir(spark)}/eventweave/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints under the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")
    return sc.getCheckpointDir()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh run folder as Parquet and read back.

    Later steps read the same rows however often they run, also after an
    executor is lost, and joins against them get an exchange of their own, so
    that adaptive execution can split a hot key.  The folder stays, since the
    result reads it; clear the shared folder when no job runs.
    """
    uri = new_run_dir(df.sparkSession, name)
    df.write.parquet(uri)
    return df.sparkSession.read.schema(df.schema).parquet(uri)


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, for steps that end with the block; then the folder goes."""
    spark = df.sparkSession
    uri = new_run_dir(spark, name)
    try:
        df.write.parquet(uri)
        yield spark.read.schema(df.schema).parquet(uri)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
