"""Table access and the shared working folder.

Staged tables and output stores live under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster must be shared storage every
executor can reach. Only a local session without one gets a fresh temporary
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS = 1_000_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tasks_for(table: DataFrame) -> int:
    """How many tasks to deal a table's rows to, so that each holds TASK_ROWS at most however large the table is.

    Rows of fields compress so well that their size in an exchange says little about the memory they need.
    Counting reads the files' footers only."""
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // TASK_ROWS))


def workspace(spark: SparkSession) -> str:
    """The shared folder for staged tables and stores: the checkpoint folder."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridforce-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path for a new, unique folder under the workspace (not created yet)."""
    return f"{workspace(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new workspace folder and read it back.

    This cuts the lineage (a lost executor re-reads the table instead of
    recomputing the shuffle) and lets later checks read only the columns they
    need. The schema is known, so no job has to look for it.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """`stage_table` for a table that is only needed inside the ``with`` block;
    the folder written here is deleted at its end."""
    spark = df.sparkSession
    path = new_folder(spark, label)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
