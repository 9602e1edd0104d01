"""Session helpers: shared scratch folders for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local session with no setting, a fresh folder under the system temp
    directory is created and registered; on a cluster the setting is required,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster session"
        )
    folder = tempfile.mkdtemp(prefix="gyrescope-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, *, full_size: bool = False) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    Later jobs read the narrow files instead of computing the rows again, also after an executor was lost.
    Spark cuts files into tasks by bytes. With ``full_size`` values are stored without compression, so a
    task gets about equally many rows however well they compress; for work that keeps its rows in memory.
    Row groups, which are never divided between tasks, are small then.
    """
    path = scratch_path(df.sparkSession, name)
    plain = {"compression": "none", "parquet.enable.dictionary": "false", "parquet.block.size": 16 << 20}
    df.write.options(**(plain if full_size else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def smaller_tasks(spark: SparkSession, size: int = 64 << 20) -> Iterator[None]:
    """Within this block, files are cut into tasks of at most ``size`` bytes.

    For fits that keep their rows in memory, where a row takes about three times its size on disk.
    """
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before)
    try:
        spark.conf.set(name, str(min(size, in_bytes)))
        yield
    finally:
        spark.conf.set(name, before)
