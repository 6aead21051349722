"""Intermediate tables in the folder that the driver and all executors share.

Spark recomputes lost shuffle files from their lineage; a table written to
shared storage cuts that lineage, so a lost executor costs a re-read only.
The folder is the session's checkpoint folder.  Every folder made here is
removed by ``release`` or, at the latest, when the Python process ends, also
after the session has been stopped.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

_made: dict[str, SparkSession] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Only a session on a single machine may leave it unset and then gets a new
    temporary folder; on a cluster each machine would write to its own disk,
    so a missing setting is an error.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir")
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(f"file://{tempfile.mkdtemp(prefix='closebook-')}")
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession) -> str:
    """Path of a new folder in shared storage, to be removed with the process."""
    if not _made:
        atexit.register(release)
    path = f"{shared_root(spark)}/closebook-{uuid.uuid4().hex}"
    _made[path] = spark
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table in shared storage and read it back.

    A Parquet table is columnar and compressed, so it writes and re-reads
    faster than an RDD checkpoint, and later plans prune its columns.
    """
    path = new_folder(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mark() -> set[str]:
    """The folders that exist now; ``release(since=mark)`` removes only later ones."""
    return set(_made)


def release(since: set[str] = frozenset()) -> None:
    """Remove the folders made here after ``since``; nothing may read them any more."""
    for path in [p for p in _made if p not in since]:
        remove(_made.pop(path), path)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process made.

    Only the JVM's file systems are used, so it also works after the session
    has been stopped.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def releasing(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A job that removes its intermediate tables at its end.

    Only for jobs whose result is read from tables that they wrote for good.
    """
    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        before = mark()
        result = job(*args, **kwargs)
        release(before)
        return result

    return run
