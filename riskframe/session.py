"""Session helpers: a local session for tests and a shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock, _writers = threading.Lock(), []
_temporary: ContextVar[tuple[list[str], ...]] = ContextVar("temporary_tables", default=())


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "riskframe") -> SparkSession:
    """A local session with adaptive execution, for tests and single-machine runs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("RISKFRAME_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, progress and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir`` (or through
    ``SparkContext.setCheckpointDir``); that setting is used as it is. Only
    when neither is set and everything runs on one machine, a fresh folder is
    made and registered, so later calls in the same session share it.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="riskframe-checkpoint-")
    spark.sparkContext.setCheckpointDir(local)
    return str(spark.sparkContext._jsc.sc().getCheckpointDir().get()).rstrip("/")


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let queries that start in here remove their shuffle files when they end.

    Otherwise the files stay until the driver collects its garbage, which one with much memory hardly ever does.
    """
    with _lock:
        _writers.append(spark.conf.get(SHUFFLE_CLEANUP))
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _lock:
            before = _writers.pop()  # the last to leave takes out the first entry, the session's own setting
            if not _writers:
                spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame, keep: bool = False) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Later scans read the saved columns instead of recomputing the plan (and
    prune the columns they do not need), and a lost executor does not force a
    recomputation from the raw tables. The shuffle files of the plan are removed at once.
    With ``keep`` the table outlives the innermost block of :func:`temporary_tables`.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    blocks = _temporary.get()[: -1 if keep else None]
    if blocks:
        blocks[-1].append(path)
    with _shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that this thread materialises in here when the block ends."""
    made: list[str] = []
    token = _temporary.set((*_temporary.get(), made))
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in made:
            target = spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
