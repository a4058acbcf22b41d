"""Session settings and the shared work folder.

Jobs that cut lineage or write tables use a folder under the cluster's
``spark.checkpoint.dir``. Only a local session without that setting (tests,
a laptop) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}
_MADE: set[str] = set()
_STAGES: ContextVar[list[str] | None] = ContextVar("stages", default=None)
_UNDONE: ContextVar[list[str] | None] = ContextVar("undone", default=None)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "formaflow", extra: dict | None = None) -> SparkSession:
    """A session with the settings every job expects (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a new temporary folder; a cluster session
    without one is an error, since a machine-local folder would not be seen by
    the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="formaflow-")
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOTS[key], "checkpoints"))
    return _LOCAL_ROOTS[key]


def new_folder(spark: SparkSession, label: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    folder = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _MADE.add(folder)
    if _UNDONE.get() is not None:
        _UNDONE.get().append(folder)
    return folder


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a work folder that ``new_folder`` named in this process; any other path is an error."""
    if folder not in _MADE:
        raise ValueError("only folders made by this process can be removed")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _MADE.discard(folder)


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[None]:
    """Remove what ``materialize`` stores inside the block when the block ends, however it ends.

    For jobs, whose results lie in tables of their own: no copy of their input
    stays behind. Tables that got their own folder stay.
    """
    stages: list[str] = []
    outer = _STAGES.set(stages)
    try:
        yield
    finally:
        _STAGES.reset(outer)
        for folder in _MADE.intersection(stages):
            remove_folder(spark, folder)


@contextmanager
def all_or_nothing(spark: SparkSession) -> Iterator[None]:
    """If the block fails, remove every folder that was written inside."""
    folders: list[str] = []
    outer = _UNDONE.set(folders)
    try:
        yield
    except BaseException:
        for folder in _MADE.intersection(folders):
            remove_folder(spark, folder)
        raise
    finally:
        _UNDONE.reset(outer)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Cut lineage by writing the rows as a Parquet table in the shared folder.

    Used where a derived table feeds several later steps or an iteration: a
    lost executor rereads the table instead of recomputing from the raw
    inputs, and later scans of it get column pruning, filter pushdown and size
    statistics (for broadcast decisions), which a checkpointed RDD would not.
    A caller that passes its own ``folder`` removes it when the rows are no
    longer needed.
    """
    spark = df.sparkSession
    path = folder or new_folder(spark, "stage")
    if folder is None and _STAGES.get() is not None:
        _STAGES.get().append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
