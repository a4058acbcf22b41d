"""Exactly-once file streams on Structured Streaming's ``foreachBatch``.

Files landing in a folder are read as a stream; each micro-batch is handed to
a handler together with a ``BatchLog``. Every output a batch writes goes to a
path named after the batch id, and state is read only from earlier batches,
so a batch that is replayed after a failure overwrites its own output and
the result is the same. The log of applied files is written last: a file
delivered twice is applied once, also across restarts. Spark's checkpoint
records which files each batch read, so a restarted stream resumes after the
last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"
# Files of one micro-batch: small files are taken together, so the number of
# batches follows the amount of data and not the number of files.
BATCH_SIZE = 512 << 20
# Spark looks up the files of a batch in parallel, by default with a task for
# each file, which takes longer than reading small files.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class BatchLog:
    """Per-batch outputs under one folder: ``<root>/<name>/batch=<id>``."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def initialize(self) -> None:
        """Give every output an empty first part so that reads never fail."""
        nothing = self.spark.range(0, 0, 1, 1)
        for name, schema in self.schemas.items():
            nothing.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).write.mode(
                "overwrite").parquet(f"{self.path(name)}/{BATCH}=-1")

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.select(*[f.name for f in self.schemas[name].fields]).write.mode("overwrite") \
            .parquet(f"{self.path(name)}/{BATCH}={batch_id}")

    def read(self, name: str, before: int | None = None) -> DataFrame:
        """All rows written by batches before ``before`` (all if None), with ``batch``."""
        schema = T.StructType(self.schemas[name].fields + [T.StructField(BATCH, T.LongType())])
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df if before is None else df.filter(F.col(BATCH) < before)


def latest_rows(log_rows: DataFrame, key: str) -> DataFrame:
    """The newest image per key among per-batch deltas of full rows."""
    cols = [c for c in log_rows.columns if c not in (key, BATCH)]
    return (log_rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_r"))
            .select(key, "_r.*"))


class KeyedTable:
    """A keyed table kept as per-batch deltas plus periodic full snapshots.

    A batch writes only the rows it inserted or changed. Every ``every``
    batches the resolved table is written whole, so a read takes the latest
    snapshot and the deltas after it (both selected by partition pruning on
    the batch column) instead of the whole history. The snapshot mark is
    written after the snapshot, so a replayed batch rewrites both.
    """

    def __init__(self, log: BatchLog, name: str, key: str, every: int = 8):
        self.log, self.name, self.key, self.every = log, name, key, every

    @staticmethod
    def schemas(name: str, schema: T.StructType) -> dict[str, T.StructType]:
        return {name: schema, f"{name}_snapshot": schema,
                f"{name}_marks": T.StructType([T.StructField("snapshot", T.LongType())])}

    def read(self, before: int | None = None) -> DataFrame:
        marks = self.log.read(f"{self.name}_marks", before).agg(F.max("snapshot")).first()[0]
        deltas = self.log.read(self.name, before)
        if marks is None:
            return latest_rows(deltas, self.key)
        base = self.log.read(f"{self.name}_snapshot").filter(F.col(BATCH) == marks)
        return latest_rows(base.unionByName(deltas.filter(F.col(BATCH) > marks)), self.key)

    def read_fixed(self, columns: list[str], before: int | None = None) -> DataFrame:
        """The key and ``columns`` of every row, for columns that never change once a row exists.

        All images of a row agree on them, so the other columns are not read.
        """
        return self.log.read(self.name, before).select(self.key, *columns).distinct()

    def write(self, changed: DataFrame, batch_id: int) -> None:
        self.log.write(self.name, changed, batch_id)
        if batch_id % self.every == self.every - 1:
            self.log.write(f"{self.name}_snapshot", self.read(before=batch_id + 1), batch_id)
            marks = self.log.spark.createDataFrame([(batch_id,)], "snapshot long")
            self.log.write(f"{self.name}_marks", marks, batch_id)


def file_source(spark: SparkSession, landing_glob: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """The files of a landing folder as a stream, oldest first by modification time.

    A micro-batch takes files up to ``BATCH_SIZE``, or ``files_per_batch`` of them.
    """
    size = ("maxBytesPerTrigger", BATCH_SIZE) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return (spark.readStream.schema(schema).option(*size)
            .option("maxFileAge", "36500d").parquet(landing_glob))


def run_file_stream(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]) -> None:
    """Process every file now in the landing folder, then stop.

    Running it again later (after more files landed, or after a failure)
    resumes from ``checkpoint``.
    """
    conf = stream.sparkSession.conf
    listed_at_once = conf.get(LISTING_TASKS)
    conf.set(LISTING_TASKS, stream.sparkSession.sparkContext.defaultParallelism)
    try:
        query = (stream.writeStream.foreachBatch(handler)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        conf.set(LISTING_TASKS, listed_at_once)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
