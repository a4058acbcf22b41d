"""Saved session responses and trainee crawls applied as they arrive.

Both inputs are read as one stream (a union of the two file sources) and
staged per batch. A run can be applied once its response and the page that
ends its crawl have arrived; runs apply in (fetched_at, run_id) order, so a
run waits for every earlier run to be ready. After a batch that makes more
runs ready, those runs alone are judged, with the acceptance rules of the batch
job, against the tables that earlier runs left. The tables are written anew and
the runs recorded once in the applied-runs log (keyed by batch, so a replayed
batch rewrites its own record). When the stream has no more input, ``finish``
judges (and rejects) the runs whose crawl never ended as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formaflow import schema as S
from formaflow.plans.sessions import SessionRuns
from formaflow.runtime import materialize, new_folder, passing_stages
from formaflow.streaming.engine import BatchLog, file_source, run_file_stream

APPLIED = T.StructType([T.StructField("run_id", T.LongType()),
                       T.StructField("accepted", T.BooleanType())])
TABLES = ("clients_table", "sessions_table", "trainees_table")
END_OF_INPUT = 1 << 40
# Session items and trainee pages share a table, so that a batch is read once to stage both.
ARRIVED = T.StructType([T.StructField("kind", T.StringType()), T.StructField("item", S.SESSION_ITEMS),
                        T.StructField("page", S.TRAINEE_PAGES)])
OUTPUTS = {"arrived": ARRIVED, "applied": APPLIED}


class SessionRunStream:
    def __init__(self, spark: SparkSession, items_glob: str, pages_glob: str,
                 state: str | None = None):
        self.spark = spark
        self.items_glob = items_glob
        self.pages_glob = pages_glob
        self.state = state or new_folder(spark, "session_stream")
        self.log = BatchLog(spark, f"{self.state}/staged", OUTPUTS)
        self.checkpoint = f"{self.state}/checkpoint"
        self._initialized = state is not None

    def run(self, files_per_batch: int | None = None) -> None:
        if not self._initialized:
            self.log.initialize()
            self._initialized = True
        item_type = S.SESSION_ITEMS
        page_type = S.TRAINEE_PAGES
        items = (file_source(self.spark, self.items_glob, item_type, files_per_batch)
                 .select(F.lit("item").alias("kind"), F.struct(*item_type.fieldNames()).alias("item"),
                         F.lit(None).cast(page_type).alias("page")))
        pages = (file_source(self.spark, self.pages_glob, page_type, files_per_batch)
                 .select(F.lit("page").alias("kind"), F.lit(None).cast(item_type).alias("item"),
                         F.struct(*page_type.fieldNames()).alias("page")))

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            self.log.write("arrived", batch, batch_id)
            self._apply_ready(batch_id)

        run_file_stream(items.unionByName(pages), self.checkpoint, on_batch)

    def _apply_ready(self, batch_id: int) -> None:
        self._apply(self.ready_runs(), batch_id)

    def finish(self) -> None:
        """Judge the runs still waiting for the end of a crawl. Call it once no more input will come."""
        self._apply(self._arrived("item").select("run_id").distinct(), END_OF_INPUT)

    def _apply(self, runs: DataFrame, batch_id: int) -> None:
        """Judge the runs not yet applied against the stored tables, write the new tables, then record the runs."""
        with passing_stages(self.spark):
            done = self.log.read("applied", before=batch_id)
            fresh = materialize(runs.join(done, "run_id", "left_anti"))
            last = done.agg(F.max("batch")).first()[0]
            if fresh.isEmpty() and (last is not None or batch_id != END_OF_INPUT):
                return
            # Saved rows are snapshots: a row staged twice (a replayed batch) counts once.
            items, pages = (materialize(self._arrived(kind).join(fresh, "run_id").dropDuplicates(["run_id", place]))
                            for kind, place in (("item", "pos"), ("page", "page_no")))
            stored = None if last is None else {name: self._stored(name, last) for name in TABLES}
            judged = SessionRuns(items, pages, stored=stored)
            outcome = judged.ingest_report()
            for name in TABLES:
                getattr(judged, name)().write.mode("overwrite").parquet(f"{self.state}/{name}/batch={batch_id}")
            self.log.write("applied", outcome, batch_id)

    def _stored(self, name: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.state}/{name}/batch={batch_id}")

    def table(self, name: str) -> DataFrame:
        """clients_table, sessions_table or trainees_table as the runs applied so far left it."""
        last = self.log.read("applied").agg(F.max("batch")).first()[0]
        return self._stored(name, END_OF_INPUT if last is None else last)

    def applied_runs(self) -> DataFrame:
        """(run_id, accepted, batch) for every run applied so far, each once."""
        return self.log.read("applied")

    def _arrived(self, kind: str) -> DataFrame:
        """The session items ('item') or trainee pages ('page') staged so far."""
        return self.log.read("arrived").filter(F.col("kind") == kind).select(f"{kind}.*")

    def ready_runs(self) -> DataFrame:
        """Runs up to (excluding) the first run, in order, whose crawl has not ended."""
        items, pages = self._arrived("item"), self._arrived("page")
        runs = items.groupBy("run_id").agg(F.min("fetched_at").alias("fetched_at"))
        ended = (pages.filter(F.col("next_cursor").isNull() | (F.col("next_cursor") == ""))
                 .select("run_id").distinct().withColumn("_ended", F.lit(True)))
        # One row per run: a small table.
        w = Window.orderBy("fetched_at", "run_id").rowsBetween(Window.unboundedPreceding,
                                                               Window.currentRow)
        flagged = (runs.join(ended, "run_id", "left")
                   .withColumn("_waiting", F.sum(F.when(F.col("_ended").isNull(), 1).otherwise(0))
                               .over(w)))
        return flagged.filter(F.col("_waiting") == 0).select("run_id")
