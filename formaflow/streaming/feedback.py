"""Feedback export files ingested as they land.

Files are applied in arrival order, (received_at, source_csv); a file seen
before is skipped. Each batch feeds the outputs that the stream
keeps, among:

- ``table``: the stored feedback table, as per-batch deltas of the rows the
  batch inserted or changed plus periodic snapshots; ids continue from the
  largest stored id, so they survive restarts;
- ``quarantine``: rejected records with their reasons (no raw values);
- ``weekly``: per-batch partial counts and rating sums per entry week (Monday
  start); late records simply add to their week, nothing is dropped;
- ``alerts``: a session alerts once, at the first file after which it holds
  at least 20 valid records averaging 2.5 or less, from per-session running
  counts kept as per-batch partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formaflow import schema as S
from formaflow.plans import feedback as FB
from formaflow.runtime import materialize, new_folder, passing_stages
from formaflow.streaming.engine import BATCH, BatchLog, KeyedTable, file_source, run_file_stream

STORED = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("session_id", T.LongType()),
    T.StructField("stagiaire_email", T.StringType()), T.StructField("date_saisie", T.DateType()),
    T.StructField("note_globale", T.IntegerType()), T.StructField("commentaire", T.StringType()),
    T.StructField("source_csv", T.StringType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("origin_csv", T.StringType()), T.StructField("origin_line", T.LongType())])

OUTPUTS = {
    "applied": T.StructType([T.StructField("source_csv", T.StringType())]),
    **KeyedTable.schemas("table", STORED),
    "quarantine": T.StructType([
        T.StructField("source_csv", T.StringType()), T.StructField("line", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("errors", T.ArrayType(T.StringType()))]),
    "weekly": T.StructType([
        T.StructField("week_start", T.DateType()), T.StructField("records", T.LongType()),
        T.StructField("note_sum", T.LongType())]),
    "session_counts": T.StructType([
        T.StructField("session_id", T.LongType()), T.StructField("n", T.LongType()),
        T.StructField("note_sum", T.LongType())]),
    "alerts": T.StructType([
        T.StructField("session_id", T.LongType()), T.StructField("source_csv", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()), T.StructField("n", T.LongType()),
        T.StructField("avg", T.DoubleType())]),
}

ALERT_MIN_RECORDS = 20
ALERT_MAX_AVERAGE = 2.5


class FeedbackStream:
    """Ingest feedback files from ``landing_glob``; state lives under ``state``."""

    def __init__(self, spark: SparkSession, landing_glob: str, state: str | None = None,
                 keep: tuple[str, ...] = ("table", "quarantine", "weekly", "alerts")):
        self.keep = set(keep)
        self.spark = spark
        self.landing_glob = landing_glob
        self.state = state or new_folder(spark, "feedback_stream")
        self.log = BatchLog(spark, f"{self.state}/outputs", OUTPUTS)
        self.stored = KeyedTable(self.log, "table", "id")
        self.checkpoint = f"{self.state}/checkpoint"
        self._initialized = state is not None

    def run(self, files_per_batch: int | None = None) -> None:
        if not self._initialized:
            self.log.initialize()
            self._initialized = True
        run_file_stream(file_source(self.spark, self.landing_glob, S.FEEDBACK_ROWS, files_per_batch),
                        self.checkpoint, self._apply)

    # -- one batch -------------------------------------------------------------
    def _apply(self, rows: DataFrame, batch_id: int) -> None:
        applied = self.log.read("applied", before=batch_id).select("source_csv")
        fresh = rows.join(applied, "source_csv", "left_anti")
        # Each output removes copies of a record over the few columns it needs.
        staged = FB.staged_records(fresh, keep_copies=True)
        with passing_stages(self.spark):
            self._write_outputs(materialize(staged) if "table" in self.keep else staged, batch_id)

    def _write_outputs(self, staged: DataFrame, batch_id: int) -> None:
        """All outputs of a batch, and last its files.

        Spark hands a batch over with all of its columns, texts included. The
        merge looks at it several times, so then it is cleaned and stored once.
        """
        valid = FB.valid_records(staged)
        if "table" in self.keep:
            self._merge(valid, batch_id)
        if "quarantine" in self.keep:
            self.log.write("quarantine", FB.distinct_records(FB.rejected_records(staged, "received_at")), batch_id)
        if "weekly" in self.keep:
            self._weekly(FB.distinct_records(valid), batch_id)
        if "alerts" in self.keep:
            self._alerts(FB.distinct_records(valid), batch_id)
        self.log.write("applied", staged.select("source_csv").distinct(), batch_id)

    def _merge(self, valid: DataFrame, batch_id: int) -> None:
        fixed = self.stored.read_fixed([c for c in (*FB.KEY, *FB.STORED_ONCE) if c != "id"], before=batch_id)
        top = self.log.read("table", before=batch_id).agg(F.max("id")).first()[0] or 0
        self.stored.write(FB.changed_by_batch(fixed, valid, top), batch_id)

    def _weekly(self, valid: DataFrame, batch_id: int) -> None:
        partial = valid.groupBy(F.date_trunc("week", "date_saisie").cast("date").alias("week_start")) \
            .agg(F.count(F.lit(1)).alias("records"), F.sum("note_globale").cast("bigint").alias("note_sum"))
        self.log.write("weekly", partial, batch_id)

    def _alerts(self, valid: DataFrame, batch_id: int) -> None:
        before = (self.log.read("session_counts", before=batch_id).groupBy("session_id")
                  .agg(F.sum("n").alias("_n0"), F.sum("note_sum").alias("_s0")))
        alerted = self.log.read("alerts", before=batch_id).select("session_id")
        per_file = valid.groupBy("session_id", "received_at", "source_csv").agg(
            F.count(F.lit(1)).alias("_n"), F.sum("note_globale").alias("_s")).persist()
        # One row per (session, file) of this batch: a session's window is small.
        w = Window.partitionBy("session_id").orderBy("received_at", "source_csv").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        running = (per_file.join(before, "session_id", "left")
                   .withColumn("n", F.coalesce("_n0", F.lit(0)) + F.sum("_n").over(w))
                   .withColumn("_sum", F.coalesce("_s0", F.lit(0)) + F.sum("_s").over(w))
                   .withColumn("avg", (F.col("_sum") / F.col("n")).cast("double")))
        hits = (running.filter((F.col("n") >= ALERT_MIN_RECORDS) & (F.col("avg") <= ALERT_MAX_AVERAGE))
                .join(alerted, "session_id", "left_anti")
                .groupBy("session_id").agg(F.min_by(F.struct("source_csv", "received_at", "n", "avg"),
                                                    F.struct("received_at", "source_csv")).alias("_a"))
                .select("session_id", "_a.*"))
        self.log.write("alerts", hits, batch_id)
        self.log.write("session_counts", per_file.groupBy("session_id").agg(
            F.sum("_n").alias("n"), F.sum("_s").cast("bigint").alias("note_sum")), batch_id)
        per_file.unpersist()

    # -- results ---------------------------------------------------------------
    def current_table(self, before: int | None = None) -> DataFrame:
        """The stored table with origin columns, as of the given batch."""
        return self.stored.read(before).select(*FB.STORED_COLUMNS)

    def table(self) -> DataFrame:
        return self.current_table().select(*S.FEEDBACKS_TABLE_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.log.read("quarantine").drop(BATCH)

    def weekly(self) -> DataFrame:
        return (self.log.read("weekly").groupBy("week_start")
                .agg(F.sum("records").cast("bigint").alias("records"),
                     (F.sum("note_sum") / F.sum("records")).cast("double").alias("avg_note")))

    def alerts(self) -> DataFrame:
        return self.log.read("alerts").drop(BATCH)
