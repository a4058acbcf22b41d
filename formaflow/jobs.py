"""Jobs that check and write the stored tables, all or nothing.

Tables are written to a new folder under the shared checkpoint folder, never
over a path being read, and are kept only if every check on them passes. A job
returns its summary and the paths it wrote: a later job or report reads them by
``Catalog(spark, root, tables)``, and new deliveries merge into them by ``into``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from formaflow import schema as S
from formaflow.operators.changes import changed_rows
from formaflow.operators.checks import missing_references
from formaflow.operators.monthly import MONTH, write_months
from formaflow.plans import contracts as C
from formaflow.plans import feedback as FB
from formaflow.operators.upsert import upsert
from formaflow.plans.catalog import Catalog
from formaflow.plans.sessions import SessionRuns
from formaflow.runtime import all_or_nothing, materialize, new_folder, remove_folder
from formaflow.sources import responses
from formaflow.sources.files import read_feedback_csv


class ConstraintViolation(RuntimeError):
    """A job found rows that break a table constraint and wrote nothing."""


@dataclass
class JobResult:
    summary: DataFrame
    tables: dict[str, str] = field(default_factory=dict)


def write_table(df: DataFrame, name: str) -> str:
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return path


def write_checked(df: DataFrame, name: str, violations: Callable[[DataFrame], DataFrame], what: str) -> str:
    """Write the table once and check what was written; on a violation it is removed and the job fails."""
    spark, path = df.sparkSession, write_table(df, name)
    if not violations(spark.read.parquet(path)).isEmpty():
        remove_folder(spark, path)
        raise ConstraintViolation(what)
    return path


def _summary(df: DataFrame) -> DataFrame:
    """A job's report in a folder of its own, so that it outlives what the job staged."""
    return materialize(df, new_folder(df.sparkSession, "report"))


def ingest_sessions(cat: Catalog, into: Catalog | None = None) -> JobResult:
    """Apply every run, each all or nothing; write clients, sessions, trainees.

    With ``into``, the catalog's runs are new ones and merge into its stored tables.
    """
    names = ("clients_table", "sessions_table", "trainees_table")
    runs = cat.session_runs if into is None else SessionRuns(
        cat.session_items, cat.trainee_pages, stored={name: getattr(into, name) for name in names})
    report = _summary(runs.ingest_report())
    tables = {name: write_table(getattr(runs, name)(), name) for name in names}
    for name, path in tables.items():
        cat.store(name, path)
    return JobResult(report, tables)


def feedback_violations(stored: DataFrame, sessions: DataFrame) -> DataFrame:
    """Stored rows naming an unknown session or over a length bound."""
    orphans = missing_references(stored, "session_id", sessions.select("id"),
                                 "feedback.session", F.col("origin_csv"))
    too_long = stored.filter((F.length("stagiaire_email") > S.FEEDBACK_BOUNDS["stagiaire_email"])
                             | (F.length("source_csv") > S.FEEDBACK_BOUNDS["source_csv"]))
    return orphans.select("relation").unionByName(
        too_long.select(F.lit("feedback.bounds").alias("relation")))


def ingest_feedbacks(cat: Catalog, into: Catalog | None = None) -> JobResult:
    """Load all records as one unit; quarantine rejects; write the table.

    With ``into``, the catalog's records are new deliveries and merge into its
    stored table. A delivery that comes again changes nothing.
    """
    last, rows = 0, cat.feedback_stored if into is None else None
    if into is not None:
        last = _next_id(into.feedback_stored)
        rows = FB.merge_batch(into.feedback_stored, cat.feedback_records, last, idempotent=True, files=cat.feedback_files)
    sessions = (into or cat).sessions_table
    path = write_checked(rows, "feedbacks_table", lambda t: feedback_violations(t, sessions),
                         "feedback rows break a constraint; nothing written")
    tables = {"feedbacks_table": path, "feedback_quarantine": write_table(cat.feedback_rejects, "feedback_quarantine")}
    stored = cat.spark.read.parquet(path)
    cat.store("feedbacks_table", path)
    return JobResult(_summary(FB.ingest_counts(cat.feedback_staged, stored.filter(F.col("id") > last))), tables)


def ingest_responses(sessions: DataFrame, pages: DataFrame, into: Catalog | None = None) -> JobResult:
    """``ingest_sessions`` over saved API responses: (run_id, fetched_at, body), and with page_no for trainee pages.

    All bodies are parsed first, so a damaged one fails the job before it writes a table.
    """
    cat = Catalog.given(sessions.sparkSession, session_items=responses.session_items(sessions),
                        trainee_pages=responses.trainee_pages(pages))
    cat.reuse("session_items", "trainee_pages")
    return ingest_sessions(cat, into)


def load_feedback_files(spark: SparkSession, path: str, arrivals: DataFrame | None = None) -> JobResult:
    """Load CSV exports into a new feedback table and set rejected records aside; the files are parsed once."""
    cat = Catalog.given(spark, feedback_rows=read_feedback_csv(spark, path, arrivals=arrivals))
    # Copies, which only files of one name can hold, are removed where records are shuffled anyway.
    staged = materialize(FB.staged_records(cat.feedback_rows, keep_copies=True))
    quarantine = write_table(FB.distinct_records(FB.rejected_records(staged)), "feedback_quarantine")
    stored = FB.stored_rows(FB.valid_records(staged), with_copies=True, files=FB.load_files(staged))
    result = _table_result(cat, write_table(stored, "feedbacks_table"))
    return JobResult(result.summary, result.tables | {"feedback_quarantine": quarantine})


def load_contracts(cat: Catalog, into: Catalog | None = None) -> JobResult:
    """Load every accepted contract file; with ``into``, new files merge into its stored table."""
    table = cat.contracts_table
    if into is not None:
        table = upsert(into.contracts_table, table, ["id"], ["created_at"], C.VALUE_COLUMNS, ["created_at"])
    tables = {"contracts_table": write_table(table, "contracts_table")}
    return JobResult(_summary(C.load_report(cat.contract_elements, cat.contract_file_status)), tables)


# The stored tables by the names that change reports give them.
REPORTED = {"clients": ("clients_table", S.CLIENTS_TABLE_COLUMNS), "sessions": ("sessions_table", S.SESSIONS_TABLE_COLUMNS),
            "trainees": ("trainees_table", S.TRAINEES_TABLE_COLUMNS), "contracts": ("contracts_table", S.CONTRACTS_TABLE_COLUMNS),
            "feedbacks": ("feedbacks_table", S.FEEDBACKS_TABLE_COLUMNS)}


def load_new_deliveries(cat: Catalog, since: str) -> JobResult:
    """Merge the deliveries since a moment into tables that hold the earlier ones; report each row added or altered.

    Contracts and feedback of either time may name sessions that came with the
    later runs. All five tables are written, or none.
    """
    spark, (old, new) = cat.spark, cat.split_at(since)
    with all_or_nothing(spark):
        before = ingest_sessions(old).tables
        after = ingest_sessions(new, Catalog(spark, "", before)).tables
        for name, path in after.items():
            old.store(name, path)
            new.store(name, path)
        for job in (load_contracts, ingest_feedbacks):
            loaded = job(old).tables
            before |= loaded
            after |= job(new, Catalog(spark, "", after | loaded)).tables
        changes = [changed_rows(*(spark.read.parquet(tables[name]).select(*columns) for tables in (before, after)), "id",
                                wide=["commentaire"]).select(F.lit(label).alias("table_name"), "id", "change")
                   for label, (name, columns) in REPORTED.items()]
        report = _summary(reduce(DataFrame.union, changes))
    for path in before.values():
        remove_folder(spark, path)
    return JobResult(report, after)


def _observed(spark: SparkSession, schema: str, *counts: tuple[tuple, Observation]) -> DataFrame:
    """A row for each (leading values, counts), the counts being those taken while a table was written."""
    names = spark.createDataFrame([], schema).columns
    return _summary(spark.createDataFrame([(*given, *[counted.get[n] for n in names[len(given):]])
                                           for given, counted in counts], schema))


def apply_retention(cat: Catalog, as_of: str = "2025-10-01") -> JobResult:
    """Purge and pseudonymise with one as_of; keep the result only if keys stay unique."""
    counts = Observation()
    before = cat.feedback_stored.observe(counts, *FB.retention_metrics(as_of))
    path = write_checked(FB.retain(before, as_of), "feedbacks_retained", FB.key_clashes,
                         "retention would make two rows share a key")
    return JobResult(_observed(cat.spark, "comments_purged bigint, emails_hashed bigint", ((), counts)),
                     {"feedbacks_table": path})


RETENTION_LOG = "as_of date, year int, month int, comments_purged bigint, emails_hashed bigint"


def retain_months(spark: SparkSession, path: str, as_of: str, since: str | None = None) -> list[tuple]:
    """Apply retention to a feedback table that ``write_months`` wrote, in place; a ``RETENTION_LOG`` row per changed month.

    Only months with a row to change are rewritten. With ``since``, the as_of
    date of the run before, only the months whose rows came of age after it are
    read at all; records loaded in between must have gone through retention
    themselves. Without it, all old months are looked through. If two rows
    would share a key, the job fails before it writes.
    """
    table = spark.read.schema(f"{FB.STORED_TYPES}, {MONTH} date").parquet(path)
    aged = table.filter(FB.month_may_change(MONTH, as_of, since))
    changes = [r for r in aged.groupBy(MONTH).agg(*FB.retention_metrics(as_of)).orderBy(MONTH).collect()
               if r.comments_purged or r.emails_hashed]

    def retained(months: list[date]) -> DataFrame:
        return FB.retain(table.filter(F.col(MONTH).isin(months)), as_of)

    hashed = [r[MONTH] for r in changes if r.emails_hashed]
    if hashed and not FB.key_clashes(retained(hashed)).isEmpty():
        raise ConstraintViolation("retention would make two rows share a key")
    if changes:
        write_months(retained([r[MONTH] for r in changes]), "date_saisie", path)
    return [(date.fromisoformat(as_of), r[MONTH].year, r[MONTH].month, r.comments_purged, r.emails_hashed) for r in changes]


def weekly_retention(cat: Catalog, first_run: str = "2025-07-02", last_run: str = "2025-10-01") -> JobResult:
    """Store feedback by month of entry and apply retention to it every seven days; what each run erased in which month."""
    spark, day, since, log = cat.spark, date.fromisoformat(first_run), None, []
    with all_or_nothing(spark):
        path = new_folder(spark, "feedbacks_by_month")
        write_months(cat.feedback_stored, "date_saisie", path)
        while day <= date.fromisoformat(last_run):
            log += retain_months(spark, path, day.isoformat(), since)
            since, day = day.isoformat(), day + timedelta(days=7)
        return JobResult(_summary(spark.createDataFrame(log, RETENTION_LOG)), {"feedbacks_table": path})


def _next_id(df: DataFrame) -> int:
    return df.agg(F.max("id")).first()[0] or 0


def _table_result(cat: Catalog, path: str) -> JobResult:
    return JobResult(cat.spark.read.parquet(path).select(*S.FEEDBACKS_TABLE_COLUMNS), {"feedbacks_table": path})


def reload_feedbacks(cat: Catalog, idempotent: bool = False) -> JobResult:
    """Load every valid record again into the loaded table.

    In idempotent mode, records without email match by their file and line.
    """
    cat.reuse("feedback_stored")
    target = cat.feedback_stored
    merged = FB.merge_batch(target, cat.feedback_records, _next_id(target), idempotent=idempotent, files=cat.feedback_files)
    return _table_result(cat, write_table(merged, "feedbacks_reloaded"))


def ingest_feedbacks_with_retention(cat: Catalog, as_of: str = "2025-10-01") -> JobResult:
    """Reload into a retained table, applying retention to records first."""
    target = materialize(FB.retain(cat.feedback_stored, as_of))
    merged = FB.merge_batch(target, FB.retain_records(cat.feedback_records, as_of), _next_id(target), files=cat.feedback_files)
    return _table_result(cat, write_checked(merged, "feedbacks_retained_reloaded", FB.key_clashes,
                                            "reload would make two rows share a key"))


def expire_old_records(cat: Catalog, as_of: str = "2028-07-01", months: int = 60) -> JobResult:
    """Remove trainee and feedback rows whose session ended over five years ago."""
    ends = cat.sessions_table.select(F.col("id").alias("session_id"),
                                     F.add_months("date_fin", months).alias("_expires"))
    cutoff = F.lit(as_of).cast("date")

    def unexpired(df: DataFrame, counts: Observation) -> DataFrame:
        expired = F.coalesce(F.col("_expires") < cutoff, F.lit(False))
        return (df.join(ends, "session_id", "left")
                .observe(counts, F.count_if(~expired).alias("kept"), F.count_if(expired).alias("removed"))
                .filter(~expired).select(*df.columns))

    trainees, feedbacks = Observation(), Observation()
    tables = {"trainees_table": write_table(unexpired(cat.trainees_table, trainees), "trainees_unexpired"),
              "feedbacks_table": write_table(unexpired(cat.feedback_stored, feedbacks), "feedbacks_unexpired")}
    return JobResult(_observed(cat.spark, "table_name string, kept bigint, removed bigint",
                               (("trainees",), trainees), (("feedbacks",), feedbacks)), tables)
