"""Every report, check and job as a function of (spark, data folder).

Each function reads the raw inputs under ``root`` through a ``Catalog`` and
returns a DataFrame. Jobs also write their tables under the shared
checkpoint folder before returning their summary.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formaflow import jobs
from formaflow import schema as S
from formaflow.plans import analytics as A
from formaflow.plans import feedback as FB
from formaflow.plans import files
from formaflow.plans import quality as Q
from formaflow.plans import reports as R
from formaflow.plans.catalog import Catalog
from formaflow.plans.sessions import run_clients as split_run_clients
from formaflow.plans.sessions import session_item_errors as item_errors
from formaflow.plans.sessions import trainee_item_errors as crawl_item_errors
from formaflow.runtime import passing_stages, remove_folder
from formaflow.sources.crawl import crawl_page_gaps as missing_pages
from formaflow.sources.crawl import crawl_status as crawl_summary

RETENTION_AS_OF = "2025-10-01"
RECENT_AS_OF = "2025-10-01 00:00:00"
EXPIRY_AS_OF = "2028-07-01"
NEW_SINCE = "2025-01-01 00:00:00"


# -- staged inputs -------------------------------------------------------------

def feedback_clean(spark: SparkSession, root: str) -> DataFrame:
    return FB.feedback_clean(Catalog(spark, root).feedback_rows)


def feedback_valid(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).feedback_valid


def feedback_rejects(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).feedback_rejects


def contract_elements(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).contract_elements


def trainee_crawl_items(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).session_runs.crawl


def crawl_status(spark: SparkSession, root: str) -> DataFrame:
    return crawl_summary(Catalog(spark, root).trainee_pages)


def crawl_page_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Pages missing before the last page of each run's trainee crawl."""
    return missing_pages(Catalog(spark, root).trainee_pages)


def session_item_errors(spark: SparkSession, root: str) -> DataFrame:
    return item_errors(Catalog(spark, root).session_items)


def trainee_item_errors(spark: SparkSession, root: str) -> DataFrame:
    return crawl_item_errors(Catalog(spark, root).session_runs.crawl)


def run_clients(spark: SparkSession, root: str) -> DataFrame:
    return split_run_clients(Catalog(spark, root).session_items)


def gate_trainee_emails(spark: SparkSession, root: str) -> DataFrame:
    gated = Catalog(spark, root).session_runs.gated_crawl()
    return gated.select("run_id", "page_no", "pos", "id", "session_id", "email")


# -- stored tables -------------------------------------------------------------

def clients_table(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).clients_table


def sessions_table(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).sessions_table


def trainees_table(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).trainees_table


def feedbacks_table(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).feedbacks_table


def contracts_table(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).contracts_table


def session_history(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).session_runs.session_history()


def client_name_history(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).session_runs.client_name_history()


def trainee_moves(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).session_runs.trainee_moves()


# -- checks --------------------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_not_null(Catalog(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_unique(Catalog(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_foreign_keys(Catalog(spark, root))


def check_column_bounds(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_column_bounds(Catalog(spark, root))


def session_date_order(spark: SparkSession, root: str) -> DataFrame:
    return R.session_date_order(Catalog(spark, root).sessions_table)


def late_feedback_records(spark: SparkSession, root: str) -> DataFrame:
    return files.late_feedback_records(Catalog(spark, root).feedback_valid)


def file_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    return files.file_arrival_lag(Catalog(spark, root).feedback_rows)


def duplicate_feedback_records(spark: SparkSession, root: str) -> DataFrame:
    return files.duplicate_feedback_records(Catalog(spark, root).feedback_rows)


# -- reports -------------------------------------------------------------------

def top_sessions(spark: SparkSession, root: str) -> DataFrame:
    return named_report(spark, root, "top_sessions")


def trainees_per_session(spark: SparkSession, root: str) -> DataFrame:
    return named_report(spark, root, "trainees_per_session")


def active_contracts(spark: SparkSession, root: str) -> DataFrame:
    return named_report(spark, root, "active_contracts")


def recent_feedbacks(spark: SparkSession, root: str, as_of: str = RECENT_AS_OF) -> DataFrame:
    return named_report(spark, root, "recent_feedbacks", as_of=as_of)


def feedbacks_by_rating(spark: SparkSession, root: str, note_min: int = 1,
                        note_max: int = 5) -> DataFrame:
    return named_report(spark, root, "feedbacks_by_rating", note_min=note_min, note_max=note_max)


def feedback_lines(spark: SparkSession, root: str, note_min: int = 1,
                   note_max: int = 5) -> DataFrame:
    return named_report(spark, root, "feedback_lines", note_min=note_min, note_max=note_max)


def session_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return R.session_fill_rate(cat.sessions_table, cat.trainees_table)


def rating_by_session(spark: SparkSession, root: str) -> DataFrame:
    return R.rating_by_session(Catalog(spark, root).feedback_unnumbered)


def rating_by_client(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return R.rating_by_client(cat.feedback_unnumbered, cat.sessions_table, cat.clients_table)


def rating_trend_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return R.rating_trend_by_quarter(Catalog(spark, root).feedback_unnumbered)


def contract_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return R.contract_revenue_rollup(Catalog(spark, root).contracts_table)


def contract_client_mismatch(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return R.contract_client_mismatch(cat.contracts_table, cat.sessions_table)


def trainee_feedback_coverage(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return R.trainee_feedback_coverage(cat.sessions_table, cat.trainees_table,
                                       cat.feedback_unnumbered)


def client_running_revenue(spark: SparkSession, root: str) -> DataFrame:
    return R.client_running_revenue(Catalog(spark, root).contracts_table)


def session_rank_within_client(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return R.session_rank_within_client(R.rating_by_session(cat.feedback_unnumbered),
                                        cat.sessions_table)


# -- privacy -------------------------------------------------------------------

def purge_comments(spark: SparkSession, root: str, as_of: str = RETENTION_AS_OF) -> DataFrame:
    return FB.purge_comments(Catalog(spark, root).feedbacks_table, as_of)


def pseudonymize_emails(spark: SparkSession, root: str,
                        as_of: str = RETENTION_AS_OF) -> DataFrame:
    return FB.pseudonymize_emails(Catalog(spark, root).feedbacks_table, as_of)


def retention_from_session_end(spark: SparkSession, root: str,
                               as_of: str = RETENTION_AS_OF) -> DataFrame:
    """Pseudonymise emails 180 days after their session's end date."""
    cat = Catalog(spark, root)
    ended = cat.sessions_table.select(
        F.col("id").alias("session_id"),
        (F.col("date_fin") < F.date_sub(F.lit(as_of).cast("date"), 180)).alias("_ended"))
    joined = cat.feedbacks_table.join(ended, "session_id", "left")
    return FB.pseudonymize(joined, F.coalesce(F.col("_ended"), F.lit(False))).select(
        *S.FEEDBACKS_TABLE_COLUMNS)


def comments_with_personal_data(spark: SparkSession, root: str) -> DataFrame:
    return A.comments_with_personal_data(Catalog(spark, root).feedbacks_table)


# -- analytics -----------------------------------------------------------------

def approx_feedback_emails_by_client(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return A.approx_feedback_emails_by_client(cat.feedback_unnumbered, cat.sessions_table)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_amount_quantiles(Catalog(spark, root).contracts_table)


def heavy_feedback_sessions(spark: SparkSession, root: str) -> DataFrame:
    return A.heavy_feedback_sessions(Catalog(spark, root).feedback_valid)


def comment_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.comment_word_counts(Catalog(spark, root).feedback_unnumbered)


def near_duplicate_comments(spark: SparkSession, root: str) -> DataFrame:
    return A.near_duplicate_comments(Catalog(spark, root).feedbacks_table)


def trainee_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    return A.trainee_identity_groups(Catalog(spark, root).trainees_table)


def low_rating_classifier(spark: SparkSession, root: str) -> DataFrame:
    return A.low_rating_classifier(Catalog(spark, root).feedbacks_table)


def comment_topic_clusters(spark: SparkSession, root: str) -> DataFrame:
    return A.comment_topic_clusters(Catalog(spark, root).feedbacks_table)


def sample_feedback_for_review(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return A.sample_feedback_for_review(Catalog(spark, root).feedbacks_table, seed=seed)


# -- jobs ----------------------------------------------------------------------

def _run(spark: SparkSession, root: str, job: Callable[..., jobs.JobResult], *args) -> DataFrame:
    """A job's summary; what the job staged on the way is removed."""
    with passing_stages(spark):
        return job(Catalog(spark, root), *args).summary


def ingest_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, jobs.ingest_sessions)


def ingest_feedbacks(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, jobs.ingest_feedbacks)


def load_contracts(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, jobs.load_contracts)


def load_new_deliveries(spark: SparkSession, root: str, since: str = NEW_SINCE) -> DataFrame:
    """Merge what was delivered since a moment into the stored tables; every row this added or altered."""
    return _run(spark, root, jobs.load_new_deliveries, since)


def apply_retention(spark: SparkSession, root: str, as_of: str = RETENTION_AS_OF) -> DataFrame:
    return _run(spark, root, jobs.apply_retention, as_of)


def weekly_retention(spark: SparkSession, root: str, first_run: str = "2025-07-02",
                     last_run: str = RETENTION_AS_OF) -> DataFrame:
    """What each weekly retention run erased, by month of entry; a run rewrites only the months it changes."""
    return _run(spark, root, jobs.weekly_retention, first_run, last_run)


def reload_feedbacks(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, jobs.reload_feedbacks)


def reload_feedbacks_idempotent(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, jobs.reload_feedbacks, True)


def ingest_feedbacks_with_retention(spark: SparkSession, root: str,
                                    as_of: str = RETENTION_AS_OF) -> DataFrame:
    return _run(spark, root, jobs.ingest_feedbacks_with_retention, as_of)


def expire_old_records(spark: SparkSession, root: str, as_of: str = EXPIRY_AS_OF) -> DataFrame:
    return _run(spark, root, jobs.expire_old_records, as_of)


def refresh_all(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and trainees, then contracts and feedback, then retention, then
    every named report; one summary row per written table or refreshed report.

    Only the retained feedback table stays, so no comment outlives its purge.
    """
    with passing_stages(spark):
        cat = Catalog(spark, root)
        tables = jobs.ingest_sessions(cat).tables | jobs.load_contracts(cat).tables
        loaded = jobs.ingest_feedbacks(cat).tables
        tables |= loaded | jobs.apply_retention(cat, RETENTION_AS_OF).tables
        remove_folder(spark, loaded["feedbacks_table"])
        stored = Catalog(spark, root, tables)
        reports = {f"report:{name}": jobs.write_table(report(stored), f"report_{name}")
                   for name, report in REPORTS.items()}
    return spark.createDataFrame(list((tables | reports).items()), "step string, path string")


# -- reports by name -------------------------------------------------------------

def _by_rating(cat: Catalog, note_min: int = 1, note_max: int = 5) -> DataFrame:
    return R.feedbacks_by_rating(cat.feedback_unnumbered, note_min, note_max)


REPORTS: dict[str, Callable[..., DataFrame]] = {
    "top_sessions": lambda cat: R.top_sessions(cat.sessions_table, cat.trainees_table),
    "trainees_per_session": lambda cat: R.trainees_per_session(
        cat.sessions_table, cat.clients_table, cat.trainees_table),
    "active_contracts": lambda cat: R.active_contracts(cat.contracts_table, cat.clients_table),
    "recent_feedbacks": lambda cat, as_of=RECENT_AS_OF: R.recent_feedbacks(
        cat.feedback_unnumbered, as_of),
    "feedbacks_by_rating": _by_rating,
    "feedback_lines": lambda cat, **bounds: R.feedback_lines(_by_rating(cat, **bounds)),
}


def named_report(spark: SparkSession, root: str, name: str, **bounds) -> DataFrame:
    """Run a report by name; an unknown name fails listing the valid ones."""
    if name not in REPORTS:
        raise KeyError(f"unknown report {name!r}; valid reports: {', '.join(sorted(REPORTS))}")
    return REPORTS[name](Catalog(spark, root), **bounds)


def run_named_report(spark: SparkSession, root: str, name: str | None = None, **bounds) -> DataFrame:
    """The assistant's entry point: a report with the bounds given; without a name, the low-rating lines."""
    if name is None:
        name, bounds = "feedback_lines", {"note_min": 1, "note_max": 2} | bounds
    return named_report(spark, root, name, **bounds)
