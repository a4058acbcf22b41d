"""Spark queries against independent DuckDB SQL over the same raw tables."""

from __future__ import annotations

import pytest

from formaflow import queries as q
from formaflow.plans import feedback_sql as fs
from formaflow.plans import sessions_sql as ss
from formaflow.sources import contracts_sql as cs
from tests.compare import canon, duck_rows, spark_rows

CASES = {
    "feedback_clean": (q.feedback_clean, fs.FEEDBACK_CLEAN_SQL),
    "feedback_valid": (q.feedback_valid, fs.FEEDBACK_VALID_SQL),
    "feedback_rejects": (q.feedback_rejects, fs.FEEDBACK_REJECTS_SQL),
    "feedbacks_table": (q.feedbacks_table, fs.FEEDBACKS_TABLE_SQL),
    "ingest_feedbacks": (q.ingest_feedbacks, fs.INGEST_FEEDBACKS_SQL),
    "reload_feedbacks": (q.reload_feedbacks, fs.RELOAD_FEEDBACKS_SQL),
    "reload_feedbacks_idempotent": (q.reload_feedbacks_idempotent, fs.FEEDBACKS_TABLE_SQL),
    "purge_comments": (q.purge_comments, fs.PURGE_COMMENTS_SQL),
    "pseudonymize_emails": (q.pseudonymize_emails, fs.PSEUDONYMIZE_EMAILS_SQL),
    "apply_retention": (q.apply_retention, fs.APPLY_RETENTION_SQL),
    "rating_by_session": (q.rating_by_session, fs.RATING_BY_SESSION_SQL),
    "rating_trend_by_quarter": (q.rating_trend_by_quarter, fs.RATING_TREND_BY_QUARTER_SQL),
    "late_feedback_records": (q.late_feedback_records, fs.LATE_FEEDBACK_RECORDS_SQL),
    "file_arrival_lag": (q.file_arrival_lag, fs.FILE_ARRIVAL_LAG_SQL),
    "duplicate_feedback_records": (q.duplicate_feedback_records,
                                   fs.DUPLICATE_FEEDBACK_RECORDS_SQL),
    "comments_with_personal_data": (q.comments_with_personal_data,
                                    fs.COMMENTS_WITH_PERSONAL_DATA_SQL),
    "trainee_crawl_items": (q.trainee_crawl_items, ss.TRAINEE_CRAWL_ITEMS_SQL),
    "crawl_status": (q.crawl_status, ss.CRAWL_STATUS_SQL),
    "crawl_page_gaps": (q.crawl_page_gaps, ss.CRAWL_PAGE_GAPS_SQL),
    "session_item_errors": (q.session_item_errors, ss.SESSION_ITEM_ERRORS_SQL),
    "trainee_item_errors": (q.trainee_item_errors, ss.TRAINEE_ITEM_ERRORS_SQL),
    "run_clients": (q.run_clients, ss.RUN_CLIENTS_SQL),
    "gate_trainee_emails": (q.gate_trainee_emails, ss.GATE_TRAINEE_EMAILS_SQL),
    "contract_elements": (q.contract_elements, cs.CONTRACT_ELEMENTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    fn, sql = CASES[name]
    if name == "ingest_feedbacks" and scale == "odd":
        pytest.skip("the odd folder names unknown sessions; see test_ingest_refuses_orphans")
    s_cols, s_rows = spark_rows(fn(spark, folder))
    d_cols, d_rows = duck_rows(folder, sql)
    assert s_cols == d_cols
    got, want = canon(s_rows), canon(d_rows)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feedback_lines_order(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = [r[0] for r in q.feedback_lines(spark, folder).collect()]
    _, want = duck_rows(folder, fs.FEEDBACK_LINES_SQL)
    assert got == [r[0] for r in want]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_comment_word_counts_is_a_valid_top_100(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = canon(spark_rows(q.comment_word_counts(spark, folder))[1])
    sql = fs.COMMENT_WORD_COUNTS_SQL.replace("LIMIT 100", "")
    _, everything = duck_rows(folder, sql)
    everything = canon(everything)
    by_word = {r[0]: r for r in everything}
    assert len(got) == 100
    assert all(by_word[r[0]] == r for r in got)
    top = sorted((r[1] for r in everything), reverse=True)[:100]
    assert sorted((r[1] for r in got), reverse=True) == top


def test_ingest_refuses_orphans(spark, data_dir):
    """Feedback naming sessions no accepted run holds: the job fails, writes nothing."""
    from formaflow.jobs import ConstraintViolation
    with pytest.raises(ConstraintViolation):
        q.ingest_feedbacks(spark, f"{data_dir}/odd")
