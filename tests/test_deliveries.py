"""Order of many runs, blank and damaged files, and reports after retention. All inputs are made up."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from formaflow import queries as q
from formaflow import schema as S
from formaflow.plans import contracts as C
from formaflow.plans.sessions import SessionRuns
from formaflow.sources import files
from formaflow.sources.contracts import contract_elements_with_flags


def test_the_last_of_five_thousand_runs_wins(spark):
    start, n = dt.datetime(2025, 1, 1), 5000
    at = {run: start + dt.timedelta(minutes=run * 7919 % n) for run in range(n)}
    items = pd.DataFrame([(r, 0, at[r], r % 9, f"CODE{r % 9}", f"title {r}", 1, "Acme", "2025-03-01", "2025-03-10", 7, 5)
                          for r in range(n)], columns=[f.name for f in S.SESSION_ITEMS])
    pages = pd.DataFrame([(r, 1, at[r], None, 0, 0, []) for r in range(n)], columns=[f.name for f in S.TRAINEE_PAGES])
    runs = SessionRuns(spark.createDataFrame(items, S.SESSION_ITEMS), spark.createDataFrame(pages, S.TRAINEE_PAGES))
    want = {s: f"title {max((r for r in range(n) if r % 9 == s), key=at.get)}" for s in range(9)}
    assert {r.id: r.titre for r in runs.sessions_table().collect()} == want


def test_blank_fields_are_not_absent_ones(spark, tmp_path):
    (tmp_path / "f.csv").write_text("session_id;stagiaire_email;date_saisie;note_globale;commentaire\n"
                                    '1;;2025-03-02;4;\n2;"";2025-03-02;4;""\n3;;"a;b"\n', encoding="utf-8")
    rows = {r.session_id: r for r in files.read_feedback_csv(spark, f"{tmp_path}/*.csv").collect()}
    assert [(rows[i].stagiaire_email, rows[i].commentaire) for i in "123"] == [("", ""), ("", ""), ("", None)]
    assert rows["3"].date_saisie == "a;b" and rows["3"].note_globale is None


def test_a_truncated_page_stops_the_read(spark, tmp_path):
    page = json.dumps({"items": [], "next_cursor": "c", "count": 0, "total": 0})
    (tmp_path / "1_1.json").write_text(page)
    assert files.read_trainee_pages(spark, f"{tmp_path}/*.json").first().next_cursor == "c"
    (tmp_path / "1_2.json").write_text(page[:-9])
    with pytest.raises(Exception, match="MALFORMED"):
        files.read_trainee_pages(spark, f"{tmp_path}/*.json").collect()


def test_an_empty_contract_file_is_reported(spark):
    given = spark.createDataFrame([("a.json", dt.datetime(2025, 1, 1), "[ ]")], S.CONTRACT_FILES)
    ids = spark.createDataFrame([(1,)], "id long")
    status = C.file_status(given, contract_elements_with_flags(given), ids, ids)
    assert [(r.file_name, r.elements, r.accepted) for r in status.collect()] == [("a.json", 0, True)]


def test_every_report_runs_by_name(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for name in q.REPORTS:
        assert q.run_named_report(spark, root, name).columns
    assert q.run_named_report(spark, root, "feedbacks_by_rating", note_min=5).columns
    with pytest.raises(KeyError, match="top_sessions"):
        q.run_named_report(spark, root, "unknown")
    with pytest.raises(PySparkException):
        q.feedback_clean(spark, f"{data_dir}/no-such-folder").count()


def test_refreshed_reports_show_no_purged_comment(spark, data_dir):
    steps = {r.step: r.path for r in q.refresh_all(spark, f"{data_dir}/sf0.001").collect()}
    kept = {r.commentaire for r in spark.read.parquet(steps["feedbacks_table"]).collect()}
    shown = {r.commentaire for r in spark.read.parquet(steps["report:feedbacks_by_rating"]).collect()}
    assert shown <= kept | {None}


def test_records_stay_where_they_are_to_get_their_arrival(spark, tmp_path):
    from formaflow.sources.files import read_feedback_csv
    (tmp_path / "a.csv").write_text("session_id;stagiaire_email;date_saisie;note_globale;commentaire\n7;a@example.org;2025-01-01;4;ok\n")
    arrivals = spark.sql("SELECT 'a.csv' AS source_csv, TIMESTAMP_NTZ '2025-02-01' AS received_at")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = read_feedback_csv(spark, str(tmp_path), arrivals=arrivals.repartition(2).groupBy("source_csv").agg({"received_at": "min"})
                                 .toDF("source_csv", "received_at"))
        top = rows._jdf.queryExecution().sparkPlan().toString().split("Join")[0]
        assert "SortMerge" not in top and [r.commentaire for r in rows.collect()] == ["ok"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
