"""Laws of the retention-aware reload, and the recent-load report with ties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formaflow import queries as q
from formaflow import schema as S
from formaflow.plans import feedback as FB
from formaflow.plans.catalog import Catalog


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_reload_into_retained_table_keeps_retention(spark, folder):
    as_of = "2025-10-01"
    cat = Catalog(spark, folder)
    retained = {r.id: tuple(r) for r in FB.retain(cat.feedbacks_table, as_of).collect()}
    merged = q.ingest_feedbacks_with_retention(spark, folder, as_of)
    rows = {r.id: r for r in merged.collect()}
    assert all(tuple(rows[i]) == v for i, v in retained.items())
    new = [r for i, r in rows.items() if i not in retained]
    anonymous = cat.feedback_valid.filter(F.col("stagiaire_email").isNull()).count()
    assert len(new) == anonymous and all(r.stagiaire_email is None for r in new)
    assert sorted(rows) == list(range(1, len(rows) + 1))
    cutoff_30 = F.date_sub(F.lit(as_of).cast("date"), 30)
    cutoff_180 = F.date_sub(F.lit(as_of).cast("date"), 180)
    assert merged.filter((F.col("date_saisie") < cutoff_30) & F.col("commentaire").isNotNull()).count() == 0
    assert merged.filter((F.col("date_saisie") < cutoff_180)
                         & F.col("stagiaire_email").contains("@")).count() == 0
    assert FB.key_clashes(merged).count() == 0


def test_recent_feedbacks_is_a_valid_top_50(spark, folder):
    as_of = "2025-07-10 00:00:00"
    got = q.recent_feedbacks(spark, folder, as_of).collect()
    stored = Catalog(spark, folder).feedbacks_table
    since = F.lit(as_of).cast("timestamp_ntz") - F.expr("INTERVAL 7 DAYS")
    eligible = stored.filter(F.col("created_at") > since)
    times = sorted((r.created_at for r in eligible.select("created_at").collect()), reverse=True)
    assert len(got) == min(50, len(times)) > 0
    assert sorted((r.created_at for r in got), reverse=True) == times[:len(got)]
    keys = {(r.session_id, r.stagiaire_email, r.date_saisie, r.note_globale) for r in eligible.collect()}
    assert all((r.session_id, r.stagiaire_email, r.date_saisie, r.note_globale) in keys for r in got)


def test_merge_reads_the_stored_texts_once(spark, tmp_path):
    day = dt.datetime(2025, 2, 1)
    rows = [("a.csv", n, day, "7", f"p{n}@example.org" if n else "", "2025-01-01", "4", f"text {n}") for n in range(3)]
    valid = FB.valid_records(FB.staged_records(spark.createDataFrame(rows, S.FEEDBACK_ROWS)))
    path = str(tmp_path / "stored")
    FB.stored_rows(valid).write.parquet(path)
    later = [("b.csv", 1, day, "7", "p1@example.org", "2025-01-01", "2", None), ("b.csv", 2, day, "8", "q@example.org", "2025-01-01", "5", "new")]
    batch = FB.valid_records(FB.staged_records(spark.createDataFrame(
        [tuple("" if v is None else v for v in r) for r in later], S.FEEDBACK_ROWS), keep_copies=True))
    merged = FB.merge_batch(spark.read.parquet(path), batch, 3)
    assert sorted((r.id, r.note_globale, r.commentaire, r.origin_csv) for r in merged.collect() if r.id != 2) == [
        (1, 4, "text 0", "a.csv"), (3, 4, "text 2", "a.csv"), (4, 5, "new", "b.csv")]
    assert [(r.note_globale, r.commentaire, r.source_csv, r.origin_csv) for r in merged.filter("id = 2").collect()] == [
        (2, None, "b.csv", "a.csv")]
    leaves = merged._jdf.queryExecution().optimizedPlan().collectLeaves()
    read = [leaves.apply(i).relation().location().rootPaths().toString() for i in range(leaves.size())
            if "Relation" in leaves.apply(i).nodeName()]
    assert sum(path in r for r in read) == 1


def test_rows_are_found_and_numbered_without_their_texts(spark, monkeypatch):
    stored, day = [], dt.datetime(2025, 2, 1)
    monkeypatch.setattr(FB, "materialize", lambda df: stored.append(df.columns) or df)
    rows = [("a.csv", 2, day, "7", "p@example.org", "2025-01-01", "4", "old"), ("a.csv", 3, day, "7", "", "2025-01-01", "3", "none"),
            ("b.csv", 2, day, "7", "p@example.org", "2025-01-01", "5", "new"), ("a.csv", 3, day, "7", "", "2025-01-01", "3", "none")]
    valid = FB.valid_records(FB.staged_records(spark.createDataFrame(rows, S.FEEDBACK_ROWS), keep_copies=True))
    table = FB.stored_rows(valid, with_copies=True)
    expected = [(1, 5, "new", "b.csv", "a.csv", 2), (2, 3, "none", "a.csv", "a.csv", 3)]
    for loaded in (table, FB.changed_by_batch(table.limit(0), valid, 0)):
        assert sorted((r.id, r.note_globale, r.commentaire, r.source_csv, r.origin_csv, r.origin_line)
                      for r in loaded.collect()) == expected
    assert len(stored) == 2 and not any("commentaire" in columns for columns in stored)


def test_rows_are_found_without_sorting(spark):
    rows = [("a.csv", n, dt.datetime(2025, 2, 1), "7", "p@example.org", "2025-01-01", "4", "text") for n in range(3)]
    valid = FB.valid_records(FB.staged_records(spark.createDataFrame(rows, S.FEEDBACK_ROWS), keep_copies=True))
    found = FB._row_records(FB._numbered_records(valid, FB.load_files(valid)))
    assert [r._record - r._first for r in found.collect()] == [2]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
