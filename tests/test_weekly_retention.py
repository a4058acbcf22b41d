"""Weekly retention of a table stored by month: equal to one run at the end, and untouched months keep their files."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from formaflow import jobs
from formaflow import schema as S
from formaflow.operators.monthly import write_months
from formaflow.plans import feedback as FB
from formaflow.plans.catalog import Catalog
from tests.compare import canon


def _row(i, day, email="a@b.fr", comment="text"):
    return (i, i, email, day, 3, comment, "f", None, "f", i)


def _files(path):
    return {p.relative_to(path).as_posix() for p in Path(path).rglob("*.parquet")}


def test_weekly_runs_equal_one_run_at_the_end(spark, data_dir):
    cat = Catalog(spark, f"{data_dir}/sf0.001")
    cat.reuse("feedback_stored")
    before = cat.feedback_stored.collect()
    result = jobs.weekly_retention(cat, "2025-07-02", "2025-10-01")
    want = Counter()
    runs = [date(2025, 7, 2) + timedelta(days=7 * n) for n in range(14)]
    for r in before:
        for days, kind, due in ((30, "comments", r.commentaire is not None), (180, "emails", "@" in (r.stagiaire_email or ""))):
            first = next((run for run in runs if r.date_saisie < run - timedelta(days=days)), None)
            if due and first:
                want[first, r.date_saisie.year, r.date_saisie.month, kind] += 1
    got = Counter()
    for r in result.summary.collect():
        got[r.as_of, r.year, r.month, "comments"], got[r.as_of, r.year, r.month, "emails"] = r.comments_purged, r.emails_hashed
    assert +got == want and len({key[0] for key in want}) > 3
    once = FB.retain(cat.feedback_stored, "2025-10-01").select(*S.FEEDBACKS_TABLE_COLUMNS)
    path = result.tables["feedbacks_table"]
    assert canon(spark.read.parquet(path).select(*S.FEEDBACKS_TABLE_COLUMNS).collect()) == canon(once.collect())
    files = _files(path)
    assert jobs.retain_months(spark, path, "2025-10-01") == [] and _files(path) == files


def test_only_changed_months_are_rewritten(spark, tmp_path):
    rows = [_row(1, date(2025, 1, 31)), _row(2, date(2025, 2, 1)), _row(3, date(2025, 3, 5), None, None),
            _row(4, date(2025, 4, 1)), _row(5, None)]
    path = str(tmp_path / "table")
    write_months(spark.createDataFrame(rows, FB.STORED_TYPES), "date_saisie", path)
    start = _files(path)
    # The cutoff for comments is 2025-02-01 itself, which stays.
    assert jobs.retain_months(spark, path, "2025-03-03") == [(date(2025, 3, 3), 2025, 1, 1, 0)]
    assert {f.split("/")[0] for f in start - _files(path)} == {"entry_month=2025-01-01"}
    second = _files(path)
    assert jobs.retain_months(spark, path, "2025-04-10", "2025-03-03") == [(date(2025, 4, 10), 2025, 2, 1, 0)]
    assert {f.split("/")[0] for f in second - _files(path)} == {"entry_month=2025-02-01"}
    assert len(_files(path)) == len(start)
    assert {r.id: r.commentaire for r in spark.read.parquet(path).collect()} == {1: None, 2: None, 3: None, 4: "text", 5: "text"}


def test_months_before_the_last_run_are_not_read(spark, tmp_path):
    path = str(tmp_path / "table")
    write_months(spark.createDataFrame([_row(n, date(2024, n, 1)) for n in range(1, 13)], FB.STORED_TYPES), "date_saisie", path)
    table = spark.read.parquet(path)
    months = {r[0].month for r in table.filter(FB.month_may_change("entry_month", "2025-01-08", "2025-01-01"))
              .select("entry_month").collect()}
    assert months == {7, 12}


def test_a_shared_key_stops_the_run_before_it_writes(spark, tmp_path):
    digest = FB.pseudonymize(spark.createDataFrame([_row(1, date(2024, 1, 1))], FB.STORED_TYPES), F.lit(True)).first().stagiaire_email
    rows = [_row(1, date(2024, 1, 1)), (2, 1, digest, *_row(1, date(2024, 1, 1))[3:])]
    path = str(tmp_path / "table")
    write_months(spark.createDataFrame(rows, FB.STORED_TYPES), "date_saisie", path)
    files = _files(path)
    with pytest.raises(jobs.ConstraintViolation):
        jobs.retain_months(spark, path, "2025-01-01")
    assert _files(path) == files


def test_an_empty_table_has_nothing_to_retain(spark):
    cat = Catalog(spark, "")
    cat.feedback_stored = spark.createDataFrame([], FB.STORED_TYPES)
    assert jobs.weekly_retention(cat).summary.count() == 0
