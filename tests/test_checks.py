"""Checks on staged inputs against SQL, and the trainee relation against the run model."""

from __future__ import annotations

import pandas as pd
import pytest

from formaflow import queries as q
from formaflow.plans import quality_sql as qs
from tests.compare import canon, duck_rows, spark_rows
from tests.session_model import crawl_of


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", [
    ("check_not_null", q.check_not_null, qs.CHECK_NOT_NULL_SQL),
    ("check_column_bounds", q.check_column_bounds, qs.CHECK_COLUMN_BOUNDS_SQL),
])
def test_check_matches_sql(spark, data_dir, scale, name, fn, sql):
    folder = f"{data_dir}/{scale}"
    s_cols, s_rows = spark_rows(fn(spark, folder))
    d_cols, d_rows = duck_rows(folder, sql)
    assert s_cols == d_cols
    assert canon(s_rows) == canon(d_rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trainee_relation_matches_run_model(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    items = pd.read_parquet(f"{folder}/session_items.parquet")
    pages = pd.read_parquet(f"{folder}/trainee_pages.parquet")
    accepted = {r.run_id: r.accepted for r in q.ingest_sessions(spark, folder).collect()}
    order = items.groupby("run_id")["fetched_at"].min().reset_index().sort_values(
        ["fetched_at", "run_id"])
    known, want = set(), {}
    for run_id in order["run_id"]:
        ids = {i for i in items[items["run_id"] == run_id]["id"].dropna()}
        crawl = crawl_of(pages[pages["run_id"] == run_id])
        for c in crawl or []:
            s = c["session_id"]
            if s is not None and s not in known and s not in ids:
                want[(str(run_id), s)] = want.get((str(run_id), s), 0) + 1
        if accepted[run_id]:
            known |= ids
    got = {(r.source, r.missing_id): r.rows for r in q.check_foreign_keys(spark, folder).collect()
           if r.relation == "trainee.session"}
    assert got == want
