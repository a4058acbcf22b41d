"""Deliveries loaded in steps into stored tables, retention applied again, and what jobs leave behind."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from formaflow import jobs
from formaflow import queries as q
from formaflow.plans.catalog import Catalog
from formaflow.runtime import checkpoint_root
from tests.compare import canon

SPLITS = {"session_items": ["fetched_at", "run_id"], "trainee_pages": ["fetched_at", "run_id"],
          "feedback_rows": ["source_csv"], "contract_files": ["file_name"]}
TABLES = ["clients_table", "sessions_table", "trainees_table", "contracts_table", "feedbacks_table"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def halves(spark, folder, tmp_path_factory):
    """The raw tables in two folders: earlier and later deliveries."""
    out = [tmp_path_factory.mktemp("deliveries") for _ in range(2)]
    for name, by in SPLITS.items():
        rows = spark.read.parquet(f"{folder}/{name}.parquet")
        order = F.struct(*by)
        seen = sorted(r[0] for r in rows.select(order).distinct().collect())
        middle = F.struct(*[F.lit(v).cast(rows.schema[c].dataType).alias(c) for c, v in zip(by, seen[len(seen) // 2])])
        rows.filter(order < middle).write.parquet(f"{out[0]}/{name}.parquet")
        rows.filter(order >= middle).write.parquet(f"{out[1]}/{name}.parquet")
    return [str(path) for path in out]


def test_loading_in_two_steps_equals_loading_at_once(spark, folder, halves):
    tables = jobs.ingest_sessions(Catalog(spark, halves[0])).tables
    tables = jobs.ingest_sessions(Catalog(spark, halves[1]), Catalog(spark, folder, tables)).tables
    for job in (jobs.load_contracts, jobs.ingest_feedbacks):
        first = tables | job(Catalog(spark, halves[0], tables)).tables
        second = job(Catalog(spark, halves[1], tables), Catalog(spark, folder, first)).tables
        again = job(Catalog(spark, halves[1], tables), Catalog(spark, folder, first | second)).tables
        name = "contracts_table" if job is jobs.load_contracts else "feedbacks_table"
        assert canon(spark.read.parquet(again[name]).collect()) == canon(spark.read.parquet(second[name]).collect())
        tables |= second
    stepwise, at_once = Catalog(spark, folder, tables), Catalog(spark, folder)
    for name in TABLES:
        got, want = getattr(stepwise, name), getattr(at_once, name)
        assert want.count() > 0 and canon(got.select(*want.columns).collect()) == canon(want.collect()), name


def test_new_deliveries_are_merged_and_reported(spark, folder):
    at_once, since = Catalog(spark, folder), "2025-01-01 00:00:00"
    result = jobs.load_new_deliveries(Catalog(spark, folder), since)
    stored = Catalog(spark, folder, result.tables)
    for name in TABLES[:3]:
        assert canon(getattr(stored, name).collect()) == canon(getattr(at_once, name).collect()), name
    earlier, _ = Catalog(spark, folder).split_at(since)
    before = {r.id: r for r in earlier.sessions_table.collect()}
    want = {(r.id, "updated" if r.id in before else "inserted") for r in at_once.sessions_table.collect() if before.get(r.id) != r}
    got = result.summary.collect()
    assert {(r.id, r.change) for r in got if r.table_name == "sessions"} == want and want
    ids = {r.id for r in stored.feedbacks_table.collect()}
    new = {r.id for r in got if (r.table_name, r.change) == ("feedbacks", "inserted")}
    assert new and new == set(range(len(ids) - len(new) + 1, len(ids) + 1))


def test_nothing_new_changes_nothing(spark, folder):
    assert q.load_new_deliveries(spark, folder, "2999-01-01 00:00:00").count() == 0


def test_a_failed_load_leaves_no_table(spark, data_dir):
    # This folder's feedback names sessions that no accepted run holds.
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("*"))
    with pytest.raises(jobs.ConstraintViolation):
        q.load_new_deliveries(spark, f"{data_dir}/odd")
    assert set(root.glob("*")) == before


def test_retention_applied_to_its_own_output_changes_nothing(spark, folder):
    first = jobs.apply_retention(Catalog(spark, folder), "2025-10-01")
    again = jobs.apply_retention(Catalog(spark, folder, first.tables), "2025-10-01")
    assert min(first.summary.first()) > 0 and tuple(again.summary.first()) == (0, 0)
    rows = [canon(spark.read.parquet(r.tables["feedbacks_table"]).collect()) for r in (first, again)]
    assert rows[0] == rows[1]


def test_jobs_leave_only_their_tables(spark, folder):
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("*"))
    assert q.apply_retention(spark, folder).count() == 1
    left = {path.name.rpartition("-")[0] for path in set(root.glob("*")) - before}
    assert left == {"feedbacks_retained", "report"}


def test_a_violated_check_leaves_nothing(spark, folder):
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("refused-*"))
    with pytest.raises(jobs.ConstraintViolation):
        jobs.write_checked(spark.range(3), "refused", lambda table: table, "every row breaks it")
    assert set(root.glob("refused-*")) == before
