"""Parallel run acceptance equals the run-by-run model on real and odd data."""

from __future__ import annotations

import pandas as pd
import pytest

from formaflow import queries as q
from tests.compare import canon
from tests.session_model import run_model


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    items = pd.read_parquet(f"{folder}/session_items.parquet")
    pages = pd.read_parquet(f"{folder}/trainee_pages.parquet")
    return folder, run_model(items, pages)


def test_run_report(spark, case):
    folder, model = case
    got = canon(r[:] for r in q.ingest_sessions(spark, folder).collect())
    want = canon((r[0], r[1].to_pydatetime(), r[2], r[3], r[4]) for r in model["report"])
    assert got == want


def test_code_conflicts(spark, case):
    folder, model = case
    assert canon(q.check_unique(spark, folder).collect()) == canon(model["conflicts"])


def test_sessions_table(spark, case):
    folder, model = case
    got = canon(q.sessions_table(spark, folder).collect())
    want = canon((k, v["code"], v["titre"], v["client_id"], v["date_debut"], v["date_fin"],
                  v["duree_heures"], v["places_max"], v["created_at"].to_pydatetime())
                 for k, v in model["sessions"].items())
    assert got == want


def test_clients_table(spark, case):
    folder, model = case
    got = canon(q.clients_table(spark, folder).collect())
    want = canon((k, "FR%011d" % k, v["raison_sociale"], v["created_at"].to_pydatetime())
                 for k, v in model["clients"].items())
    assert got == want


def test_trainees_table(spark, case):
    folder, model = case
    got = canon(q.trainees_table(spark, folder).collect())
    want = canon((k, v["session_id"], v["prenom"], v["nom"], v["email"],
                  v["created_at"].to_pydatetime()) for k, v in model["trainees"].items())
    assert got == want
