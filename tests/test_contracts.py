"""Contract loading against the file-by-file model."""

from __future__ import annotations

import pytest

from formaflow import queries as q
from formaflow.plans.catalog import Catalog
from formaflow.sources.contracts_sql import CONTRACT_ELEMENTS_SQL
from tests.compare import canon, duck_rows
from tests.contract_model import load_model


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def model(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    cols, rows = duck_rows(folder, CONTRACT_ELEMENTS_SQL)
    elements = [dict(zip(cols, r)) for r in rows]
    _, files = duck_rows(folder, "SELECT file_name, min(received_at) FROM contract_files GROUP BY 1")
    received = dict(files)
    cat = Catalog(spark, folder)
    clients = {r.id for r in cat.clients_table.select("id").collect()}
    sessions = {r.id for r in cat.sessions_table.select("id").collect()}
    return folder, elements, received, clients, sessions


def test_contracts_table(spark, model):
    folder, elements, received, clients, sessions = model
    table, _ = load_model(elements, received, clients, sessions)
    want = canon((k, v["client_id"], v["session_id"], v["statut"], v["montant_ht"],
                  v["date_signature"], v["created_at"]) for k, v in table.items())
    assert canon(q.contracts_table(spark, folder).collect()) == want


def test_load_report(spark, model):
    folder, elements, received, clients, sessions = model
    _, report = load_model(elements, received, clients, sessions)
    assert canon(q.load_contracts(spark, folder).collect()) == canon(report)
