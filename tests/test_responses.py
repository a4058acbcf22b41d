"""Saved API responses: damaged bodies fail the load, and key order makes no difference. All responses are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from formaflow.jobs import ingest_responses
from formaflow.runtime import checkpoint_root

AT = dt.datetime(2025, 3, 1)
SESSION = {"id": 1, "code": "SQL-01", "titre": "SQL", "client_id": 8, "client_raison_sociale": "Acme",
           "date_debut": "2025-07-01", "date_fin": "2025-07-15", "duree_heures": 70, "places_max": 8}
TRAINEE = {"id": 5, "session_id": 1, "prenom": "Ana", "nom": "Roy", "email": "ana@example.org", "telephone_personnel": "0600000000"}
PAGES = [{"items": [TRAINEE], "next_cursor": "abc", "count": 1, "total": 2}, {"items": [TRAINEE | {"id": 6}], "count": 1, "total": 2}]


def _ingest(spark, session: str, pages: list[str]):
    return ingest_responses(spark.createDataFrame([(1, AT, session)], "run_id long, fetched_at timestamp_ntz, body string"),
                            spark.createDataFrame([(1, i + 1, AT, p) for i, p in enumerate(pages)],
                                                  "run_id long, page_no int, fetched_at timestamp_ntz, body string"))


def test_responses_are_loaded(spark):
    session = json.dumps({"count": 1, "items": [dict(reversed(SESSION.items()))]})
    tables = _ingest(spark, session, [json.dumps(p) for p in PAGES]).tables
    got = spark.read.parquet(tables["trainees_table"])
    assert sorted((r.id, r.email) for r in got.collect()) == [(5, "ana@example.org"), (6, "ana@example.org")]
    assert "telephone_personnel" not in got.columns
    assert [r.code for r in spark.read.parquet(tables["sessions_table"]).collect()] == ["SQL-01"]


@pytest.mark.parametrize("damaged", ['{"error": "rate limited"}', '{"items": null}', '{"items": {}}', "[]", "", json.dumps(PAGES[0])[:-20]])
def test_a_damaged_response_writes_no_table(spark, damaged):
    good = json.dumps({"items": [SESSION], "count": 1})
    before = set(os.listdir(checkpoint_root(spark)))
    for session, pages in ((good, [json.dumps(PAGES[0]), damaged]), (damaged, [json.dumps(PAGES[1])])):
        with pytest.raises(Exception, match="without a list of items|MALFORMED"):
            _ingest(spark, session, pages)
    assert not [f for f in set(os.listdir(checkpoint_root(spark))) - before if "table" in f]
