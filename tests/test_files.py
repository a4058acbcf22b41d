"""File readers: CSV binding by header, provenance, JSON arrays, saved responses."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from formaflow.sources import files, raw
from formaflow.sources.contracts import contract_elements


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-")


def _write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_feedback_csv_binds_by_header_and_numbers_records(spark):
    folder = _folder()
    # Made-up feedback exports: quoted ';', doubled quotes, an embedded
    # newline, a short record and a surplus field; the second file has its
    # columns in another order.
    _write(folder, "a.csv",
           "session_id;stagiaire_email;date_saisie;note_globale;commentaire\r\n"
           '1;ana@example.org;2025-03-02;4;"Clair; bien mené"\r\n'
           '2;bo@example.org;2025-03-05;2;"il a dit ""super"""\r\n'
           '3;cy@example.org;2025-03-06;5;"ligne 1\nligne 2"\r\n'
           "4;dy@example.org;2025-03-07\r\n"
           "5;ed@example.org;2025-03-08;3;ok;surplus\r\n")
    _write(folder, "b.csv",
           "note_globale;commentaire;session_id;stagiaire_email;date_saisie\r\n"
           "1;court;9;fa@example.org;2025-04-01\r\n")
    rows = {(r.source_csv, r.line): r for r in
            files.read_feedback_csv(spark, f"{folder}/*.csv").collect()}
    assert sorted(rows) == [("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("a.csv", 5),
                            ("a.csv", 6), ("b.csv", 2)]
    assert rows[("a.csv", 2)].commentaire == "Clair; bien mené"
    assert rows[("a.csv", 3)].commentaire == 'il a dit "super"'
    assert rows[("a.csv", 4)].commentaire == "ligne 1\nligne 2"
    assert rows[("a.csv", 5)].note_globale is None and rows[("a.csv", 5)].commentaire is None
    assert rows[("a.csv", 6)].commentaire == "ok"
    b = rows[("b.csv", 2)]
    assert (b.session_id, b.stagiaire_email, b.note_globale, b.commentaire) == (
        "9", "fa@example.org", "1", "court")
    assert b.received_at is not None


def test_contract_files_parse_in_element_order(spark):
    folder = _folder()
    elements = [{"id": 1, "client_id": 7, "session_id": 1, "statut": "actif",
                 "montant_ht": 1200.505, "date_signature": "2025-06-01"},
                {"id": 2, "client_id": 7, "session_id": 1, "statut": "solde partiel (avoir)",
                 "montant_ht": 99999999999.99, "date_signature": "2025-02-30"}]
    _write(folder, "contrats_202506_A_1.json", json.dumps(elements, indent=2))
    got = contract_elements(files.read_contract_files(spark, f"{folder}/*.json")).orderBy("pos").collect()
    assert [r.id for r in got] == [1, 2]
    assert str(got[0].montant_ht) == "1200.51"
    assert got[1].montant_ht is None and got[1].date_signature is None
    assert got[1].statut == "solde partiel (avoir)"


def test_a_body_that_is_not_an_array_fails(spark):
    folder = _folder()
    _write(folder, "contrats_bad.json", json.dumps({"id": 1}))
    with pytest.raises(Exception, match="not a JSON array"):
        contract_elements(files.read_contract_files(spark, f"{folder}/*.json")).collect()


def test_saved_responses_never_expose_personal_fields(spark):
    folder, pages_folder = _folder(), _folder()
    # Made-up API responses; the phone number and birth date must not be read.
    _write(folder, "11.json", json.dumps({"items": [
        {"id": 1, "code": "SQL-01", "titre": "SQL", "client_id": 8,
         "client_raison_sociale": "Acme", "date_debut": "2025-07-01", "date_fin": "2025-07-15",
         "duree_heures": 70, "places_max": 8}], "count": 1}))
    _write(pages_folder, "11_1.json", json.dumps({"items": [
        {"id": 5, "session_id": 1, "prenom": "Ana", "nom": "Roy", "email": "ana@example.org",
         "telephone_personnel": "0600000000", "date_naissance": "1990-01-01", "autre": 1}],
        "next_cursor": None, "count": 1, "total": 1}))
    items = files.read_session_responses(spark, f"{folder}/*.json").collect()
    assert [(r.run_id, r.pos, r.code) for r in items] == [(11, 0, "SQL-01")]
    pages = files.read_trainee_pages(spark, f"{pages_folder}/*.json")
    assert pages.schema["items"].dataType.elementType.fieldNames() == [
        "id", "session_id", "prenom", "nom", "email"]
    page = pages.collect()[0]
    assert (page.run_id, page.page_no, page.next_cursor) == (11, 1, None)
    assert "0600000000" not in str(page)


def test_absent_table_is_an_error(spark):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        raw.contract_files(spark, _folder())
