"""A plain, run-by-run model of session ingestion, used as a brute-force oracle.

It follows the rules literally: runs in (fetched_at, run_id) order, each
checked against the tables left by the accepted runs before it, and applied
whole or not at all.
"""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd

FIELDS = ["id", "code", "titre", "client_id", "client_raison_sociale", "date_debut",
          "date_fin", "duree_heures", "places_max"]


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def strict_date(s):
    s = _none(s)
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d").date()
    except ValueError:
        return None


def item_ok(it) -> bool:
    if any(_none(it[f]) is None for f in FIELDS):
        return False
    if strict_date(it["date_debut"]) is None or strict_date(it["date_fin"]) is None:
        return False
    if not 3 <= len(it["code"]) <= 64:
        return False
    if it["duree_heures"] < 1 or it["places_max"] < 1:
        return False
    return len(it["titre"]) <= 255 and len(it["client_raison_sociale"]) <= 255


def crawl_of(pages: pd.DataFrame):
    """Items of the pages up to the first terminal page, or None."""
    out = []
    for _, p in pages.sort_values("page_no").iterrows():
        for pos, it in enumerate(p["items"]):
            out.append({"page_no": p["page_no"], "pos": pos, **{k: _none(it[k]) for k in
                        ["id", "session_id", "prenom", "nom", "email"]}})
        cursor = _none(p["next_cursor"])
        if cursor is None or cursor == "":
            return out
    return None


def run_model(items: pd.DataFrame, pages: pd.DataFrame) -> dict:
    sessions, clients, trainees = {}, {}, {}
    report, conflicts = [], []
    runs = items.groupby("run_id")["fetched_at"].min().reset_index()
    runs = runs.sort_values(["fetched_at", "run_id"])
    for run_id, fetched_at in zip(runs["run_id"], runs["fetched_at"]):
        its = items[items["run_id"] == run_id].sort_values("pos")
        its = [r for _, r in its.iterrows()]
        crawl = crawl_of(pages[pages["run_id"] == run_id])
        ok = all(item_ok(it) for it in its) and crawl is not None
        if crawl is not None:
            for c in crawl:
                if any(c[k] is None for k in ["id", "session_id", "prenom", "nom", "email"]):
                    ok = False
                elif len(c["prenom"]) > 128 or len(c["nom"]) > 128 or len(c["email"]) > 255:
                    ok = False
        candidate = {k: v["code"] for k, v in sessions.items()}
        for it in its:
            if _none(it["id"]) is not None and _none(it["code"]) is not None:
                candidate[it["id"]] = it["code"]
        holders: dict = {}
        for sid, code in candidate.items():
            holders.setdefault(code, set()).add(sid)
        for code, ids in holders.items():
            if len(ids) > 1:
                conflicts.append((run_id, code, len(ids)))
                ok = False
        known = set(sessions) | {it["id"] for it in its if _none(it["id"]) is not None}
        if crawl is not None:
            for c in crawl:
                if c["session_id"] is not None and c["session_id"] not in known:
                    ok = False
        report.append((run_id, fetched_at, ok, len(its), len(crawl) if crawl is not None else 0))
        if not ok:
            continue
        as_of = fetched_at.date()
        active = {it["id"] for it in its if strict_date(it["date_fin"]) is not None
                  and strict_date(it["date_fin"]) >= as_of}
        for it in its:
            old = sessions.get(it["id"])
            sessions[it["id"]] = {
                "code": it["code"], "titre": it["titre"], "client_id": it["client_id"],
                "date_debut": strict_date(it["date_debut"]), "date_fin": strict_date(it["date_fin"]),
                "duree_heures": int(it["duree_heures"]), "places_max": int(it["places_max"]),
                "created_at": old["created_at"] if old else fetched_at}
            oldc = clients.get(it["client_id"])
            clients[it["client_id"]] = {"raison_sociale": it["client_raison_sociale"],
                                        "created_at": oldc["created_at"] if oldc else fetched_at}
        for c in crawl:
            old = trainees.get(c["id"])
            trainees[c["id"]] = {
                "session_id": c["session_id"], "prenom": c["prenom"], "nom": c["nom"],
                "email": c["email"] if c["session_id"] in active else None,
                "created_at": old["created_at"] if old else fetched_at}
    return {"report": report, "conflicts": conflicts, "sessions": sessions,
            "clients": clients, "trainees": trainees}
