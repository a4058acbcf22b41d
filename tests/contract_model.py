"""A plain, file-by-file model of contract loading, used as a brute-force oracle."""

from __future__ import annotations

from collections import defaultdict

FIELDS = ["id", "client_id", "session_id", "statut", "montant_ht", "date_signature"]


def load_model(elements: list[dict], received: dict[str, object], clients: set, sessions: set,
               by_arrival: bool = False) -> tuple[dict, list[tuple]]:
    per_file = defaultdict(list)
    for e in elements:
        per_file[e["file_name"]].append(e)
    order = sorted(per_file, key=(lambda f: (received[f], f)) if by_arrival else (lambda f: f))
    table, report = {}, []
    for f in order:
        els = sorted(per_file[f], key=lambda e: e["pos"])
        ok = all(all(e[k] is not None for k in FIELDS) and len(e["statut"]) <= 16
                 and e["client_id"] in clients and e["session_id"] in sessions for e in els)
        inserted = 0
        if ok:
            for e in els:
                if e["id"] not in table:
                    inserted += 1
                    created = received[f]
                else:
                    created = table[e["id"]]["created_at"]
                table[e["id"]] = {**{k: e[k] for k in FIELDS[1:]}, "created_at": created}
        report.append((f, len(els), ok, inserted if ok else 0, len(els) - inserted if ok else 0))
    return table, report
