"""Edge cases of cleaning, merging, gating, retention and reports, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from formaflow import schema as S
from formaflow.plans import feedback as FB
from formaflow.plans import reports as R
from formaflow.plans.sessions import gate_emails
from formaflow.functions import blank_to_null, email_digest, plain_int, registration_number

T0 = dt.datetime(2025, 1, 10, 8, 0)


def feedback_rows(spark, rows):
    """rows: (source_csv, line, session_id, email, date, note, comment)."""
    data = [(f, ln, T0, s, e, d, n, c) for f, ln, s, e, d, n, c in rows]
    return spark.createDataFrame(data, S.FEEDBACK_ROWS)


def test_rating_rules_keep_only_one_to_five(spark):
    notes = ["0", "1", "5", "6", "x", "", " 3", "5 ", "4.0", "99"]
    rows = feedback_rows(spark, [("a.csv", i + 2, "7", "u@example.org", "2025-01-02", n, "c")
                                 for i, n in enumerate(notes)])
    valid = {r.line: r.note_globale for r in FB.valid_records(FB.staged_records(rows)).collect()}
    assert sorted(valid.values()) == [1, 3, 4, 5, 5]
    rejects = FB.rejected_records(FB.staged_records(rows)).collect()
    assert all(r.errors == ["note_globale"] for r in rejects)
    assert len(valid) + len(rejects) == len(notes)


def test_strip_dates_and_ids(spark):
    rows = feedback_rows(spark, [
        ("a.csv", 2, " 12 ", "\tAna@Example.org  ", "2024-02-29", "4", "  ok  "),
        ("a.csv", 3, "12.0", "   ", "2024", "4", "\t"),
        ("a.csv", 4, "abc", "b@example.org", "2024-02-30", "4", "x"),
        ("a.csv", 5, "NULL", None, "31/01/2025", "4", "x"),
    ])
    got = {r.line: r for r in FB.staged_records(rows).collect()}
    assert (got[2].session_id, got[2].stagiaire_email, got[2].commentaire) == (12, "Ana@Example.org", "ok")
    assert got[3].session_id == 12 and got[3].stagiaire_email is None and got[3].commentaire is None
    assert got[3].errors == ["date_saisie"]
    assert got[4].errors == ["date_saisie", "session_id"]
    assert got[5].errors == ["date_saisie", "session_id", "short"]


def test_last_valid_record_wins_and_ids_follow_first_record(spark):
    rows = feedback_rows(spark, [
        ("a.csv", 2, "1", "k@example.org", "2025-01-02", "2", "first"),
        ("b.csv", 2, "1", "k@example.org", "2025-01-02", "5", ""),
        ("b.csv", 3, "1", "k@example.org", "2025-01-02", "99", "invalid never overwrites"),
        ("a.csv", 3, "2", "", "2025-01-02", "3", "anon"),
        ("a.csv", 3, "2", "", "2025-01-02", "3", "anon"),
    ])
    table = FB.feedbacks_table(FB.valid_records(FB.staged_records(rows))).orderBy("id").collect()
    assert [(r.id, r.session_id, r.note_globale, r.commentaire, r.source_csv) for r in table] == [
        (1, 1, 5, None, "b.csv"), (2, 2, 3, "anon", "a.csv")]


def test_reload_adds_anonymous_rows_unless_idempotent(spark):
    rows = feedback_rows(spark, [
        ("a.csv", 2, "1", "", "2025-01-02", "3", "x"),
        ("a.csv", 3, "1", "", "2025-01-02", "3", "x"),
        ("a.csv", 4, "1", "k@example.org", "2025-01-02", "4", "y"),
    ])
    valid = FB.valid_records(FB.staged_records(rows))
    stored = FB.stored_rows(valid)
    assert FB.merge_batch(stored, valid, 3).count() == 5
    assert FB.merge_batch(stored, valid, 3, idempotent=True).count() == 3


def test_retention_boundaries_and_digest(spark):
    as_of = "2025-10-01"
    day = dt.date(2025, 10, 1)
    ages = [30, 31, 180, 181]
    emails = ["a@example.org", "b@example.org", "c@example.org", "léa.martin@example.org"]
    df = spark.createDataFrame(
        [(i, 1, e, day - dt.timedelta(days=a), 4, "c", "f.csv", T0)
         for i, (a, e) in enumerate(zip(ages, emails))],
        "id long, session_id long, stagiaire_email string, date_saisie date, note_globale int, "
        "commentaire string, source_csv string, created_at timestamp_ntz")
    once = FB.retain(df, as_of)
    got = {r.id: r for r in once.collect()}
    assert [got[i].commentaire for i in range(4)] == ["c", None, None, None]
    assert [got[i].stagiaire_email for i in range(3)] == emails[:3]
    assert got[3].stagiaire_email == "9852d809c706"
    assert sorted(map(tuple, FB.retain(once, as_of).collect())) == sorted(map(tuple, once.collect()))
    counts = FB.retention_counts(df, as_of).first()
    assert (counts.comments_purged, counts.emails_hashed) == (3, 1)


def test_digest_and_registration_number(spark):
    row = spark.range(1).select(email_digest(F.lit("maïwenn.dribalo12@example.org")).alias("d"),
                                registration_number(F.lit(8)).alias("s"),
                                registration_number(F.lit(123456789012345)).alias("big")).first()
    assert (row.d, row.s, row.big) == ("0819c0df00a7", "FR00000000008", "FR123456789012345")


def test_gate_keeps_email_only_for_active_sessions(spark):
    fetched = dt.datetime(2025, 3, 1, 9, 0)
    items = spark.createDataFrame(
        [(1, 0, fetched, 10, "2025-03-01"), (1, 1, fetched, 11, "2025-02-28"),
         (1, 2, fetched, 13, "2025-09-01")],
        "run_id long, pos int, fetched_at timestamp_ntz, id long, date_fin string")
    crawl = spark.createDataFrame(
        [(1, 1, i, 100 + i, s, "p", "n", f"t{i}@example.org") for i, s in enumerate([10, 11, 12, 13])],
        "run_id long, page_no int, pos int, id long, session_id long, prenom string, nom string, "
        "email string")
    got = {r.session_id: r.email for r in gate_emails(crawl, items).collect()}
    assert got == {10: "t0@example.org", 11: None, 12: None, 13: "t3@example.org"}


def test_top_sessions_months_and_zero_counts(spark):
    sessions = spark.createDataFrame(
        [(i, f"S-{i}", "t", dt.date(y, m, d)) for i, (y, m, d) in enumerate(
            [(2024, 6, 30), (2024, 7, 1), (2024, 9, 30), (2024, 10, 1), (2025, 7, 1), (2025, 9, 30)])],
        "id long, code string, titre string, date_debut date")
    trainees = spark.createDataFrame([(1,), (1,), (2,)], "session_id long")
    got = [(r.code, r.nb_stagiaires) for r in R.top_sessions(sessions, trainees).collect()]
    assert got == [("S-1", 2), ("S-2", 1), ("S-5", 0), ("S-4", 0)]


def test_feedback_line_prints_none(spark):
    rows = spark.createDataFrame([(7, 2, None, "f.csv"), (7, 1, "a\nb", "g.csv")],
                                 "session_id long, note_globale int, commentaire string, source_csv string")
    got = [r.line for r in R.feedback_lines(rows).collect()]
    assert got == ["session=7 note=2 | None (source: f.csv)", "session=7 note=1 | a\nb (source: g.csv)"]


def test_ids_follow_file_and_line_across_line_blocks(spark, monkeypatch):
    monkeypatch.setattr(FB, "LINE_BLOCK", 2)
    rows = feedback_rows(spark, [(f, ln, "1", f"{f}{ln}@example.org", "2025-01-02", "4", "c")
                                 for f in ("b.csv", "a.csv") for ln in range(2, 9)])
    table = FB.feedbacks_table(FB.valid_records(FB.staged_records(rows))).collect()
    by_id = sorted((r.id, r.stagiaire_email) for r in table)
    want = [f"{f}{ln}@example.org" for f in ("a.csv", "b.csv") for ln in range(2, 9)]
    assert by_id == list(enumerate(want, start=1))


def test_valid_records_are_told_without_building_reasons(spark):
    row = ("f.csv", 1, dt.datetime(2025, 1, 1), " 7.0 ", "a@example.org", "2025-01-01", "\t5\n", "")
    bad = [row[:3] + ("7.00",) + row[4:], row[:3] + ("9" * 20,) + row[4:], row[:6] + ("6", ""), row[:6] + ("0", ""),
           row[:5] + ("2025-02-30", "5", ""), row[:7] + (None,)]
    rows = [row, *[r[:1] + (n,) + r[2:] for n, r in enumerate(bad, 2)]]
    staged = FB.staged_records(spark.createDataFrame(rows, S.FEEDBACK_ROWS), keep_copies=True)
    valid = FB.valid_records(staged)
    assert [(r.line, r.session_id, r.note_globale) for r in valid.collect()] == [(1, 7, 5)]
    assert {r.line for r in FB.rejected_records(staged).collect()} == {2, 3, 4, 5, 6, 7}
    assert "array_sort" not in valid._jdf.queryExecution().executedPlan().toString()


def test_every_unicode_white_space_is_stripped_and_nothing_else(spark):
    white = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    other = [0x21, 0x7E, 0x7F, 0x84, 0x86, 0x9F, 0xA1, 0x167F, 0x1681, 0x200B, 0x3001, 0x1F600]
    rows = [(f"{chr(c)}a b", f"a b{chr(c)}", f"7{chr(c)}", c in white, chr(c)) for c in white + other]
    df = spark.createDataFrame(rows, "l string, r string, n string, white boolean, c string")
    got = df.select("l", "r", "white", "c", *[blank_to_null(x).alias(f"s{x}") for x in "lrc"], plain_int("n").alias("n")).collect()
    for r in got:
        assert (r.sl, r.sr, r.sc, r.n) == (("a b", "a b", None, 7) if r.white else (r.l, r.r, r.c, None))
