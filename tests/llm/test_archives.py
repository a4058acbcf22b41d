"""Archives hold the pages as WARC records, and the audit finds exactly the damaged ones."""

from __future__ import annotations

import glob
import gzip

from pyspark.sql import functions as F

from formaflow.llm.archives import audit_archives, differing_records, record_hashes, warc_records, write_archives
from tests.llm.conftest import ODD_TEXTS


def test_damage_is_located(spark, tmp_path):
    pages = [(i, f"http://a.org/{i}\n", f"<p>{i}</p>" * (i % 300), "x") for i in range(3000)]
    pages += [(5000 + i, None, t, "x") for i, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, hash string")
    records = warc_records(df, "2025-01-01T00:00:00Z").cache()
    good, same, bad = (str(tmp_path / n) for n in ("good", "same", "bad"))
    write_archives(records, good)
    write_archives(records.repartition(3), same)
    assert audit_archives(spark, good, same).count() == 0
    # Made-up damage: a changed last byte in some records, and the last record of an archive lost.
    last = records.filter("archive = 1").agg(F.max("page_id")).first()[0]
    changed = F.when(F.col("page_id") % 500 == 3, F.regexp_replace("record", "(?s).$", "~")).otherwise(F.col("record"))
    write_archives(records.withColumn("record", changed).filter(F.col("page_id") != last), bad)
    got = {(r.record_id, r.problem) for r in audit_archives(spark, good, bad).collect()}
    assert got == {(f"<urn:page:{i}>", "changed") for i in [*range(3, 3000, 500), 5003]} | {(f"<urn:page:{last}>", "missing")}
    found = record_hashes(spark, good).collect()
    assert len(found) == len(pages)
    for r in found[::100] + found[-len(ODD_TEXTS):]:
        raw = gzip.open(glob.glob(f"{good}/archive={r.archive}/part-*")[0]).read()[r.offset:r.offset + r.length]
        head, _, body = raw.partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n") and r.record_id.encode() in head and raw.endswith(b"\r\n\r\n")
        assert f"Content-Length: {len(body) - 4}".encode() in head


def test_records_behind_damage_count_as_intact(spark, tmp_path):
    df = spark.range(2000).selectExpr("id AS page_id", "'http://a.org/' AS url", "repeat(concat('<p>', id), 200) AS html")
    records = warc_records(df, "2025-01-01T00:00:00Z").cache()
    # Made-up damage: the first record and others lost, one longer, one twice, one under a new id.
    longer = F.when(F.col("page_id") == 40, F.concat("record", F.lit("more"))).otherwise(F.col("record"))
    bad = records.withColumn("record", longer).filter("page_id NOT IN (0, 700, 1999)")
    again = records.filter("page_id IN (900, 1200)").withColumn(
        "record", F.when(F.col("page_id") == 1200, F.regexp_replace("record", "page:1200", "page:new")).otherwise(F.col("record")))
    write_archives(records, str(tmp_path / "good"))
    write_archives(bad.union(again), str(tmp_path / "bad"))
    got = sorted((r.record_id, r.problem) for r in audit_archives(spark, str(tmp_path / "good"), str(tmp_path / "bad")).collect())
    want = {"0": "missing", "700": "missing", "1999": "missing", "40": "changed", "900": "added", "new": "added"}
    assert got == sorted((f"<urn:page:{i}>", problem) for i, problem in want.items())


def test_quoted_records_and_empty_tables(spark, tmp_path):
    # Made-up pages that quote whole WARC records, one of them twice.
    quoted = "see\r\n\r\nWARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc"
    pages = [(1, "<p>"), (2, quoted), (3, quoted * 2 + "\r\n\r\n"), (4, ""), (5, quoted)]
    df = spark.createDataFrame([(i, "http://a.org/", html) for i, html in pages], "page_id long, url string, html string")
    records = warc_records(df.coalesce(1), "2025-01-01T00:00:00Z").withColumn("archive", F.lit(0)).cache()
    write_archives(records, str(tmp_path / "good"))
    cut = F.when(F.col("page_id") == 1, F.expr("left(record, length(record) - 1)")).otherwise(F.col("record"))
    write_archives(records.withColumn("record", cut), str(tmp_path / "cut"))
    found = record_hashes(spark, str(tmp_path / "good")).orderBy("offset").collect()
    assert [r.record_id for r in found] == [f"<urn:page:{i}>" for i in range(1, 6)]
    assert [a.offset + a.length for a in found[:-1]] == [b.offset for b in found[1:]]
    damage = audit_archives(spark, str(tmp_path / "good"), str(tmp_path / "cut")).collect()
    assert [(r.record_id, r.problem) for r in damage] == [("<urn:page:1>", "changed")]
    none = records.limit(0).withColumn("copy", F.lit("first"))
    write_archives(none, str(tmp_path / "none"), copies="copy")
    sides = [record_hashes(spark, str(tmp_path / "none"), "copy", name) for name in ("first", "second")]
    assert differing_records(*sides).count() == 0
