"""CSV files cut anywhere give the records that Python's csv module reads. All records are made up."""

from __future__ import annotations

import csv
import io
import random

import pytest

from formaflow.sources.csv_records import read_csv_records

FIELDS = ["a", "b", "c"]
PARTS = ["x", ";", '"', "\n", "\r\n", "\n\n", " ", "é", "word"]


@pytest.fixture
def cut(spark):
    """Sets how many bytes of a file a task reads."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    yield lambda size: [spark.conf.set(n, str(v)) for n, v in zip(names, (size, 0))]
    for name, value in before.items():
        spark.conf.set(name, value)


def _rows(spark, path) -> list[tuple]:
    rows = read_csv_records(spark, str(path), FIELDS).collect()
    return sorted((r.source_csv, r.line, r.a, r.b, r.c) for r in rows)


def test_files_cut_at_any_byte(spark, tmp_path, cut):
    rnd, want = random.Random(8), []
    for name, header, end in (("1.csv", ["c", "a", "other", "b"], "\r\n"), ("2.csv", ["a", "b", "c"], "\n")):
        text = io.StringIO(newline="")
        writer = csv.writer(text, delimiter=";", lineterminator=end)
        writer.writerow(header)
        for line in range(2, 14):
            record = ["".join(rnd.choices(PARTS, k=rnd.randint(0, 5))) for _ in range(rnd.randint(2, 5))]
            writer.writerow(record)
            if line % 5 == 0:
                text.write(end)
            fields = dict(zip(header, record))
            want.append((name, line, *map(fields.get, FIELDS)))
        (tmp_path / name).write_bytes(text.getvalue().encode())
    longest = max(f.stat().st_size for f in tmp_path.iterdir())
    for size in (longest + 1, longest // 2, 61, 17):
        cut(size)
        assert _rows(spark, tmp_path) == sorted(want)


def test_long_fields_and_files_without_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text('﻿a;c\n"' + '""' * 40_000 + '";' + "x" * 40_000 + "\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("a;b;c\n")
    (tmp_path / "c.csv").write_text("")
    assert _rows(spark, tmp_path) == [("a.csv", 2, '"' * 40_000, None, "x" * 40_000)]
