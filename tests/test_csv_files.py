"""CSV folders: a header per file, line breaks inside fields, and large files read by many tasks."""

import csv
import random

import pytest

from railbands.sources.csv_io import csv_scan

SCHEMA = "origin string, destination string, n int, price double"


def write(path, columns, rows, **options):
    with open(path, "w", encoding="utf-8", newline="") as f:
        out = csv.writer(f, lineterminator="\n", **options)
        out.writerow(columns)
        out.writerows([r[c] for c in columns] for r in rows)


def test_every_file_has_its_own_header(spark, tmp_path):
    write(tmp_path / "a.csv", ["origin", "destination", "n", "price"], [{"origin": "A", "destination": "B", "n": 1, "price": 2.5}])
    write(tmp_path / "b.csv", ["price", "n", "extra", "destination", "origin"],
          [{"origin": "A", "destination": "B", "n": 2, "price": "NaN", "extra": "x"}, {"origin": "", "destination": " b ", "n": "?", "price": "", "extra": ""}])
    found = csv_scan(spark, str(tmp_path), SCHEMA)
    assert sorted(map(str, found.collect())) == sorted([
        "Row(origin='A', destination='B', n=1, price=2.5)", "Row(origin='A', destination='B', n=2, price=nan)",
        "Row(origin=None, destination=' b ', n=None, price=None)"])
    assert dict(csv_scan(spark, str(tmp_path)).dtypes) == {"origin": "string", "destination": "string", "n": "string", "price": "double", "extra": "string"}
    with pytest.raises(ValueError, match="extra"):
        csv_scan(spark, str(tmp_path), "extra string")


@pytest.mark.parametrize("options", [{}, {"doublequote": False, "escapechar": "\\", "quoting": csv.QUOTE_NONNUMERIC}])
def test_large_file_with_line_breaks_is_read_by_many_tasks(spark, tmp_path, options):
    pick = random.Random(3)
    # Made-up texts; some fields are longer than a whole block.
    texts = ["".join(pick.choice(['a', 'é', ',', '"', "\n", "\r\n", " "]) for _ in range(pick.choice([1, 5, 40, 3000]))) + "." for _ in range(200)]
    write(tmp_path / "big.csv", ["n", "text"], [{"n": i, "text": t} for i, t in enumerate(texts)], **options)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = csv_scan(spark, str(tmp_path), "text string, n int", escape=options.get("escapechar", '"'))
        assert {r.n: r.text for r in found.collect()} == dict(enumerate(texts))
        assert found.rdd.getNumPartitions() > 8
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
