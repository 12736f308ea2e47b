import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import species
from tessera.sources.specimens import parse_lines, reject_lines

T0 = dt.datetime(2026, 3, 14, 8, 0, 0)

# Made-up measurement lines covering each parsing case.
LINES = [
    ("5.1,3.4,1.5,4,Calyx-aurea", (5.1, 3.4, 1.5, 4.0, "Calyx-aurea")),
    ("5.10,3.40,1.50,4,Calyx-aurea", (5.1, 3.4, 1.5, 4.0, "Calyx-aurea")),
    ("5.100e+00,3,1.5E0,4,Calyx-brevis", (5.1, 3.0, 1.5, 4.0, "Calyx-brevis")),
    (" 5.8,3.2,1.2,3,Calyx-aurea", (5.8, 3.2, 1.2, 3.0, "Calyx-aurea")),
    ("-1,+2,3 ,4,Calyx-candida", (-1.0, 2.0, 3.0, 4.0, "Calyx-candida")),
    ("5.1,3.4,1.5,4,calyx-aurea ", (5.1, 3.4, 1.5, 4.0, "calyx-aurea ")),
    ("5.1,3.4,1.5,4,Calyx-aurea\r", (5.1, 3.4, 1.5, 4.0, "Calyx-aurea\r")),
    ("5.1,3.4,1.5,4,Calyx-aurea,extra,,", (5.1, 3.4, 1.5, 4.0, "Calyx-aurea")),
    ("5.1,3.4,1.5,4,,tail", (5.1, 3.4, 1.5, 4.0, "")),
    ("5.1,3.4,1.5,4,Calyx-dubia," + "x," * 5000, (5.1, 3.4, 1.5, 4.0, "Calyx-dubia")),
    ("length,width,height,lobes,species", "bad_number"),
    ("", "too_few_fields"),
    ("5.1,3.4,1.5", "too_few_fields"),
    ("5.1,3.4,1.5,4,", "too_few_fields"),
    ("5.1,3.4,1.5,4,,,", "too_few_fields"),
    ("NA,3.4,1.5,4,Calyx-aurea", "bad_number"),
    ("n/a,3.4,1.5,4,Calyx-aurea", "bad_number"),
    ("?,3.4,1.5,4,Calyx-aurea", "bad_number"),
    (",3.7,1.5,3,Calyx-aurea", "bad_number"),
    ("5.1,3.4,1.5,4.,Calyx-aurea", "bad_number"),
    ("5.1,3.4,1.5,0x4,Calyx-aurea", "bad_number"),
]


@pytest.fixture()
def lines(spark):
    rows = [("intake/2026-03-14/station-0001-b0000001.csv", i + 1, line, T0)
            for i, (line, _) in enumerate(LINES)]
    rows.append(rows[0])  # an exact replay
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, received_at timestamp")


def test_parse_cases(lines):
    valid = {r["line_no"]: r for r in parse_lines(lines).collect()}
    rejected = {r["line_no"]: r["reason"] for r in reject_lines(lines).collect()}
    for i, (line, want) in enumerate(LINES, start=1):
        if isinstance(want, str):
            assert rejected[i] == want, line[:40]
            assert i not in valid
        else:
            r = valid[i]
            assert (r["length"], r["width"], r["height"], r["lobes"], r["species"]) == want, line[:40]


def test_valid_and_rejected_partition_input(lines):
    assert parse_lines(lines).count() + reject_lines(lines).count() == lines.count()
    assert parse_lines(lines).filter(F.col("line_no") == 1).count() == 2


def test_rejects_keep_line_unchanged(lines):
    got = {r["line_no"]: r["line"] for r in reject_lines(lines).collect()}
    for i, (line, want) in enumerate(LINES, start=1):
        if isinstance(want, str):
            assert got[i] == line


def test_strict_mode_fails_on_invalid_line(lines):
    with pytest.raises(Exception):
        parse_lines(lines, strict=True).collect()
    good = lines.filter(F.col("line_no") <= 3)
    assert parse_lines(good, strict=True).count() == good.count()


def test_jobs_partition_the_table(spark, sf001, out_dir):
    parsed = species.parse_specimen_lines(spark, sf001, out_dir)
    rejected = species.specimen_line_rejects(spark, sf001, out_dir)
    total = spark.read.parquet(f"{sf001}/specimen_lines.parquet").count()
    assert parsed.count() + rejected.count() == total


def test_random_split_share(spark, sf001):
    parts = species.random_split_specimens(spark, sf001)
    n = parts.count()
    train = parts.filter(F.col("part") == "train").count()
    assert abs(train / n - 0.7) <= 3 * (0.21 / n) ** 0.5
    assert parts.filter(~F.col("part").isin("train", "test")).count() == 0
    again = species.random_split_specimens(spark, sf001)
    key = ["file_name", "line_no", "part"]
    assert sorted(map(tuple, parts.select(*key).collect())) == sorted(map(tuple, again.select(*key).collect()))
