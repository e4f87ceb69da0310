"""Text files become typed tables; every line here is made up."""

from __future__ import annotations

import math
import uuid
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from wayfarer.plans import checkins
from wayfarer.plans.imports import import_text_files
from wayfarer.sources import text_files
from wayfarer.sources.tables import CHECKIN_COLUMNS

HEADER = "\t".join(CHECKIN_COLUMNS)
SCHEMA = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("x", T.DoubleType()), T.StructField("s", T.StringType())])


@pytest.fixture
def folder(scratch) -> Path:
    made = Path(scratch, f"text-{uuid.uuid4().hex[:8]}")
    made.mkdir()
    return made


def test_header_lines_go_from_every_file_and_place(spark, folder):
    one = "1\t2\t3\t2015-03-02 10:00:00\t-60\t1.5\t2.5\tBar\tWine"
    like = HEADER + " "
    (folder / "a.txt").write_text(f"{HEADER}\n{one}\n{HEADER}\n{one}\n")
    (folder / "b.txt").write_text(f"{HEADER}\n{one}")
    (folder / "c.txt").write_text(HEADER)
    assert text_files.read_checkin_files(spark, str(folder)).count() == 3
    (folder / "d.txt").write_text(like)
    assert [r.line for r in text_files.drop_header(text_files.read_lines(spark, str(folder / "d.txt")), HEADER).collect()] == [like]


def test_fields_are_taken_as_they_are(spark, folder):
    lines = ['7\t1e-3\t "a\\t" \r', "\t\t", "-2147483648\tNaN\t'x' # ; , |", "+5\t-Infinity\té \x0b", "3\t123456789.12345679\t"]
    (folder / "a.txt").write_bytes("\n".join(lines).encode())
    rows = [tuple(r) for r in text_files.read_delimited(spark, str(folder), SCHEMA).collect()]
    assert rows[:2] == [(7, 0.001, ' "a\\t" \r'), (None, None, "")]
    assert rows[2][0] == -(2**31) and math.isnan(rows[2][1]) and rows[2][2] == "'x' # ; , |"
    assert rows[3:] == [(5, -math.inf, "é \x0b"), (3, 123456789.12345679, "")]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "line", ["x\t1\t", " 1\t1\t", "1 \t1\t", "2147483648\t1\t", "1.0\t1\t", "1\t1d\t", "1\t0x1p3\t", "1\t1,5\t", "1\tnull\t", "1\t1", "1\t1\t\t", ""]
)
def test_a_wrong_line_stops_every_action(spark, folder, line, ansi):
    (folder / "a.txt").write_text(f"1\t1\tgood\n{line}\n")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        table = text_files.read_delimited(spark, str(folder), SCHEMA)
        for action in (table.collect, table.count, table.select("s").collect):
            with pytest.raises(PySparkException, match="not (a|3) "):
                action()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_other_separators_are_not_patterns(spark, folder):
    (folder / "a.txt").write_text("1|2|a.b\n")
    assert [tuple(r) for r in text_files.read_delimited(spark, str(folder), SCHEMA, sep="|").collect()] == [(1, 2.0, "a.b")]


def test_jobs_run_on_imported_tables(spark, folder):
    raw, data = folder / "raw", str(folder / "tables")
    raw.mkdir()
    (raw / "checkins.txt").write_text(f"{HEADER}\n1\t2\t3\t2015-03-02 23:30:00\t60\t1.5\t2.5\tBar\t\n")
    (raw / "cities.txt").write_text("Example\t1\t2\tXX\tExampleland\tOther\n")
    (raw / "words.txt").write_text("good\n\n; comment\n")
    files = {"checkins": str(raw / "checkins.txt"), "cities": str(raw / "cities.txt"), "positive_words": str(raw / "words.txt")}
    import_text_files(spark, files, data)
    assert [str(r.local_time) for r in checkins.checkin_local_time(spark, data).collect()] == ["2015-03-03 00:30:00"]
    assert [r.word for r in spark.read.parquet(f"{data}/positive_words.parquet").collect()] == ["good", "", "; comment"]
    with pytest.raises(PySparkException, match="(?i)already exists"):
        import_text_files(spark, files, data)
    with pytest.raises(ValueError, match="no such table: venues"):
        import_text_files(spark, {"venues": ""}, data)
