"""Readers on small files and pages made up for these tests."""

from __future__ import annotations

import datetime as dt
import time

from pyrocast.functions.columns import date_from_parts, parse_time
from pyrocast.session import work_path
from pyrocast.sources.delimited import read_delimited
from pyrocast.sources.fire_exports import import_fire_exports


def _page(rows: str) -> str:
    return f"<table></table><table></table><table><tr><td>Header</td></tr>{rows}</table>"


def test_unreadable_files_and_long_lines_are_listed(spark, tmp_path):
    (tmp_path / "good.csv").write_text("a;b\n1;2\n3;4;5\n6\n")
    # Made-up damaged bytes: 0xFF never occurs in UTF-8.
    (tmp_path / "damaged.csv").write_bytes(b"a;b\n\xff\xfe;9\n")
    scan = read_delimited(spark, str(tmp_path), ["a", "b"])
    assert sorted(tuple(r) for r in scan.rows.select("a", "b").collect()) == [("1", "2"), ("6", None)]
    out = work_path(spark, "side_tables")
    scan.write_side_tables(out)
    assert [r.file.rsplit("/", 1)[1] for r in spark.read.parquet(f"{out}/skipped_files").collect()] == ["damaged.csv"]
    assert [r.value for r in spark.read.parquet(f"{out}/long_lines").collect()] == ["3;4;5"]


def test_lines_beyond_the_first_split(spark, tmp_path):
    """A header repeated among the data is data, wherever the file is cut."""
    body = [f"{i};{i * 2}" for i in range(3000)]
    (tmp_path / "a b+c.csv").write_text("\n".join(["note;1;2", "x;y", *body, "x;y"]) + "\n")
    (tmp_path / "other.csv").write_text("a note\ny;x\n1;2\n")
    (tmp_path / "short.csv").write_text("only a note\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = [(r["x"], r["y"]) for r in read_delimited(spark, str(tmp_path), ["x", "y"], skip_lines=1).rows.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(rows) == sorted([*[tuple(b.split(";")) for b in body], ("x", "y"), ("2", "1")])


def test_data_lines_are_not_shuffled(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a;b\n1;2\n")
    plan = read_delimited(spark, str(tmp_path), ["a"]).rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_a_very_wide_line_is_split_in_one_pass(spark, tmp_path):
    names = [f"c{i}" for i in range(150_000)]
    (tmp_path / "wide.csv").write_text(";".join(names) + "\n" + ";".join(n[1:] for n in names) + "\n")
    rows = read_delimited(spark, str(tmp_path), ["c1", "c149999"]).rows
    began = time.monotonic()
    assert [(r["c1"], r["c149999"]) for r in rows.collect()] == [("1", "149999")]
    # Looking ahead from every delimiter to the end of the line would take far longer.
    assert time.monotonic() - began < 20


def test_dates_in_any_notation(spark):
    texts = ["2015-07-04 13:05:09", "04/07/2015 13:05:09", "2015-02-31 00:00:00", "31/02/2015 10:00:00", "2016-02-29 23:59:59", "", None, "soon",
             "2015-03-29 02:30:00", "13/13/2015 00:00:00"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(parse_time("t")).collect()]
    noon = dt.datetime(2015, 7, 4, 13, 5, 9)
    assert got == [noon, noon, None, None, dt.datetime(2016, 2, 29, 23, 59, 59), None, None, None, dt.datetime(2015, 3, 29, 2, 30), None]
    parts = spark.createDataFrame([("2012", "2", "29"), ("2013", "2", "29"), ("2013", "", "1"), (None, "1", "1"), ("2013", "x", "1")], "y string, m string, d string")
    assert [r[0] for r in parts.select(date_from_parts("y", "m", "d")).collect()] == [dt.date(2012, 2, 29), None, None, None, None]


def test_fire_exports_set_impossible_dates_aside(spark, tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / "new").mkdir()
    (tmp_path / "old" / "f.csv").write_text("n\n" * 6 + "year;month;day;fire_id;site_name;region\n2010;2;31;1;\"A;\"\"b\";6\n2010;2;28;2; c ;2A\n;;;3;;\n")
    (tmp_path / "new" / "f.csv").write_text("n\n" * 3 + "alert;fire_id;burned_m2\n31/02/2020 10:00:00;4;1,5\n2020-01-02 03:04:05;5;\n")
    out = work_path(spark, "exports")
    rows = import_fire_exports(spark, str(tmp_path / "old"), str(tmp_path / "new"), out).orderBy("fire_id").collect()
    assert [(r.fire_id, r.site_name, r.region, r.date, r.alert_at, r.burned_m2) for r in rows] == [
        (1, 'A;"b', "6", None, None, None), (2, " c ", "2A", dt.date(2010, 2, 28), None, None), (3, None, None, None, None, None),
        (4, None, None, None, None, 1.5), (5, None, None, dt.date(2020, 1, 2), dt.datetime(2020, 1, 2, 3, 4, 5), None)]
    aside = spark.read.parquet(f"{out}/impossible_dates").collect()
    assert sorted(map(tuple, aside)) == [(1, "2010-2-31"), (4, "31/02/2020 10:00:00")]
