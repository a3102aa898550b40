"""Running columns, records compared and merged by key, datasets combined and databases scanned, on rows made up for the test."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from cleanlens.operators import merge, normalize, running
from cleanlens.plans import database, datasets
from cleanlens.sources import csv_lines as L

LINES_SCHEMA = "line_id bigint, archive string, path string, line_no bigint, line string"


def write_lines(spark, folder, files):
    rows = [(archive, path, i, line) for (archive, path), text in files.items() for i, line in enumerate(text.split("\n"), 1)]
    df = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], LINES_SCHEMA)
    df.write.parquet(f"{folder}/csv_lines.parquet")
    return df


def test_running_columns_equal_one_pass(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, 1, 2, 3]), rng.choice([None, 5, -2]), rng.choice([None, None, None, 0.5, 9.0])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, day int, n long, v double")
    want, total, last = {}, 0, None
    for i, day, n, v in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0])):
        total += n or 0
        want[i] = (total, last)
        last = last if v is None else v
    for shape in (df, df.repartition(13, "v")):
        got = running.running_columns(shape, ("day", "id"), {"total": F.col("n")}, {"before": F.col("v")})
        assert got.columns == ["id", "day", "n", "v", "total", "before"]
        assert {r["id"]: (r["total"], r["before"]) for r in got.collect()} == want
    assert running.running_columns(df.limit(0), ("id",), {"total": F.col("n")}).count() == 0


def test_numbers_in_shortest_form(spark):
    pairs = {"+007.50": "7.5", "0": "0", "-0.00": "0", "100": "100", "1.0": "1", "-012": "-12", "0.05": "0.05", "9" * 40 + ".10": "9" * 40 + ".1"}
    df = spark.createDataFrame([(k, v) for k, v in pairs.items()], "given string, short string")
    assert df.filter(merge.plain_number(F.col("given")) != F.col("short")).count() == 0


def test_record_changes(spark):
    schema = "k int, row_id int, name string, x double"
    old = spark.createDataFrame([(1, 5, "later", 1.0), (1, 2, "a", 1.0), (2, 3, "b", math.nan), (3, 4, "c", 0.0), (None, 1, "z", 1.0)], schema)
    new = spark.createDataFrame([(1, 1, "A", 2.5), (2, 2, "b", None), (4, 3, None, None), (None, 4, "y", 1.0)], schema)
    got = {r["k"]: (r["change"], r["changed_cells"] and [tuple(c) for c in r["changed_cells"]], r["old_row_id"], r["new_row_id"])
           for r in merge.record_changes(old, new, "k", "row_id", ("name", "x")).collect()}
    assert got == {1: ("changed", [("name", "a", "A"), ("x", "1.0", "2.5")], 2, 1), 3: ("removed", None, 4, None), 4: ("added", None, None, 3)}


def test_missing_values_never_replace_known_ones(spark):
    rows = spark.createDataFrame([(1, 1, "a", 1.0), (1, 3, None, math.nan), (1, 2, "", None), (2, 1, None, None), (None, 9, "x", 2.0)], "k int, t int, s string, x double")
    got = {tuple(r) for r in merge.latest_values(rows, "k", ("t",), ("s", "x", "t")).collect()}
    assert got == {(1, "", 1.0, 3), (2, None, None, 1)}


def test_datasets_with_changing_columns(spark, tmp_path):
    write_lines(spark, tmp_path, {
        (None, "in/people_01.csv"): "Full Name,Mobile\nAda,1\nBob,NA",
        (None, "in/people_01_again.csv"): "Mobile,Full Name\n1,Ada",
        ("old.zip", "people_02.csv"): "name,Full Name,City\nAda,x,\nNA,NA,NA\nAda,x,Oslo",
        (None, "in/solo.csv"): "a"})
    got = datasets.combine_dataset_uploads(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    rows = {(r["dataset"], r["version"], r["record_no"]): {c["column"]: c["value"] for c in r["cells"]} for r in got.collect()}
    assert rows == {
        ("people", "people_01", 1): {"name": "Ada", "phone": "1"}, ("people", "people_01", 2): {"name": "Bob"},
        ("people", "people_02", 1): {"full_name": "x", "name": "Ada"}, ("people", "people_02", 2): {},
        ("people", "people_02", 3): {"city": "Oslo", "full_name": "x", "name": "Ada"}}
    text = spark.read.text(str(tmp_path / "out" / "datasets"))
    written = [r["value"] for r in text.filter("artifact = 'people.csv'").collect()]
    assert written == ["city,full_name,name,phone", ",,Ada,1", ",,Bob,", ",x,Ada,", ",,,", "Oslo,x,Ada,"]
    assert [r["value"] for r in text.filter("artifact = 'solo.csv'").collect()] == ["a"]


def test_versions_of_equal_names(spark, tmp_path):
    files = {(None, f"{folder}/{name}"): "x\n1" for folder, name in (("a", "data.csv"), ("b", "data_1.csv"), ("c", "Data.csv"), ("d", "data_1.csv"), ("e", "other.csv"), ("f", "data.v2.csv"))}
    found = L.manifest(write_lines(spark, tmp_path, files))
    assert [(r["seq"], r["version"]) for r in found.orderBy("seq").collect()] == [
        (1, "data"), (2, "data_1"), (3, "data_2"), (4, "data_1_1"), (5, "other"), (6, "datav2")]
    assert normalize.unique_names(["data"] * 100_000)[-1] == "data_99999"


def test_database_scan_goes_on_after_a_failing_table(spark, tmp_path):
    tables = {
        "lists": lambda: spark.createDataFrame([(1, [1, 2], ""), (1, [1, 2], ""), (2, [], None), (3, None, "x")], "k int, items array<int>, note string"),
        "none": lambda: spark.createDataFrame([], "a int, b string"), "gone": lambda: spark.read.parquet(str(tmp_path / "gone"))}
    found = {r["version"]: r.asDict() for r in database.scan_tables(spark, tables, str(tmp_path / "out")).collect()}
    assert set(found) == {"lists", "none"}
    # 2 of 12 cells are missing; k has 3 values in 4 rows, the others 2; 2 of 4 rows are equal.
    assert found["lists"] == {"version": "lists", "total_rows": 4, "total_columns": 3, "overall_missing_score": 83.33, "duplicate_rows_percent": 50.0,
                              "data_health_score": 79.58, "completeness_score": 83.33, "validity_score": 100.0, "uniqueness_score": 58.33, "consistency_score": 100.0}
    assert (found["none"]["uniqueness_score"], found["none"]["completeness_score"], found["none"]["duplicate_rows_percent"]) == (0.0, 100.0, 0.0)
    assert [r["version"] for r in spark.read.parquet(str(tmp_path / "out" / "errors")).collect()] == ["gone"]
    assert spark.read.parquet(str(tmp_path / "out" / "scan_history")).count() == 2
