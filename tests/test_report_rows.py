"""Rows of reports worked out by hand, on small tables and uploads made up for the test."""

from __future__ import annotations

import math

import pytest

from cleanlens.operators import clean, drift, normalize, profile, score
from cleanlens.plans import uploads

LINES_SCHEMA = "line_id bigint, archive string, path string, line_no bigint, line string"


@pytest.fixture(scope="module")
def uploaded(spark, tmp_path_factory):
    """Two versions of one dataset, and a file that no reader accepts."""
    folder = tmp_path_factory.mktemp("uploaded")
    files = {"in/shop_1.csv": "Order ID,Qty,Qty,City Name\n1,5,5,Oslo\n2,6,7,Lima\n2,6,7,", "in/shop_2.csv": "Order ID,Qty,Town\n1,x,Oslo\n3,y,Lima",
             "in/wide.csv": "a,a\n1,2,3"}
    rows = [(path, i, line) for path, text in files.items() for i, line in enumerate(text.split("\n"), 1)]
    spark.createDataFrame([(k, None, *r) for k, r in enumerate(rows)], LINES_SCHEMA).write.parquet(str(folder / "csv_lines.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def versions(spark):
    old = spark.createDataFrame([(1, "ann", "Oslo", 1), (2, "bob", "Lima", 2), (3, "eve", None, 3)], "row_id long, name string, town string, n int")
    new = spark.createDataFrame([(1, "ann", "Oslo", 1.5), (2, "bob", "Pune", 2.5)], "row_id long, name string, town_name string, n double")
    return old, new


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_schema_drift(versions):
    old, new = versions
    assert rows(drift.columns_added_removed(old, new)) == {("town_name", "added"), ("town", "removed")}
    assert rows(drift.column_type_changes(old, new)) == {("n", "int", "double")}
    assert rows(drift.columns_added_removed(old, old)) == rows(drift.column_type_changes(old, old)) == set()
    # One of two values is shared; the names match in 4 characters of 4 and 9.
    assert rows(drift.rename_suggestions(old, new)) == {("town", "town_name", round(0.6 * 1 / 2 + 0.4 * 8 / 13, 3))}


def test_risk_of_columns(spark):
    df = spark.createDataFrame([(1, "a", math.nan), (2, "a", 1.0), (3, None, 1.0)], "row_id long, s string, x double")
    assert rows(profile.column_risk_matrix(df)) == {("s", 33.33, 33.33), ("x", 33.33, 33.33)}


@pytest.mark.parametrize("binned", [False, True])
def test_density_values(spark, binned):
    values = [0.0, 1.0, 1.0, 4.0]
    df = spark.createDataFrame([(v,) for v in [*values, None, math.nan]], "x double")
    h = math.sqrt(sum((v - 1.5) ** 2 for v in values) / 3) * 4 ** -0.2
    got = profile.density_curve(df, binned=binned).orderBy("point_no").collect()
    assert len(got) == 200 and got[0]["x"] == pytest.approx(-3 * h) and got[-1]["x"] == pytest.approx(4 + 3 * h)
    for r in got:
        want = sum(math.exp(-(((r["x"] - v) / h) ** 2) / 2) for v in values) / (4 * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(want, abs=2e-3 if binned else 1e-12)


def test_summary_by_version(versions):
    got = {r["version"]: r for r in score.quality_summary({"old": versions[0], "new": versions[1]}).collect()}
    assert (got["old"]["total_rows"], got["old"]["total_columns"], got["old"]["overall_missing_score"]) == (3, 3, 88.89)
    # 0.4 x 88.89 + 20 + 15 + 15 + 10
    assert (got["old"]["data_health_score"], got["new"]["data_health_score"]) == (95.56, 100.0)


def test_lenient_cleaning(spark):
    df = spark.createDataFrame([(0, 1, 1, " ann ", None), (1, 2, 2, "ann", math.nan), (2, 3, 3, "Ann", None), (3, 4, 4, "None", 1.0), (4, 5, 5, "", 1.0)],
                               "row_id long, CustomerID long, CustomerIdentifier long, name string, x double")
    kept = clean.prepare_data(df, normalized=True)
    assert {(r["row_id"], r["name"]) for r in kept.collect()} == {(0, " ann "), (2, "Ann"), (3, "None")}
    assert clean.prepare_data(df).count() == 5


def test_numbers_in_text_columns(spark):
    df = spark.createDataFrame([(i, v, w, "x1") for i, (v, w) in enumerate([("1,000", "2"), ("5", "2.5"), ("-7", "x"), ("8", "3"), ("9", "4"), ("1", "5")])],
                               "row_id long, a string, b string, c string")
    got = normalize.coerce_numeric(df).orderBy("row_id")
    assert [t for _, t in got.dtypes] == ["bigint", "bigint", "double", "string"]
    assert [(r["a"], r["b"]) for r in got.collect()] == [(1000, 2.0), (5, 2.5), (-7, None), (8, 3.0), (9, 4.0), (1, 5.0)]


def test_names_in_uploaded_headers(spark, uploaded):
    assert rows(uploads.duplicate_column_names(spark, uploaded)) == {(None, "in/shop_1.csv", "Qty", 2, 2), (None, "in/wide.csv", "a", 2, 1)}
    assert rows(uploads.standardize_columns(spark, uploaded).filter("version = 'shop_1'")) == {
        ("shop_1", 0, "Order ID", "order_id"), ("shop_1", 1, "Qty", "qty"), ("shop_1", 2, "Qty.1", "qty1"), ("shop_1", 3, "City Name", "city_name")}


def test_history_grows_by_one_run(spark, uploaded, tmp_path):
    path = str(tmp_path / "history")
    first = rows(uploads.scan_history(spark, uploaded, path))
    both = uploads.scan_history(spark, uploaded, path)
    assert first < rows(both) and both.select("run_id").distinct().count() == 2
    got = {(r["version"], r["file_source"], r["rows"], r["cols"], r["missing_score"], r["duplicate_percent"]) for r in both.collect()}
    # Records 2 and 3 of the first file differ in the city alone.
    assert got == {("shop_1", "in/shop_1.csv", 3, 4, 91.67, 0.0), ("shop_2", "in/shop_2.csv", 2, 3, 100.0, 0.0)}
    health = rows(uploads.health_score(spark, uploaded))
    assert health == {(r["version"], r["health_score"]) for r in both.collect()}


def test_first_values_are_taken_without_ranking_all_rows(spark, capsys):
    rows = [(4, "D", 1.0), (1, None, float("nan")), (3, "B", 2.0), (2, "b", None), (5, "E", 3.0)]
    df = spark.createDataFrame(rows, "row_id long, name string, x double")
    found = drift.value_sample(df, ["name", "x"], "row_id", 2)
    assert sorted(map(tuple, found.collect())) == [("name", "b"), ("x", "1.0"), ("x", "2.0")]
    found.explain()
    assert "Window" not in capsys.readouterr().out


def test_blank_texts(spark):
    texts = [None, "", " \t\n", "\u00a0\u2003\x1f", " a ", "\n.\n"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "row_id long, name string")
    assert profile.profile_text(df).first()["blank_count"] == 3
