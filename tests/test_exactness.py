"""Medians, row bands, written CSV files and clusters that must be exact at any size."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from cleanlens.operators import duplicates, normalize, profile, stats
from cleanlens.operators.components import connected_components
from cleanlens.plans import customer
from cleanlens.sources import sinks
from cleanlens.streaming import uploads


@pytest.mark.parametrize("values", [
    [1.0], [1.0, 2.0], [5.0] * 400 + [7.0] * 399, [5.0] * 300 + [7.0] * 300, [float(i * 37 % 1001) for i in range(1001)],
    [float(i) for i in range(1000)], [0.0] * 999 + [1.0],
])
def test_median_is_exact_with_a_tiny_bracket(spark, values):
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
    assert stats.exact_medians(df, [("v", F.col("v"))], accuracy=20, max_bracket=3) == {"v": statistics.median(values)}


def test_bands_hold_equal_numbers_of_rows(spark):
    df = spark.range(12_345).select((F.col("id") * 3).alias("row_id"), F.when(F.col("id") % 7 > 0, F.col("id")).alias("x"))
    got = {r["row_bucket"]: (r["rows"], r["missing"]) for r in profile.missingness_matrix(df).collect()}
    want: dict[int, list[int]] = {}
    for i in range(12_345):
        band = want.setdefault(i * 100 // 12_345, [0, 0])
        band[0] += 1
        band[1] += i % 7 == 0
    assert got == {k: tuple(v) for k, v in want.items()}


def test_written_csv_reads_back_the_same(spark, tmp_path):
    schema = "id long, text string, at timestamp_ntz, x double"
    rows = [(1, 'a "b", c', dt.datetime(2024, 1, 2, 3, 4, 5, 678901), 0.1), (2, "two\nlines", None, None), (3, "", None, 1e300),
            (4, None, dt.datetime(2024, 1, 2), -0.0), (5, "  spaces\t", None, 2.0), (6, '"', None, 3.0)]
    path, n = sinks.write_csv(spark.createDataFrame(rows, schema), str(tmp_path), "out")
    assert n == 6 and sorted(map(tuple, sinks.read_csv(spark, path, schema).collect())) == rows


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(150).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    edges = edges.union(spark.createDataFrame([(9001, 9000), (9001, 9002)], "src long, dst long"))
    got = connected_components(edges).groupBy("component").count().collect()
    assert sorted(map(tuple, got)) == [(0, 151), (9000, 3)]


def test_second_sixty_is_no_time(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:60",), ("2024-01-01 10:00:59",), ("2/30/2024",)], "t string")
    got = [r[0] for r in df.select(normalize.parse_date_text(F.col("t"))).collect()]
    assert got == [None, dt.datetime(2024, 1, 1, 10, 0, 59), None]


def test_exact_duplicates_of_an_empty_table(spark):
    got = duplicates.duplicates_exact(spark.createDataFrame([], "row_id long, CustomerID long, city string")).collect()
    assert [tuple(r) for r in got] == [(0, 0.0, "ALL")]


def test_scan_stopped_before_its_commit_loses_nothing(spark, tmp_path, monkeypatch):
    # Made-up notices; the scan of each file is left out, only the order of writes matters here.
    at = dt.datetime(2024, 1, 1)
    notices = spark.createDataFrame([(i, None, f"{i}.csv", at, at + dt.timedelta(hours=i)) for i in range(5)],
                                    "upload_id long, archive string, path string, uploaded_at timestamp_ntz, notified_at timestamp_ntz")
    lines = spark.createDataFrame([], "archive string, path string, line_no long, line string")
    empty = spark.createDataFrame([], uploads.RESULT_SCHEMA)
    monkeypatch.setattr(uploads, "scan_notices", lambda new, _: empty.unionByName(
        new.select("upload_id", "archive", "path", "uploaded_at"), allowMissingColumns=True))
    whole = uploads.incremental_scan(spark, notices, lines, str(tmp_path / "whole"), max_notices=2).collect()
    write = uploads._write_batch

    def stop(*args):
        write(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(uploads, "_write_batch", stop)
    with pytest.raises(KeyboardInterrupt):
        uploads.incremental_scan(spark, notices, lines, str(tmp_path / "stopped"), max_notices=2)
    monkeypatch.setattr(uploads, "_write_batch", write)
    again = uploads.incremental_scan(spark, notices, lines, str(tmp_path / "stopped"), max_notices=2).collect()
    assert sorted(whole) == sorted(again) and len(again) == 5


def test_customer_table_ready_for_analysis(spark, tmp_path):
    schema = ("row_id long, CustomerID long, CustomerIdentifier long, name string, city string, balance double, "
              "signup_date string, last_modified timestamp_ntz")
    day = dt.datetime(2024, 1, 1)
    rows = [(1, 10, 10, " Ann", "Rome", 1.0, "1/2/2024", day), (2, 11, 11, "Ann ", "Rome", 1.0, "2024-01-02", day),
            (3, 12, 12, "Bob", "N/A", float("nan"), "2/30/2024", day), (4, 13, 13, "Cy", "Oslo", 4.0, None, day)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "customer_records.parquet"))
    got = customer.clean_customer_table(spark, str(tmp_path), str(tmp_path / "out")).orderBy("row_id").collect()
    assert [(r["row_id"], r["name"], r["city"], r["balance"], r["signup_date"]) for r in got] == [
        (1, "Ann", "Rome", 1.0, dt.datetime(2024, 1, 2)), (3, "Bob", "Oslo", 2.5, None), (4, "Cy", "Oslo", 4.0, None)]
    steps = spark.read.parquet(str(tmp_path / "out" / "audit")).orderBy("step_no").collect()
    assert [(s["action"], s["rows_before"], s["rows_after"], s["filled"]) for s in steps] == [
        ("normalize_missing", 4, 4, None), ("parse_dates", 4, 4, None), ("prepare_data", 4, 3, None),
        ("impute_missing", 3, 3, 1), ("impute_missing", 3, 3, 1)]
