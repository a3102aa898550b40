"""Report bundles, cleaned files and stated column roles of uploaded CSV files."""

from __future__ import annotations

import csv
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from cleanlens.functions import rules
from cleanlens.operators import checks, duplicates, stats
from cleanlens.plans import uploads
from cleanlens.sources import sinks

# Made-up uploads: quotes, short records, a record over two lines, numbers in several spellings, and unreadable files.
ORDERS = 'CustomerID,CustomerIdentifier,n,x,mail to,note\n1,1,007,1.0,a@b.c,"a ""b"", c"\n2,2,7,1.00,a@b.c,"a ""b"", c"\n3,3,7,1.0,bad,NA\n4,4,7,1,bad\n5,5,8,NaN,,"two\nlines"\n'
FILES = {
    "in/orders.csv": ORDERS, "in/empty.csv": "a,b\n", "in/ids.csv": "CustomerID,CustomerIdentifier\n1,2\n1,2\n", "in/wide.csv": "a\n1,2\n", "in/notes.txt": "x\n",
    "in/twice.csv": "k,k,flag\n1,1,true\n1,1,True\n2,2,false\n",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("uploads"))
    lines = [(None, p, i + 1, t) for p, text in FILES.items() for i, t in enumerate(text.split("\n")[:-1])]
    rows = [(i, *x) for i, x in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, archive string, path string, line_no long, line string").write.parquet(f"{base}/csv_lines.parquet")
    files = [(i, p, bytearray(t.encode())) for i, (p, t) in enumerate(FILES.items())]
    spark.createDataFrame(files, "file_id long, path string, content binary").write.parquet(f"{base}/upload_files.parquet")
    return base


def written_rows(base, artifact):
    """All records of one written file, by a plain CSV reader; each part has the header."""
    out, header = [], None
    for part in sorted(glob.glob(f"{base}/artifact={artifact}/part=*/part-*")):
        with open(part, newline="", encoding="utf-8") as f:
            header, *rows = csv.reader(f)
        out += rows
    return header, out


def test_bundle_holds_every_report_with_rows(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(uploads.sinks, "PART_RECORDS", 2)
    manifest = {r.artifact: (r.version, r.rows) for r in uploads.report_bundle_per_upload_version(spark, folder, str(tmp_path)).collect()}
    base = f"{tmp_path}/versions"
    reports = {"missing": {"orders": 3}, "consistency": {}, "validity": {"orders": 6, "empty": 2, "ids": 2, "twice": 3},
               "uniqueness": {"orders": 6, "empty": 2, "ids": 2, "twice": 3}, "numeric_profile": {"orders": 4, "ids": 2, "twice": 2},
               "text_profile": {"orders": 2}, "duplicate_columns": {"orders": 1, "empty": 1, "twice": 1}}
    want = {f"{name}_{v}.csv": (v, n) for name, per in reports.items() for v, n in per.items()}
    want |= {f"{v}_cleaned.csv": (v, n) for v, n in {"orders": 5, "empty": 0, "ids": 2, "twice": 3}.items()}
    whole = {"quality_summary.csv": (None, 4), "health_scores.csv": (None, 4), "schema_diffs.json": (None, None), "transformation_log.csv": (None, None)}
    assert manifest == want | whole
    assert {os.path.basename(p).removeprefix("artifact=") for p in glob.glob(f"{base}/artifact=*")} == set(want)
    for artifact, (_, rows) in want.items():
        assert len(written_rows(base, artifact)[1]) == rows
    header, rows = written_rows(base, "orders_cleaned.csv")
    plain = list(csv.reader(ORDERS.splitlines(keepends=True)))
    assert header == plain[0] and rows == [r + [""] * (6 - len(r)) for r in plain[1:]]
    header, rows = written_rows(base, "numeric_profile_orders.csv")
    profile = {r[0]: dict(zip(header, r)) for r in rows}
    assert (profile["n"]["min"], profile["n"]["median"], profile["n"]["null_count"], profile["n"]["positive_count"]) == ("7.0", "7.0", "0", "5")
    assert (profile["x"]["mean"], profile["x"]["std"], profile["x"]["null_count"], profile["x"]["null_percent"]) == ("1.0", "0.0", "1", "20.0")
    assert written_rows(base, "duplicate_columns_twice.csv")[1] == [["k", "k.1"]]
    diffs = [json.loads(x) for p in glob.glob(f"{tmp_path}/schema_diffs.json/part-*") for x in open(p, encoding="utf-8")]
    assert {d["comparison_id"] for d in diffs} == {"empty_to_ids", "ids_to_orders", "orders_to_twice"}


def test_cleaned_files_keep_the_first_of_equal_records(spark, folder, tmp_path):
    got = uploads.clean_uploaded_files(spark, folder, str(tmp_path)).collect()
    found = {(r.path, r.record_no): r.fields for r in got}
    assert found == {
        ("in/orders.csv", 1): ["1", "007", "1.0", "a@b.c", 'a "b", c'], ("in/orders.csv", 3): ["3", "7", "1.0", "bad", None],
        ("in/orders.csv", 5): ["5", "8", None, None, "two\nlines"], ("in/ids.csv", 1): ["1"], ("in/ids.csv", 2): ["1"],
        ("in/twice.csv", 1): ["1", "1", "true"], ("in/twice.csv", 3): ["2", "2", "false"]}
    removed = {r.path: (r.removed_rows_count, r.removed_rows_percent) for r in spark.read.parquet(f"{tmp_path}/removed_records").collect()}
    assert removed == {"in/orders.csv": (2, 40.0), "in/ids.csv": (0, 0.0), "in/twice.csv": (1, 33.33), "in/empty.csv": (0, 0.0)}
    texts = {a: written_rows(f"{tmp_path}/cleaned", f"{a}_cleaned.csv") for a in ("orders", "ids", "twice", "empty")}
    assert texts["empty"] == (["a", "b"], []) and texts["orders"][0] == ["CustomerID", "n", "x", "mail to", "note"]
    # Cleaning what was written removes nothing more.
    files = []
    for i, (name, (header, rows)) in enumerate(texts.items()):
        quoted = "\n".join(",".join('"' + x.replace('"', '""') + '"' if x else "" for x in r) for r in [header, *rows]) + "\n"
        files.append((i, f"{name}.csv", bytearray(quoted.encode())))
    spark.createDataFrame(files, "file_id long, path string, content binary").write.parquet(f"{tmp_path}/again/upload_files.parquet")
    assert uploads.clean_uploaded_files(spark, f"{tmp_path}/again", f"{tmp_path}/out").count() == len(got)


def test_stated_roles_replace_the_guess(spark, folder, tmp_path):
    roles = rules.Roles(email=("mail to", "absent"), phone=(), id=("n",))
    scores = {r.version: r for r in uploads.scan_with_column_roles(spark, folder, roles, str(tmp_path)).collect()}
    guessed = {r.version: r for r in uploads.scan_with_column_roles(spark, folder, rules.GUESSED, f"{tmp_path}/guessed").collect()}
    assert (scores["orders"].consistency_score, guessed["orders"].consistency_score) == (95.0, 100.0)
    assert scores["orders"].validity_score == 90.0 and scores["ids"].duplicate_rows_percent == 100.0
    for name in ("total_rows", "total_columns", "completeness_score", "uniqueness_score"):
        assert all(scores[v][name] == guessed[v][name] for v in scores)


def test_single_checks_take_roles(spark):
    table = spark.createDataFrame([(1, "x@y.z", "a"), (1, "bad", "a")], "ref long, contact string, email string")
    roles = rules.Roles(email=("contact",), phone=(), id=("ref", "contact"))
    assert [tuple(r) for r in checks.email_format(table, roles=roles).collect()] == [("contact", "email_format", 1)]
    assert {r.column: r.invalid_count for r in checks.validity_by_column(table, roles=roles).collect()} == {"ref": 0, "contact": 1, "email": 0}
    assert duplicates.duplicates_exact(table, roles=roles).first()[0] == 2 and duplicates.duplicates_exact(table).first()[0] == 0


def test_tiny_doubles_are_told_apart(spark):
    table = spark.createDataFrame([(1e-12, 2e-12, 1e-12), (0.5, 0.5, 0.5)], "a double, b double, c double")
    assert [tuple(r) for r in duplicates.duplicate_column_values(table).collect()] == [("a", "c")]


def test_medians_by_group(spark):
    groups = {"a": [3.0], "b": [1.0, 2.0], "c": [5.0, 5.0, 5.0, 9.0], "d": [float(i * 7919 % 10_007) for i in range(10_007)], "e": [0.0, -1.0, 4.0]}
    table = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    got = dict(map(tuple, stats.grouped_medians(table, ["g"], "v", accuracy=100).collect()))
    assert got == {"a": 3.0, "b": 1.5, "c": 5.0, "d": 5003.0, "e": 0.0}


def test_many_files_are_written_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "TASK_PARTS", 2)
    files = spark.range(40).selectExpr("concat(id, '.csv') artifact", "array('x') fields", "1L records")
    body = files.selectExpr("artifact", "0 part", "1L place", "array('7') fields")
    sinks.write_csv_files(files, body, str(tmp_path / "out"))
    written = glob.glob(str(tmp_path / "out" / "artifact=*" / "part=0" / "part-*"))
    assert len(written) == 40 and {open(f).read() for f in written} == {"x\n7\n"}
    assert len({os.path.basename(f).split("-")[1] for f in written}) > 10


def test_columns_that_differ_early_are_not_read_to_the_end(spark):
    rows = spark.range(0, 5000, 1, 5)
    late = F.when(F.col("id") < 4000, F.lit("x")).otherwise(F.raise_error(F.lit("read to the end")).cast("string"))
    table = rows.select(F.col("id").alias("row_id"), F.col("id").alias("a"), F.col("id").cast("string").alias("b"),
                        F.when(F.col("id") != 4500, F.col("id")).alias("c"), late.alias("d"))
    assert [tuple(r) for r in duplicates.duplicate_column_values(table).collect()] == [("a", "b")]
