"""CSV records rebuilt from raw lines agree with Python's csv reader."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from cleanlens.sources import csv_lines as L
from cleanlens.operators.normalize import snake_case, unique_names

LINES_SCHEMA = "line_id bigint, archive string, path string, line_no bigint, line string"


def lines_df(spark, files: dict[tuple, str]):
    rows, k = [], 0
    for (archive, path), text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((k, archive, path, i, line))
            k += 1
    return spark.createDataFrame(rows, LINES_SCHEMA)


def python_records(text: str) -> list[list[str]]:
    body = text.lstrip("﻿").replace("\r\n", "\n")
    return [r for r in csv.reader(io.StringIO(body)) if r]


def test_quotes_multiline_and_blank_lines(spark):
    # Made-up upload: quoted commas, doubled quotes, a field spanning lines, CRLF, BOM and blank lines.
    text = '﻿id,note,amount\r\n1,"a, b",3\r\n\r\n2,"say ""hi""",4\r\n3,"two\nlines",5\r\n4,,\r\n'
    df = lines_df(spark, {(None, "up/a.csv"): text})
    got = L.parse_csv_files(df).orderBy("record_no").collect()
    want = python_records(text)
    assert [list(r["fields"]) for r in got] == want[1:]
    assert all(r["header_count"] == 3 for r in got)
    assert [r["first_line_no"] for r in got] == [2, 4, 5, 7]


def test_matches_python_reader_on_uploads(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "csv_lines.parquet"))
    got = L.parse_csv_files(lines).select("archive", "path", "record_no", "fields").collect()
    mine = {(r["archive"], r["path"], r["record_no"]): list(r["fields"]) for r in got}
    files: dict = {}
    for r in lines.filter(L.is_csv_path(F.col("path"))).orderBy("archive", "path", "line_no").collect():
        files.setdefault((r["archive"], r["path"]), []).append(r["line"])
    for (archive, path), ls in files.items():
        text = "\n".join(x[:-1] if x.endswith("\r") else x for x in ls)
        recs = python_records(text)
        for k, fields in enumerate(recs[1:], start=1):
            assert mine[(archive, path, k)] == fields, (path, k)


def test_unreadable_and_manifest_names(spark):
    files = {
        (None, "in/a.csv"): "x,y\n1,2\n",
        (None, "in/sub/a.CSV"): "x,y\n3,4\n",
        (None, "in/notes.txt"): "hello\n",
        (None, "in/wide.csv"): "x,y\n1,2,3\n",
        (None, "in/empty.csv"): "\n\n",
        ("z/arch.zip", "m/b.csv"): "p\n7\n",
    }
    df = lines_df(spark, files)
    bad = {(r["path"], r["reason"]) for r in L.unreadable_csv_files(df).collect()}
    assert bad == {("in/notes.txt", "not_csv"), ("in/wide.csv", "too_many_fields"), ("in/empty.csv", "no_header")}
    m = {r["source"]: r["version"] for r in L.manifest(df).collect()}
    assert m == {"in/a.csv": "a", "in/sub/a.CSV": "a_1", "z/arch.zip/m/b.csv": "b"}


@pytest.mark.parametrize("raw,std", [("CustomerID", "customerid"), ("Amount ($)", "amount"),
                                     ("Score (1-10)", "score_1_10"), ("Qty.1", "qty1"),
                                     ("Customer E-mail", "customer_e_mail")])
def test_snake_case(raw, std):
    assert snake_case(raw) == std
    assert snake_case(std) == std


def test_unique_names():
    assert unique_names(["a", "a", "a_1", "a"]) == ["a", "a_1", "a_1_1", "a_2"]


def test_only_a_quote_that_opens_a_field_quotes(spark):
    # Made-up upload: inches and other quotes inside unquoted fields, text after a closing quote, an open last field.
    text = 'item,n\n5" pipe,3\n6" pipe,4\n"a ""b"", c" d,5\nx"y"z,6\n"two\n5"" lines",7\nlast,"8\n\n9'
    got = L.parse_csv_files(lines_df(spark, {(None, "up/q.csv"): text})).orderBy("record_no").collect()
    want = [r for r in csv.reader(io.StringIO(text))]
    assert [list(r["fields"]) for r in got] == want[1:]


def test_very_wide_quoted_record(spark):
    header = ",".join(f"c{i}" for i in range(100_000))
    record = ",".join(f'"v, {i}"' for i in range(100_000))
    rec = L.records(lines_df(spark, {(None, "up/wide.csv"): f"{header}\n{record}"})).filter("rec_no = 2")
    row = rec.selectExpr("size(fields) n", "fields[99999] last").collect()[0]
    assert (row["n"], row["last"]) == (100_000, "v, 99999")


def test_quotes_of_a_line_are_looked_at_once(spark, capsys):
    lines = spark.createDataFrame([(None, "a.csv", 1, 'x,"y'), (None, "a.csv", 2, 'z"'), (None, "a.csv", 3, "1,2")],
                                  "archive string, path string, line_no long, line string")
    found = L.records(lines)
    assert sorted((r["rec_no"], r["fields"]) for r in found.collect()) == [(1, ["x", "y\nz"]), (2, ["1", "2"])]
    found.explain()
    assert "states(" not in capsys.readouterr().out
