"""Stream jobs equal their batch counterparts and resume without repeats."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from cleanlens.operators import clean
from cleanlens.plans import streams
from cleanlens.streaming import uploads


def test_stream_dedup_equals_batch_and_resumes(spark, sf001):
    base = tempfile.mkdtemp(prefix="dedup-")
    first = {r["row_id"] for r in streams.streaming_record_dedup(spark, sf001, base).collect()}
    again = [r["row_id"] for r in streams.streaming_record_dedup(spark, sf001, base).collect()]
    batch = {r["row_id"] for r in clean.drop_duplicates(spark.read.parquet(os.path.join(sf001, "customer_records.parquet"))).collect()}
    assert first == batch
    assert len(again) == len(set(again)) == len(batch)


def test_lowest_row_stays_when_it_arrives_last(spark, tmp_path):
    rows = [[(5, "a", float("nan")), (6, "b", None)], [(2, "a", float("nan")), (7, "b", None)], [(3, "a", float("nan")), (1, "c", 0.0)]]
    for part in rows:
        spark.createDataFrame(part, "row_id long, name string, x double").coalesce(1).write.mode("append").parquet(str(tmp_path / "customer_records.parquet"))
    got = streams.streaming_record_dedup(spark, str(tmp_path), str(tmp_path / "state")).collect()
    assert sorted((r["row_id"], r["name"]) for r in got) == [(1, "c"), (2, "a"), (6, "b")]


def made_up_customers(spark, folder, parts):
    """A file for each part, of made-up customers."""
    for part in parts:
        spark.createDataFrame(part, "row_id long, name string, x double, last_modified timestamp_ntz").coalesce(1).write.mode("append").parquet(str(folder / "customer_records.parquet"))


def test_rows_of_later_runs_meet_those_of_earlier_ones(spark, tmp_path):
    t = dt.datetime(2024, 1, 1)
    made_up_customers(spark, tmp_path, [[(5, "a", -0.0, t), (6, "b", None, t)], [(7, "a", 0.0, t), (8, "c", float("nan"), t)]])
    run = lambda: sorted(r["row_id"] for r in streams.streaming_record_dedup(spark, str(tmp_path), str(tmp_path / "state")).collect())
    assert run() == [5, 6, 8]
    made_up_customers(spark, tmp_path, [[(2, "a", 0.0, t), (9, "b", None, t)]])
    assert run() == [2, 6, 8]
    batches = [spark.read.parquet(str(tmp_path / "state" / "out" / f"batch_id={k}")).count() for k in range(2)]
    assert batches == [3, 1]


def test_waiting_rows_are_counted_in_one_batch(spark, tmp_path):
    t = dt.datetime(2024, 1, 1)
    made_up_customers(spark, tmp_path, [[(k, "a", 1.0, t)] for k in range(4)])
    got = streams.streaming_quality_windows(spark, str(tmp_path), str(tmp_path / "state")).collect()
    assert [(r["day"], r["rows"], r["completeness"]) for r in got] == [(t.date(), 4, 100.0)]
    assert [f for f in os.listdir(tmp_path / "state" / "checkpoint" / "commits") if f.isdigit()] == ["0"]


def test_health_trend_follows_the_time_of_upload(spark, tmp_path):
    t = lambda day: dt.datetime(2024, 1, day)
    notices = [(1, None, "shop_1.csv", t(3), t(4)), (2, None, "shop_2.csv", t(1), t(9)), (3, None, "gone_1.csv", t(2), t(2)), (4, None, "other.csv", t(1), t(1))]
    files = {"shop_1.csv": ["x", "1", "2"], "shop_2.csv": ["x,y", "1", "2"], "other.csv": ["x", "1"]}
    lines = [(k, None, path, k + 1, line) for path, text in files.items() for k, line in enumerate(text)]
    spark.createDataFrame(notices, "upload_id long, archive string, path string, uploaded_at timestamp_ntz, notified_at timestamp_ntz").write.parquet(str(tmp_path / "uploads.parquet"))
    spark.createDataFrame(lines, "line_id long, archive string, path string, line_no long, line string").write.parquet(str(tmp_path / "csv_lines.parquet"))
    got = {r["upload_id"]: (r["dataset"], r["health_score"], r["previous_health_score"], r["health_change"]) for r in streams.dataset_health_trend(spark, str(tmp_path)).collect()}
    assert got == {1: ("shop", 100.0, 80.0, 20.0), 2: ("shop", 80.0, None, None), 4: ("other", 100.0, None, None)}


def test_quality_windows_cover_all_rows(spark, sf001):
    out = streams.streaming_quality_windows(spark, sf001, tempfile.mkdtemp(prefix="daily-"))
    total = out.agg({"rows": "sum"}).collect()[0][0]
    assert total == spark.read.parquet(os.path.join(sf001, "customer_records.parquet")).count()


def test_incremental_scan_survives_restarts(spark, sf001):
    from cleanlens.sources.tables import read_table
    from cleanlens.streaming import uploads as U

    uploads = read_table(spark, sf001, "uploads")
    lines = read_table(spark, sf001, "csv_lines")
    state = tempfile.mkdtemp(prefix="incr-")
    U.incremental_scan(spark, uploads, lines, state, max_notices=6, max_runs=1)
    resumed = U.incremental_scan(spark, uploads, lines, state, max_notices=6)
    whole = U.incremental_scan(spark, uploads, lines, tempfile.mkdtemp(prefix="incr-"))
    a = sorted(tuple(r) for r in resumed.collect())
    b = sorted(tuple(r) for r in whole.collect())
    assert a == b
    ids = [r[0] for r in a]
    assert len(ids) == len(set(ids)) == uploads.select("upload_id").distinct().count()


def few_uploads(spark, folder):
    """Three notices in a file each, and the lines of their files."""
    t = dt.datetime(2024, 1, 1)
    for k in range(3):
        notice = [(k, None, f"a_{k}.csv", t, t + dt.timedelta(hours=k))]
        spark.createDataFrame(notice, "upload_id long, archive string, path string, uploaded_at timestamp_ntz, notified_at timestamp_ntz").coalesce(1).write.mode("append").parquet(str(folder / "uploads.parquet"))
    lines = [(2 * k + n, None, f"a_{k}.csv", n + 1, text) for k in range(3) for n, text in enumerate(("x", "1"))]
    spark.createDataFrame(lines, "line_id long, archive string, path string, line_no long, line string").write.parquet(str(folder / "csv_lines.parquet"))


def counted_scans(monkeypatch):
    scan, calls = uploads.scan_notices, []
    monkeypatch.setattr(uploads, "scan_notices", lambda *args: calls.append(1) or scan(*args))
    return calls


def test_lines_are_read_once_for_all_runs(spark, tmp_path, monkeypatch):
    few_uploads(spark, tmp_path)
    calls = counted_scans(monkeypatch)
    got = streams.incremental_upload_scan(spark, str(tmp_path), str(tmp_path / "state"), max_notices=1).collect()
    assert sorted((r["upload_id"], r["status"], r["total_rows"]) for r in got) == [(k, "scanned", 1) for k in range(3)]
    assert spark.read.parquet(str(tmp_path / "state" / "commits")).count() == 3 and len(calls) == 1


def test_results_of_all_waiting_runs_are_written_at_once(spark, tmp_path, monkeypatch):
    few_uploads(spark, tmp_path)
    write, batches = uploads._write_batch, []
    monkeypatch.setattr(uploads, "_write_batch", lambda df, folder, batch: batches.append(batch) or write(df, folder, batch))
    run = lambda: streams.incremental_upload_scan(spark, str(tmp_path), str(tmp_path / "state"), max_notices=1).count()
    assert run() == run() == 3 and batches == [0]
    few = spark.read.parquet(str(tmp_path / "uploads.parquet")).selectExpr("upload_id + 3 upload_id", "archive", "path", "uploaded_at", "notified_at + interval 1 day notified_at")
    few.write.mode("append").parquet(str(tmp_path / "uploads.parquet"))
    assert run() == 6 and batches == [0, 3]
    ends = spark.read.parquet(str(tmp_path / "state" / "commits")).orderBy("run").collect()
    assert [(r["run"], r["upload_id"]) for r in ends] == [(k, k) for k in range(6)]


def test_waiting_notices_are_scanned_in_one_batch(spark, tmp_path, monkeypatch):
    few_uploads(spark, tmp_path)
    calls = counted_scans(monkeypatch)
    got = streams.streaming_upload_scan(spark, str(tmp_path), str(tmp_path / "state")).collect()
    assert sorted((r["upload_id"], r["status"], r["total_rows"]) for r in got) == [(k, "scanned", 1) for k in range(3)]
    assert len(calls) == 1
