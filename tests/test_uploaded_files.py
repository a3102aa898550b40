"""Files and archives read into lines, and scores of cleaned versions, on small files made up for the test."""

from __future__ import annotations

import io
import zipfile

from cleanlens.plans import uploads


def archive(members: list[tuple[str, bytes]]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, content in members:
            z.writestr(name, content)
    return out.getvalue()


def damaged(content: bytes) -> bytes:
    """A stored member with one byte changed, so that its checksum fails."""
    return content.replace(b"fragile", b"fragilE", 1)


def lines_of(df):
    return sorted(((r["archive"], r["path"], r["line_no"], r["line"]) for r in df.collect()), key=str)


def test_scores_after_cleaning(spark, tmp_path):
    text = ["Order Date,Customer E-mail,Qty", '1/2/2024,a@b.co,"1,000"', "2024-01-02 00:00:00, - ,5"]
    rows = [(i, None, "orders.csv", i + 1, line) for i, line in enumerate(text)]
    spark.createDataFrame(rows, "line_id long, archive string, path string, line_no long, line string").write.parquet(str(tmp_path / "csv_lines.parquet"))
    got = uploads.preprocess_then_scan(spark, str(tmp_path)).first().asDict()
    assert got == {"version": "orders", "total_rows": 2, "total_columns": 3, "overall_missing_score": 83.33, "duplicate_rows_percent": 0.0,
                   "data_health_score": 93.33, "completeness_score": 83.33, "validity_score": 100.0, "uniqueness_score": 100.0, "consistency_score": 100.0}
