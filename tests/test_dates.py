"""Date columns are found by name and their text is read month first."""

from __future__ import annotations

import datetime as dt

from cleanlens.operators import normalize
from cleanlens.plans import customer


def test_date_columns_are_text_columns_named_like_dates(spark):
    df = spark.createDataFrame([], "row_id bigint, signup_DATE string, Timestamped string, city string, date_no int")
    assert normalize.date_columns(df) == ["signup_DATE", "Timestamped"]


def test_parse_dates_keeps_every_row_of_an_export(spark, tmp_path):
    texts = [" 2/29/2024 ", "2/30/2024", "31/12/2023", "2024-03-05 07:08:09", "1/2/2023 4:05", "n/a", None]
    spark.createDataFrame(list(enumerate(texts)), "row_id bigint, signup_date string").write.parquet(
        str(tmp_path / "customer_records.parquet"))
    got = customer.parse_dates(spark, str(tmp_path)).orderBy("row_id")
    assert got.columns == ["row_id", "signup_date", "signup_ts"]
    assert [r["signup_date"] for r in got.collect()] == texts
    assert [r["signup_ts"] for r in got.collect()] == [
        dt.datetime(2024, 2, 29), None, None, dt.datetime(2024, 3, 5, 7, 8, 9), dt.datetime(2023, 1, 2, 4, 5), None, None]
