"""Jobs that bring both customer exports together although their columns differ.

``customer_snapshot`` calls the e-mail ``email_address`` and holds ages as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanlens.functions.exprs import strip_ws
from cleanlens.operators import merge
from cleanlens.operators.normalize import looks_numeric, numeric_text
from cleanlens.plans.customer import ORDER, RECORDS, SNAPSHOT, records, snapshot
from cleanlens.session import run_dir, written
from cleanlens.sources import sinks

KEY = "CustomerID"
COMPARED = ("name", "email", "city", "age", "balance", "signup_date", "segment")
MERGED = ("name", "email", "phone", "alt_mobile", "city", "age", "balance", "orders_count", "signup_date", "segment", "tier", "paid", "notes")


def age_text(age: Column) -> Column:
    """The number that a typed-in age holds, as text, or null."""
    typed = strip_ws(age)
    return F.when(looks_numeric(typed), numeric_text(typed))


def customer_changes(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Customers added, removed or changed from the first export to the later one, with the names of the changed columns.

    The changed cells, with their old and new values, are written below ``out_dir`` as table ``changed_cells``.
    """
    old = records(spark, tables_dir).withColumn("age", merge.plain_number(F.col("age").cast("string")))
    new = snapshot(spark, tables_dir).withColumnRenamed("email_address", "email").withColumn("age", merge.plain_number(age_text(F.col("age"))))
    found = written(merge.record_changes(old, new, KEY, ORDER, COMPARED), "customer_changes")
    cells = found.select(KEY, F.inline("changed_cells"))
    sinks.write_parquet(cells, out_dir or run_dir(spark, "customer_changes"), "changed_cells")
    return found.select(KEY, "change", F.col("changed_cells.column").alias("changed_columns"), "old_row_id", "new_row_id")


def merge_customer_exports(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """One up-to-date record for each customer of either export, written as table ``merged``.

    Each column has its latest known value; at equal times the later export wins. Rows without a
    CustomerID go to table ``quarantine`` with the name of their export.
    """
    out_dir = out_dir or run_dir(spark, "merge_customer_exports")
    old = records(spark, tables_dir).withColumnRenamed("last_modified", "last_changed").withColumns({"export": F.lit(RECORDS), "age": F.col("age").cast("string")})
    new = snapshot(spark, tables_dir).withColumnsRenamed({"updated_at": "last_changed", "email_address": "email"}).withColumn("export", F.lit(SNAPSHOT))
    rows = old.unionByName(new, allowMissingColumns=True)
    sinks.write_parquet(rows.filter(F.col(KEY).isNull()), out_dir, "quarantine")
    typed = rows.withColumns({"age": age_text(F.col("age")).cast("double"), "later": F.col("export") == SNAPSHOT})
    merged = merge.latest_values(typed, KEY, ("last_changed", "later", ORDER), (*MERGED, "last_changed"))
    return spark.read.parquet(sinks.write_parquet(merged, out_dir, "merged"))
