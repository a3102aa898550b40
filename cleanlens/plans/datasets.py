"""All uploads of a dataset as one table, although its columns changed from one file to the next."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanlens.functions.rules import CSV_NULL_TOKENS
from cleanlens.operators.running import running_columns
from cleanlens.plans.uploads import lines, standardized_names
from cleanlens.session import run_dir, written
from cleanlens.sources import csv_lines as L
from cleanlens.sources import sinks

#: Today's names of columns that earlier or other uploads call differently, all in standard form.
RENAMED = {
    "customer_e_mail": "customer_email", "email_address": "email", "customer_id": "customerid",
    "full_name": "name", "mobile": "phone", "score_1_10": "score",
}


def renamed(names: Column, renames: Mapping[str, str]) -> Column:
    """A header with ``renames`` applied, but for new names that it has already; of two columns with one new name the first gets it."""
    if not renames:
        return names
    new_name = F.create_map(*[F.lit(x) for pair in renames.items() for x in pair])
    wanted = F.transform(names, lambda n: F.try_element_at(new_name, n))
    free = lambda n, i: ~F.array_contains(names, F.get(wanted, i)) & (F.array_position(wanted, F.get(wanted, i)) == i + 1)
    return F.transform(names, lambda n, i: F.when(free(n, i), F.get(wanted, i)).otherwise(n))


def combined_records(files: DataFrame, rec: DataFrame) -> DataFrame:
    """``dataset, seq, record_no, cells`` of the first of each group of a dataset's records with equal cells.

    ``files`` has ``fk, dataset, seq, names``; cells are the non-null ones by column name, so that the order of columns doesn't matter.
    """
    cell = lambda n, i: F.struct(n.alias("column"), F.get("fields", i).alias("value"))
    known = F.filter(F.transform("names", cell), lambda c: c["value"].isNotNull() & ~c["value"].isin(list(CSV_NULL_TOKENS)))
    # File and record number in one number, whose least value Spark finds by hashing instead of sorting all cells.
    place = F.expr("cast(seq as decimal(18,0)) * 10000000000000000000 + (rec_no - 1)").cast("decimal(38,0)")
    body = rec.filter("rec_no > 1").join(files, "fk").select("dataset", F.array_sort(known).alias("cells"), place.alias("place"))
    first = body.groupBy("dataset", "cells").agg(F.min("place").alias("place"))
    return first.select("dataset", F.expr("place div 10000000000000000000").cast("int").alias("seq"),
                        F.expr("place % 10000000000000000000").cast("long").alias("record_no"), "cells")


def write_datasets(combined: DataFrame, files: DataFrame, out_dir: str) -> None:
    """Write each dataset as one CSV file with all its columns, null where a file lacks one; all go out in one job."""
    artifact = F.concat("dataset", F.lit(".csv")).alias("artifact")
    headers = files.select("dataset", F.explode_outer("names").alias("name")).groupBy("dataset").agg(F.array_sort(F.collect_set("name")).alias("header"))
    placed = running_columns(combined, ("dataset", "seq", "record_no"), {"place": F.lit(1).cast("long")})
    counts = placed.groupBy("dataset").agg(F.count(F.lit(1)).alias("records"), F.min("place").alias("first"))
    tables = written(headers.join(counts, "dataset", "left").fillna(0, ["records"]), "datasets")
    values = F.map_from_entries("cells")
    body = placed.join(tables, "dataset").withColumn("place", F.col("place") - F.col("first"))
    sinks.write_csv_files(tables.select(artifact, F.col("header").alias("fields"), "records"), body.select(
        artifact, F.floor(F.col("place") / sinks.PART_RECORDS).alias("part"), "place",
        F.transform("header", lambda n: F.try_element_at(values, n)).alias("fields")), out_dir)


def combine_dataset_uploads(spark, tables_dir, renames: Mapping[str, str] = RENAMED, out_dir: str | None = None) -> DataFrame:
    """Every different record of each dataset with its cells by column name, from all readable files, archive members included.

    A file uploaded again adds nothing. Each dataset is also written below ``out_dir`` as one table.
    """
    uploaded = lines(spark, tables_dir)
    rec = written(L.records(uploaded), "datasets")
    found = written(L.manifest(uploaded, "all", rec), "datasets")
    named = standardized_names(L.version_columns(found)).groupBy("version").agg(F.array_sort(F.collect_list(F.struct("position", "standardized"))).alias("n"))
    files = written(found.join(named, "version").withColumn("names", F.col("n.standardized")).select(
        "fk", "version", "seq", L.dataset_name(F.col("path")).alias("dataset"), renamed(F.col("names"), renames).alias("names")), "datasets")
    combined = written(combined_records(files.drop("version"), rec), "datasets")
    write_datasets(combined, files, f"{out_dir or run_dir(spark, 'combine_dataset_uploads')}/datasets")
    return combined.join(files.select("seq", "version"), "seq").select("dataset", "version", "record_no", "cells")
