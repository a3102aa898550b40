"""Jobs over uploaded CSV files held as raw lines (the ``csv_lines`` table).

Each readable CSV file is a dataset version.  All versions are parsed,
typed and scored together in long form (see ``operators.cells``): one job
for every version, not one job per file.  Every job takes
``(spark, tables_dir)``; jobs that write (quarantine lists, report bundles,
scan history) write below the session's shared checkpoint folder.
"""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanlens.functions import rules
from cleanlens.functions.exprs import round_half_up
from cleanlens.functions.similarity import similarity
from cleanlens.operators import cells as C
from cleanlens.operators.normalize import (
    coerce_value,
    looks_numeric,
    missing_token_null,
    numeric_text,
    parse_date_text,
    snake_case_col,
    unique_names_within,
)
from cleanlens.session import run_dir, written
from cleanlens.sources import csv_lines as L
from cleanlens.sources import sinks, uploaded_files
from cleanlens.sources.tables import read_table

log = logging.getLogger(__name__)

LINES = "csv_lines"


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)


class VersionSet:
    """The readable CSV versions of some lines, with their cells and types.

    Records, cells and types are written once to the shared working folder,
    so that every report of a job starts from a plain table.
    """

    def __init__(self, lines_df: DataFrame, scope: str = "all"):
        self.lines = lines_df
        self.scope = scope
        self.rec = written(L.records(lines_df), "uploads")
        self.manifest = written(L.manifest(lines_df, scope, self.rec), "uploads")
        self.columns = L.version_columns(self.manifest)
        raw = written(L.cells(lines_df, self.manifest, self.rec), "uploads")
        self.types = written(C.infer_types(raw), "uploads")
        self.tcells = written(C.typed_cells(raw, self.types), "uploads")

    def versions(self) -> DataFrame:
        return self.manifest.select("version", "rows", "cols")

    def typed_columns(self) -> DataFrame:
        return self.columns.join(self.types, ["version", "position"], "left").select(
            "version", "position", "column", F.coalesce("inferred_type", F.lit("double")).alias("inferred_type"),
            F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"))

    def scores(self, roles: rules.Roles = rules.GUESSED) -> DataFrame:
        return C.version_scores(self.tcells, self.columns, self.versions(), roles)


# Parsing and listing ------------------------------------------------------------

def read_uploaded_files(spark, tables_dir, out_dir: str | None = None):
    """Lines of the files held in table ``upload_files``, written as a table that the jobs here can read."""
    return write_lines(read_table(spark, tables_dir, "upload_files"), out_dir or run_dir(spark, "read_uploaded_files"))


def write_lines(files: DataFrame, out_dir: str) -> DataFrame:
    """Write table ``csv_lines`` and the list ``unreadable_files`` with reasons below ``out_dir``; return the lines.

    ``files`` has ``file_id, path, content``.
    """
    return write_entries(uploaded_files.entries(files), out_dir)


def write_folder_lines(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """``write_lines`` for the files of a real folder, which may be of any size."""
    return write_entries(uploaded_files.folder_entries(spark, folder), out_dir)


def write_entries(entries: DataFrame, out_dir: str) -> DataFrame:
    found = written(entries.withColumn("line_id", F.monotonically_increasing_id()), "uploaded-files")
    sinks.write_parquet(found.filter("reason IS NOT NULL").select("archive", "path", "reason"), out_dir, "unreadable_files")
    text = found.filter("reason IS NULL").select("line_id", "archive", "path", "line_no", "line")
    return entries.sparkSession.read.parquet(sinks.write_parquet(text, out_dir, f"{LINES}.parquet"))


def parse_csv_files(spark, tables_dir):
    return L.parse_csv_files(lines(spark, tables_dir))


def unreadable_csv_files(spark, tables_dir, out_dir: str | None = None):
    """Quarantine list of files the reader skips, written as a table."""
    bad = L.unreadable_csv_files(lines(spark, tables_dir))
    path = sinks.write_parquet(bad, out_dir or run_dir(spark, "unreadable_csv_files"), "quarantine")
    return spark.read.parquet(path)


def csv_file_manifest(spark, tables_dir):
    m = L.manifest(lines(spark, tables_dir))
    return m.select("version", "source", F.col("seq").cast("int"), "rows", "cols")


def infer_csv_types(spark, tables_dir):
    vs = VersionSet(lines(spark, tables_dir))
    return vs.typed_columns().select("version", F.col("position").cast("int"), "column", "inferred_type", "null_count")


def standardized_names(columns: DataFrame) -> DataFrame:
    """``(version, position, original, standardized)``: snake-case names with collisions suffixed."""
    named = columns.select("version", "position", F.col("column").alias("original"), snake_case_col(F.col("column")).alias("name"))
    return unique_names_within(named, "version", "position", "name", "standardized").drop("name")


def standardize_columns(spark, tables_dir):
    m = L.manifest(lines(spark, tables_dir))
    return standardized_names(L.version_columns(m))


def duplicate_column_names(spark, tables_dir):
    """Files (readable or not) whose raw header repeats a name."""
    h = L.headers(lines(spark, tables_dir))
    e = h.select("archive", "path", F.posexplode("header").alias("pos", "column"))
    g = e.groupBy("archive", "path", "column").agg(F.count(F.lit(1)).alias("occurrences"),
                                                   F.min("pos").alias("first_pos"))
    return g.filter(F.col("occurrences") > 1).select(
        "archive", "path", "column", F.col("occurrences").cast("int"),
        (F.col("first_pos") + 1).cast("int").alias("first_position"))


# Per-version checks -----------------------------------------------------------------

def missing_by_column_per_version(spark, tables_dir):
    vs = VersionSet(lines(spark, tables_dir))
    return C.missing_by_column(vs.tcells, vs.columns, vs.versions())


def candidate_keys_per_version(spark, tables_dir):
    vs = VersionSet(lines(spark, tables_dir))
    return C.candidate_keys(vs.tcells, vs.columns, vs.versions())


def duplicate_column_values_per_version(spark, tables_dir):
    vs = VersionSet(lines(spark, tables_dir))
    return C.duplicate_column_values(vs.tcells, vs.columns, vs.versions())


def health_score(spark, tables_dir):
    vs = VersionSet(lines(spark, tables_dir))
    return vs.scores().select("version", F.col("data_health_score").alias("health_score"))


# Drift ----------------------------------------------------------------------------------

def drift_between_versions(vs: VersionSet, sample: int | None = 200, threshold: float = 0.4) -> DataFrame:
    """Each version against the one before it in ``seq`` order."""
    seq = vs.manifest.select("version", "seq", "rows")
    w = Window.orderBy("seq")
    pairs = seq.withColumn("old_version", F.lag("version").over(w)).withColumn("row_old", F.lag("rows").over(w)).filter(
        F.col("old_version").isNotNull()).select("old_version", F.col("version").alias("new_version"), "row_old",
                                                 F.col("rows").alias("row_new"))
    tc = vs.typed_columns().select("version", "position", "column", F.col("inferred_type").alias("type"))
    old = pairs.join(tc.withColumnRenamed("version", "old_version").withColumnRenamed("type", "old_type")
                     .withColumnRenamed("position", "old_pos"), "old_version")
    new = pairs.select("old_version", "new_version").join(
        tc.withColumnRenamed("version", "new_version").withColumnRenamed("type", "new_type")
        .withColumnRenamed("position", "new_pos"), "new_version")
    both = old.select("old_version", "new_version", "column", "old_type").join(
        new.select("old_version", "new_version", "column", "new_type"), ["old_version", "new_version", "column"],
        "full_outer")
    removed = both.filter(F.col("new_type").isNull())
    added = both.filter(F.col("old_type").isNull())
    per = both.groupBy("old_version", "new_version").agg(
        F.sort_array(F.collect_list(F.when(F.col("old_type").isNull(), F.col("column")))).alias("columns_added"),
        F.sort_array(F.collect_list(F.when(F.col("new_type").isNull(), F.col("column")))).alias("columns_removed"),
        F.sort_array(F.collect_list(F.when(F.col("old_type").isNotNull() & F.col("new_type").isNotNull()
                                           & (F.col("old_type") != F.col("new_type")),
                                           F.struct("column", "old_type", "new_type")))).alias("type_changes"))
    # Renames: removed x added names of each pair, scored on value overlap and name similarity.
    fv = C.first_values(vs.tcells, sample).join(vs.columns, ["version", "position"]).select("version", "column", "value")
    ro = removed.select("old_version", "new_version", F.col("column").alias("old_column"))
    an = added.select("old_version", "new_version", F.col("column").alias("new_column"))
    cand = ro.join(an, ["old_version", "new_version"])
    so = fv.select(F.col("version").alias("old_version"), F.col("column").alias("old_column"), "value")
    sn = fv.select(F.col("version").alias("new_version"), F.col("column").alias("new_column"), "value")
    na = so.groupBy("old_version", "old_column").agg(F.count(F.lit(1)).alias("_na"))
    nb = sn.groupBy("new_version", "new_column").agg(F.count(F.lit(1)).alias("_nb"))
    shared = (cand.join(so, ["old_version", "old_column"]).join(sn, ["new_version", "new_column", "value"])
              .groupBy("old_version", "new_version", "old_column", "new_column").agg(F.count(F.lit(1)).alias("_sh")))
    sc = (cand.join(shared, ["old_version", "new_version", "old_column", "new_column"], "left")
          .join(na, ["old_version", "old_column"], "left").join(nb, ["new_version", "new_column"], "left"))
    small = F.greatest(F.lit(1), F.least(F.coalesce("_na", F.lit(0)), F.coalesce("_nb", F.lit(0))))
    sc = sc.withColumn("score", 0.6 * F.coalesce("_sh", F.lit(0)).cast("double") / small.cast("double")
                       + 0.4 * similarity(F.col("old_column"), F.col("new_column")))
    wr = Window.partitionBy("old_version", "new_version", "old_column").orderBy(F.col("score").desc(),
                                                                                F.col("new_column").asc())
    best = sc.withColumn("_rn", F.row_number().over(wr)).filter((F.col("_rn") == 1) & (F.col("score") >= threshold))
    ren = best.groupBy("old_version", "new_version").agg(F.sort_array(F.collect_list(F.struct(
        "old_column", "new_column", (F.floor(F.col("score") * 1000 + 0.5) / 1000).alias("score")))).alias("renames"))
    out = pairs.join(per, ["old_version", "new_version"], "left").join(ren, ["old_version", "new_version"], "left")
    empty_s = F.array().cast("array<string>")
    change = F.col("row_new") - F.col("row_old")
    pct = F.when(F.col("row_old") != 0, F.floor(change.cast("double") / F.col("row_old") * 10000.0 + 0.5) / 100.0)
    res = out.select(
        F.concat(F.col("old_version"), F.lit("_to_"), F.col("new_version")).alias("comparison_id"),
        "old_version", "new_version",
        F.coalesce("columns_added", empty_s).alias("columns_added"),
        F.coalesce("columns_removed", empty_s).alias("columns_removed"),
        F.coalesce("type_changes", F.array().cast(f"array<{'struct<column:string,old_type:string,new_type:string>'}>")).alias("type_changes"),
        F.coalesce("renames", F.array().cast("array<struct<old_column:string,new_column:string,score:double>>")).cast(
            "array<struct<old_column:string,new_column:string,score:double>>").alias("renames"),
        F.col("row_old").cast("bigint"), F.col("row_new").cast("bigint"), change.cast("bigint").alias("row_change"),
        pct.cast("double").alias("row_change_percent"))
    return res.withColumn("total_changes", (F.size("columns_added") + F.size("columns_removed")
                                            + F.size("type_changes")).cast("int"))


def version_drift(spark, tables_dir, out_dir: str | None = None):
    """Drift of every version against the one before it, also written as ``schema_diffs.json``."""
    found = written(drift_between_versions(VersionSet(lines(spark, tables_dir))), "version-drift")
    sinks.write_json_lines(found, out_dir or run_dir(spark, "version_drift"), "schema_diffs.json")
    return found


# Preprocessing -----------------------------------------------------------------------------

def standard_columns(vs: VersionSet) -> DataFrame:
    """``(version, position, column)`` with standard names."""
    names = standardized_names(vs.columns).select("version", "position", F.col("standardized").alias("column"))
    return written(names, "preprocess")


def preprocessed_cells(vs: VersionSet, names: DataFrame, sample: int = 200, min_share: float = 0.8) -> DataFrame:
    """Cells after standard ``names``, token nulling, date parsing and numeric
    conversion: ``(version, record_no, position, column, type, value_*)``."""
    tc = vs.tcells.drop("column").join(names, ["version", "position"])
    is_str = F.col("type") == "string"
    sval = F.when(is_str & ~F.col("is_null"), missing_token_null(F.col("raw")))
    tc = tc.withColumn("sval", sval)
    date_name = rules.hint_sql(F.col("column"), rules.DATE_HINTS)
    tc = written(tc.withColumn("_ts", F.when(is_str & date_name, parse_date_text(F.col("sval")))), "preprocess")
    dates = tc.groupBy("version", "position").agg(F.count("_ts").alias("_parsed"))
    tc = tc.join(dates, ["version", "position"]).withColumn("_is_date", is_str & date_name & (F.col("_parsed") > 0))
    num_cand = tc.filter(is_str & ~F.col("_is_date") & F.col("sval").isNotNull())
    w = Window.partitionBy("version", "position").orderBy("record_no")
    first = num_cand.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= sample)
    share = first.groupBy("version", "position").agg(F.avg(looks_numeric(F.col("sval")).cast("double")).alias("_share"))
    frac = num_cand.groupBy("version", "position").agg(
        F.count_if(looks_numeric(F.col("sval")) & F.contains(numeric_text(F.col("sval")), F.lit("."))).alias("_frac"))
    dec = share.join(frac, ["version", "position"]).filter(F.col("_share") > min_share).select(
        "version", "position", F.when(F.col("_frac") > 0, F.lit("double")).otherwise(F.lit("bigint")).alias("_num"))
    tc = tc.join(dec, ["version", "position"], "left")
    final_type = (F.when(F.col("_is_date"), F.lit("timestamp")).when(F.col("_num").isNotNull(), F.col("_num"))
                  .otherwise(F.col("type")))
    tc = tc.withColumn("ftype", final_type)
    num = coerce_value(F.col("sval"))
    typed = tc.select(
        "version", "record_no", "position", "column", F.col("ftype").alias("type"),
        F.when(F.col("ftype") == "string", F.when(is_str, F.col("sval")).otherwise(F.col("text"))).alias("value_string"),
        F.when(F.col("ftype") == "bigint", F.when(F.col("_num") == "bigint", numeric_text(F.col("sval")).try_cast("bigint")).otherwise(
            F.col("text").try_cast("bigint"))).alias("value_bigint"),
        F.when(F.col("ftype") == "double", F.when(F.col("_num") == "double", num).otherwise(
            C.as_double(F.col("raw")))).alias("value_double"),
        F.when((F.col("ftype") == "boolean") & F.col("text").isNotNull(), F.col("text") == "true").alias("value_boolean"),
        F.when(F.col("ftype") == "timestamp", F.col("_ts")).alias("value_ts"))
    return typed


def preprocess(spark, tables_dir):
    vs = VersionSet(lines(spark, tables_dir))
    p = preprocessed_cells(vs, standard_columns(vs))
    return p.select("version", "record_no", "column", "type", "value_string", "value_bigint", "value_double",
                    "value_boolean", "value_ts")


def preprocessed_tcells(p: DataFrame) -> DataFrame:
    """Canonical text of preprocessed cells, with times also cut to the day."""
    text = (F.when(F.col("type") == "bigint", F.col("value_bigint").cast("string"))
            .when(F.col("type") == "double", C.double_text(F.col("value_double")))
            .when(F.col("type") == "boolean", F.when(F.col("value_boolean"), "true").when(~F.col("value_boolean"), "false"))
            .when(F.col("type") == "timestamp", F.date_format("value_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
            .otherwise(F.col("value_string")))
    day = F.when(F.col("type") == "timestamp", F.date_format("value_ts", "yyyy-MM-dd")).otherwise(text)
    return p.select("version", "record_no", "position", "column", "type", text.isNull().alias("is_null"),
                    text.alias("text"), day.alias("day_text"))


def preprocess_then_scan(spark, tables_dir):
    vs = VersionSet(lines(spark, tables_dir))
    names = standard_columns(vs)
    tc = written(preprocessed_tcells(preprocessed_cells(vs, names)), "preprocess")
    return C.version_scores(tc, names, vs.versions())


# Full scans --------------------------------------------------------------------------------------

SCAN_COLUMNS = ("version", "total_rows", "total_columns", "overall_missing_score", "duplicate_rows_percent",
                "data_health_score", "completeness_score", "validity_score", "uniqueness_score", "consistency_score")


def log_skipped(vs: VersionSet) -> None:
    """Say which files of the scope are skipped, and why."""
    skipped = L.unreadable_csv_files(vs.lines, vs.rec)
    if vs.scope != "all":
        skipped = skipped.filter(F.col("archive").isNull() if vs.scope == "plain" else F.col("archive").isNotNull())
    for r in skipped.toLocalIterator():
        log.info("skipping %s%s: %s", f"{r['archive']}/" if r["archive"] else "", r["path"], r["reason"])


def scored_versions(vs: VersionSet, out_dir: str, roles: rules.Roles = rules.GUESSED) -> DataFrame:
    """Scores of all versions in one job.

    If that job fails, versions are scored one at a time, so that one bad version yields an entry in
    ``errors`` below ``out_dir`` and the others still get their row.
    """
    spark = vs.lines.sparkSession
    try:
        return written(vs.scores(roles), "uploads")
    except Exception as exc:
        log.warning("batch scan failed (%s); scanning versions one by one", exc)
    scores, errors = spark.createDataFrame([], C.version_scores(vs.tcells, vs.columns, vs.versions(), roles).schema), []
    for (v,) in vs.manifest.select("version").collect():
        try:
            only = [df.filter(F.col("version") == v) for df in (vs.tcells, vs.columns, vs.versions())]
            scores = scores.unionByName(written(C.version_scores(*only, roles), "uploads"))
        except Exception as exc:
            errors.append((v, str(exc)))
    sinks.write_parquet(spark.createDataFrame(errors, "version string, error string"), out_dir, "errors")
    return scores


def scan_versions(spark: SparkSession, lines_df: DataFrame, scope: str, out_dir: str, export: bool = True,
                  history_path: str | None = None, roles: rules.Roles = rules.GUESSED) -> DataFrame:
    """Scan every readable version of ``scope``; skip the rest with a message.

    The report bundle (with the drift between neighbours) and one scan-history row per version are written below ``out_dir``.
    """
    vs = VersionSet(lines_df, scope)
    log_skipped(vs)
    scores = scored_versions(vs, out_dir, roles)
    if export:
        write_version_bundle(vs, scores, out_dir, roles)
    hist = scores.join(vs.manifest.select("version", "source"), "version").select(
        "version", F.col("source").alias("file_source"), F.col("total_rows").alias("rows"),
        F.col("total_columns").alias("cols"), F.col("overall_missing_score").alias("missing_score"),
        F.col("duplicate_rows_percent").alias("duplicate_percent"), F.col("data_health_score").alias("health_score"))
    sinks.append_history(spark, hist, history_path or f"{out_dir}/scan_history")
    return scores.select(*SCAN_COLUMNS)


def version_reports(vs: VersionSet, roles: rules.Roles = rules.GUESSED) -> dict[str, DataFrame]:
    """The reports of all versions by name; counts by column are computed once."""
    stats = C.column_stats(vs.tcells, vs.columns, roles=roles).join(vs.versions().select("version", "rows"), "version")
    stats = written(stats, "uploads")
    pairs = C.duplicate_column_values(vs.tcells, vs.columns, vs.versions())
    return {
        "missing": C.missing_report(stats), "consistency": C.consistency_report(stats), "validity": C.validity_report(stats),
        "uniqueness": C.uniqueness_report(stats), "numeric_profile": C.numeric_profile(vs.tcells, vs.columns),
        "text_profile": C.text_profile(vs.tcells, stats), "duplicate_columns": pairs.withColumnRenamed("position_a", "position").drop("position_b"),
    }


def write_version_bundle(vs: VersionSet, scores: DataFrame, out_dir: str, roles: rules.Roles = rules.GUESSED) -> DataFrame:
    """Write the reports and records of every version in ``scores``; return the manifest ``artifact, version, rows``.

    All files by version go out in one job (see ``sinks.write_csv_files``), below ``versions``. A report without
    rows for a version writes no file. Summaries, drift and the log of the scan lie beside them.
    """
    spark = vs.lines.sparkSession
    named = vs.manifest.join(scores.select("version"), "version", "left_semi")
    table = named.select("fk", F.concat("version", F.lit("_cleaned.csv")).alias("artifact"), "version", L.mangled_header(F.col("header")).alias("fields"), "rows")
    body = vs.rec.filter("rec_no > 1").withColumnRenamed("fields", "found").join(table.select("fk", "artifact", F.size("fields").alias("cols")), "fk")
    padded = F.transform(F.sequence(F.lit(0), F.col("cols") - 1), lambda i: F.get("found", i))
    records = [body.select("artifact", F.floor((F.col("rec_no") - 2) / sinks.PART_RECORDS).alias("part"), F.col("rec_no").alias("place"), padded.alias("fields"))]
    headers = [table.select("artifact", "version", "fields", "rows")]
    for name, report in version_reports(vs, roles).items():
        columns = [c for c in report.columns if c not in ("version", "position")]
        lines_of = report.join(named.select("version"), "version").select(
            F.concat(F.lit(f"{name}_"), "version", F.lit(".csv")).alias("artifact"), "version", F.lit(0).alias("part"), F.col("position").alias("place"),
            F.array(*[F.col(c).cast("string") for c in columns]).alias("fields"))
        lines_of = written(lines_of, "uploads")
        records.append(lines_of.drop("version"))
        headers.append(lines_of.groupBy("artifact", "version").agg(F.array(*map(F.lit, columns)).alias("fields"), F.count(F.lit(1)).alias("rows")))
    listed = written(functools.reduce(DataFrame.unionByName, headers), "uploads")
    sinks.write_csv_files(listed.withColumnRenamed("rows", "records"), functools.reduce(DataFrame.unionByName, records), f"{out_dir}/versions")
    _, total = sinks.write_csv(scores.select(*SCAN_COLUMNS), out_dir, "quality_summary.csv")
    sinks.write_csv(scores.select("version", F.col("data_health_score").alias("health_score")), out_dir, "health_scores.csv")
    whole = [("quality_summary.csv", total), ("health_scores.csv", total)]
    if total > 1:
        sinks.write_json_lines(drift_between_versions(vs), out_dir, "schema_diffs.json")
        whole.append(("schema_diffs.json", None))
    if total:
        steps = named.select(F.col("seq").alias("step_no"), F.lit("scan").alias("action"), "version", "source", "rows", F.current_timestamp().alias("logged_at"))
        sinks.write_csv(steps, out_dir, "transformation_log.csv")
        whole.append(("transformation_log.csv", None))
    whole = spark.createDataFrame(whole, "artifact string, rows long").select("artifact", F.lit(None).cast("string").alias("version"), "rows")
    return listed.select("artifact", "version", F.col("rows").cast("long").alias("rows")).unionByName(whole)


def report_bundle_per_upload_version(spark, tables_dir, out_dir: str | None = None):
    """Write the full report bundle for every readable uploaded version, archive members included, and list its files."""
    out_dir, vs = out_dir or run_dir(spark, "report_bundle_per_upload_version"), VersionSet(lines(spark, tables_dir))
    log_skipped(vs)
    return write_version_bundle(vs, scored_versions(vs, out_dir), out_dir)


#: Roles of the columns in uploaded files, for headers whose names mislead: "Order Date" is no id, "SKU" is one.
UPLOAD_ROLES = rules.Roles(
    email=("Customer Email", "Customer E-mail", "customer_email", "Email", "Email Address"), phone=("Phone", "phone", "Phone #", "Mobile"),
    id=("CustomerID", "CustomerIdentifier", "Customer ID", "Response ID", "SKU"))


def scan_with_column_roles(spark, tables_dir, roles: rules.Roles = UPLOAD_ROLES, out_dir: str | None = None):
    """Score every readable version, archive members included, with stated column roles."""
    return scan_versions(spark, lines(spark, tables_dir), "all", out_dir or run_dir(spark, "scan_with_column_roles"), export=False, roles=roles)


# Cleaning -----------------------------------------------------------------------------------------

def kept_records(vs: VersionSet, ignore: tuple[str, ...]) -> DataFrame:
    """``version, record_no`` of the first of each group of records that are equal in all columns but ``ignore``.

    Values are compared as their column's type, and missing ones are equal. In a version without other columns every record stays.
    """
    value = F.when((F.col("type") == "double") & (F.col("text") == "nan"), None).otherwise(F.col("text"))
    compared = vs.tcells.filter(~F.col("column").isin(list(ignore)))
    keyed = compared.groupBy("version", "record_no").agg(F.array_sort(F.collect_list(F.struct("position", value.alias("value")))).alias("key"))
    first = keyed.groupBy("version", "key").agg(F.min("record_no").alias("record_no")).select("version", "record_no")
    alone = vs.tcells.join(compared.select("version").distinct(), "version", "left_anti").select("version", "record_no").distinct()
    return first.unionByName(alone)


def clean_uploaded_files(spark, tables_dir, out_dir: str | None = None, ignore: tuple[str, ...] = ("CustomerID", "CustomerIdentifier"),
                         drop: tuple[str, ...] = ("CustomerIdentifier",)):
    """Every readable file of table ``upload_files`` without repeated records and the columns in ``drop``.

    Returns ``archive, path, record_no, fields``. Each file is also written as headed CSV below ``out_dir``, with
    a report of the records removed from each.
    """
    out_dir = out_dir or run_dir(spark, "clean_uploaded_files")
    vs = VersionSet(write_lines(read_table(spark, tables_dir, "upload_files"), out_dir))
    log_skipped(vs)
    names = L.mangled_header(F.col("header"))
    stay = F.filter(F.sequence(F.lit(0), F.size("header") - 1), lambda i: ~F.get(names, i).isin(list(drop)))
    files = written(vs.manifest.select("fk", "version", "archive", "path", "rows", names.alias("names"), stay.alias("stay")), "clean-uploads")
    cell = lambda i: F.when(~F.get("found", i).isin(list(rules.CSV_NULL_TOKENS)), F.get("found", i))
    body = vs.rec.select("fk", (F.col("rec_no") - 1).alias("record_no"), F.col("fields").alias("found")).join(files.drop("names"), "fk")
    cleaned = body.join(kept_records(vs, ignore), ["version", "record_no"]).select(
        "version", "archive", "path", "record_no", F.transform("stay", cell).alias("fields"))
    cleaned = written(cleaned, "clean-uploads")
    artifact, kept = F.concat("version", F.lit("_cleaned.csv")).alias("artifact"), cleaned.groupBy("version").agg(F.count(F.lit(1)).alias("records"))
    counted = written(files.join(kept, "version", "left").fillna(0, ["records"]), "clean-uploads")
    sinks.write_csv_files(counted.select(artifact, F.transform("stay", lambda i: F.get("names", i)).alias("fields"), "records"), cleaned.select(
        artifact, F.floor((F.col("record_no") - 1) / sinks.PART_RECORDS).alias("part"), F.col("record_no").alias("place"), "fields"), f"{out_dir}/cleaned")
    removed = F.col("rows") - F.col("records")
    percent = F.when(F.col("rows") > 0, round_half_up(removed / F.col("rows") * 100.0)).otherwise(0.0)
    sinks.write_parquet(counted.select("archive", "path", removed.alias("removed_rows_count"), percent.alias("removed_rows_percent")), out_dir, "removed_records")
    return cleaned.drop("version")


def folder_full_scan(spark, tables_dir, out_dir: str | None = None):
    return scan_versions(spark, lines(spark, tables_dir), "plain", out_dir or run_dir(spark, "folder_full_scan"))


def archive_full_scan(spark, tables_dir, out_dir: str | None = None):
    return scan_versions(spark, lines(spark, tables_dir), "archive", out_dir or run_dir(spark, "archive_full_scan"),
                         export=False)


def scan_history(spark, tables_dir, history_path: str | None = None):
    """Append one history row per scanned plain version and return the history table."""
    base = run_dir(spark, "scan_history")
    path = history_path or f"{base}/history"
    scan_versions(spark, lines(spark, tables_dir), "plain", base, export=False, history_path=path)
    return sinks.read_history(spark, path)
