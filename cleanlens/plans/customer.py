"""Jobs over the customer exports: ``customer_records`` (the first export)
and ``customer_snapshot`` (a later export with a drifted schema).

Every job takes ``(spark, tables_dir)``, reads the Parquet tables it needs
from that folder and returns a DataFrame.  ``row_id`` orders the rows of an
export and is never a data column.  Jobs that also write tables (cleaned
copies, quarantines, logs) write them below the session's shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

import functools
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanlens.functions import rules
from cleanlens.functions.exprs import col, present, text_form
from cleanlens.operators import checks, clean, drift, duplicates, normalize, profile, running, score
from cleanlens.session import run_dir, written
from cleanlens.sources import sinks
from cleanlens.sources.tables import read_table

RECORDS = "customer_records"
SNAPSHOT = "customer_snapshot"
ORDER = "row_id"
EXCLUDE = (ORDER,)
ID_COLUMNS = ("CustomerID", "CustomerIdentifier")


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RECORDS)


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SNAPSHOT)


# Completeness, uniqueness, validity ---------------------------------------

def missing_by_column(spark, tables_dir):
    return checks.missing_by_column(records(spark, tables_dir), EXCLUDE)


def completeness_score(spark, tables_dir):
    return checks.completeness_score(records(spark, tables_dir), EXCLUDE)


def uniqueness_by_column(spark, tables_dir):
    return checks.uniqueness_by_column(records(spark, tables_dir), EXCLUDE)


def uniqueness_by_column_approx(spark, tables_dir):
    return checks.uniqueness_by_column(records(spark, tables_dir), EXCLUDE, approx=True)


def candidate_keys(spark, tables_dir):
    return checks.candidate_keys(records(spark, tables_dir), EXCLUDE)


def uniqueness_score(spark, tables_dir):
    return checks.uniqueness_score(records(spark, tables_dir), EXCLUDE)


def email_format(spark, tables_dir):
    return checks.email_format(records(spark, tables_dir), EXCLUDE)


def phone_format(spark, tables_dir):
    return checks.phone_format(records(spark, tables_dir), EXCLUDE)


def contact_format_nulls_valid(spark, tables_dir):
    return checks.format_issues(records(spark, tables_dir), EXCLUDE, nulls_invalid=False)


def validity_by_column(spark, tables_dir):
    return checks.validity_by_column(records(spark, tables_dir), EXCLUDE)


def validity_score(spark, tables_dir):
    return checks.validity_score(records(spark, tables_dir), EXCLUDE)


def column_risk_matrix(spark, tables_dir):
    return profile.column_risk_matrix(records(spark, tables_dir), EXCLUDE)


# Duplicates ------------------------------------------------------------------

def duplicates_exact(spark, tables_dir):
    return duplicates.duplicates_exact(records(spark, tables_dir), EXCLUDE)


def duplicate_rows(spark, tables_dir):
    return duplicates.duplicate_rows(records(spark, tables_dir), ORDER, ID_COLUMNS)


def duplicate_column_values(spark, tables_dir):
    return duplicates.duplicate_column_values(records(spark, tables_dir), EXCLUDE)


def row_signature(spark, tables_dir):
    return duplicates.row_signature(records(spark, tables_dir), ORDER, ("name", "email", "phone"))


def duplicates_fuzzy(spark, tables_dir, threshold: float = 0.85):
    sigs = duplicates.row_signature(records(spark, tables_dir), ORDER, ("name", "email", "phone"))
    return duplicates.fuzzy_pairs(sigs, threshold)


def fuzzy_duplicate_clusters(spark, tables_dir, threshold: float = 0.85):
    return duplicates.fuzzy_clusters(duplicates.fuzzy_links(row_signature(spark, tables_dir), threshold))


def dedupe_by_fuzzy_clusters(spark, tables_dir, threshold: float = 0.85, out_dir: str | None = None):
    """Keep one row per cluster of likely duplicates and write the cleaned table."""
    recs = records(spark, tables_dir)
    clusters = fuzzy_duplicate_clusters(spark, tables_dir, threshold).checkpoint()
    kept = duplicates.dedupe_by_clusters(recs, clusters, ORDER)
    path = sinks.write_parquet(kept, out_dir or run_dir(spark, "dedupe_by_fuzzy_clusters"), "cleaned")
    return spark.read.parquet(path)


# Cleaning --------------------------------------------------------------------

def drop_duplicates(spark, tables_dir):
    return clean.drop_duplicates(records(spark, tables_dir), ORDER)


def drop_duplicates_by_email_keep_last(spark, tables_dir):
    return clean.drop_duplicates(records(spark, tables_dir), ORDER, subset=["email"], keep="last")


def drop_duplicates_keep_none(spark, tables_dir):
    return clean.drop_duplicates(records(spark, tables_dir), ORDER, keep=False)


def prepare_data(spark, tables_dir):
    return clean.prepare_data(records(spark, tables_dir), ORDER, ID_COLUMNS, ("CustomerIdentifier",))


def prepare_data_normalized(spark, tables_dir):
    return clean.prepare_data(records(spark, tables_dir), ORDER, ID_COLUMNS, ("CustomerIdentifier",), normalized=True)


def prepare_data_report(spark, tables_dir, normalized: bool = False):
    """``removed_rows_count`` and ``removed_rows_percent`` of the cleaning step."""
    recs = records(spark, tables_dir)
    cleaned = clean.prepare_data(recs, ORDER, ID_COLUMNS, ("CustomerIdentifier",), normalized=normalized)
    return clean.removal_report(recs, cleaned)


def impute_mean(spark, tables_dir):
    out = clean.impute_missing(records(spark, tables_dir), "age", "mean")
    return out.select(ORDER, F.col("age").cast("double"))


def impute_median(spark, tables_dir):
    out = clean.impute_missing(records(spark, tables_dir), "balance", "median")
    return out.select(ORDER, F.col("balance").cast("double"))


def impute_mode(spark, tables_dir):
    return clean.impute_missing(records(spark, tables_dir), "city", "mode").select(ORDER, "city")


def impute_constant(spark, tables_dir, value: str = "unassigned"):
    return clean.impute_missing(records(spark, tables_dir), "segment", "constant", value).select(ORDER, "segment")


def add_computed_column(spark, tables_dir):
    recs = records(spark, tables_dir)
    out = clean.add_computed_column(recs, "balance_vs_mean", lambda d: clean.value_vs_mean(d, "balance"))
    return out.select(ORDER, "balance", "balance_vs_mean")


def add_running_columns(spark, tables_dir):
    """Orders so far and the change since the last known balance, over all rows in order of their last change."""
    recs = records(spark, tables_dir).select(ORDER, "last_modified", "balance", "orders_count")
    balance = present(col("balance"), T.DoubleType())
    out = running.running_columns(recs, ("last_modified", ORDER), {"orders_so_far": col("orders_count").cast("decimal(38,0)")}, {"previous_balance": balance})
    return out.select(ORDER, "orders_so_far", "previous_balance", (balance - F.col("previous_balance")).alias("balance_change"))


def invalid_contact_rows(spark, tables_dir, out_dir: str | None = None):
    """Split rows into a clean table and a quarantine of malformed contacts.

    Nulls and empty text never fail here.  Both tables are written; the
    returned frame lists each quarantined row with its failing columns.
    """
    recs = records(spark, tables_dir)
    fails = []
    for f in recs.schema.fields:
        text = text_form(present(col(f.name), f.dataType), f.dataType)
        for check in rules.GUESSED.checks(f.name):
            fails.append(F.when(rules.RULE_PREDICATES[check](text, nulls_invalid=False), F.lit(f.name)))
    failed = F.array_distinct(F.array_compact(F.array(*fails))) if fails else F.array().cast("array<string>")
    tagged = recs.withColumn("failed_columns", failed)
    base = out_dir or run_dir(spark, "invalid_contact_rows")
    sinks.write_parquet(tagged.filter(F.size("failed_columns") == 0).drop("failed_columns"), base, "clean")
    qpath = sinks.write_parquet(tagged.filter(F.size("failed_columns") > 0), base, "quarantine")
    return spark.read.parquet(qpath).select(ORDER, "failed_columns")


# Normalisation ---------------------------------------------------------------

def normalize_missing(spark, tables_dir):
    return normalize.normalize_missing(records(spark, tables_dir))


def parse_dates(spark, tables_dir):
    recs = records(spark, tables_dir)
    cols = normalize.date_columns(recs)
    return recs.select(ORDER, *cols, *[normalize.parse_date_text(col(c)).alias(f"{c.replace('_date', '')}_ts")
                                       for c in cols])


def coerce_numeric(spark, tables_dir):
    """Long table ``(column, row_id, value)`` of every converted text column."""
    snap = normalize.normalize_missing(snapshot(spark, tables_dir))
    dec = normalize.numeric_decisions(snap, ORDER)
    conv = [c for c, ok in dec.items() if ok]
    if not conv:
        return spark.createDataFrame([], "column string, row_id bigint, value double")
    structs = [F.struct(F.lit(c).alias("column"), normalize.coerce_value(col(c)).alias("value")) for c in conv]
    return snap.select(ORDER, F.inline(F.array(*structs))).select("column", ORDER, F.col("value").cast("double"))


# Profiles ----------------------------------------------------------------------

def profile_numeric(spark, tables_dir):
    return profile.profile_numeric(records(spark, tables_dir), EXCLUDE)


def profile_numeric_approx(spark, tables_dir):
    return profile.profile_numeric(records(spark, tables_dir), EXCLUDE, approx=True)


def profile_text(spark, tables_dir):
    return profile.profile_text(records(spark, tables_dir), EXCLUDE)


def missingness_matrix(spark, tables_dir):
    return profile.missingness_matrix(records(spark, tables_dir), ORDER, 100)


def correlation_matrix(spark, tables_dir):
    return profile.correlation_matrix(records(spark, tables_dir), EXCLUDE)


def density_curve(spark, tables_dir):
    return profile.density_curve(records(spark, tables_dir), EXCLUDE)


def density_curve_binned(spark, tables_dir):
    return profile.density_curve(records(spark, tables_dir), EXCLUDE, binned=True)


def distribution_shape(spark, tables_dir):
    return profile.distribution_shape(records(spark, tables_dir), EXCLUDE)


def clean_then_profile(spark, tables_dir):
    cleaned = clean.prepare_data(records(spark, tables_dir), ORDER, ID_COLUMNS, ("CustomerIdentifier",))
    return profile.profile_numeric(cleaned, EXCLUDE)


# Drift ---------------------------------------------------------------------------

def columns_added_removed(spark, tables_dir):
    return drift.columns_added_removed(records(spark, tables_dir), snapshot(spark, tables_dir))


def column_type_changes(spark, tables_dir):
    return drift.column_type_changes(records(spark, tables_dir), snapshot(spark, tables_dir))


def row_count_change(spark, tables_dir):
    return drift.row_count_change(records(spark, tables_dir), snapshot(spark, tables_dir))


def rename_suggestions(spark, tables_dir):
    return drift.rename_suggestions(records(spark, tables_dir), snapshot(spark, tables_dir), ORDER)


def snapshot_drift_report(spark, tables_dir):
    return drift.version_drift(records(spark, tables_dir), snapshot(spark, tables_dir), RECORDS, SNAPSHOT, ORDER)


# Scores ----------------------------------------------------------------------------

def quality_dimensions(spark, tables_dir):
    return score.quality_dimensions(records(spark, tables_dir), EXCLUDE)


def quality_summary(spark, tables_dir):
    return score.quality_summary({RECORDS: records(spark, tables_dir), SNAPSHOT: snapshot(spark, tables_dir)}, EXCLUDE)


def clean_then_score(spark, tables_dir):
    recs = records(spark, tables_dir)
    cleaned = written(clean.prepare_data(recs, ORDER, ID_COLUMNS, ("CustomerIdentifier",)), "clean_then_score")
    raw = score.quality_dimensions(recs, EXCLUDE).select(F.lit("raw").alias("stage"), "*")
    cln = score.quality_dimensions(cleaned, EXCLUDE).select(F.lit("cleaned").alias("stage"), "*")
    return raw.unionByName(cln)


def upload_scan_and_clean(spark, tables_dir, out_dir: str | None = None):
    """The upload flow: score the raw export, clean it, write it as headed CSV,
    append a scan-history row; one row of scores and removal counts."""
    recs = records(spark, tables_dir)
    base = out_dir or run_dir(spark, "upload_scan_and_clean")
    raw = score.score_frame(recs, EXCLUDE).cache()
    cleaned = clean.prepare_data(recs, ORDER, ID_COLUMNS, ("CustomerIdentifier",))
    path, rows_after = sinks.write_csv(cleaned, base, f"{RECORDS}_cleaned.csv")
    hist = raw.select(F.lit(RECORDS).alias("version"), F.lit(RECORDS).alias("file_source"),
                      F.col("total_rows").alias("rows"), F.col("total_columns").alias("cols"),
                      F.col("overall_missing_score").alias("missing_score"),
                      F.col("duplicate_rows_percent").alias("duplicate_percent"),
                      F.col("overall_quality_score").alias("health_score"))
    sinks.append_history(spark, hist, f"{base}/scan_history")
    removed = F.col("rows_before") - F.lit(rows_after)
    pct = F.when(F.col("rows_before") == 0, F.lit(0.0)).otherwise(
        F.floor(removed.cast("double") / F.col("rows_before").cast("double") * 10000.0 + 0.5) / 100.0)
    out = raw.select(*score.DIMENSIONS, F.col("total_rows").alias("rows_before")).select(
        *score.DIMENSIONS, F.col("rows_before").cast("bigint"), F.lit(rows_after).cast("bigint").alias("rows_after"),
        removed.cast("bigint").alias("removed_rows_count"), pct.cast("double").alias("removed_rows_percent"))
    return out


def audit_log(spark, tables_dir, out_dir: str | None = None):
    """Clean, then fill cities by mode and balances by median, logging each
    step's row and cell counts; the log is appended to an audit table.

    Each step is written as a table, whose rows are counted from its files' footers alone."""
    recs = records(spark, tables_dir)
    log = sinks.AuditLog(spark, f"{out_dir or run_dir(spark, 'audit_log')}/audit")
    step1 = written(clean.prepare_data(recs, ORDER, ID_COLUMNS, ("CustomerIdentifier",)), "audit_log")
    log.record_step("prepare_data", None, recs, step1, filled=None, details={"keep": "first"})
    fill_city = clean.impute_value(step1, "city", "mode")
    step2 = written(clean.impute_missing(step1, "city", "mode"), "audit_log")
    filled2 = step1.agg(F.count_if(F.col("city").isNull())).collect()[0][0] if fill_city is not None else 0
    log.record_step("impute_missing", "city", step1, step2, filled=filled2,
                    details={"strategy": "mode", "value": fill_city})
    fill_bal = clean.impute_value(step2, "balance", "median")
    step3 = clean.impute_missing(step2, "balance", "median")
    filled3 = (step2.agg(F.count_if(F.col("balance").isNull() | F.isnan("balance"))).collect()[0][0]
               if fill_bal is not None else 0)
    log.record_step("impute_missing", "balance", step2, step3, filled=filled3,
                    details={"strategy": "median", "value": fill_bal})
    return log.read()


def clean_customer_table(spark, tables_dir, out_dir: str | None = None):
    """The export made ready for analysis: missing tokens nulled, dates parsed, repeated rows dropped, gaps filled.

    Writes the cleaned table and a log of the steps, with rows before and after and filled cells.
    """
    base = out_dir or run_dir(spark, "clean_customer_table")
    log = sinks.AuditLog(spark, f"{base}/audit")
    recs = records(spark, tables_dir)
    tidy = normalize.normalize_missing(recs).withColumn("balance", F.nanvl("balance", F.lit(None).cast("double")))
    steps = [("normalize_missing", written(tidy, "clean-customers"))]
    steps.append(("parse_dates", normalize.parse_dates(steps[-1][1], ["signup_date"])))
    steps.append(("prepare_data", written(clean.prepare_data(steps[-1][1], ORDER, ID_COLUMNS, ("CustomerIdentifier",)), "clean-customers")))
    for before, (action, after) in zip([recs, *[df for _, df in steps]], steps):
        log.record_step(action, None, before, after, filled=None, details={})
    table = steps[-1][1]
    for column, strategy in (("city", "mode"), ("balance", "median")):
        value = clean.impute_value(table, column, strategy)
        filled = table.filter(F.col(column).isNull()).count() if value is not None else 0
        after = table if value is None else table.withColumn(column, F.coalesce(column, F.lit(value)))
        log.record_step("impute_missing", column, table, after, filled, {"strategy": strategy, "value": value})
        table = after
    return spark.read.parquet(sinks.write_parquet(table, base, "cleaned"))


def duplicates_fuzzy_part(spark, tables_dir, threshold: float = 0.85):
    """Near-duplicate parts: signature of every text column of ``part``,
    blocked on its first six characters, ordered by ``p_partkey``."""
    part = read_table(spark, tables_dir, "part")
    sigs = duplicates.row_signature(part, "p_partkey", None)
    pairs = duplicates.fuzzy_pairs(sigs, threshold)
    return pairs.select(F.col("left_row_id").alias("left_partkey"), F.col("right_row_id").alias("right_partkey"),
                        "similarity")


# Full scan and report bundle -----------------------------------------------------

def _metrics(df: DataFrame, version: str, section: str, column_col: str | None, metrics: dict[str, object]) -> DataFrame:
    """Long metric rows ``(version, section, column, metric, value)`` from a report."""
    structs = [F.struct(F.lit(k).alias("metric"), (v if not isinstance(v, str) else F.col(v)).cast("double").alias("value"))
               for k, v in metrics.items()]
    colexpr = F.col(column_col) if column_col else F.lit(None).cast("string")
    return df.select(F.lit(version).alias("version"), F.lit(section).alias("section"), colexpr.alias("column"),
                     F.inline(F.array(*structs)))


#: Sections of the full scan that performance mode leaves out, besides fuzzy matching.
PROFILES = ("numeric_profile", "text_profile")
FUZZY = "duplicates_fuzzy"


class Measured:
    """The aggregates of a version that several reports show; each is computed when first asked for, and once."""

    def __init__(self, df: DataFrame):
        self.df = df

    @functools.cached_property
    def counted(self) -> DataFrame:
        return written(checks.counters(self.df, EXCLUDE), "measured")

    @functools.cached_property
    def distinct(self) -> DataFrame:
        return written(checks.distinct_counts(self.df, EXCLUDE), "measured")

    @functools.cached_property
    def repeated(self) -> DataFrame:
        return written(duplicates.duplicates_exact(self.df, EXCLUDE), "measured")

    @functools.cached_property
    def scored(self) -> DataFrame:
        return score.score_frame(self.df, EXCLUDE, counted=self.counted, distinct=self.distinct, repeated=self.repeated)


def version_reports(version: Measured, sections: Collection[str] | None = None, threshold: float = 0.85) -> dict[str, DataFrame]:
    """The per-version reports of the full scan by name: those in ``sections``, or all but fuzzy matching.

    What is left out is not computed, not even in part.
    """
    df = version.df
    reports = {
        "missing": lambda: checks.missing_by_column(df, EXCLUDE, version.counted),
        "uniqueness": lambda: checks.uniqueness_by_column(df, EXCLUDE, counted=version.counted, distinct=version.distinct),
        "validity": lambda: checks.validity_by_column(df, EXCLUDE, counted=version.counted),
        "consistency": lambda: checks.format_issues(df, EXCLUDE, counted=version.counted),
        "duplicates": lambda: version.repeated,
        "numeric_profile": lambda: profile.profile_numeric(df, EXCLUDE),
        "text_profile": lambda: profile.profile_text(df, EXCLUDE, version.distinct),
        "scores": lambda: version.scored.select(*score.DIMENSIONS),
        FUZZY: lambda: duplicates.fuzzy_pairs(duplicates.row_signature(df, ORDER, None), threshold).agg(F.count(F.lit(1)).alias("count")),
    }
    return {name: build() for name, build in reports.items() if (name != FUZZY if sections is None else name in sections)}


def _scan_metrics(name: str, rep: dict[str, DataFrame]) -> list[DataFrame]:
    num_cols = ["min", "max", "mean", "median", "std", "null_count", "zero_count", "negative_count", "positive_count",
                "zero_percent", "null_percent"]
    txt_cols = ["avg_length", "min_length", "max_length", "null_count", "blank_count", "blank_percent", "null_percent",
                "distinct_count"]
    named = {
        "missing": ("column", ["missing_count", "missing_percent"]),
        "uniqueness": ("column", ["non_null_count", "distinct_count", "uniqueness_percent", "is_candidate_key"]),
        "validity": ("column", ["invalid_count", "valid_count", "validity_percent"]),
        "duplicates": (None, ["duplicate_rows_count", "duplicate_rows_percent"]),
        "numeric_profile": ("column", num_cols), "text_profile": ("column", txt_cols), "scores": (None, list(score.DIMENSIONS)), FUZZY: (None, ["count"]),
    }
    out = [_metrics(rep[section], name, section, column, {m: F.col(m).cast("double") for m in metrics})
           for section, (column, metrics) in named.items() if section in rep]
    if "consistency" in rep:
        out.append(rep["consistency"].select(F.lit(name).alias("version"), F.lit("consistency").alias("section"), "column",
                                             F.col("check").alias("metric"), F.col("invalid_count").cast("double").alias("value")))
    return out


def scan_sections(spark: SparkSession, versions: dict[str, Measured], sections: Collection[str] | None = None,
                  threshold: float = 0.85) -> DataFrame:
    """Reports of every version as rows ``version, section, column, metric, value``; a version whose scan fails gets an ``error`` row."""
    parts = []
    for name, version in versions.items():
        try:
            found = functools.reduce(DataFrame.unionByName, _scan_metrics(name, version_reports(version, sections, threshold)))
            parts.append(sinks.write_then_read(found, run_dir(spark, "full_scan"), f"metrics_{name}"))
        except Exception as exc:  # one failing version must not stop the other
            parts.append(spark.createDataFrame([(name, "error", None, str(exc), None)],
                                               "version string, section string, column string, metric string, value double"))
    return functools.reduce(DataFrame.unionByName, parts)


def measured_versions(spark: SparkSession, tables_dir: str) -> dict[str, Measured]:
    return {RECORDS: Measured(records(spark, tables_dir)), SNAPSHOT: Measured(snapshot(spark, tables_dir))}


def full_scan(spark, tables_dir, history_path: str | None = None, export_dir: str | None = None, performance: bool = False,
              fuzzy_threshold: float | None = None, measured: dict[str, Measured] | None = None):
    """Every check on both customer versions plus their drift, as one long
    table ``(version, section, column, metric, value)``.

    ``fuzzy_threshold`` adds the number of row pairs at least so similar.
    ``performance`` leaves out fuzzy matching and the profiles, whatever the size of the tables.
    A version whose scan fails gets an ``error`` row and the other continues;
    one scan-history row per version is appended; ``export_dir`` also writes
    the report bundle.  ``measured`` holds both versions if their aggregates are wanted again.
    """
    measured = measured or measured_versions(spark, tables_dir)
    versions = {name: version.df for name, version in measured.items()}
    base = run_dir(spark, "full_scan")
    sections = {"missing", "uniqueness", "validity", "consistency", "duplicates", "scores"}
    if not performance:
        sections |= {*PROFILES, *([FUZZY] if fuzzy_threshold is not None else [])}
    found = scan_sections(spark, measured, sections, fuzzy_threshold or 0.85)
    d = drift.version_drift(versions[RECORDS], versions[SNAPSHOT], RECORDS, SNAPSHOT, ORDER)
    out = found.unionByName(_metrics(d, f"{RECORDS}_to_{SNAPSHOT}", "drift", None,
                                     {"row_change": "row_change", "row_change_percent": "row_change_percent",
                                      "total_changes": "total_changes"}))
    summary = score.quality_summary(versions, EXCLUDE, {name: version.scored for name, version in measured.items()})
    hist = summary.select("version", F.col("version").alias("file_source"), F.col("total_rows").alias("rows"),
                          F.col("total_columns").alias("cols"), F.col("overall_missing_score").alias("missing_score"),
                          F.col("duplicate_rows_percent").alias("duplicate_percent"),
                          F.col("data_health_score").alias("health_score"))
    sinks.append_history(spark, hist, history_path or f"{base}/scan_history")
    if export_dir:
        export_bundle(spark, measured, export_dir)
    return out


def full_scan_modes(spark, tables_dir, fuzzy_threshold: float = 0.85):
    """The full scan in performance mode, and complete with fuzzy matching; what both share is computed once."""
    versions = measured_versions(spark, tables_dir)
    fast = written(full_scan(spark, tables_dir, performance=True, measured=versions), "full_scan")
    slow = scan_sections(spark, versions, {*PROFILES, FUZZY}, fuzzy_threshold)
    mode = lambda df, name: df.select(F.lit(name).alias("mode"), "*")
    return mode(fast, "performance").unionByName(mode(fast, "complete")).unionByName(mode(slow, "complete"))


def export_bundle(spark: SparkSession, versions: dict[str, Measured], out_dir: str) -> DataFrame:
    """Write the report bundle and return its manifest ``(artifact, version, rows)``.

    Per-version artifacts go below ``version=<name>/``; a report that is empty
    writes no file.  Row counts come from the writes themselves.
    """
    log = sinks.AuditLog(spark, f"{out_dir}/_audit")

    def write_table(name: str) -> list[tuple[str, str | None, int | None]]:
        _, n = sinks.write_csv(versions[name].df, f"{out_dir}/version={name}", f"{name}_cleaned.csv")
        return [(f"{name}_cleaned.csv", name, n)]

    def write_reports(name: str) -> list[tuple[str, str | None, int | None]]:
        df, found = versions[name].df, []
        rep = version_reports(versions[name])
        names = [f.name for f in df.schema.fields]
        dup_cols = spark.createDataFrame(
            [("Duplicate Name", c) for c in duplicates.duplicate_column_names(names)], "dtype string, cols string")
        pairs = duplicates.duplicate_column_values(df, EXCLUDE).select(
            F.lit("Duplicate Values").alias("dtype"), F.concat_ws(", ", "column_a", "column_b").alias("cols"))
        dup_cols = dup_cols.unionByName(pairs).select(F.col("dtype").alias("Duplicate Type"),
                                                      F.col("cols").alias("Column(s)"))
        for stem, frame in (("missing", rep["missing"]), ("consistency", rep["consistency"]),
                            ("validity", rep["validity"]), ("uniqueness", rep["uniqueness"]),
                            ("numeric_profile", rep["numeric_profile"]), ("text_profile", rep["text_profile"]),
                            ("duplicate_columns", dup_cols)):
            small = frame.cache()
            if small.isEmpty():
                continue
            _, n = sinks.write_csv(small, f"{out_dir}/version={name}", f"{stem}_{name}.csv")
            found.append((f"{stem}_{name}.csv", name, n))
        return found

    # Most jobs are short or end with a few tasks; those of other reports then use the idle cores.
    with ThreadPoolExecutor(4) as pool:
        started = [pool.submit(inheritable_thread_target(write), name) for name in versions for write in (write_table, write_reports)]
        manifest = [row for job in started for row in job.result()]
    for name in versions:
        log.note(f"scan {name}")
    tables = {name: version.df for name, version in versions.items()}
    summary = score.quality_summary(tables, EXCLUDE, {name: version.scored for name, version in versions.items()}).cache()
    _, n = sinks.write_csv(summary, out_dir, "quality_summary.csv")
    manifest.append(("quality_summary.csv", None, n))
    _, n = sinks.write_csv(summary.select("version", F.col("data_health_score").alias("health_score")), out_dir,
                           "health_scores.csv")
    manifest.append(("health_scores.csv", None, n))
    names = list(versions)
    diffs = None
    for old, new in zip(names, names[1:]):
        d = drift.version_drift(tables[old], tables[new], old, new, ORDER)
        diffs = d if diffs is None else diffs.unionByName(d)
    if diffs is not None:
        sinks.write_json_lines(diffs, out_dir, "schema_diffs.json")
        manifest.append(("schema_diffs.json", None, None))
    sinks.write_csv(log.read(), out_dir, "transformation_log.csv")
    manifest.append(("transformation_log.csv", None, None))
    return spark.createDataFrame(manifest, "artifact string, version string, rows bigint")


def report_bundle_export(spark, tables_dir, out_dir: str | None = None):
    return export_bundle(spark, measured_versions(spark, tables_dir), out_dir or run_dir(spark, "report_bundle_export"))
