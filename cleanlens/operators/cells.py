"""Checks and scores over many table versions at once, held as long cells.

Hundreds of uploaded files with different headers do not fit one schema, and
looping over them from the driver would run hundreds of small jobs.  Instead
every file's cells sit in one long table ``(version, record_no, position,
column, type, is_null, text)`` and each metric is a grouped aggregate keyed by
``(version, position)`` or ``version``: one job covers every version, and the
work spreads over the cluster however the files are sized.

``text`` is the cell's canonical text for its type (bigint digits, doubles
with a fractional part, booleans true/false, ISO times, text as is), so equal
values have equal text and the format rules see what a tabular tool prints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanlens.functions import rules
from cleanlens.functions.exprs import blank, round_half_up
from cleanlens.operators.stats import grouped_medians

INT_PATTERN = r"^[-+]?[0-9]+$"
FLOAT_PATTERN = r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"
SPECIAL_FLOAT_PATTERN = r"(?i)^[-+]?(inf|nan)$"
BOOL_TEXTS = ("True", "False", "TRUE", "FALSE", "true", "false")


def _pct(num: Column, den: Column) -> Column:
    return round_half_up(num.cast("double") / den.cast("double") * F.lit(100.0))


def as_double(raw: Column) -> Column:
    low = F.lower(raw)
    return (F.when(low.rlike(r"^\+?inf$"), F.lit(float("inf")))
            .when(low == "-inf", F.lit(float("-inf")))
            .when(low.rlike(r"^[-+]?nan$"), F.lit(float("nan")))
            .otherwise(raw.try_cast("double")))


def double_text(d: Column) -> Column:
    """Canonical text of a double: plain decimals with a fractional part in
    the range a tabular tool prints plainly, scientific form outside it."""
    plain = F.regexp_replace(F.regexp_replace(d.cast("decimal(38,10)").cast("string"), r"0+$", ""), r"\.$", ".0")
    a = F.abs(d)
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(d), F.lit("nan"))
            .when(d == F.lit(float("inf")), F.lit("inf"))
            .when(d == F.lit(float("-inf")), F.lit("-inf"))
            .when(d == 0, F.lit("0.0"))
            .when((a >= F.lit(1e7)) & (a < F.lit(1e16)), plain)
            .otherwise(d.cast("string")))


def infer_types(cells: DataFrame) -> DataFrame:
    """``(version, position, inferred_type, null_count)`` over the non-null cells:
    bigint if all are 64-bit integers, else double if all are decimal numbers
    (or inf / nan), else boolean if all are True/False spellings, else string.
    An all-null column is double."""
    v = F.col("raw")
    nn = ~F.col("is_null")
    is_int = v.rlike(INT_PATTERN) & v.try_cast("bigint").isNotNull()
    is_flt = v.rlike(FLOAT_PATTERN) | v.rlike(SPECIAL_FLOAT_PATTERN)
    g = cells.groupBy("version", "position").agg(
        F.count_if(F.col("is_null")).alias("null_count"), F.count_if(nn).alias("_nn"),
        F.count_if(nn & ~is_int).alias("_not_int"), F.count_if(nn & ~is_flt).alias("_not_flt"),
        F.count_if(nn & ~v.isin(list(BOOL_TEXTS))).alias("_not_bool"))
    t = (F.when(F.col("_nn") == 0, F.lit("double")).when(F.col("_not_int") == 0, F.lit("bigint"))
         .when(F.col("_not_flt") == 0, F.lit("double")).when(F.col("_not_bool") == 0, F.lit("boolean"))
         .otherwise(F.lit("string")))
    return g.select("version", "position", t.alias("inferred_type"), F.col("null_count").cast("bigint"))


def typed_cells(cells: DataFrame, types: DataFrame) -> DataFrame:
    """Cells with their column's type and canonical ``text`` (null where missing)."""
    j = cells.join(types.select("version", "position", F.col("inferred_type").alias("type")), ["version", "position"])
    raw = F.when(~F.col("is_null"), F.col("raw"))
    text = (F.when(F.col("type") == "bigint", raw.try_cast("bigint").cast("string"))
            .when(F.col("type") == "double", double_text(as_double(raw)))
            .when(F.col("type") == "boolean", F.lower(raw))
            .otherwise(raw))
    return j.select("version", "record_no", "position", "column", "type", "is_null", "raw", text.alias("text"),
                    text.alias("day_text"))


def column_stats(tcells: DataFrame, columns: DataFrame, nulls_invalid: bool = True,
                 roles: rules.Roles = rules.GUESSED) -> DataFrame:
    """Per ``(version, position, column)``: nulls, present, distinct present
    values and failures of each format rule that the column's role selects."""
    email = roles.column("email", F.col("column"))
    phone = roles.column("phone", F.col("column"))
    t = F.col("text")
    c = tcells.groupBy("version", "position").agg(
        F.count_if(F.col("is_null")).alias("nulls"), F.count_if(~F.col("is_null")).alias("present"),
        F.count_if(email & rules.email_invalid(t, nulls_invalid)).alias("email_bad"),
        F.count_if(phone & rules.phone_invalid(t, nulls_invalid)).alias("phone_bad"))
    d = (tcells.filter(~F.col("is_null")).groupBy("version", "position", "text").agg(F.lit(1).alias("_x"))
         .groupBy("version", "position").agg(F.count(F.lit(1)).alias("distinct")))
    j = columns.join(c, ["version", "position"], "left").join(d, ["version", "position"], "left")
    return j.select("version", "position", "column",
                    *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k)
                      for k in ("nulls", "present", "distinct", "email_bad", "phone_bad")],
                    roles.column("email", F.col("column")).alias("email_rule"),
                    roles.column("phone", F.col("column")).alias("phone_rule"))


def duplicate_counts(tcells: DataFrame, columns: DataFrame, roles: rules.Roles = rules.GUESSED) -> DataFrame:
    """``(version, dup)``: rows in groups of two or more equal rows, compared on
    the columns that are not ids (all of them if every one is),
    missing values equal and times cut to the day."""
    idlike = roles.column("id", F.col("column"))
    per_version = columns.groupBy("version").agg(F.count_if(~idlike).alias("_kept"))
    use = columns.join(per_version, "version").filter(~idlike | (F.col("_kept") == 0)).select("version", "position")
    keyed = tcells.join(use, ["version", "position"]).groupBy("version", "record_no").agg(
        F.array_sort(F.collect_list(F.struct("position", "day_text"))).alias("_key"))
    groups = keyed.groupBy("version", "_key").agg(F.count(F.lit(1)).alias("_cnt"))
    return groups.groupBy("version").agg(F.sum(F.when(F.col("_cnt") > 1, F.col("_cnt")).otherwise(0)).alias("dup"))


def version_scores(tcells: DataFrame, columns: DataFrame, versions: DataFrame,
                   roles: rules.Roles = rules.GUESSED) -> DataFrame:
    """Per version: size, missing and duplicate figures and every quality score.

    ``versions`` holds ``(version, rows, cols)``; a version without records
    scores uniqueness 0 and the other dimensions 100.
    """
    st = column_stats(tcells, columns, roles=roles).join(versions.select("version", F.col("rows").alias("n")), "version")
    den = F.greatest(F.col("n"), F.lit(1))
    inv = F.when(F.col("email_rule"), F.col("email_bad")).otherwise(0) + F.when(
        F.col("phone_rule"), F.col("phone_bad")).otherwise(0)
    st = st.withColumn("_vpct", _pct(F.greatest(F.lit(0), den - inv), den)).withColumn(
        "_upct", _pct(F.col("distinct"), den)).withColumn(
        "_issues", F.when(F.col("email_rule") & (F.col("email_bad") > 0), 1).otherwise(0)
        + F.when(F.col("phone_rule") & (F.col("phone_bad") > 0), 1).otherwise(0))
    per = st.groupBy("version").agg(F.sum("nulls").alias("_nulls"), F.avg("_vpct").alias("_vavg"),
                                    F.max("_upct").alias("_umax"), F.avg("_upct").alias("_uavg"),
                                    F.sum("_issues").alias("_issues"))
    dup = duplicate_counts(tcells, columns, roles)
    j = versions.join(per, "version", "left").join(dup, "version", "left")
    n, k = F.col("rows"), F.col("cols")
    cells_total = n * k
    completeness = F.when(cells_total == 0, F.lit(100.0)).otherwise(round_half_up(
        F.lit(100.0) - F.coalesce(F.col("_nulls"), F.lit(0)).cast("double") / cells_total.cast("double") * 100.0))
    validity = F.when(k == 0, F.lit(100.0)).otherwise(round_half_up(F.col("_vavg")))
    uniq = (F.when(k == 0, F.lit(100.0)).when(F.col("_umax") >= 90.0, F.col("_umax"))
            .otherwise(round_half_up(F.col("_uavg"))))
    dup_pct = F.when(n == 0, F.lit(0.0)).otherwise(
        round_half_up(F.coalesce(F.col("dup"), F.lit(0)).cast("double") / n.cast("double") * 100.0))
    consistency = F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(rules.CONSISTENCY_PENALTY)
                             * F.coalesce(F.col("_issues"), F.lit(0)).cast("double"))
    s = j.select("*", completeness.alias("completeness_score"), validity.cast("double").alias("validity_score"),
                 uniq.cast("double").alias("uniqueness_score"), dup_pct.alias("duplicate_rows_percent"),
                 consistency.alias("consistency_score"))
    total = (F.col("completeness_score") * 0.40 + F.col("validity_score") * 0.20
             + (F.lit(100.0) - F.col("duplicate_rows_percent")) * 0.15 + F.col("uniqueness_score") * 0.15
             + F.col("consistency_score") * 0.10)
    health = round_half_up(F.least(F.lit(100.0), F.greatest(F.lit(0.0), total)))
    return s.select("version", F.col("rows").cast("bigint").alias("total_rows"),
                    F.col("cols").cast("int").alias("total_columns"),
                    F.col("completeness_score").alias("overall_missing_score"), "duplicate_rows_percent",
                    health.alias("data_health_score"), "completeness_score", "validity_score", "uniqueness_score",
                    "consistency_score")


def missing_by_column(tcells: DataFrame, columns: DataFrame, versions: DataFrame) -> DataFrame:
    return missing_report(column_stats(tcells, columns).join(versions.select("version", "rows"), "version")).drop("position")


def candidate_keys(tcells: DataFrame, columns: DataFrame, versions: DataFrame) -> DataFrame:
    u = uniqueness_report(column_stats(tcells, columns).join(versions.select("version", "rows"), "version"))
    return u.filter("is_candidate_key").select("version", "column", "non_null_count", "distinct_count", "uniqueness_percent")


# Reports by column, from ``column_stats`` joined with each version's ``rows``.

def missing_report(stats: DataFrame) -> DataFrame:
    return stats.filter(F.col("nulls") > 0).select("version", "position", "column", F.col("nulls").alias("missing_count"),
                                                   _pct(F.col("nulls"), F.col("rows")).alias("missing_percent"))


def uniqueness_report(stats: DataFrame) -> DataFrame:
    pct = _pct(F.col("distinct"), F.greatest(F.col("rows"), F.lit(1)))
    return stats.select("version", "position", "column", F.col("present").alias("non_null_count"), F.col("distinct").alias("distinct_count"),
                        pct.alias("uniqueness_percent"), ((F.col("distinct") == F.col("present")) & (pct >= 95.0)).alias("is_candidate_key"))


def validity_report(stats: DataFrame) -> DataFrame:
    den = F.greatest(F.col("rows"), F.lit(1))
    invalid = F.when(F.col("email_rule"), F.col("email_bad")).otherwise(0) + F.when(F.col("phone_rule"), F.col("phone_bad")).otherwise(0)
    valid = F.greatest(F.lit(0), den - invalid)
    return stats.select("version", "position", "column", invalid.alias("invalid_count"), valid.alias("valid_count"), _pct(valid, den).alias("validity_percent"))


def consistency_report(stats: DataFrame) -> DataFrame:
    checks = F.array(*[F.struct(F.lit(f"{c}_format").alias("check"), F.when(F.col(f"{c}_rule"), F.col(f"{c}_bad")).alias("invalid_count"))
                       for c in ("email", "phone")])
    return stats.select("version", "position", "column", F.inline(checks)).filter("invalid_count > 0")


def numeric_profile(tcells: DataFrame, columns: DataFrame) -> DataFrame:
    """Range, centre, spread and sign counts of every bigint or double column with a present value; NaN counts as null."""
    keys = ["version", "position"]
    number = F.when(F.col("type") == "bigint", F.col("text").cast("double")).otherwise(as_double(F.when(~F.col("is_null"), F.col("raw"))))
    values = tcells.filter(F.col("type").isin("bigint", "double")).select(*keys, F.nanvl(number, F.lit(None).cast("double")).alias("v"))
    v, n = F.col("v"), F.count(F.lit(1))
    found = values.groupBy(*keys).agg(
        F.min("v").alias("min"), F.max("v").alias("max"), F.avg("v").alias("mean"), F.coalesce(F.stddev_samp("v"), F.lit(0.0)).alias("std"),
        F.count_if(v.isNull()).alias("null_count"), F.count_if(v == 0).alias("zero_count"), F.count_if(v < 0).alias("negative_count"),
        F.count_if(v > 0).alias("positive_count"), _pct(F.count_if(v == 0), n).alias("zero_percent"), _pct(F.count_if(v.isNull()), n).alias("null_percent"))
    whole = found.join(grouped_medians(values.filter("v IS NOT NULL"), keys, "v"), keys).join(columns, keys)
    return whole.select(*keys, "column", "min", "max", "mean", "median", "std", "null_count", "zero_count", "negative_count", "positive_count",
                        "zero_percent", "null_percent")


def text_profile(tcells: DataFrame, stats: DataFrame) -> DataFrame:
    """Lengths, blanks, nulls and distinct values of every string column with a value."""
    keys, text, n = ["version", "position"], F.col("text"), F.count(F.lit(1))
    blanks = F.count_if(text.isNotNull() & blank(text))
    found = tcells.filter("type = 'string'").groupBy(*keys).agg(
        F.avg(F.char_length(text)).alias("avg_length"), F.min(F.char_length(text)).alias("min_length"), F.max(F.char_length(text)).alias("max_length"),
        F.count_if(text.isNull()).alias("null_count"), blanks.alias("blank_count"), _pct(blanks, n).alias("blank_percent"),
        _pct(F.count_if(text.isNull()), n).alias("null_percent"))
    return found.filter("avg_length IS NOT NULL").join(stats.select(*keys, "column", F.col("distinct").alias("distinct_count")), keys).select(
        *keys, "column", "avg_length", "min_length", "max_length", "null_count", "blank_count", "blank_percent", "null_percent", "distinct_count")


def duplicate_column_values(tcells: DataFrame, columns: DataFrame, versions: DataFrame) -> DataFrame:
    """Pairs of header positions ``i < j`` of a version that agree on every record.

    Columns are fingerprinted (null count, sum of text hashes as a decimal)
    per version; only pairs with equal fingerprints are checked cell by cell,
    by joining the two columns' cells on the record.
    """
    fp = tcells.groupBy("version", "position").agg(
        F.count_if(F.col("text").isNull()).alias("z"),
        F.coalesce(F.sum(F.xxhash64("text").cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("h"))
    cols = columns.join(fp, ["version", "position"], "left").select(
        "version", "position", "column", F.coalesce("z", F.lit(0)).alias("z"),
        F.coalesce("h", F.lit(0).cast("decimal(38,0)")).alias("h"))
    a = cols.select("version", F.col("position").alias("position_a"), F.col("column").alias("column_a"), "z", "h")
    b = cols.select("version", F.col("position").alias("position_b"), F.col("column").alias("column_b"), "z", "h")
    cand = a.join(b, ["version", "z", "h"]).filter(F.col("position_a") < F.col("position_b")).select(
        "version", "position_a", "column_a", "position_b", "column_b")
    ca = tcells.select("version", "record_no", F.col("position").alias("position_a"), F.col("text").alias("ta"))
    cb = tcells.select("version", "record_no", F.col("position").alias("position_b"), F.col("text").alias("tb"))
    pairs = cand.join(ca, ["version", "position_a"]).join(cb, ["version", "record_no", "position_b"])
    bad = pairs.filter(~F.col("ta").eqNullSafe(F.col("tb"))).select("version", "position_a", "position_b").distinct()
    out = cand.join(bad, ["version", "position_a", "position_b"], "left_anti")
    return out.select("version", F.col("position_a").cast("int"), "column_a", F.col("position_b").cast("int"),
                      "column_b")


def first_values(tcells: DataFrame, sample: int | None = 200) -> DataFrame:
    """``(version, position, value)``: distinct lowercased text of the first
    present values of each column in record order (a window-limited top-k)."""
    p = tcells.filter(F.col("text").isNotNull())
    if sample is not None:
        w = Window.partitionBy("version", "position").orderBy("record_no")
        p = p.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= sample)
    return p.select("version", "position", F.lower("text").alias("value")).distinct()
