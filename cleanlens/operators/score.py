"""The explainable quality score: seven dimensions and their weighted sum.

A score costs three readings of the table whatever its width: one aggregate of
cheap counters (missing cells and format failures), one distinct count of each
column, and one grouped count of repeated rows.  The three one-row results are
cross-joined and combined in a single projection.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanlens.functions import rules
from cleanlens.functions.exprs import data_columns, round_half_up
from cleanlens.operators import checks
from cleanlens.operators.duplicates import duplicates_exact

DEFAULT_EXCLUDE = ("row_id",)

DIMENSIONS = ("completeness_score", "validity_score", "duplicate_score", "uniqueness_score",
              "consistency_score", "schema_stability_score", "overall_quality_score")


def overall_expr(parts: dict[str, Column]) -> Column:
    """Weighted sum of the already rounded inputs, clamped to 0..100, rounded."""
    total = sum((parts[k] * F.lit(w) for k, w in rules.SCORE_WEIGHTS.items()), F.lit(0.0))
    return round_half_up(F.least(F.lit(100.0), F.greatest(F.lit(0.0), total)))


def consistency_expr(issues: Column) -> Column:
    return F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(rules.CONSISTENCY_PENALTY) * issues.cast("double"))


def score_frame(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE, roles: rules.Roles = rules.GUESSED, counted: DataFrame | None = None,
                distinct: DataFrame | None = None, repeated: DataFrame | None = None) -> DataFrame:
    """One row: ``n``, ``k`` and every dimension, plus the summary figures
    (``overall_missing_score``, ``duplicate_rows_percent``) they come from.

    ``counted``, ``distinct`` and ``repeated`` are the aggregates behind it, if the caller has them.
    """
    cols = data_columns(df, exclude)
    cnt = counted or checks.counters(df, exclude, roles=roles)
    dst = distinct or checks.distinct_counts(df, exclude)
    dup = (repeated or duplicates_exact(df, exclude, roles)).select("duplicate_rows_percent")
    j = cnt.crossJoin(dst).crossJoin(dup)
    parts = {
        "completeness_score": checks.completeness_expr(cols),
        "validity_score": checks.mean_score(checks.validity_percent_exprs(cols, roles)),
        "duplicate_score": F.lit(100.0) - F.col("duplicate_rows_percent"),
        "uniqueness_score": checks.uniqueness_expr(cols),
        "consistency_score": consistency_expr(checks.issue_count_expr(cols, roles)),
    }
    staged = j.select(F.col("n").cast("bigint").alias("total_rows"), F.lit(len(cols)).cast("int").alias("total_columns"),
                      F.col("duplicate_rows_percent"), *[v.cast("double").alias(k) for k, v in parts.items()])
    return staged.select(
        "*", F.lit(100.0).alias("schema_stability_score"),
        overall_expr({k: F.col(k) for k in rules.SCORE_WEIGHTS}).alias("overall_quality_score"),
        F.col("completeness_score").alias("overall_missing_score"))


def quality_dimensions(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE, roles: rules.Roles = rules.GUESSED) -> DataFrame:
    """The seven scores as one row."""
    return score_frame(df, exclude, roles).select(*DIMENSIONS)


def health_score(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE) -> DataFrame:
    return score_frame(df, exclude).select(F.col("overall_quality_score").alias("health_score"))


SUMMARY_COLUMNS = ("version", "total_rows", "total_columns", "overall_missing_score", "duplicate_rows_percent",
                   "data_health_score", "completeness_score", "validity_score", "uniqueness_score", "consistency_score")


def quality_summary(versions: dict[str, DataFrame], exclude: Iterable[str] = DEFAULT_EXCLUDE,
                    scored: dict[str, DataFrame] | None = None) -> DataFrame:
    """One summary row per named version, each computed on that version alone; ``scored`` holds score frames known already."""
    frames = []
    for name, df in versions.items():
        s = (scored or {}).get(name) or score_frame(df, exclude)
        frames.append(s.select(F.lit(name).alias("version"), "total_rows", "total_columns", "overall_missing_score",
                               "duplicate_rows_percent", F.col("overall_quality_score").alias("data_health_score"),
                               "completeness_score", "validity_score", "uniqueness_score", "consistency_score"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
