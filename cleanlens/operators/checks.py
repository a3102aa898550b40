"""Completeness, uniqueness and validity checks on any DataFrame.

Each check is one wide aggregate over the table (partial aggregation on the
executors, one small row to the driver's plan), unpivoted into a long report.
Distinct values are counted column by column, because several distinct counts
in one aggregate would hold every row once per column in each task. Reports on
the same table can share both aggregates (``counted`` and ``distinct``).
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanlens.functions import rules
from cleanlens.functions.exprs import (
    by_position,
    data_columns,
    missing,
    present,
    round_half_up,
    text_form,
    unpivot_row,
)

DEFAULT_EXCLUDE = ("row_id",)


def _pct(num: Column, den: Column) -> Column:
    return round_half_up(num.cast("double") / den.cast("double") * F.lit(100.0))


def counters(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE, nulls_invalid: bool = True,
             roles: rules.Roles = rules.GUESSED) -> DataFrame:
    """One row: ``n`` plus, per data column at position i, ``m<i>`` (missing
    cells) and ``<check><i>`` (failures of each format rule it gets)."""
    cols = data_columns(df, exclude)
    pdf = by_position(df)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, name, dt in cols:
        c = F.col(f"_c{i}")
        aggs.append(F.count_if(missing(c, dt)).alias(f"m{i}"))
        text = text_form(present(c, dt), dt)
        for check in roles.checks(name):
            pred = rules.RULE_PREDICATES[check](text, nulls_invalid)
            aggs.append(F.count_if(pred).alias(f"{check}{i}"))
    return pdf.agg(*aggs)


def distinct_counts(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE, approx: bool = False,
                    rsd: float = 0.02, only=None) -> DataFrame:
    """One row: ``d<i>`` = distinct present values of each data column
    (of those whose type passes ``only``, when given).

    An exact count reads one column at a time, so ``df`` should be cheap to read again.
    """
    cols = [c for c in data_columns(df, exclude) if only is None or only(c[2])]
    pdf = by_position(df)
    vals = {i: present(F.col(f"_c{i}"), dt) for i, _, dt in cols}
    if approx or not cols:
        return pdf.agg(F.count(F.lit(1)).alias("n"), *[F.approx_count_distinct(v, rsd).alias(f"d{i}") for i, v in vals.items()]).drop("n")
    counts = [pdf.agg(F.count_distinct(v).alias("d")).select(F.lit(i).alias("i"), "d") for i, v in vals.items()]
    return functools.reduce(DataFrame.unionByName, counts).agg(*[F.max(F.when(F.col("i") == i, F.col("d"))).alias(f"d{i}") for i in vals])


def missing_by_column(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE, counted: DataFrame | None = None) -> DataFrame:
    """``(column, missing_count, missing_percent)`` for columns with a missing cell."""
    cols = data_columns(df, exclude)
    agg = counted or counters(df, exclude)
    rows = [
        {"column": F.lit(name), "missing_count": F.col(f"m{i}"),
         "missing_percent": _pct(F.col(f"m{i}"), F.col("n"))}
        for i, name, _ in cols
    ]
    out = unpivot_row(agg, rows, "column string, missing_count bigint, missing_percent double")
    return out.filter(F.col("missing_count") > 0)


def completeness_score(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE) -> DataFrame:
    """``total_rows, total_columns, missing_cells, overall_missing_score``."""
    cols = data_columns(df, exclude)
    agg = counters(df, exclude)
    k = len(cols)
    cells = sum((F.col(f"m{i}") for i, _, _ in cols), F.lit(0).cast("bigint"))
    total = F.col("n") * F.lit(k)
    score = F.when(total == 0, F.lit(100.0)).otherwise(
        round_half_up(F.lit(100.0) - cells.cast("double") / total.cast("double") * F.lit(100.0)))
    return agg.select(
        F.col("n").cast("bigint").alias("total_rows"),
        F.lit(k).cast("int").alias("total_columns"),
        cells.cast("bigint").alias("missing_cells"),
        score.cast("double").alias("overall_missing_score"),
    )


def _uniqueness_long(df: DataFrame, exclude: Iterable[str], approx: bool, counted: DataFrame | None = None,
                     distinct: DataFrame | None = None) -> DataFrame:
    cols = data_columns(df, exclude)
    cnt = (counted or counters(df, exclude)).select("n", *[f"m{i}" for i, _, _ in cols])
    dst = distinct or distinct_counts(df, exclude, approx)
    agg = cnt.crossJoin(dst)
    den = F.greatest(F.col("n"), F.lit(1))
    rows = []
    for pos, (i, name, _) in enumerate(cols):
        nn = F.col("n") - F.col(f"m{i}")
        d = F.col(f"d{i}")
        pct = _pct(d, den)
        rows.append({
            "_pos": F.lit(pos), "column": F.lit(name), "non_null_count": nn, "distinct_count": d,
            "uniqueness_percent": pct, "is_candidate_key": (d == nn) & (pct >= F.lit(95.0)),
        })
    return unpivot_row(agg, rows, "_pos int, column string, non_null_count bigint, distinct_count bigint, "
                                  "uniqueness_percent double, is_candidate_key boolean")


def uniqueness_by_column(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE, approx: bool = False,
                         counted: DataFrame | None = None, distinct: DataFrame | None = None) -> DataFrame:
    """``(column, non_null_count, distinct_count, uniqueness_percent, is_candidate_key)``.

    Distinct counts skip missing values; the denominator ``max(n, 1)`` keeps
    them.  ``approx=True`` swaps the exact count for HyperLogLog++.
    """
    return _uniqueness_long(df, exclude, approx, counted, distinct).drop("_pos")


def candidate_keys(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE) -> DataFrame:
    """Single columns whose present values never repeat and cover >= 95% of rows."""
    u = uniqueness_by_column(df, exclude)
    return u.filter("is_candidate_key").select("column", "uniqueness_percent", "non_null_count")


def uniqueness_score(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE) -> DataFrame:
    """``agg_uniqueness_percent``: best column if >= 90, else the mean; and ``best_column``."""
    u = _uniqueness_long(df, exclude, approx=False)
    best = F.max_by("column", F.struct(F.col("uniqueness_percent"), -F.col("_pos")))
    top = F.max("uniqueness_percent")
    score = (F.when(F.count(F.lit(1)) == 0, F.lit(100.0))
             .when(top >= F.lit(90.0), top)
             .otherwise(round_half_up(F.avg("uniqueness_percent"))))
    return u.agg(score.cast("double").alias("agg_uniqueness_percent"), best.alias("best_column"))


def format_issues(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE, nulls_invalid: bool = True,
                  roles: rules.Roles = rules.GUESSED, counted: DataFrame | None = None) -> DataFrame:
    """``(column, check, invalid_count)`` for each failing (column, rule) pair."""
    cols = data_columns(df, exclude)
    agg = counted or counters(df, exclude, nulls_invalid, roles)
    rows = [
        {"column": F.lit(name), "check": F.lit(check), "invalid_count": F.col(f"{check}{i}")}
        for i, name, _ in cols for check in roles.checks(name)
    ]
    out = unpivot_row(agg, rows, "column string, check string, invalid_count bigint")
    return out.filter(F.col("invalid_count") > 0)


def email_format(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE, nulls_invalid: bool = True,
                 roles: rules.Roles = rules.GUESSED) -> DataFrame:
    return format_issues(df, exclude, nulls_invalid, roles).filter(F.col("check") == "email_format")


def phone_format(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE, nulls_invalid: bool = True,
                 roles: rules.Roles = rules.GUESSED) -> DataFrame:
    return format_issues(df, exclude, nulls_invalid, roles).filter(F.col("check") == "phone_format")


def validity_by_column(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE, roles: rules.Roles = rules.GUESSED,
                       counted: DataFrame | None = None) -> DataFrame:
    """``(column, invalid_count, valid_count, validity_percent)`` for every data column."""
    cols = data_columns(df, exclude)
    agg = counted or counters(df, exclude, roles=roles)
    den = F.greatest(F.col("n"), F.lit(1))
    rows = []
    for i, name, _ in cols:
        inv = sum((F.col(f"{c}{i}") for c in roles.checks(name)), F.lit(0).cast("bigint"))
        valid = F.greatest(F.lit(0).cast("bigint"), den - inv)
        rows.append({"column": F.lit(name), "invalid_count": inv, "valid_count": valid,
                     "validity_percent": _pct(valid, den)})
    return unpivot_row(agg, rows, "column string, invalid_count bigint, valid_count bigint, validity_percent double")


def validity_score(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE, roles: rules.Roles = rules.GUESSED) -> DataFrame:
    """``avg_validity_percent``: plain mean of the per-column percentages."""
    v = validity_by_column(df, exclude, roles)
    score = F.when(F.count(F.lit(1)) == 0, F.lit(100.0)).otherwise(round_half_up(F.avg("validity_percent")))
    return v.agg(score.cast("double").alias("avg_validity_percent"))


# Score formulas over the aggregate rows above, shared by the quality score
# so that it reads each aggregate once.

def completeness_expr(cols) -> Column:
    k = len(cols)
    cells = sum((F.col(f"m{i}") for i, _, _ in cols), F.lit(0).cast("bigint"))
    total = F.col("n") * F.lit(k)
    return F.when(total == 0, F.lit(100.0)).otherwise(
        round_half_up(F.lit(100.0) - cells.cast("double") / total.cast("double") * F.lit(100.0)))


def validity_percent_exprs(cols, roles: rules.Roles = rules.GUESSED) -> list[Column]:
    den = F.greatest(F.col("n"), F.lit(1))
    out = []
    for i, name, _ in cols:
        inv = sum((F.col(f"{c}{i}") for c in roles.checks(name)), F.lit(0).cast("bigint"))
        out.append(_pct(F.greatest(F.lit(0).cast("bigint"), den - inv), den))
    return out


def mean_score(pcts: list[Column]) -> Column:
    if not pcts:
        return F.lit(100.0)
    return round_half_up(sum(pcts, F.lit(0.0)) / F.lit(float(len(pcts))))


def uniqueness_expr(cols) -> Column:
    den = F.greatest(F.col("n"), F.lit(1))
    pcts = [_pct(F.col(f"d{i}"), den) for i, _, _ in cols]
    if not pcts:
        return F.lit(100.0)
    top = F.greatest(*pcts) if len(pcts) > 1 else pcts[0]
    return F.when(top >= F.lit(90.0), top).otherwise(mean_score(pcts))


def issue_count_expr(cols, roles: rules.Roles = rules.GUESSED) -> Column:
    terms = [F.when(F.col(f"{c}{i}") > 0, F.lit(1)).otherwise(F.lit(0)) for i, name, _ in cols for c in roles.checks(name)]
    return sum(terms, F.lit(0))
