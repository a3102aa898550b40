"""Column profiles and the statistics behind distribution charts.

Each profile is one aggregate over the table.  Medians use the bracketed
exact selection in ``stats``; density curves join a broadcast grid (200
points per column, a fixed size) to the distinct values and sum kernels in a
grouped aggregate with only ``200 x columns`` groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanlens.functions.exprs import (
    blank,
    by_position,
    data_columns,
    is_numeric,
    is_string,
    missing,
    present,
    round_half_up,
    unpivot_row,
)
from cleanlens.operators.checks import counters, distinct_counts
from cleanlens.operators.stats import approx_medians, exact_medians
from cleanlens.session import written

DEFAULT_EXCLUDE = ("row_id",)

NUMERIC_PROFILE_SCHEMA = (
    "column string, min double, max double, mean double, median double, std double, null_count bigint, "
    "zero_count bigint, negative_count bigint, positive_count bigint, zero_percent double, null_percent double")


def numeric_columns(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE) -> list[tuple[int, str, T.DataType]]:
    return [c for c in data_columns(df, exclude) if is_numeric(c[2])]


def _pct(num, den):
    return round_half_up(num.cast("double") / den.cast("double") * F.lit(100.0))


def profile_numeric(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE, approx: bool = False) -> DataFrame:
    """Per numeric column with a present value: range, mean, median, sample
    std (0 for one value), null / zero / negative / positive counts and shares."""
    cols = numeric_columns(df, exclude)
    pdf = by_position(df)
    if not cols:
        return df.sparkSession.createDataFrame([], NUMERIC_PROFILE_SCHEMA)
    vals = {i: present(F.col(f"_c{i}"), dt).cast("double") for i, _, dt in cols}
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, _, dt in cols:
        v = vals[i]
        aggs += [
            F.count(v).alias(f"m{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
            F.avg(v).alias(f"mu{i}"), F.coalesce(F.stddev_samp(v), F.lit(0.0)).alias(f"sd{i}"),
            F.count_if(missing(F.col(f"_c{i}"), dt)).alias(f"z{i}"),
            F.count_if(v == 0).alias(f"zero{i}"), F.count_if(v < 0).alias(f"neg{i}"),
            F.count_if(v > 0).alias(f"pos{i}"),
        ]
    agg = pdf.agg(*aggs)
    items = [(str(i), vals[i]) for i, _, _ in cols]
    med = approx_medians(pdf, items) if approx else exact_medians(pdf, items)
    rows = []
    for i, name, _ in cols:
        m = med[str(i)]
        rows.append({
            "_m": F.col(f"m{i}"), "column": F.lit(name), "min": F.col(f"lo{i}"), "max": F.col(f"hi{i}"),
            "mean": F.col(f"mu{i}"), "median": F.lit(m), "std": F.col(f"sd{i}"), "null_count": F.col(f"z{i}"),
            "zero_count": F.col(f"zero{i}"), "negative_count": F.col(f"neg{i}"), "positive_count": F.col(f"pos{i}"),
            "zero_percent": _pct(F.col(f"zero{i}"), F.col("n")), "null_percent": _pct(F.col(f"z{i}"), F.col("n")),
        })
    out = unpivot_row(agg, rows, "_m bigint, " + NUMERIC_PROFILE_SCHEMA)
    return out.filter(F.col("_m") > 0).drop("_m")


def profile_text(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE, distinct: DataFrame | None = None) -> DataFrame:
    """Per text column with a value: lengths (code points, untrimmed), nulls,
    blanks (empty after stripping) and exact distinct count."""
    cols = [c for c in data_columns(df, exclude) if is_string(c[2])]
    schema = ("column string, avg_length double, min_length int, max_length int, null_count bigint, "
              "blank_count bigint, blank_percent double, null_percent double, distinct_count bigint")
    if not cols:
        return df.sparkSession.createDataFrame([], schema)
    pdf = by_position(df)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, _, _ in cols:
        c = F.col(f"_c{i}")
        ln = F.char_length(c)
        aggs += [F.count(c).alias(f"nn{i}"), F.avg(ln).alias(f"al{i}"), F.min(ln).alias(f"lo{i}"),
                 F.max(ln).alias(f"hi{i}"), F.count_if(c.isNull()).alias(f"z{i}"),
                 F.count_if(c.isNotNull() & blank(c)).alias(f"b{i}")]
    agg = pdf.agg(*aggs).crossJoin(distinct or distinct_counts(df, exclude, only=is_string))
    rows = [{
        "_nn": F.col(f"nn{i}"), "column": F.lit(name), "avg_length": F.col(f"al{i}"), "min_length": F.col(f"lo{i}"),
        "max_length": F.col(f"hi{i}"), "null_count": F.col(f"z{i}"), "blank_count": F.col(f"b{i}"),
        "blank_percent": _pct(F.col(f"b{i}"), F.col("n")), "null_percent": _pct(F.col(f"z{i}"), F.col("n")),
        "distinct_count": F.col(f"d{i}"),
    } for i, name, _ in cols]
    out = unpivot_row(agg, rows, "_nn bigint, " + schema)
    return out.filter(F.col("_nn") > 0).drop("_nn")


def global_rank(df: DataFrame, order_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``_rank`` = 1..n in ``order_col`` order (values must be unique).

    Range-partition on the order column, sort within partitions and number
    rows locally; a tiny per-partition count table (one row per partition,
    broadcast) supplies each partition's offset.  No single-task window.  The
    numbered rows are written once: ranges drawn a second time may differ.
    """
    spark = df.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    r = df.repartitionByRange(p, F.col(order_col)).sortWithinPartitions(order_col)
    r = r.withColumn("_mid", F.monotonically_increasing_id())
    r = r.withColumn("_pid", F.shiftright("_mid", 33)).withColumn("_off", F.col("_mid").bitwiseAND((1 << 33) - 1))
    r = written(r, "global-rank")
    sizes = r.groupBy("_pid").agg(F.count(F.lit(1)).alias("_sz"))
    from pyspark.sql import Window

    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_sz").over(w), F.lit(0))).select("_pid", "_start")
    out = r.join(F.broadcast(starts), "_pid").withColumn("_rank", F.col("_start") + F.col("_off") + F.lit(1))
    return out.drop("_mid", "_pid", "_off", "_start")


def missingness_matrix(df: DataFrame, order_col: str = "row_id", buckets: int = 100,
                       exclude: Iterable[str] | None = None) -> DataFrame:
    """``(row_bucket, column, rows, missing, missing_fraction)`` by band of row order."""
    excl = list(exclude) if exclude is not None else [order_col]
    cols = data_columns(df, excl)
    pdf = by_position(df)
    pdf = pdf.select(F.col(f"_c{df.columns.index(order_col)}").alias("_order"), *[missing(F.col(f"_c{i}"), dt).alias(f"_m{i}") for i, _, dt in cols])
    ranked = global_rank(pdf, "_order")
    n = pdf.agg(F.count(F.lit(1)).alias("_n"))
    b = ranked.crossJoin(F.broadcast(n)).withColumn(
        "row_bucket", F.floor((F.col("_rank") - 1) * F.lit(buckets) / F.col("_n")).cast("int"))
    agg = b.groupBy("row_bucket").agg(F.count(F.lit(1)).alias("rows"),
                                      *[F.count_if(f"_m{i}").alias(f"m{i}") for i, _, dt in cols])
    structs = [F.struct(F.lit(name).alias("column"), F.col(f"m{i}").cast("bigint").alias("missing")) for i, name, _ in cols]
    long = agg.select("row_bucket", "rows", F.inline(F.array(*structs)))
    return long.select("row_bucket", "column", F.col("rows").cast("bigint"), "missing",
                       (F.col("missing") / F.col("rows")).cast("double").alias("missing_fraction"))


def correlation_matrix(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns, on pairwise-complete rows."""
    cols = numeric_columns(df, exclude)
    schema = "column_a string, column_b string, pairs bigint, correlation double"
    if not cols:
        return df.sparkSession.createDataFrame([], schema)
    pdf = by_position(df)
    vals = {i: present(F.col(f"_c{i}"), dt).cast("double") for i, _, dt in cols}
    aggs = []
    for a in range(len(cols)):
        for b in range(a, len(cols)):
            x, y = vals[cols[a][0]], vals[cols[b][0]]
            aggs += [F.regr_count(y, x).alias(f"n_{a}_{b}"), F.regr_sxx(y, x).alias(f"xx_{a}_{b}"),
                     F.regr_syy(y, x).alias(f"yy_{a}_{b}"), F.regr_sxy(y, x).alias(f"xy_{a}_{b}")]
    agg = pdf.agg(*aggs)
    rows = []
    for a in range(len(cols)):
        for b in range(len(cols)):
            lo, hi = min(a, b), max(a, b)
            n = F.col(f"n_{lo}_{hi}")
            xx, yy, xy = F.col(f"xx_{lo}_{hi}"), F.col(f"yy_{lo}_{hi}"), F.col(f"xy_{lo}_{hi}")
            ok = (n >= 2) & (xx > 0) & (yy > 0)
            if a == b:
                r = F.when(ok, F.lit(1.0))
            else:
                r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), xy / F.sqrt(xx * yy))))
            rows.append({"column_a": F.lit(cols[a][1]), "column_b": F.lit(cols[b][1]), "pairs": n, "correlation": r})
    return unpivot_row(agg, rows, schema)


def distribution_shape(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE) -> DataFrame:
    """``(column, count, mean, skewness)``; skewness is bias-corrected, null
    below three values and 0 for a constant column."""
    cols = numeric_columns(df, exclude)
    schema = "column string, count bigint, mean double, skewness double"
    if not cols:
        return df.sparkSession.createDataFrame([], schema)
    pdf = by_position(df)
    aggs = []
    for i, _, dt in cols:
        v = present(F.col(f"_c{i}"), dt).cast("double")
        aggs += [F.count(v).alias(f"m{i}"), F.avg(v).alias(f"mu{i}"), F.skewness(v).alias(f"g{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    agg = pdf.agg(*aggs)
    rows = []
    for i, name, _ in cols:
        m = F.col(f"m{i}").cast("double")
        corr = F.sqrt(m * (m - 1)) / (m - 2)
        sk = (F.when(F.col(f"m{i}") < 3, F.lit(None).cast("double"))
              .when(F.col(f"lo{i}") == F.col(f"hi{i}"), F.lit(0.0))
              .otherwise(round_half_up(F.col(f"g{i}") * corr)))
        rows.append({"column": F.lit(name), "count": F.col(f"m{i}"), "mean": F.col(f"mu{i}"), "skewness": sk})
    return unpivot_row(agg, rows, schema).filter(F.col("count") >= 1)


def density_curve(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE, points: int = 200,
                  binned: bool = False, bins_per_bandwidth: int = 50) -> DataFrame:
    """Gaussian kernel density of each numeric column on a ``points`` grid.

    Bandwidth ``h = s * m^(-1/5)``; grid from ``min - 3h`` to ``max + 3h``.
    Exact mode sums a kernel per distinct value (weighted by its count);
    ``binned`` first rounds values to bins of width ``h / bins_per_bandwidth``,
    which bounds the work by the value range instead of the distinct count.
    """
    spark = df.sparkSession
    schema = "column string, point_no int, x double, density double, bandwidth double"
    cols = numeric_columns(df, exclude)
    if not cols:
        return spark.createDataFrame([], schema)
    pdf = by_position(df)
    vals = {i: present(F.col(f"_c{i}"), dt).cast("double") for i, _, dt in cols}
    st = pdf.agg(*[F.struct(F.count(vals[i]).alias("m"), F.stddev_samp(vals[i]).alias("s"), F.min(vals[i]).alias("lo"),
                            F.max(vals[i]).alias("hi")).alias(f"s{i}") for i, _, _ in cols]).collect()[0]
    grid, params = [], []
    for i, name, _ in cols:
        s = st[f"s{i}"]
        if s["m"] < 2 or s["s"] is None or not s["s"] > 0:
            continue
        h = s["s"] * s["m"] ** (-0.2)
        lo, hi = s["lo"] - 3 * h, s["hi"] + 3 * h
        step = (hi - lo) / (points - 1)
        for k in range(points):
            grid.append((i, name, k, lo + k * step if k < points - 1 else hi, h))
        params.append((i, s["m"], h, s["lo"]))
    if not params:
        return spark.createDataFrame([], schema)
    grid_df = spark.createDataFrame(grid, "_i int, column string, point_no int, x double, bandwidth double")
    par = spark.createDataFrame([(i, m, h, lo) for i, m, h, lo in params], "_i int, _m bigint, _h double, _lo double")
    keep = [i for i, _, _, _ in params]
    long = pdf.select(F.inline(F.array(*[F.struct(F.lit(i).alias("_i"), vals[i].alias("_v")) for i in keep]))).filter(
        F.col("_v").isNotNull())
    if binned:
        long = long.join(F.broadcast(par), "_i").withColumn("_w", F.col("_h") / F.lit(float(bins_per_bandwidth)))
        long = long.withColumn("_b", F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")))
        weights = long.groupBy("_i", "_b").agg(F.count(F.lit(1)).alias("_cnt"), F.first("_w").alias("_w"),
                                               F.first("_lo").alias("_lo"))
        weights = weights.select("_i", (F.col("_lo") + (F.col("_b") + 0.5) * F.col("_w")).alias("_v"), "_cnt")
    else:
        weights = long.groupBy("_i", "_v").agg(F.count(F.lit(1)).alias("_cnt"))
    j = weights.join(F.broadcast(grid_df), "_i")
    z = (F.col("x") - F.col("_v")) / F.col("bandwidth")
    sums = j.groupBy("_i", "column", "point_no", "x", "bandwidth").agg(
        F.sum(F.col("_cnt") * F.exp(-0.5 * z * z)).alias("_k"))
    out = sums.join(F.broadcast(par.select("_i", "_m")), "_i").withColumn(
        "density", F.col("_k") / (F.col("_m") * F.col("bandwidth") * F.lit(math.sqrt(2 * math.pi))))
    # Points far from every value have no kernel mass in the sum; keep them at 0.
    full = F.broadcast(grid_df).join(out.select("_i", "point_no", "density"), ["_i", "point_no"], "left")
    return full.select("column", F.col("point_no").cast("int"), "x", F.coalesce("density", F.lit(0.0)).alias("density"),
                       "bandwidth")


def column_risk_matrix(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE) -> DataFrame:
    """Missing share and uniqueness share of every data column, side by side."""
    cols = data_columns(df, exclude)
    agg = counters(df, exclude).select("n", *[f"m{i}" for i, _, _ in cols]).crossJoin(
        distinct_counts(df, exclude))
    n = F.col("n")
    rows = [{"column": F.lit(name),
             "missing_percent": F.when(n == 0, F.lit(0.0)).otherwise(_pct(F.col(f"m{i}"), n)),
             "uniqueness_percent": _pct(F.col(f"d{i}"), F.greatest(n, F.lit(1)))} for i, name, _ in cols]
    return unpivot_row(agg, rows, "column string, missing_percent double, uniqueness_percent double")
