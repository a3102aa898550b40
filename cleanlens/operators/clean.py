"""Cleaning transforms: deduplication, imputation and computed columns.

Each transform returns a new DataFrame.  Deduplication is a grouped
aggregate whose ``min_by`` / ``max_by`` picks the surviving row, so hot
groups are combined map-side and the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanlens.functions.exprs import col, is_float, is_numeric, is_string, present, round_half_up, strip_ws, text_form
from cleanlens.operators.stats import exact_medians, mode_value

KEEP_CHOICES = ("first", "last", False)


def _dedupe(df: DataFrame, order_col: str, keys: Sequence[Column], key_names: Sequence[str],
            keep: str | bool) -> DataFrame:
    """Group on ``keys`` and keep one original row per group (or none of a repeated group)."""
    if keep not in KEEP_CHOICES:
        raise ValueError(f"keep must be one of {KEEP_CHOICES!r}")
    fields = df.schema.fields
    carried = [f.name for f in fields if f.name not in key_names or is_float(f.dataType)]
    if order_col not in carried:
        carried.insert(0, order_col)
    # One aggregate a column: with numbers and times alone, Spark groups by hashing instead of sorting all keys.
    pick = F.max_by if keep == "last" else F.min_by
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[pick(col(c), col(order_col)).alias(f"_keep_{i}") for i, c in enumerate(carried)])
    if keep is False:
        g = g.filter(F.col("_n") == 1)
    out = []
    for f in fields:
        if f.name in carried:
            out.append(F.col(f"_keep_{carried.index(f.name)}").alias(f.name))
        else:
            out.append(F.col(f"_key_{key_names.index(f.name)}").alias(f.name))
    return g.select(*out)


def drop_duplicates(df: DataFrame, order_col: str = "row_id", subset: Sequence[str] | None = None,
                    keep: str | bool = "first") -> DataFrame:
    """Remove repeated rows.  ``keep`` is 'first' (lowest ``order_col``),
    'last' (highest) or False (drop every member of a repeated group).
    Nulls equal nulls and NaN equals NaN; text is compared exactly."""
    names = list(subset) if subset is not None else [c for c in df.columns if c != order_col]
    keys = [col(c).alias(f"_key_{j}") for j, c in enumerate(names)]
    return _dedupe(df, order_col, keys, names, keep)


def normalized_key(c: Column, dt) -> Column:
    """Comparison key of the lenient match: text stripped; null, NaN, 'nan',
    'None' and '' all alike; numbers by value; booleans as true/false."""
    if is_string(dt):
        s = strip_ws(c)
        return F.when(s.isin("nan", "None", ""), F.lit(None).cast("string")).otherwise(s)
    if is_numeric(dt):
        return present(c, dt)
    return text_form(c, dt)


def prepare_data(df: DataFrame, order_col: str = "row_id",
                 ignore: Iterable[str] = ("CustomerID", "CustomerIdentifier"),
                 drop: Iterable[str] = ("CustomerIdentifier",), normalized: bool = False) -> DataFrame:
    """The cleaning step: drop rows repeated apart from ``ignore``, keep the
    first, then drop the redundant ``drop`` columns.

    ``normalized=True`` matches on stripped text with every kind of empty
    alike; survivors keep their original values either way.
    """
    skip = {order_col, *ignore}
    names = [f.name for f in df.schema.fields if f.name not in skip]
    if normalized:
        types = {f.name: f.dataType for f in df.schema.fields}
        keys = [normalized_key(col(c), types[c]).alias(f"_key_{j}") for j, c in enumerate(names)]
        # Keys are derived, so every original column is carried.
        kept = _dedupe_all(df, order_col, keys)
    else:
        keys = [col(c).alias(f"_key_{j}") for j, c in enumerate(names)]
        kept = _dedupe(df, order_col, keys, names, "first")
    dropped = [c for c in drop if c in kept.columns]
    return kept.drop(*dropped)


def _dedupe_all(df: DataFrame, order_col: str, keys: Sequence[Column]) -> DataFrame:
    """The first row of each group; ``order_col`` tells all rows apart. Its least value is found by hashing the keys, not sorting them."""
    first = df.groupBy(*keys).agg(F.min(col(order_col)).alias("_first")).select("_first")
    return df.join(first, col(order_col) == F.col("_first"), "left_semi")


def removal_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """``rows_before, rows_after, removed_rows_count, removed_rows_percent``."""
    b = before.agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"))
    j = b.crossJoin(a)
    removed = F.col("rows_before") - F.col("rows_after")
    pct = F.when(F.col("rows_before") == 0, F.lit(0.0)).otherwise(
        round_half_up(removed.cast("double") / F.col("rows_before").cast("double") * F.lit(100.0)))
    return j.select(F.col("rows_before").cast("bigint"), F.col("rows_after").cast("bigint"),
                    removed.cast("bigint").alias("removed_rows_count"), pct.alias("removed_rows_percent"))


STRATEGIES = ("mean", "median", "mode", "constant")


def impute_value(df: DataFrame, column: str, strategy: str = "mode", value=None):
    """Validate the arguments, then compute the fill value (None if nothing to fill with)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    if column not in fields:
        raise KeyError(column)
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}")
    dt = fields[column]
    if strategy in ("mean", "median") and not is_numeric(dt):
        raise TypeError(f"{strategy} needs a numeric column, {column} is {dt.simpleString()}")
    if strategy == "constant":
        if value is None:
            raise ValueError("strategy 'constant' needs a value")
        return value
    c = present(col(column), dt)
    if strategy == "mean":
        return df.agg(F.avg(c)).collect()[0][0]
    if strategy == "median":
        return exact_medians(df, [(column, c)])[column]
    return mode_value(df, c)


def impute_missing(df: DataFrame, column: str, strategy: str = "mode", value=None) -> DataFrame:
    """Fill the missing cells of ``column`` (null, and NaN for floats).

    Mean and median widen the column to double; mode and constant keep its
    type where the fill value allows.
    """
    fill = impute_value(df, column, strategy, value)
    dt = {f.name: f.dataType for f in df.schema.fields}[column]
    c = present(col(column), dt)
    if fill is None:
        return df
    if strategy in ("mean", "median"):
        filled = F.coalesce(c.cast("double"), F.lit(float(fill)))
    elif strategy == "constant" and not isinstance(fill, (int, float)) and is_numeric(dt):
        raise TypeError(f"cannot fill numeric column {column} with {fill!r}")
    else:
        filled = F.coalesce(c, F.lit(fill).cast(dt))
    return df.withColumn(column, filled)


def add_computed_column(df: DataFrame, name: str, expression: Column | str | Callable[[DataFrame], Column]) -> DataFrame:
    """Add or replace ``name`` with a Column, a SQL expression, or a function
    of the whole DataFrame returning a Column (it may use ``df.scalar()``
    subqueries for table-wide values)."""
    if isinstance(expression, str):
        expr = F.expr(expression)
    elif isinstance(expression, Column):
        expr = expression
    else:
        expr = expression(df)
    return df.withColumn(name, expr)


def value_vs_mean(df: DataFrame, column: str) -> Column:
    """Each present value minus the mean of the present values (a scalar subquery)."""
    dt = {f.name: f.dataType for f in df.schema.fields}[column]
    v = present(col(column), dt).cast("double")
    mean = df.select(F.avg(v)).scalar()
    return v - mean
