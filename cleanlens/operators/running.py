"""Columns that depend on the order of the whole table: running sums, and the value known last before each row.

Rows are dealt out by ranges of the order. Each range computes its running values on its own, and takes over
what all ranges before it amount to: one small row a range. No task holds more than its range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanlens.functions.exprs import col
from cleanlens.session import written


def running_columns(df: DataFrame, order: Sequence[str], sums: Mapping[str, Column] | None = None,
                    previous: Mapping[str, Column] | None = None) -> DataFrame:
    """``df`` with a column for each entry of ``sums`` and ``previous``.

    A sum covers the row and all before it, nulls counting as 0. A previous value is that of the nearest earlier
    row where it is not null, or null if there is none. The columns of ``order`` together tell all rows apart; nulls come first.
    """
    sums, previous = dict(sums or {}), dict(previous or {})
    terms = {f"_sum_{i}": F.coalesce(c, F.lit(0)) for i, c in enumerate(sums.values())}
    values = {f"_value_{i}": c for i, c in enumerate(previous.values())}
    by = [col(c) for c in order]
    ranged = df.withColumns(terms | values).repartitionByRange(*by).withColumn("_range", F.spark_partition_id())
    ranged = written(ranged, "running-columns")
    totals = ranged.groupBy("_range").agg(
        F.min(F.struct(*by)).alias("_first"), *[F.sum(c).alias(c) for c in terms],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*by))).alias(c) for c in values])
    earlier = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in terms],
                            *[F.last(c, ignorenulls=True).over(earlier).alias(f"{c}_before") for c in values])
    inside = Window.partitionBy("_range").orderBy(*by)
    upto, above = inside.rowsBetween(Window.unboundedPreceding, 0), inside.rowsBetween(Window.unboundedPreceding, -1)
    found = [(F.sum(c).over(upto) + F.col(f"{c}_before")).alias(name) for name, c in zip(sums, terms)]
    found += [F.coalesce(F.last(c, ignorenulls=True).over(above), f"{c}_before").alias(name) for name, c in zip(previous, values)]
    # As many rows as there are ranges, so small enough to broadcast at any size of the table.
    return ranged.join(F.broadcast(carried), "_range").select(*[col(c) for c in df.columns], *found)
