"""Order statistics that stay exact without holding a column in one buffer.

The value of a given rank is bracketed between two approximate quantiles, the
values below and inside the bracket are counted, and the bracket is narrowed
again in the same way until it is small or holds a single value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10000
MAX_BRACKET = 200_000


@dataclass
class _Bracket:
    """Where the value of ``rank`` lies among a column's values; ``rank`` counts within the bracket."""

    column: str
    rank: int
    size: int
    inside: Column
    value: float | None = None


def exact_medians(df: DataFrame, items: Sequence[tuple[str, Column]], accuracy: int = ACCURACY,
                  max_bracket: int = MAX_BRACKET) -> dict[str, float | None]:
    """Exact median (mean of the two middle values for even counts) of each
    ``(key, expression)``; nulls are skipped, an empty column gives None."""
    if not items:
        return {}
    sel = df.select(*[e.cast("double").alias(f"v{j}") for j, (_, e) in enumerate(items)])
    counts = sel.agg(*[F.count(c).alias(c) for c in sel.columns]).collect()[0]
    middle = {c: sorted({(counts[c] - 1) // 2, counts[c] // 2}) if counts[c] else [] for c in sel.columns}
    brackets = [_Bracket(c, k, counts[c], F.col(c).isNotNull()) for c in sel.columns for k in middle[c]]
    while wide := [b for b in brackets if b.value is None and b.size > max_bracket]:
        _narrow(sel, wide, accuracy)
    for b in brackets:
        if b.value is None:
            b.value = sel.filter(b.inside).select(b.column).orderBy(b.column).offset(b.rank).limit(1).collect()[0][0]
    found = {c: [b.value for b in brackets if b.column == c] for c in sel.columns}
    return {key: sum(found[c]) / len(found[c]) if found[c] else None for c, (key, _) in zip(sel.columns, items)}


def _narrow(sel: DataFrame, brackets: list[_Bracket], accuracy: int) -> None:
    """Cut each bracket at two of its own values near the wanted rank, and keep the part that holds the rank."""
    # Rounded, so that the two middle ranks of a column share their quantiles, which are then computed once.
    share = [round((b.rank + 0.5) / b.size, 5) for b in brackets]
    cuts = sel.agg(*[F.percentile_approx(F.when(b.inside, F.col(b.column)), [max(0.0, s - 3 / accuracy), min(1.0, s + 3 / accuracy)], accuracy)
                     for b, s in zip(brackets, share)]).collect()[0]
    parts = []
    for b, (lo, hi) in zip(brackets, cuts):
        v = F.col(b.column)
        parts.append([b.inside & p for p in (v < lo, v == lo, (v > lo) & (v < hi), (v == hi) & (v > lo), v > hi)])
    sizes = sel.agg(*[F.count_if(part) for five in parts for part in five]).collect()[0]
    for i, (b, five) in enumerate(zip(brackets, parts)):
        for k, size in enumerate(sizes[5 * i:5 * i + 5]):
            if b.rank < size:
                b.inside, b.size = five[k], size
                b.value = {1: cuts[i][0], 3: cuts[i][1]}.get(k)
                break
            b.rank -= size


def grouped_medians(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = ACCURACY) -> DataFrame:
    """``keys`` and the exact ``median`` of each group's values, of which none is null.

    Two approximate quantiles enclose the middle of a group. Only the values
    between them are put in order, with the number of values below.
    """
    v, margin = F.col(value), 3 / accuracy
    cuts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(v, [0.5 - margin, 0.5 + margin], accuracy).alias("cut"))
    near = df.join(cuts, list(keys)).filter(v <= F.col("cut")[1])
    low = F.when(v >= F.col("cut")[0], v)
    counted = near.groupBy(*keys, low.alias("v"), "n").agg(F.count(F.lit(1)).alias("c"))
    upto = F.sum("c").over(Window.partitionBy(*keys).orderBy(F.col("v").asc_nulls_first()))
    middle = lambda rank: F.min(F.when((F.col("upto") > rank) & F.col("v").isNotNull(), F.col("v")))
    return counted.withColumn("upto", upto).groupBy(*keys).agg(
        ((middle(F.floor((F.col("n") - 1) / 2)) + middle(F.floor(F.col("n") / 2))) / 2).alias("median"))


def approx_medians(df: DataFrame, items: Sequence[tuple[str, Column]], accuracy: int = ACCURACY) -> dict[str, float | None]:
    """Median within ``1 / accuracy`` of the middle rank, always a present value."""
    if not items:
        return {}
    row = df.agg(*[F.percentile_approx(e.cast("double"), 0.5, accuracy).alias(f"v{j}")
                   for j, (_, e) in enumerate(items)]).collect()[0]
    return {key: row[f"v{j}"] for j, (key, _) in enumerate(items)}


def mode_value(df: DataFrame, expr: Column):
    """Most frequent non-null value; ties go to the smallest.  One grouped
    aggregate (combined map-side) and a top-1, never one buffer of values."""
    g = df.select(expr.alias("v")).filter(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    top = g.orderBy(F.col("n").desc(), F.col("v").asc()).limit(1).collect()
    return top[0]["v"] if top else None
