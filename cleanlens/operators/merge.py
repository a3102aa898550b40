"""Records of two or more tables matched by a key: what changed between them, and one merged record a key.

Both are a single grouped aggregate over the union of the tables, so each row is shuffled once and the rows of a
key that repeats very often are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanlens.functions.exprs import col, present, text_form

CHANGED_CELLS = "array<struct<column:string,old_value:string,new_value:string>>"


def plain_number(c: Column) -> Column:
    """Number text such as ``+007.50`` in its shortest form, ``7.5``: equal numbers of any length get equal texts."""
    short = F.regexp_replace(c, r"^\+?(-?)0*([0-9]+?)(?:\.0*|(\.[0-9]*?[1-9])0*)?$", "$1$2$3")
    return F.when(short == "-0", "0").otherwise(short)


def record_changes(old: DataFrame, new: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """Keys whose records differ: ``key, change, changed_cells, old_<order>, new_<order>``.

    Both tables have ``key``, ``order`` and ``columns`` with equal types. Of rows with equal keys in one table, the first by
    ``order`` counts; rows without a key are left out. ``change`` is removed, added or changed. ``changed_cells`` lists
    column, old and new value as text, and is null unless a record changed. Missing values (null or NaN) are equal.
    """
    types = {f.name: f.dataType for f in old.schema.fields}

    def side(df: DataFrame, name: str) -> DataFrame:
        values = F.struct(col(order).alias("place"), *[present(col(c), types[c]).alias(f"c{i}") for i, c in enumerate(columns)])
        return df.filter(col(key).isNotNull()).select(col(key).alias("key"), F.lit(name).alias("side"), values.alias("row"))

    first = lambda name: F.min_by("row", F.when(F.col("side") == name, F.struct("row.place"))).alias(name)
    met = side(old, "old").unionByName(side(new, "new")).groupBy("key").agg(first("old"), first("new"))
    cells = [F.when(~F.col(f"old.c{i}").eqNullSafe(F.col(f"new.c{i}")), F.struct(
        F.lit(c).alias("column"), text_form(F.col(f"old.c{i}"), types[c]).alias("old_value"), text_form(F.col(f"new.c{i}"), types[c]).alias("new_value")))
        for i, c in enumerate(columns)]
    differing = F.array_compact(F.array(*cells)).cast(CHANGED_CELLS)
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").when(F.size("cells") > 0, "changed")
    found = met.withColumn("cells", differing).withColumn("change", change).filter("change IS NOT NULL")
    return found.select(F.col("key").alias(key), "change", F.when(F.col("change") == "changed", F.col("cells")).alias("changed_cells"),
                        F.col("old.place").alias(f"old_{order}"), F.col("new.place").alias(f"new_{order}"))


def latest_values(rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row a key: each column's value in the last row, by ``order``, that has one.

    So a missing value (null or NaN) never replaces a known one. Rows without a key are left out.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    place = F.struct(*[col(c) for c in order])
    latest = [F.max_by(value, F.when(value.isNotNull(), place)).alias(c) for c in columns for value in [present(col(c), types[c])]]
    return rows.filter(col(key).isNotNull()).groupBy(col(key)).agg(*latest)
