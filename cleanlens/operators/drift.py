"""Schema drift between two versions of a table.

Added, removed and retyped columns come from the schemas alone.  Renames
compare value samples: the first values of every removed and added column
are taken column by column (each task passes on a few hundred values), their
overlaps counted with an equi-join on the value, and combined with a name
similarity computed from the schemas.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cleanlens.functions.exprs import col, present, round_half_up, text_form
from cleanlens.functions.similarity import ratio

TYPE_CHANGE = "struct<column:string,old_type:string,new_type:string>"
RENAME = "struct<old_column:string,new_column:string,score:double>"


def columns_added_removed(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(column, change)``: 'added' if only in ``new``, 'removed' if only in ``old``."""
    o, n = set(old.columns), set(new.columns)
    rows = [(c, "added") for c in sorted(n - o)] + [(c, "removed") for c in sorted(o - n)]
    return old.sparkSession.createDataFrame(rows, "column string, change string")


def type_changes(old_types: Sequence[tuple[str, str]], new_types: Sequence[tuple[str, str]]) -> list[tuple[str, str, str]]:
    nt = dict(new_types)
    return [(c, t, nt[c]) for c, t in old_types if c in nt and nt[c] != t]


def schema_types(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def column_type_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Shared columns whose type differs (nullability ignored)."""
    rows = type_changes(schema_types(old), schema_types(new))
    return old.sparkSession.createDataFrame(rows, "column string, old_type string, new_type string")


def row_count_change(old: DataFrame, new: DataFrame) -> DataFrame:
    """``row_old, row_new, row_change, row_change_percent`` (null for an empty old version)."""
    a = old.agg(F.count(F.lit(1)).alias("row_old"))
    b = new.agg(F.count(F.lit(1)).alias("row_new"))
    return a.crossJoin(b).select(*row_change_columns())


def row_change_columns():
    change = F.col("row_new") - F.col("row_old")
    pct = F.when(F.col("row_old") != 0,
                 round_half_up(change.cast("double") / F.col("row_old").cast("double") * F.lit(100.0)))
    return [F.col("row_old").cast("bigint"), F.col("row_new").cast("bigint"),
            change.cast("bigint").alias("row_change"), pct.cast("double").alias("row_change_percent")]


def value_sample(df: DataFrame, columns: Sequence[str], order_col: str, sample: int | None = 200) -> DataFrame:
    """``(column, value)``: the distinct lowercased text of the first ``sample``
    present values of each column, in ``order_col`` order (all when None)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, value string")

    def first_of(c: str) -> DataFrame:
        found = df.select(col(order_col).alias("_o"), present(col(c), types[c]).alias("v")).filter("v IS NOT NULL")
        if sample is not None:
            found = found.orderBy("_o").limit(sample)
        return found.select(F.lit(c).alias("column"), F.lower(text_form(F.col("v"), types[c])).alias("value"))

    return functools.reduce(DataFrame.unionByName, map(first_of, columns)).distinct()


def rename_scores(old_sample: DataFrame, new_sample: DataFrame, removed: Sequence[str], added: Sequence[str],
                  threshold: float = 0.4, value_weight: float = 0.6, name_weight: float = 0.4) -> DataFrame:
    """Best added column per removed one: ``(old_column, new_column, score)``.

    score = value_weight x overlap + name_weight x name similarity, overlap =
    shared values / max(1, smaller set).  Ties go to the first added name in
    sorted order; suggested only when score >= threshold.
    """
    spark = old_sample.sparkSession
    schema = "old_column string, new_column string, score double"
    if not removed or not added:
        return spark.createDataFrame([], schema)
    added_sorted = sorted(added)
    pairs = spark.createDataFrame(
        [(o, a, k, ratio(o, a)) for o in removed for k, a in enumerate(added_sorted)],
        "old_column string, new_column string, _rank int, _name double")
    so = old_sample.groupBy(F.col("column").alias("old_column")).agg(F.count(F.lit(1)).alias("_na"))
    sn = new_sample.groupBy(F.col("column").alias("new_column")).agg(F.count(F.lit(1)).alias("_nb"))
    shared = (old_sample.select(F.col("column").alias("old_column"), "value")
              .join(new_sample.select(F.col("column").alias("new_column"), "value"), "value")
              .groupBy("old_column", "new_column").agg(F.count(F.lit(1)).alias("_shared")))
    j = (pairs.join(shared, ["old_column", "new_column"], "left").join(so, "old_column", "left")
         .join(sn, "new_column", "left"))
    small = F.greatest(F.lit(1), F.least(F.coalesce("_na", F.lit(0)), F.coalesce("_nb", F.lit(0))))
    overlap = F.coalesce(F.col("_shared"), F.lit(0)).cast("double") / small.cast("double")
    scored = j.withColumn("_score", F.lit(value_weight) * overlap + F.lit(name_weight) * F.col("_name"))
    w = Window.partitionBy("old_column").orderBy(F.col("_score").desc(), F.col("_rank").asc())
    best = scored.withColumn("_rn", F.row_number().over(w)).filter((F.col("_rn") == 1) & (F.col("_score") >= threshold))
    return best.select("old_column", "new_column", round_half_up(F.col("_score"), 3).alias("score"))


def rename_suggestions(old: DataFrame, new: DataFrame, order_col: str = "row_id", sample: int | None = 200,
                       threshold: float = 0.4) -> DataFrame:
    """Which added column of ``new`` most likely renames each removed column of ``old``."""
    removed = sorted(set(old.columns) - set(new.columns))
    added = sorted(set(new.columns) - set(old.columns))
    so = value_sample(old, removed, order_col, sample)
    sn = value_sample(new, added, order_col, sample)
    return rename_scores(so, sn, removed, added, threshold)


def version_drift(old: DataFrame, new: DataFrame, old_name: str, new_name: str, order_col: str = "row_id",
                  sample: int | None = 200, threshold: float = 0.4) -> DataFrame:
    """One drift record: added, removed, retyped, renamed columns and rows gained.

    ``total_changes`` = added + removed + retyped, so a rename counts twice.
    """
    spark = old.sparkSession
    o, n = set(old.columns), set(new.columns)
    added, removed = sorted(n - o), sorted(o - n)
    changes = type_changes(schema_types(old), schema_types(new))
    renames = rename_suggestions(old, new, order_col, sample, threshold)
    ren = renames.agg(F.sort_array(F.collect_list(F.struct("old_column", "new_column", "score"))).alias("renames"))
    counts = row_count_change(old, new)
    head = spark.createDataFrame(
        [(f"{old_name}_to_{new_name}", old_name, new_name, added, removed, changes)],
        f"comparison_id string, old_version string, new_version string, columns_added array<string>, "
        f"columns_removed array<string>, type_changes array<{TYPE_CHANGE}>")
    out = head.crossJoin(ren).crossJoin(counts)
    return out.select("comparison_id", "old_version", "new_version", "columns_added", "columns_removed",
                      "type_changes", F.col("renames").cast(f"array<{RENAME}>"), "row_old", "row_new", "row_change",
                      "row_change_percent",
                      F.lit(len(added) + len(removed) + len(changes)).cast("int").alias("total_changes"))
