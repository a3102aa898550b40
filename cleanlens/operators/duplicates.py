"""Repeated rows, redundant columns and near-duplicate rows.

Grouping is always on the real column values (never on a hash), so results
are exact.  Groups are found with ``groupBy`` - partial aggregation on the
executors collapses a hot group before the shuffle - and members are listed
by joining the group keys back, so no group is ever collected into one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanlens.functions import rules
from cleanlens.functions.exprs import (
    by_position,
    col,
    data_columns,
    day_cut,
    present,
    round_half_up,
    text_form,
)
from cleanlens.functions.similarity import similar_texts
from cleanlens.operators.components import connected_components
from cleanlens.session import written

DEFAULT_EXCLUDE = ("row_id",)
# Signatures of one block that are compared with each other in one piece.
PART_SIGNATURES = 16384
# Pairs of signatures, or of rows, of one block that a task should meet.
TASK_PAIRS = 100_000_000
# Rows that are read to tell most columns apart before all rows are.
FIRST_ROWS = 1000
# Rows with one signature that are paired with others as one list.
LIST_ROWS = 256


def exact_subset(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE,
                 roles: rules.Roles = rules.GUESSED) -> tuple[list[tuple[int, str, T.DataType]], str]:
    """Columns compared when counting repeated rows, and how to report them.

    Id-like columns are ignored unless every data column is one.
    """
    cols = data_columns(df, exclude)
    kept = [c for c in cols if not roles.has("id", c[1])]
    if not kept:
        return cols, "ALL"
    if len(kept) == len(cols):
        return cols, "ALL"
    return kept, ", ".join(name for _, name, _ in kept)


def duplicates_exact(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE,
                     roles: rules.Roles = rules.GUESSED) -> DataFrame:
    """``(duplicate_rows_count, duplicate_rows_percent, subset_used)``.

    Times are cut to the day, missing values (null or NaN) are equal, and
    every member of a group of two or more rows is counted.
    """
    subset, used = exact_subset(df, exclude, roles)
    pdf = by_position(df)
    keys = [day_cut(present(F.col(f"_c{i}"), dt), dt).alias(f"k{i}") for i, _, dt in subset]
    n = pdf.agg(F.count(F.lit(1)).alias("n"))
    if keys:
        groups = pdf.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
        dup = groups.agg(F.coalesce(F.sum(F.when(F.col("cnt") > 1, F.col("cnt"))), F.lit(0)).alias("dup"))
    else:
        dup = n.select(F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0)).alias("dup"))
    j = n.crossJoin(dup)
    pct = F.when(F.col("n") == 0, F.lit(0.0)).otherwise(
        round_half_up(F.col("dup").cast("double") / F.col("n").cast("double") * F.lit(100.0)))
    return j.select(
        F.col("dup").cast("bigint").alias("duplicate_rows_count"),
        pct.cast("double").alias("duplicate_rows_percent"),
        F.when(F.col("n") == 0, F.lit("ALL")).otherwise(F.lit(used)).alias("subset_used"),
    )


def _key_exprs(df: DataFrame, subset: Sequence[str]) -> list[Column]:
    """Group keys: the values themselves, nulls equal, NaN equal."""
    return [col(c).alias(f"_k{j}") for j, c in enumerate(subset)]


def duplicate_groups(df: DataFrame, order_col: str, subset: Sequence[str]) -> DataFrame:
    """One row per group of two or more rows: keys ``_k<j>``, ``group_size``, ``first_row_id``."""
    g = df.groupBy(*_key_exprs(df, subset)).agg(
        F.count(F.lit(1)).alias("group_size"), F.min(col(order_col)).alias("first_row_id"))
    return g.filter(F.col("group_size") > 1)


def duplicate_rows(df: DataFrame, order_col: str = "row_id", ignore: Iterable[str] = ("CustomerID", "CustomerIdentifier")) -> DataFrame:
    """Every member of a duplicate group: ``(row_id, group_size, first_row_id)``.

    Rows are compared on every column except ``order_col`` and ``ignore``.
    The groups are joined back on their keys with null-safe equality, so a
    hot group is split by adaptive skew handling rather than held in a task.
    """
    skip = {order_col, *ignore}
    subset = [c for c in df.columns if c not in skip]
    groups = duplicate_groups(df, order_col, subset)
    keyed = df.select(col(order_col).alias("row_id"), *_key_exprs(df, subset))
    cond = [keyed[f"_k{j}"].eqNullSafe(groups[f"_k{j}"]) for j in range(len(subset))]
    joined = keyed.join(groups, on=cond, how="inner") if cond else keyed.crossJoin(groups)
    return joined.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        F.col("group_size").cast("bigint").alias("group_size"),
        F.col("first_row_id").cast("bigint").alias("first_row_id"),
    )


def duplicate_column_names(names: Sequence[str]) -> list[str]:
    """Each column name that occurs more than once, in order of first occurrence."""
    seen: dict[str, int] = {}
    for n in names:
        seen[n] = seen.get(n, 0) + 1
    return [n for n, k in seen.items() if k > 1]


def duplicate_column_values(df: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDE) -> DataFrame:
    """Pairs ``(column_a, column_b)`` whose text forms agree on every row.

    Columns that differ in one of a few rows are told apart at once. Of the
    others, a first pass fingerprints each (null count and the sum of 64-bit
    hashes of its text, summed as a decimal so it cannot overflow); only
    pairs with equal fingerprints are confirmed, row by row and null-safely,
    in a second pass.  Cost is two scans of the columns that look alike.
    """
    spark = df.sparkSession
    cols = data_columns(df, exclude)
    pdf = by_position(df)
    texts = {i: text_form(F.col(f"_c{i}"), dt) for i, _, dt in cols}
    few = pdf.select(*[F.xxhash64(texts[i]) for i, _, _ in cols]).take(FIRST_ROWS) if cols else []
    looks = [tuple(row[k] for row in few) for k in range(len(cols))]
    alike = Counter(looks)
    cols = [c for c, look in zip(cols, looks) if alike[look] > 1]
    schema = "column_a string, column_b string"
    if not cols:
        return spark.createDataFrame([], schema)
    fp_aggs = [F.count(F.lit(1)).alias("n")]
    for i, _, _ in cols:
        fp_aggs.append(F.count_if(texts[i].isNull()).alias(f"z{i}"))
        fp_aggs.append(F.sum(F.xxhash64(texts[i]).cast("decimal(38,0)")).alias(f"h{i}"))
    fp = pdf.agg(*fp_aggs).collect()[0]
    cand = []
    for a in range(len(cols)):
        for b in range(a + 1, len(cols)):
            ia, ib = cols[a][0], cols[b][0]
            if fp[f"z{ia}"] == fp[f"z{ib}"] and fp[f"h{ia}"] == fp[f"h{ib}"]:
                cand.append((a, b))
    if not cand:
        return spark.createDataFrame([], schema)
    if fp["n"] == 0:
        return spark.createDataFrame([(cols[a][1], cols[b][1]) for a, b in cand], schema)
    checks = [F.bool_and(texts[cols[a][0]].eqNullSafe(texts[cols[b][0]])).alias(f"p{k}")
              for k, (a, b) in enumerate(cand)]
    res = pdf.agg(*checks)
    structs = [F.struct(F.lit(cols[a][1]).alias("column_a"), F.lit(cols[b][1]).alias("column_b"),
                        F.col(f"p{k}").alias("ok")) for k, (a, b) in enumerate(cand)]
    return res.select(F.inline(F.array(*structs))).filter("ok").select("column_a", "column_b")


def signature_expr(columns: Sequence[str]) -> Column:
    """Normalised matching signature: per column null -> '', lowercase, keep
    ASCII a-z and 0-9; joined by '_'.  A signature of bare separators is ''."""
    parts = [F.regexp_replace(F.lower(F.coalesce(col(c).cast("string"), F.lit(""))), "[^a-z0-9]", "")
             for c in columns]
    sig = F.concat_ws("_", *parts)
    return F.when(F.regexp_replace(sig, "_", "") == "", F.lit("")).otherwise(sig)


def signature_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """The columns a signature uses: those of ``columns`` that exist, else all
    text columns, else the first two columns."""
    if columns is not None:
        have = [c for c in columns if c in df.columns]
        if not have:
            raise ValueError("none of the signature columns exist")
        return have
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return text or df.columns[:2]


def row_signature(df: DataFrame, id_col: str = "row_id", columns: Sequence[str] | None = ("name", "email", "phone"),
                  block_chars: int = 6) -> DataFrame:
    """``(row_id, signature, block)``; block is the first characters, null when empty."""
    use = signature_columns(df, columns)
    sig = signature_expr(use)
    return df.select(col(id_col).alias("row_id"), sig.alias("signature")).withColumn(
        "block", F.when(F.col("signature") != "", F.substring("signature", 1, block_chars)))


def signature_groups(rows: DataFrame) -> DataFrame:
    """``(block, signature, first_id, last_id, copies)``: the rows of each signature, written once."""
    return written(rows.groupBy("block", "signature").agg(
        F.min("row_id").alias("first_id"), F.max("row_id").alias("last_id"), F.count(F.lit(1)).alias("copies")), "fuzzy-signatures")


def similar_signatures(groups: DataFrame, threshold: float) -> DataFrame:
    """``(sa, sb, sim, back, left_id, right_id)``: different signatures of one block that are at least so similar.

    The ratio depends on which row comes first: ``sim`` holds for rows of ``sa`` before rows of ``sb``,
    ``back`` for the others; either is null if too low or if no rows come in that order. The ids are the
    signatures' first rows. Large blocks are cut into parts and every two parts meet in one task, small
    blocks share tasks, so no task holds a whole large block.
    """
    distinct = groups.drop("copies")
    sizes = written(distinct.groupBy("block").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").withColumn(
        "parts", F.ceil(F.col("n") / PART_SIGNATURES).cast("int")), "fuzzy-blocks")
    total, pairs = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.col("n").cast("double") * F.col("n")), F.lit(0.0))).first()
    shared = F.pmod(F.xxhash64("block"), F.lit(total // PART_SIGNATURES + 1)).cast("string")
    part = F.pmod(F.xxhash64("signature"), F.col("parts")).cast("int")
    dealt = distinct.join(sizes, "block").withColumn("part", part).select(
        "block", "signature", "first_id", "last_id", "part", F.when(F.col("parts") > 1, F.concat(F.lit("_"), "block")).otherwise(shared).alias("home"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    dealt = dealt.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("other")
    tasks = int(min(5000, max(64, total // PART_SIGNATURES, pairs // TASK_PAIRS)))
    return dealt.repartition(tasks, "home", "low", "high").groupBy("home", "low", "high").applyInPandas(
        similar_texts(float(threshold)), "sa string, sb string, sim double, back double, left_id bigint, right_id bigint")


def matchable(sigs: DataFrame) -> DataFrame:
    """The rows of ``(row_id, signature, block)`` that can match, written once."""
    return written(sigs.filter((F.col("signature") != "") & F.col("block").isNotNull() & F.col("row_id").isNotNull()), "fuzzy-rows")


def row_lists(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``(signature, list, lists, ids)``: the rows of each signature in lists of about ``LIST_ROWS``, written once."""
    large = groups.filter(F.col("copies") > LIST_ROWS).groupBy("signature").agg(F.ceil(F.max("copies") / LIST_ROWS).alias("lists"))
    dealt = rows.join(large, "signature", "left").select(
        "signature", F.col("row_id").cast("bigint").alias("row_id"), F.coalesce("lists", F.lit(1)).alias("lists"))
    return written(dealt.groupBy("signature", F.pmod(F.xxhash64("row_id"), "lists").alias("list"), "lists").agg(
        F.sort_array(F.collect_list("row_id")).alias("ids")), "fuzzy-lists")


def fuzzy_pairs(sigs: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Pairs of rows in one block whose similarity is at least ``threshold``.

    ``sigs`` holds ``(row_id, signature, block)``.  Work is done on distinct
    signatures: equal signatures score 1.0 without a comparison, and a pair
    of distinct signatures is scored once. Joins and shuffles see lists of
    rows only; the pairs of rows, which can be far more, are made from two
    lists at the very end.
    """
    rows = matchable(sigs)
    groups = signature_groups(rows)
    lists = row_lists(rows, groups)
    side = lambda name, key: lists.select(F.col("signature").alias(key), F.col("ids").alias(name), F.col("list").alias(f"{name}_list"), "lists")
    score = lambda c: round_half_up(F.col(c), 3).alias(c)
    similar = similar_signatures(groups, threshold).select("sa", "sb", score("sim"), score("back"))
    different = similar.join(side("a", "sa"), "sa").join(side("b", "sb"), "sb").select("a", "b", "sim", "back")
    # Rows with equal signatures: similarity 1.0. A list meets itself in one order, so that no pair comes twice.
    one, none = F.lit(1.0).alias("sim"), F.lit(None).cast("double").alias("back")
    within = lists.filter(F.size("ids") > 1).select(F.col("ids").alias("a"), F.col("ids").alias("b"), one, none)
    split = F.col("lists") > 1
    across = side("a", "s").filter(split).drop("lists").join(side("b", "s").filter(split).drop("lists"), "s").filter(
        "a_list < b_list").select("a", "b", one, one.alias("back"))
    # Short lists can make many pairs, so the number of tasks follows the pairs of rows that blocks can hold.
    met = groups.groupBy("block").agg(F.sum("copies").cast("double").alias("n")).agg(F.coalesce(F.sum(F.col("n") * F.col("n")), F.lit(0.0))).first()[0]
    dealt = different.unionByName(within).unionByName(across).repartition(int(min(1000, max(64, met // TASK_PAIRS))), "a", "b")
    x, y = F.col("x"), F.col("y")
    out = dealt.select(F.explode("a").alias("x"), "b", "sim", "back").select("x", F.explode("b").alias("y"), "sim", "back").select(
        F.least(x, y).alias("left_row_id"), F.greatest(x, y).alias("right_row_id"),
        F.when(x < y, F.col("sim")).when(x > y, F.col("back")).alias("similarity"))
    return out.filter(F.col("similarity").isNotNull())


def fuzzy_links(sigs: DataFrame, threshold: float = 0.85) -> DataFrame:
    """``(left_row_id, right_row_id)``: fewer pairs than ``fuzzy_pairs`` that join the same rows into the same clusters.

    Rows with equal signatures are linked to the first of them, and similar signatures by their first rows.
    """
    rows = matchable(sigs)
    first = rows.groupBy("signature").agg(F.min("row_id").alias("left_row_id"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    same = rows.join(first, "signature").filter("row_id > left_row_id").select("left_row_id", F.col("row_id").alias("right_row_id"))
    return same.unionByName(similar_signatures(signature_groups(rows), threshold).select(F.col("left_id").alias("left_row_id"), F.col("right_id").alias("right_row_id")))


def fuzzy_clusters(pairs: DataFrame) -> DataFrame:
    """``(row_id, cluster_id, cluster_size)`` from kept fuzzy pairs."""
    comp = connected_components(pairs.select(F.col("left_row_id").alias("src"), F.col("right_row_id").alias("dst")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("vertex").cast("bigint").alias("row_id"),
        F.col("component").cast("bigint").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"))


def dedupe_by_clusters(df: DataFrame, clusters: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Keep rows in no cluster, and each cluster's representative row."""
    drop = clusters.filter(F.col("row_id") != F.col("cluster_id")).select(F.col("row_id").alias("_drop_id"))
    return df.join(drop, col(id_col) == F.col("_drop_id"), "left_anti")
