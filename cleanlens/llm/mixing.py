"""Mix sources to target weights by systematic sampling.

Sources weigh by their place in code-point order. In each source, the few documents that
hold a large share of its words are settled first, longest first: each gets the whole
number of copies that keeps the target within reach of the rest. The others stand
from long to short, and each is expected equally often. It is taken once for every whole
number that the running sum of expectations, shifted by one random offset, passes.
In that order, the words taken miss the target by no more than the longest of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanlens.llm import common

WEIGHTS = (5.0, 2.0, 1.0)
#: No document is taken more often than this.
MOST_COPIES = 3
#: A document with more than this share of its source's words is settled on its own; a source has fewer than 1 / LARGE of them.
LARGE = 1 / 64


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(common.WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Words to take from each source, given ``source, source_size``: one row a source.

    All sizes together are shared out by weight; no source gets more than
    ``most`` times its size, and what it can't take goes to the others by
    weight. Sorted by how soon they are full, sources 1 to k are full and the
    rest share what remains; the right k is the first for which no other overflows.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    nth = (F.row_number().over(place) - 1) % len(weights)
    shared = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), nth + 1)).withColumn(
        "full", F.col("source_size") * F.lit(float(most)))
    by_need = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    fits = shared.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("full"))
    common_level = F.min(F.when(F.col("open"), F.struct(F.col("full") / F.col("weight"), F.col("level")))).over(Window.partitionBy())
    return fits.withColumn("_first", common_level).select(
        "source", "source_size",
        F.coalesce(F.least(F.col("full"), F.col("_first.level") * F.col("weight")), F.col("full")).alias("target"))


def settled(large: Column, target: Column, size: Column) -> Column:
    """Copies for ``large`` documents (an array of structs with ``size``, longest first), what is left of the target, and of the size.

    The number of copies is near the rate that is still needed, but leaves
    no less than nothing and no more than the rest can give, if that is possible.
    """
    def settle(state: Column, doc: Column) -> Column:
        rest = state["rest"] - doc["size"]
        least, most = F.ceil((state["left"] - MOST_COPIES * rest) / doc["size"]), F.floor(state["left"] / doc["size"])
        wanted = F.greatest(least, F.least(most, F.round(state["left"] / state["rest"])))
        number = F.greatest(F.lit(0), F.least(F.lit(MOST_COPIES), wanted)).cast("int")
        return F.struct((state["left"] - number * doc["size"]).alias("left"), rest.alias("rest"), F.concat(state["copies"], F.array(number)).alias("copies"))

    start = F.struct(target.alias("left"), size.cast("double").alias("rest"), F.array().cast("array<int>").alias("copies"))
    return F.aggregate(large, start, settle)


def copies(docs: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size", draw: Column | None = None) -> DataFrame:
    """How often to take each document: ``key, source, size, source_size, target, copies``.

    ``docs`` has one narrow row a document. Null sources form a source of their
    own; rows with equal keys count one by one; documents without words are
    taken by the same rule and add nothing. ``draw`` (a long, by default a hash of the key) orders documents of one size.
    """
    draw = F.xxhash64(F.col(key).cast("string"), F.lit("mix")) if draw is None else draw
    rows = common.written(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.col(size).alias("size"), draw.alias("draw")), "mixing")
    targets = common.written(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), "mixing")
    same = F.col("r.source").eqNullSafe(F.col("t.source"))
    sized = rows.alias("r").join(targets.alias("t"), same).select("r.*", "source_size", "target", (F.col("size") > F.col("source_size") * LARGE).alias("large"))
    sized = common.written(sized, "mixing")
    order = F.struct((-F.col("size")).alias("place"), "draw", "key", "size")
    large = sized.filter("large").groupBy("source").agg(F.array_sort(F.collect_list(order)).alias("docs"))
    plan = targets.alias("t").join(large.alias("r"), same, "left").select(
        "t.*", F.coalesce("docs", F.array().cast(large.schema["docs"].dataType)).alias("docs"))
    plan = common.written(plan.withColumn("plan", settled(F.col("docs"), F.col("target"), F.col("source_size"))), "mixing")
    alone = plan.select("source", "source_size", "target", F.explode(F.arrays_zip("docs", F.col("plan.copies").alias("copies"))).alias("d"))
    alone = alone.select("d.docs.key", "source", "d.docs.size", "source_size", "target", "d.copies")

    rate = F.when(F.col("plan.rest") > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(MOST_COPIES)), F.col("plan.left") / F.col("plan.rest")))).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit("offset"), "source"), F.lit(1 << 30)) / float(1 << 30)
    rates = plan.select("source", "source_size", "target", rate.alias("rate"), offset.alias("offset"))
    others = sized.filter("NOT large").select("key", "source", "size", "draw", (-F.col("size")).alias("shortness"))
    placed = common.ranked(others, ["source"], ["shortness", "draw", "key"], "place", "mixing")
    passed = lambda n: F.floor(n * F.col("rate") + F.col("offset"))
    taken = F.least(F.lit(MOST_COPIES), passed(F.col("place") + 1) - passed(F.col("place"))).cast("int")
    found = placed.alias("r").join(rates.alias("t"), same).select("key", "r.source", "size", "source_size", "target", taken.alias("copies"))
    both = alone.unionByName(found)
    return both.select(F.col("key").alias(key), *both.columns[1:])


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it; columns stay as they are."""
    row = common.fresh_name(docs, "row_no")
    kept = common.with_row_id(docs, row, "mixing")
    plan = copies(kept.select(F.col(row).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                              F.xxhash64(F.lit("mix"), key, text).alias("draw")), "key", draw=F.col("draw"))
    plan = plan.filter("copies > 0").select(F.col("key").alias("mix_key"), F.col("copies").alias("mix_copies")).alias("plan")
    repeated = kept.alias("docs").join(plan, F.col(f"docs.{row}") == F.col("plan.mix_key"))
    return repeated.select("docs.*", F.explode(F.sequence(F.lit(1), F.col("plan.mix_copies"))).alias(f"{row}_copy")).drop(row, f"{row}_copy")
