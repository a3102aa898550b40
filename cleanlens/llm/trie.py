"""The trie of conversation openings: which first turns conversations share, and what sharing them saves.

A node is a distinct sequence of first turns. It is known by the exclusive or of 128-bit hashes of its
turns and their places, so that all openings of a conversation come from one running
value. Sums over subtrees roll up in bands of depth: inside a band, every conversation
passes the sum of its own nodes to their ancestors. The totals of band roots are then
found by the same step over the tree of band roots, and pass to the band above. So the
number of steps grows with the logarithm of the longest conversation, and no conversation
is ever gathered whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanlens.llm import common

#: Levels of the trie in a band.
BAND = 32
#: Turns of one conversation, or neighbouring conversation ids of one node, that are handled together.
GROUP = 1024
#: What a node is known by.
NODE = ["depth", "x", "y"]


def numbered_turns(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id, depth, x, y, chars``: each turn's place in its conversation from 1, the hashes and the length of its text.

    Turns stand by ``turn`` with nulls first; equal ones by role, the beginning
    of the text, and its hash. A null role or text counts as empty; repeated rows stay apart.
    """
    filled = lambda c: F.coalesce(F.col(c), F.lit(""))
    salted = lambda k: F.xxhash64(F.lit(k), filled(role), filled(text))
    narrow = turns.select(
        F.col(conv).alias("conv_id"), F.col(turn).alias("turn"), filled(role).alias("role"), F.substring(filled(text), 1, 32).alias("start"),
        salted(1).alias("x"), salted(2).alias("y"), F.char_length(filled(text)).cast("long").alias("chars"))
    placed = common.ranked(narrow, ["conv_id"], ["turn", "role", "start", "x", "y", "chars"], "place", "conversations")
    return placed.select("conv_id", (F.col("place") + 1).alias("depth"), "x", "y", "chars")


def running(rows: DataFrame) -> DataFrame:
    """``rows`` (``conv_id, depth, x, y`` and more) with ``x`` and ``y`` combined over all smaller or equal depths of the conversation."""
    group = (F.col("depth") / GROUP).cast("long")
    here = Window.partitionBy("conv_id", "group").orderBy("depth")
    grouped = rows.withColumn("group", group)
    summed = grouped.withColumns({c: F.bit_xor(c).over(here) for c in ("x", "y")})
    if (rows.agg(F.max("depth")).first()[0] or 0) < GROUP:
        return summed.drop("group")
    totals = common.written(grouped.groupBy("conv_id", F.col("group").alias("depth")).agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")), "conversations")
    upto = running(totals).select("conv_id", (F.col("depth") + 1).alias("group"), F.col("x").alias("x0"), F.col("y").alias("y0"))
    both = summed.join(common.written(upto, "conversations"), ["conv_id", "group"], "left")
    return both.withColumns({c: F.col(c).bitwiseXOR(F.coalesce(F.col(f"{c}0"), F.lit(0))) for c in ("x", "y")}).drop("group", "x0", "y0")


def summed_in_bands(paths: DataFrame, weights: DataFrame, sums: list[str], band: Column) -> DataFrame:
    """For every node, the sum of ``weights`` that lie at or below it in the same ``band``.

    ``paths`` (``conv_id`` and ``NODE``) has every opening of every conversation.
    A row of ``weights`` has these columns too, names the smallest conversation of its node, and
    counts for all openings of that conversation in the band.
    """
    rows = paths.select("conv_id", *NODE, F.floor(F.col("depth") / BAND).alias("band"), F.lit(0).alias("own"), *[F.lit(0).cast("long").alias(c) for c in sums])
    rows = rows.unionByName(weights.select("conv_id", *NODE, band.alias("band"), F.lit(1).alias("own"), *sums))
    below = Window.partitionBy("conv_id", "band").orderBy(F.col("depth").desc())
    passed = rows.withColumns({"below": F.sum("own").over(below), **{c: F.sum(c).over(below) for c in sums}})
    passed = passed.filter("own = 0 AND below > 0")
    return passed.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums])


def subtree_sums(paths: DataFrame, weights: DataFrame, sums: list[str]) -> DataFrame:
    """``NODE``, the node's smallest ``conv_id`` and ``sums`` over its whole subtree; see ``summed_in_bands``."""
    band = F.floor(F.col("depth") / BAND)
    inside = summed_in_bands(paths, weights, sums, band)
    if (weights.agg(F.max("depth")).first()[0] or 0) < BAND:
        return inside
    inside = common.written(inside, "conversations")
    roots = lambda df: df.filter(F.col("depth") % BAND == 0).withColumn("depth", F.floor(F.col("depth") / BAND))
    totals = common.written(subtree_sums(roots(paths), roots(inside), sums), "conversations")
    passed = summed_in_bands(paths, totals.filter("depth > 0").withColumn("depth", F.col("depth") * BAND), sums, band - 1)
    return inside.unionByName(passed).groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums])


def ids_digest(rows: DataFrame, keys: list[str], number: str) -> DataFrame:
    """``keys`` and ``digest``: SHA-256 of each group's distinct integers in ``number``, ascending and joined by commas.

    Neighbouring numbers are joined first; a group's pieces then pass one by one.
    """
    group = F.floor(F.col(number) / GROUP)
    pieces = rows.groupBy(*keys, group.alias("group")).agg(F.array_sort(F.collect_set(number)).alias("ids"))
    pieces = pieces.select(*keys, "group", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(i).to_pylist() for i in range(len(keys) + 1))):
                if key == last:
                    state.update(b",")
                else:
                    done += [[*last, state.hexdigest()]] if last else []
                    last, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield table(done)
        if last:
            yield table([[*last, state.hexdigest()]])

    def table(done: list[list]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * (len(keys) + 1)
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.string())], [*keys, "digest"])

    in_order = pieces.repartition(*keys).sortWithinPartitions(*keys, "group").select(*keys, "ids")
    return in_order.mapInArrow(hashed, ", ".join([*(f"{k} long" for k in keys), "digest string"]))


def nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``turns``, a table as ``numbered_turns`` returns it.

    ``conversations`` may name more in ``conv_id``, which then have no turns. One row a node:

    * ``conv_id``: smallest conversation that starts so; with ``depth``, the number of turns, it names the node
    * ``parent_conv_id``: that of the opening with one turn less (null for the root, which has no turns)
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations, next nodes, and childless nodes in the subtree
    * ``saved_tokens``: code points that need no second pass when shared openings are computed once, over the subtree
    * ``ends_sha256``: digest of the ids of conversations that end here

    No conversations give no rows.
    """
    turns = common.written(turns, "conversations")
    own = turns.withColumns({c: F.xxhash64(c, "depth") for c in ("x", "y")}).withColumns({"px": F.col("x"), "py": F.col("y")})
    openings = running(own).withColumns({f"p{c}": F.col(c).bitwiseXOR(F.col(f"p{c}")) for c in ("x", "y")})
    ids = turns.select("conv_id").unionByName(conversations.select("conv_id")) if conversations is not None else turns.select("conv_id")
    nothing = {c: F.lit(0).cast("long") for c in (*NODE, "chars", "px", "py")}
    openings = common.written(openings.select("conv_id", *nothing).unionByName(
        ids.distinct().withColumns(nothing).select("conv_id", *nothing)), "conversations")
    last = openings.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last")).select("conv_id", "last.*")
    last = common.written(last, "conversations")
    members = openings.withColumn("ends", F.lit(0)).unionByName(last.withColumn("ends", F.lit(1)), allowMissingColumns=True)
    found = members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count_if(F.col("ends") == 0).alias("n_convs"), F.sum("ends").alias("n_ends"),
        *[F.max(c).alias(c) for c in ("chars", "px", "py")])
    found = common.written(found, "conversations")
    leaf = (F.col("n_ends") == F.col("n_convs")).cast("long")
    weights = found.select("conv_id", *NODE, leaf.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    totals = subtree_sums(openings.select("conv_id", *NODE), common.written(weights, "conversations"), ["n_leaves", "saved_tokens"])
    children = found.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("px").alias("x"), F.col("py").alias("y")).agg(
        F.count(F.lit(1)).alias("n_children"))
    whole = found.join(totals.drop("conv_id"), NODE).join(children, NODE, "left").join(ids_digest(last, NODE, "conv_id"), NODE, "left")
    parents = found.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv_id").alias("parent_conv_id"))
    return common.written(whole, "conversations").join(parents, ["depth", "px", "py"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
