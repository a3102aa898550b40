"""Compress vectors to one byte a part, with codebooks learned in exact integer arithmetic.

Components become integers, and vectors are cut into equal parts. Vectors lie in slabs,
one row of a table each. In a slab, the parts of each position are sorted along a Hilbert
curve and stored in flat blocks of neighbours with their smallest and largest values (a
box) and their sum. In each round, distances from the boxes to the codebook's entries
tell which entries can be nearest to anything in a block. Where that is a single entry,
the block counts by its sum alone; the others compare each part with the few entries left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanlens.llm import common

#: Vector components are multiplied by this and rounded down.
SCALE = 4096
#: Parts in a flat block.
BLOCK = 8
#: Largest integer component: squares of differences summed over a part stay exact in 64 bits.
LARGEST = 1 << 27


@dataclass(frozen=True)
class Blocks:
    """All parts of one position in a slab, in blocks: ``values`` (blocks, BLOCK, width), boxes and sums (blocks, width).

    ``place`` says which vector each part belongs to; parts added to fill the last block have none.
    """

    place: np.ndarray
    values: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Order of integer ``points`` (n, axes) along a Hilbert curve through their box; by the first 31 axes if there are more."""
    axes = min(points.shape[1], 31)
    bits = min(62 // axes, 16)
    x = points[:, :axes].astype(np.float64)
    low = x.min(0)
    x = ((x - low) / np.maximum(x.max(0) - low, 1) * ((1 << bits) - 1)).astype(np.int64)
    # Undo the rotation and reflection of each level of cells, from the coarsest to the finest.
    for bit in range(bits - 1, 0, -1):
        rest = (1 << bit) - 1
        for i in range(axes):
            upper = (x[:, i] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[:, 0] ^ x[:, i]) & rest)
            x[:, 0] ^= np.where(upper, rest, swap)
            x[:, i] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=1)
    flip = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[:, -1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(axes):
            key = key << 1 | ((x[:, i] ^ flip) >> bit & 1)
    return np.argsort(key, kind="stable")


def in_blocks(points: np.ndarray) -> Blocks:
    """``points`` (n, width) of one position as sorted blocks."""
    place = hilbert_order(points)
    fill = -len(place) % BLOCK
    values = points[np.r_[place, np.repeat(place[-1:], fill)]].reshape(-1, BLOCK, points.shape[1])
    total = values.sum(1)
    total[-1] -= fill * points[place[-1]]
    return Blocks(place, values, values.min(1), values.max(1), total)


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which ``entries`` can be nearest to some point of each box (boxes, entries); a tie keeps both.

    The entry with the least distance to the farthest corner leads. Another one
    is out if the leader is nearer in every corner, hence everywhere in the box.
    """
    corner = np.maximum(np.abs(entries - low[:, None]), np.abs(entries - high[:, None]))
    lead = entries[(corner ** 2).sum(-1).argmin(1)][:, None]
    step = lead - entries
    ahead = lead ** 2 - entries ** 2 - 2 * np.minimum(low[:, None] * step, high[:, None] * step)
    return ahead.sum(-1) >= 0


def compared(values: np.ndarray, short: np.ndarray, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Nearest entry of each part: numbers of blocks with equally long shortlists, the entry, and the squared distance.

    Of entries equally near, the lowest counts.
    """
    sizes = short.sum(1)
    for size in np.unique(sizes):
        blocks = np.flatnonzero(sizes == size)
        listed = np.nonzero(short[blocks])[1].reshape(-1, size)
        away = np.stack([((values[blocks] - entries[listed[:, k], None]) ** 2).sum(-1) for k in range(size)], -1)
        best = away.argmin(-1)
        yield blocks, np.take_along_axis(listed, best, 1), np.take_along_axis(away, best[..., None], -1)[..., 0]


def nearest(part: Blocks, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance for each vector of a slab, in the slab's order."""
    found = np.zeros((2, *part.values.shape[:2]), np.int64)
    for blocks, entry, away in compared(part.values, shortlists(part.low, part.high, entries), entries):
        found[:, blocks] = entry, away
    out = np.zeros((2, len(part.place)), np.int64)
    out[:, part.place] = found.reshape(2, -1)[:, :len(part.place)]
    return out[0], out[1]


def sums_by_entry(part: Blocks, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many parts are nearest to each entry, and their sum."""
    number, total = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    short = shortlists(part.low, part.high, entries)
    inside = np.full(len(short), BLOCK)
    inside[-1] -= len(short) * BLOCK - len(part.place)
    whole = np.flatnonzero(short.sum(1) == 1)
    np.add.at(number, short[whole].argmax(1), inside[whole])
    np.add.at(total, short[whole].argmax(1), part.total[whole])
    rest = np.flatnonzero(short.sum(1) > 1)
    for blocks, entry, _ in compared(part.values[rest], short[rest], entries):
        real = np.arange(BLOCK) < inside[rest[blocks], None]
        for e in np.unique(entry):
            mine = part.values[rest[blocks]][(entry == e) & real]
            number[e] += len(mine)
            total[e] += mine.sum(0)
    return number, total


def usable(vector: Column) -> Column:
    """True for vectors with components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def integers(vectors: pa.Array, parts: int) -> np.ndarray:
    """``vectors`` as integers (n, parts, width)."""
    sizes = np.unique(vectors.value_lengths().to_numpy())
    if len(sizes) > 1 or sizes[0] % parts:
        raise ValueError(f"vectors of {sizes.tolist()} components cannot be cut into {parts} equal parts")
    out = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if np.abs(out).max() > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST // SCALE} cannot be coded exactly")
    return out.astype(np.int64).reshape(len(vectors), parts, -1)


#: Columns of a slab that hold the arrays of its blocks, all positions one after the other.
STORED = ("place", "values", "low", "high", "total")


def slabs(vectors: DataFrame, names: list[str], vector: str, parts: int) -> DataFrame:
    """One row for each run of vectors: the columns in ``names`` as lists ``column_0`` and so on, and ``STORED``."""
    def stack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = integers(batch.column(len(names)), parts)
            found = [in_blocks(points[:, p]) for p in range(parts)]
            raw = [b"".join(getattr(x, name).astype("<i8" if name == "total" else "<i4").tobytes() for x in found) for name in STORED]
            lists = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(i)) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*lists, *(pa.array([x], pa.binary()) for x in raw)], columns)

    columns = [*(f"column_{i}" for i in range(len(names))), *STORED]
    kinds = [f"column_{i} array<{vectors.schema[n].dataType.simpleString()}>" for i, n in enumerate(names)]
    return vectors.select(*names, vector).mapInArrow(stack, ", ".join([*kinds, *(f"{c} binary" for c in STORED)]))


def stored_blocks(row: dict, parts: int, width: int) -> list[Blocks]:
    """The parts of one row of ``slabs``."""
    place, values, low, high = (np.frombuffer(row[c], "<i4").reshape(parts, -1) for c in STORED[:4])
    total = np.frombuffer(row["total"], "<i8").reshape(parts, -1)
    boxes = [x.astype(np.int64).reshape(parts, -1, width) for x in (low, high, total)]
    return [Blocks(place[p], values[p].astype(np.int64).reshape(-1, BLOCK, width), *(b[p] for b in boxes)) for p in range(parts)]


def improved(table: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """``codebooks`` (parts, entries, width) with each entry moved to the mean, rounded down, of the parts nearest to it."""
    parts, number, width = codebooks.shape

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for p, part in enumerate(stored_blocks(row, parts, width)):
                    n, total = sums_by_entry(part, codebooks[p])
                    used = np.flatnonzero(n)
                    yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (
                        np.repeat(p * number + used, width), np.tile(np.arange(width), len(used)), np.repeat(n[used], width), total[used])],
                        ["entry", "axis", "n", "total"])

    found = table.select(*STORED).mapInArrow(
        count, "entry long, axis long, n long, total long")
    exact = lambda name: F.sum(F.col(name).cast("decimal(38,0)")).alias(name)
    out = codebooks.reshape(-1, width).copy()
    for r in found.groupBy("entry", "axis").agg(exact("n"), exact("total")).collect():
        out[r["entry"], r["axis"]] = int(r["total"]) // int(r["n"])
    return out.reshape(codebooks.shape)


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = (), parts: int = 8,
             entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """``key``, the columns in ``keep``, ``code`` (binary, a byte a part) and ``error``; and the codebooks (parts, entries, width).

    Codebooks start as the parts of the vectors with the smallest keys (null
    keys last; fewer entries if there are fewer vectors). ``error`` is the squared distance between a vector's
    integers and its entries. Vectors that are null or empty, or hold null or
    non-finite components, are left out. An empty table gives no rows and empty codebooks.
    """
    names = [key, *keep]
    fit = vectors.filter(usable(F.col(vector))).select(*names, vector)
    first = fit.select(vector).orderBy(F.col(key).asc_nulls_last(), F.xxhash64(vector)).limit(entries).toArrow()[vector].combine_chunks()
    codebooks = integers(first, parts).transpose(1, 0, 2) if len(first) else np.zeros((parts, 0, 0), np.int64)
    width = codebooks.shape[2]
    table = common.written(slabs(fit, names, vector, parts), "vector-codes")
    for _ in range(rounds if len(first) else 0):
        codebooks = improved(table, codebooks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(STORED).to_pylist()):
                found = [nearest(part, codebooks[p]) for p, part in enumerate(stored_blocks(row, parts, width))]
                codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
                away = np.sum([away for _, away in found], 0)
                values = [batch.column(k).slice(i, 1).flatten() for k in range(len(names))]
                yield pa.RecordBatch.from_arrays([*values, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(away)], [*names, "code", "error"])

    kinds = [f"`{n}` {vectors.schema[n].dataType.simpleString()}" for n in names]
    return table.mapInArrow(code, ", ".join([*kinds, "code binary", "error long"])), codebooks
