"""Pack tokenised documents into sequences of one length with little padding.

Documents longer than a sequence are cut into full sequences and a rest. How
many pieces there are of each length is all that planning needs: lengths are
placed longest first, each into the pattern with the most room left, and whole
groups of equal patterns are filled at once. The plan is then joined back to
the pieces by their rank among those of the same length.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanlens.llm import common, words

END_OF_TEXT = 1
#: Bytes of text whose words are looked up together; a longer text is taken alone.
TABLE_BYTES = 1 << 23
#: Words that are Python objects at a time.
SLICE = 1 << 15
#: How tokenizers that go word by word split texts after lowering their case.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Kinds of ASCII bytes; all others may be letters, marks or white space, and are never parted from their neighbours.
OTHER, SPACE, LETTER, DIGIT, MARK, APOSTROPHE = range(6)
KINDS = np.array([LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit() else APOSTROPHE if b == 0x27 else MARK
                  if 0x20 < b < 0x7F else OTHER for b in range(128)] + [OTHER] * 128, np.uint8)
KINDS[words.SPACES] = SPACE
#: Whether a new token always begins between bytes of two kinds.
PARTED = np.zeros((6, 6), bool)
PARTED[LETTER, [DIGIT, MARK, APOSTROPHE]] = PARTED[DIGIT, [LETTER, DIGIT, MARK, APOSTROPHE]] = PARTED[MARK, [LETTER, DIGIT]] = True
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class WordTokenizer:
    """The tokenizer in file ``path``; each distinct word is tokenised once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self.tokenizer.to_str())
        splits = [x.get("pattern", {}).get("Regex") for x in (rules["pre_tokenizer"] or {}).get("pretokenizers", [])]
        lowers = any(x["type"] == "Lowercase" for x in (rules["normalizer"] or {}).get("normalizers", []))
        #: False for tokenizers that keep case or split otherwise: they get whole texts.
        self.by_word = lowers and splits[:1] == [SPLIT]
        self.known = words.WordTokens(self.whole)

    def whole(self, texts: pa.Array) -> pa.Array:
        """Ids of each text or word."""
        parts = [pa.array([], pa.large_list(pa.uint32()))]
        for i in range(0, len(texts), SLICE):
            found = self.tokenizer.encode_batch_fast(texts.slice(i, SLICE).cast(pa.large_string()).to_pylist(), add_special_tokens=False)
            parts.append(pa.array([x.ids for x in found], parts[0].type))
        return pa.concat_arrays(parts)

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text, for tokenizers that go word by word."""
        data, at = words.text_bytes(texts)
        data, at = data[at[0]:at[-1]], at - at[0]
        kinds = KINDS[data]
        inside = kinds != SPACE
        starts = inside.copy()
        starts[1:] &= PARTED[kinds[:-1], kinds[1:]] | ~inside[:-1]
        first = at[:-1][at[:-1] < at[1:]]
        starts[first] = inside[first]
        before = np.r_[0, np.cumsum(starts)][at]
        return self.known.rows(LOWER[data[inside]], np.flatnonzero(starts[inside]), before)


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer in ``path``, which a worker keeps for its next tasks."""
    # Each task has one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def cut(ids: pa.Array, capacity: int, kind: str) -> tuple[np.ndarray, list[pa.Array]]:
    """Lists of ids, each with an end token, as pieces: the list each comes from, and start, length, ids and the list's length."""
    at = ids.offsets.to_numpy()
    flat = np.insert(ids.flatten().to_numpy(), at[1:] - at[0], END_OF_TEXT).astype(kind)
    total = np.diff(at) + 1
    number = -(-total // capacity)
    owner = np.repeat(np.arange(len(total)), number)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)) * capacity
    length = np.minimum(total[owner] - start, capacity)
    ends = np.r_[0, np.cumsum(length)] * flat.itemsize
    raw = pa.Array.from_buffers(pa.large_binary(), len(owner), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(flat)])
    return owner, [pa.array(start), pa.array(length), raw.cast(pa.binary()), pa.array(total[owner])]


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 2048, bits: int = 32) -> DataFrame:
    """Tokenise whole texts and cut them into pieces of at most ``capacity`` tokens.

    One row a piece: ``key, start, length, ids, doc_tokens`` with ``ids`` the
    piece's token ids as little-endian integers of 32 ``bits``, or 16 for tokenizers with no larger ids. Every document, also a
    null or empty one, ends with token 1. ``tokenizer`` is a file that exists
    on every machine.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        if encoder.tokenizer.get_vocab_size() > 1 << bits:
            raise ValueError(f"ids of {tokenizer} need more than {bits} bits")
        for batch in batches:
            texts = pc.fill_null(batch[1].cast(pa.large_string()), "")
            for i, j in words.chunks(words.text_bytes(texts)[1], TABLE_BYTES):
                block, keys = texts.slice(i, j - i), batch[0].slice(i, j - i)
                # Special tokens may be written out in a text.
                plain = pc.invert(pc.match_substring(block, "<|")) if encoder.by_word else pa.array([False] * (j - i))
                for rows, encode in ((plain, encoder.encode), (pc.invert(plain), encoder.whole)):
                    if pc.any(rows).as_py():
                        owner, columns = cut(encode(block.filter(rows)), capacity, f"<u{bits // 8}")
                        yield pa.RecordBatch.from_arrays([keys.filter(rows).take(pa.array(owner)), *columns], [key, "start", "length", "ids", "doc_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(pieces, f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long")


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go, by length and rank: ``(length, first rank, last rank + 1, first sequence, offset, used)``.

    ``counts`` has the number of pieces of each length from 1 to ``capacity``.
    Pieces of ranks r to s of a length go to as many sequences in a row, at the
    same offset; ``used`` is the number of tokens in each of these sequences.
    The size of the plan follows from ``capacity``, not from the number of pieces.
    """
    open_patterns: list[tuple[int, int, int, tuple]] = []
    done: list[tuple[int, int, tuple]] = []
    born = 0

    def add(used: int, number: int, content: tuple) -> None:
        nonlocal born
        if used == capacity:
            done.append((used, number, content))
        elif number:
            born += 1
            heapq.heappush(open_patterns, (used, born, number, content))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            if open_patterns and open_patterns[0][0] + length <= capacity:
                used, _, number, content = heapq.heappop(open_patterns)
                fits = 1
            else:
                used, content, fits = 0, (), capacity // length
                number = max(left // fits, 1)
                fits = min(fits, left)
            filled = min(number, left // fits)
            split = lambda n, c: tuple((size, first + n, offset) for size, first, offset in c)
            add(used, number - filled if used else 0, split(filled, content))
            new = tuple((length, rank + k * filled, used + k * length) for k in range(fits))
            add(used + fits * length, filled, content + new)
            left, rank = left - fits * filled, rank + fits * filled
    out, sequence = [], 0
    for used, number, content in [*done, *((u, n, c) for u, _, n, c in open_patterns)]:
        out += [(length, first, first + number, sequence, offset, used) for length, first, offset in content]
        sequence += number
    return out


def packed(pieces: DataFrame, capacity: int = 2048, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id``, ``offset`` and ``sequence_tokens`` (used tokens of the sequence).

    Offsets in a sequence have no gaps. A sequence is padded to ``capacity``
    unless ``sequence_tokens`` is a power of two. Lengths are between 1 and ``capacity``.
    """
    order = [c for c in pieces.columns if c != length]
    ranked = common.ranked(pieces, [length], order, "place", "packing")
    counts = {r[0]: r[1] for r in ranked.groupBy(length).count().collect()}
    places = pieces.sparkSession.createDataFrame(
        plan(counts, capacity), "size long, first long, after long, sequence long, offset long, sequence_tokens long")
    here = (F.col(length) == F.col("size")) & (F.col("place") >= F.col("first")) & (F.col("place") < F.col("after"))
    return ranked.join(F.broadcast(places), here).select(
        *pieces.columns, (F.col("sequence") + F.col("place") - F.col("first")).alias("sequence_id"), "offset", "sequence_tokens")


def packed_tokens(pieces: DataFrame, ids: str = "ids") -> DataFrame:
    """``packed`` for pieces that keep their token ids.

    Only narrow rows are ranked; ``ids`` are joined back once by the piece's
    number, so that pieces with null or repeated keys get their own.
    """
    number = common.fresh_name(pieces, "piece_no")
    numbered = common.with_row_id(pieces, number, "packing")
    places = packed(numbered.drop(ids))
    return places.join(numbered.select(number, ids), number).select(*pieces.columns, "sequence_id", "offset", "sequence_tokens")
