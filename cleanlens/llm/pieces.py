"""Encode and decode texts with a SentencePiece model, segmenting each distinct word once.

White space becomes a marker, and a piece may hold markers only at its start. So
a text is cut before every run of markers, and its pieces are those of the marked
words, one after the other. Each worker keeps a table of the distinct marked words
that it has met, segments each of them once, and joins the ids back to the texts by
position. Nothing is shuffled.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cleanlens.llm import words

MARKER = "▁"
#: Bytes of text whose words are looked up together; a longer text is taken alone.
BLOCK_BYTES = 1 << 21
#: Words, or ids to decode, that are Python objects at a time.
SLICE = 1 << 14
#: Marked words that each worker keeps.
MOST_KNOWN = 150_000
#: Characters that common normalisation rules would change, and runs of spaces.
PROBE = "  ﬁ ½ Å\tＡ  x "


class PieceEncoder:
    """The model in ``path``."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        inside = re.compile(f"[^{MARKER}]{MARKER}")
        plain = self.model.normalize(PROBE) == MARKER + PROBE.replace(" ", MARKER)
        #: False for models whose pieces cross markers or that rewrite texts: they get whole texts.
        self.by_word = plain and not any(map(inside.search, pieces))
        self.only_marker = self.model.encode("x ")[len(self.model.encode("x")):]
        self.known = words.WordTokens(self.segmented, MOST_KNOWN)

    def segmented(self, marked: pa.Array) -> pa.Array:
        """Ids of each marked word."""
        # The model itself puts a marker before every text, so a word's first one is left out.
        parts = [pa.array([], pa.large_list(pa.int32()))]
        for i in range(0, len(marked), SLICE):
            part = marked.slice(i, SLICE).to_pylist()
            found = self.model.encode([w[1:].decode() for w in part], num_threads=1)
            if b" " in part:
                found[part.index(b" ")] = self.only_marker
            parts.append(pa.array(found, parts[0].type))
        return pa.concat_arrays(parts)

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; null and empty texts have none."""
        parts = [pa.array([], pa.list_(pa.int32()))]
        for i, j in words.chunks(words.text_bytes(texts)[1], BLOCK_BYTES):
            block = pc.fill_null(texts.slice(i, j - i).cast(pa.large_string()), "")
            found = self._by_word(block) if self.by_word else pa.array(self.model.encode(block.to_pylist(), num_threads=1), parts[0].type)
            parts.append(found.cast(parts[0].type))
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(parts)

    def _by_word(self, texts: pa.Array) -> pa.Array:
        nothing, space = pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        marked = pc.binary_join_element_wise(nothing, pc.replace_substring(texts, MARKER, " "), space)
        data, at = words.text_bytes(pc.if_else(pc.equal(texts, nothing), nothing, marked))
        data, at = data[at[0]:at[-1]], at - at[0]
        space = data == 0x20
        starts = space.copy()
        starts[1:] &= ~space[:-1]
        starts[at[:-1][at[:-1] < at[1:]]] = True
        first = np.flatnonzero(starts)
        return self.known.rows(data, first, np.searchsorted(first, at))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; null for null."""
        values, lengths = ids.flatten().to_numpy(), pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        at, parts = np.r_[0, np.cumsum(lengths, dtype=np.int64)], []
        for i, j in words.chunks(at, SLICE):
            flat, ends = values[at[i]:at[j]].tolist(), (at[i:j + 1] - at[i]).tolist()
            parts.append(pa.array(self.model.decode([flat[a:b] for a, b in zip(ends, ends[1:])], num_threads=1), pa.string()))
        return pc.if_else(ids.is_valid(), pa.concat_arrays(parts) if parts else pa.array([], pa.string()), None)


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """The encoder for ``path``, which a worker keeps for its next tasks."""
    return PieceEncoder(path)


def encode(text: Column, model: str) -> Column:
    """Piece ids of whole texts as ``array<int>``, without begin and end ids.

    ``model`` is a SentencePiece file that exists on every machine. Null and
    empty texts give an empty array.
    """
    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(encoder(model).encode, batches)

    return ids(text)


def decode(ids: Column, model: str) -> Column:
    """Texts of arrays of piece ids; null for null."""
    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(encoder(model).decode, batches)

    return texts(ids)
