"""Words of whole Arrow text columns by array arithmetic instead of a loop over words: as 64-bit hashes, or as tokens."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; a longer text is taken alone.
CHUNK_BYTES = 1 << 18
U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=U))
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words when punctuation also separates: letters, digits and all of UTF-8's longer characters.
WORDLIKE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, U)
    out[0] = 1
    return np.cumprod(out, dtype=U)


_tables = {"powers": powers(BASE, CHUNK_BYTES + 1), "inverses": powers(INVERSE, CHUNK_BYTES + 1)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > len(_tables["powers"]):
        return powers(BASE, n), powers(INVERSE, n)
    return _tables["powers"], _tables["inverses"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its offsets into them, without a copy; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), at


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``size`` bytes."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1
        j = min(max(j, i + 1), n)
        yield i, j
        i = j


def word_hashes(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows given by ``offsets`` into ``data``: each word's hash, its row, and its (start, end) bytes.

    ``in_word`` says which byte values belong to words.
    """
    lo, hi = int(offsets[0]), int(offsets[-1])
    a, at = data[lo:hi], offsets - lo
    if not len(a):
        return np.zeros(0, U), np.zeros(0, np.int64), np.zeros((0, 2), np.int64)
    word = in_word[a]
    first = np.zeros(len(a) + 1, bool)
    first[at] = True
    fresh = word.copy()
    fresh[1:] &= ~word[:-1] | first[1:-1]
    last = word.copy()
    last[:-1] &= ~word[1:] | first[1:-1]
    start, end = np.flatnonzero(fresh), np.flatnonzero(last) + 1
    power, inverse = _power_tables(len(a) + 1)
    total = np.zeros(len(a) + 1, U)
    np.cumsum(BYTE_CODES[a] * power[:len(a)], out=total[1:], dtype=U)
    hashes = mix((total[end] - total[start]) * inverse[start] + (end - start).astype(U))
    return hashes, np.searchsorted(at, start, "right") - 1, np.stack([start + lo, end + lo], 1)


def gram_hashes(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``n`` consecutive words of one row, and their index of first word."""
    m = len(words) - n + 1
    if m <= 0:
        return np.zeros(0, U), np.zeros(0, np.int64)
    total = np.zeros(m, U)
    for k in range(n):
        total = total * U(BASE) + words[k:k + m]
    keep = np.flatnonzero(rows[:m] == rows[n - 1:])
    return mix(total[keep]), keep


class WordTokens:
    """Token ids of the distinct words met so far; ``segment`` gets new words (binary) and returns a large list of ids for each."""

    def __init__(self, segment: Callable[[pa.Array], pa.Array], most: int = 1_000_000):
        """Once ``most`` words are known, the table starts anew."""
        self.segment, self.most = segment, most
        self.words, self.ids = pa.array([], pa.large_binary()), segment(pa.array([], pa.large_binary()))

    def rows(self, data: np.ndarray, starts: np.ndarray, first: np.ndarray) -> pa.Array:
        """A list of token ids for each row, from words that stand one after the other in ``data``.

        ``starts`` has the first byte of each word, and ``first`` the number of each row's first word and their total.
        """
        ends = np.append(starts, len(data)).astype(np.int64)
        met = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
        if len(self.words) > self.most:
            self.words, self.ids = self.words[:0], self.ids[:0]
        new = met.dictionary.filter(pc.invert(pc.is_in(met.dictionary, self.words)))
        self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, self.segment(new)])
        ids = self.ids.take(pc.index_in(met.dictionary, self.words).take(met.indices))
        upto = ids.offsets.to_numpy()[first]
        return pa.LargeListArray.from_arrays(pa.array(upto - upto[0]), ids.flatten())
