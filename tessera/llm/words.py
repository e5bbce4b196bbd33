"""Words of Arrow text batches as NumPy arrays: positions, 64-bit hashes and rolling hashes.

Words are runs of characters other than space and the control characters 9 to 13. A word's
hash is a polynomial over its bytes modulo 2^64, taken for all words at once from running
sums; a window's hash is the same polynomial over the hashes of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
BASE = 0x5851F42D4C957F2D
UNBASE = pow(BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: White space and every other ASCII character that is neither a letter nor a digit.
IS_SIGN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = {base: np.ones(1, dtype=np.uint64) for base in (BASE, UNBASE)}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * CHUNK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    codes = codes ^ (codes >> np.uint64(30))
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(27)
    codes *= np.uint64(0x94D049BB133111EB)
    codes ^= codes >> np.uint64(31)
    return codes


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(UNBASE, len(values) + 1)[starts])


class Words(NamedTuple):
    """The words of consecutive texts.

    ``data`` holds the texts' UTF-8 bytes, ``starts`` and ``ends`` the words' byte positions
    in it, and text i has the words ``first[i]`` to ``first[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return _span_hashes(BYTE_CODES[self.data], self.starts, self.ends)

    def window_starts(self, size: int) -> np.ndarray:
        """Indices of the words that begin a window of ``size`` words within one text."""
        counts = np.diff(self.first)
        end_of_text = np.repeat(self.first[1:], counts)
        return np.flatnonzero(np.arange(len(self.starts)) + size <= end_of_text)


def window_hashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each window of ``size`` words that begins at a word in ``starts``."""
    return _span_hashes(hashes, starts, starts + size)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow text column and the offset of each text; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, breaks: np.ndarray = IS_SPACE) -> Words:
    """The words, between bytes in ``breaks``, of the texts that ``offsets`` marks off in ``data``."""
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(breaks[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges + 1]
    stops[edges - 1] = inside[edges]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def word_chunks(texts: pa.Array | pa.ChunkedArray, lower: bool = False,
                breaks: np.ndarray = IS_SPACE) -> Iterator[tuple[int, Words]]:
    """Whole texts in runs of about a megabyte: the index of the first text and their words.

    Temporary arrays so stay small; a longer text is a run of its own.
    """
    row = 0
    for part in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        data, offsets = text_bytes(part)
        at = 0
        while at < len(part):
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
            piece = offsets[at : stop + 1]
            yield row + at, find_words(data[piece[0] : piece[-1]], piece - piece[0], lower, breaks)
            at = stop
        row += len(part)


def joined_words(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    index = np.flatnonzero(kept)
    first = np.searchsorted(index, words.first)
    followed = np.ones(len(index), dtype=np.int64)
    followed[first[1:][np.diff(first) > 0] - 1] = 0
    starts, stops = words.starts[index], words.ends[index] + followed
    steps = np.zeros(len(words.data) + 1, dtype=np.int8)
    steps[starts] += 1
    steps[stops] -= 1
    data = words.data.copy()
    data[words.ends[index][followed > 0]] = 32
    sizes = np.concatenate([[0], np.cumsum(stops - starts)])
    out = data[np.cumsum(steps[:-1], dtype=np.int8) > 0]
    return pa.LargeStringArray.from_buffers(
        len(first) - 1, pa.py_buffer(sizes[first].astype(np.int64)), pa.py_buffer(out)).cast(pa.string())
