"""Words of Arrow string columns as numpy arrays.

Operators that need every word of every text (phrase search, repeated passages, near
duplicates) work on whole Arrow batches: the texts of a block are one byte buffer, words
are found and hashed by array operations over that buffer, and no Python code runs per
word. Hashes are 64 bits wide; callers whose result depends on equal words confirm the
few matches they keep on the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time, so that memory doesn't follow the batch size.
BLOCK_BYTES = 4 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TABLE_ROWS = 64


def byte_classes(separators: str | bytes, lower: bool) -> np.ndarray:
    """A table from byte to byte: 0 for separators, else the byte, A-Z in lower case if asked.

    NUL bytes in a text are kept apart from separators by mapping them to 0xFF, which
    never occurs in UTF-8.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 0xFF
    if lower:
        table[ord("A") : ord("Z") + 1] += 32
    table[list(separators if isinstance(separators, bytes) else separators.encode())] = 0
    return table


#: Words are what stands between blanks, tabs and line ends.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


def _random_table() -> np.ndarray:
    return np.random.Generator(np.random.PCG64(20240229)).integers(0, 1 << 64, size=(_TABLE_ROWS, 256), dtype=np.uint64)


_BYTE_HASH = _random_table().ravel()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of a block of texts, in order.

    data: the block's bytes; start, end: each word's bytes in data; hash: 64 bits for each
    word; first: for each text the index of its first word, with the total at the end;
    text_start: for each text its first byte in data, with the total at the end.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    text_start: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `size` bytes of text; a longer text stands alone."""
    if not batch.num_rows:
        return
    lengths = np.diff(text_buffer(batch.column(column))[1])
    group = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(a, b - a)


def words_of(column: pa.Array, classes: np.ndarray, hashed: bool = True) -> Words:
    """Find and hash the words of a column of texts."""
    raw, text_start = text_buffer(column)
    data = classes[raw]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = data != 0
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    # a word also begins at each text's first byte and ends at its last
    bounds = text_start[:-1][np.diff(text_start) > 0]
    begins[bounds] = inside[bounds]
    start = np.flatnonzero(begins)
    stop = np.zeros(len(data) + 1, dtype=bool)
    stop[1:] = inside[:-1] & ~inside[1:]
    cut = text_start[1:][np.diff(text_start) > 0]
    stop[cut] = inside[cut - 1]
    end = np.flatnonzero(stop)
    first = np.searchsorted(start, text_start)
    return Words(data, start, end, hash_words(data, start, end) if hashed else np.zeros(0, np.uint64), first, text_start)


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of words: random values by byte and place in the word, added up and mixed."""
    if not len(start):
        return np.zeros(0, np.uint64)
    length = end - start
    total = np.zeros(len(start), dtype=np.uint64)
    todo = np.arange(len(start))
    place = 0
    while len(todo):
        # words shorter than `place` are done, so the work is one step for each byte
        value = _BYTE_HASH[(place % _TABLE_ROWS) * 256 + data[start[todo] + place].astype(np.int64)]
        if place >= _TABLE_ROWS:
            value = mix(value + np.uint64(place))
        total[todo] += value
        place += 1
        if place == 256:
            _hash_long(data, start, end, todo[length[todo] > place], total, place)
            break
        todo = todo[length[todo] > place]
    return mix(total + length.astype(np.uint64) * _MULTIPLIER)


def _hash_long(data: np.ndarray, start: np.ndarray, end: np.ndarray, which: np.ndarray, total: np.ndarray, place: int) -> None:
    """Add the rest of very long words, each in one step."""
    for w in which.tolist():
        rest = data[start[w] + place : end[w]].astype(np.uint64)
        total[w] += np.add.reduce(mix((rest + np.uint64(1)) * _MULTIPLIER + np.arange(place, place + len(rest), dtype=np.uint64)))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` consecutive words, by doubling: order matters."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    done, width, result, taken = hashes, 1, None, 0
    rest = size
    while rest:
        if rest & 1:
            part = done[taken : len(hashes) - width + 1]
            n = len(hashes) - (taken + width) + 1
            result = part[:n].copy() if result is None else mix(result[:n] * _MULTIPLIER + part[:n])
            taken += width
        rest >>= 1
        if rest:
            done = mix(done[:-width] * _MULTIPLIER + done[width:] + np.uint64(width))
            width *= 2
    return result
