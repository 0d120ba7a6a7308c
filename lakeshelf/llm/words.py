"""Words of a whole batch of texts at once, as numpy arrays.

The functions work on the UTF-8 bytes of many texts laid end to end, the form
in which Arrow hands a string column over, so no Python object is made for a
word.  ``bounds`` always holds one more entry than there are texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_NAMES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def separator_table(separators: bytes) -> np.ndarray:
    """True for each byte value that belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


NOT_WHITE = separator_table(WHITE_SPACE)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the bounds of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most_bytes`` of text each; a longer text is alone in its range."""
    bounds = text_bytes(column)[1]
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(bounds, bounds[start] + most_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, stop
        start = stop


def split(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = NOT_WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and the number of words before each text."""
    inside = in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    after = np.concatenate(([False], inside[:-1])) if len(data) else inside
    before = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~after | edge[:-1]))
    ends = np.flatnonzero(inside & (~before | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def mix(names: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every bit."""
    names = (names ^ (names >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    names = (names ^ (names >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return names ^ (names >> np.uint64(31))


def pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit name for each ordered pair of names."""
    return mix(mix(left + _ODD) + right)


def word_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit name for each word: the same on every machine, whatever the batch.

    ``fold`` maps byte values before naming, for example to lower case.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    powers = np.full(int(lengths.max()), _ODD)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    byte_names = _BYTE_NAMES if fold is None else _BYTE_NAMES[fold]
    firsts = np.cumsum(lengths) - lengths
    within = np.arange(firsts[-1] + lengths[-1]) - np.repeat(firsts, lengths)
    terms = byte_names[data[np.repeat(starts, lengths) + within]] * powers[within]
    return mix(np.add.reduceat(terms, firsts) + lengths.astype(np.uint64))
