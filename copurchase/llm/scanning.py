"""Words of many texts at once, as numbers instead of strings.

Works on the UTF-8 bytes that Arrow hands over: separators are all ASCII, so a table
of 256 entries tells where words start and end, and A-Z become lower case in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: What a byte is: part of a word, between words, or the end of a piece as well.
WORD, SPACE, STOP = 0, 1, 2
#: Bytes of text worked on at a time; one text is never divided.
AT_ONCE = 8 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


class Words(NamedTuple):
    """All words in a row: the text (``row``), the piece of a text and the entry of ``vocabulary`` for each."""

    row: np.ndarray
    piece: np.ndarray
    code: np.ndarray
    vocabulary: list[bytes]


def byte_table(space: str, stop: str = "") -> np.ndarray:
    table = np.full(256, WORD, dtype=np.uint8)
    table[list(space.encode())] = SPACE
    table[list(stop.encode())] = STOP
    return table


def split_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Words of ``texts`` in order. Null texts have none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = texts.buffers()
    edges = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or edges[-1] == edges[0]:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, [])
    text = LOWER[np.frombuffer(data, np.uint8)[edges[0]:edges[-1]]]
    edges = edges - edges[0]
    kind = table[text]
    word = kind == WORD
    opens = np.zeros(len(text) + 1, bool)
    opens[edges] = True
    begins, finishes = word.copy(), word.copy()
    begins[1:] &= ~word[:-1] | opens[1:-1]
    finishes[:-1] &= ~word[1:] | opens[1:-1]
    begins, finishes = np.flatnonzero(begins), np.flatnonzero(finishes)
    offsets = np.concatenate([[0], np.cumsum(finishes - begins + 1)])
    array = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(text[word])]).dictionary_encode()
    row = np.searchsorted(edges, begins, "right") - 1
    return Words(row, np.searchsorted(np.flatnonzero(kind == STOP), begins) + row, array.indices.to_numpy(), array.dictionary.to_pylist())


def lots(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``AT_ONCE`` bytes in ``column``, or one row."""
    sizes = np.cumsum(np.asarray(pa.compute.binary_length(batch[column]).fill_null(0), dtype=np.int64))
    start = 0
    while start < len(sizes):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + AT_ONCE, "right")))
        yield batch.slice(start, stop - start)
        start = stop
