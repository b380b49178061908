"""Helpers for Arrow UDFs over text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_CHARS = 1_500_000


def text_chunks(values: pa.Array, max_chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """The column's strings in order, null as '', in lists of about ``max_chars``
    characters, so that word lists of one list only are in memory at a time."""
    chunk, size = [], 0
    for value in values:
        text = value.as_py() or ""
        chunk.append(text)
        size += len(text)
        if size >= max_chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def int_lists(rows: list[bytes]) -> pa.ListArray:
    """A list<int32> array whose rows are given as little-endian 32-bit bytes."""
    ends = np.cumsum([0, *map(len, rows)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4")))


class WordCache(dict):
    """Results per word, computed for all missing words of a chunk in one call.

    Words repeat, so most of a text costs one lookup each.  The cache is emptied once
    it holds ``max_words`` words, which bounds a worker's memory.
    """

    def __init__(self, compute: Callable[[list[str]], list], max_words: int = 300_000):
        super().__init__()
        self.compute = compute
        self.max_words = max_words

    def add_missing(self, words: set[str]) -> None:
        missing = list(words.difference(self))
        if missing:
            if len(self) + len(missing) > self.max_words:
                self.clear()
                missing = list(words)
            self.update(zip(missing, self.compute(missing), strict=True))
