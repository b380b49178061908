"""Document fingerprints from closed syncmers, in built-in SQL functions only.

A text is a sequence of short tokens: runs of up to four characters between white
space.  A window of ``WINDOW`` tokens is an anchor if the smallest hash of its inner
windows of ``INNER`` tokens lies at its first or last place.  That depends on the
window alone, so equal passages have equal anchors wherever they stand.  The
fingerprint keeps the smallest anchor hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = r"(\S{1,4})"
WINDOW = 6
INNER = 2
#: Anchor hashes in a fingerprint; the likeness of two texts is estimated from them.
SKETCH = 64


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, though ``use`` reads it per element."""
    return F.transform(F.array(value), use)[0]


def anchors(text: str | Column) -> Column:
    """array<struct<position, hash>> of the closed syncmers of a text, in text order.

    Positions count tokens from 0.  Marks stand before and after the text, so that
    short texts have anchors too; windows that start in the marks have negative
    positions.  A null text counts as empty.
    """
    text = F.col(text) if isinstance(text, str) else text
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(1))
    marks = F.array_repeat(F.lit(0).cast("long"), WINDOW - 2)
    last = WINDOW - INNER

    def windows(hashes: Column) -> Column:
        inner = F.transform(F.sequence(F.lit(0), F.size(hashes) - INNER),
                            lambda i: F.xxhash64(*(F.get(hashes, i + j) for j in range(INNER))))
        places = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        chosen = _bound(inner, lambda v: F.filter(places, lambda i: F.least(F.get(v, i), F.get(v, i + last))
                                                  <= F.least(*(F.get(v, i + j) for j in range(1, last)))))
        return F.transform(chosen, lambda i: F.struct((i - (WINDOW - 2)).alias("position"),
                                                      F.hash(*(F.get(hashes, i + j) for j in range(WINDOW))).alias("hash")))

    return _bound(F.concat(marks, F.transform(tokens, lambda t: F.xxhash64(t)), marks), windows)


def sketch(text: str | Column) -> Column:
    """array<int> of the smallest distinct anchor hashes of a text, in rising order."""
    return F.slice(F.array_sort(F.array_distinct(anchors(text)["hash"])), 1, SKETCH)


def fingerprint_text(sketch: str | Column) -> Column:
    """A sketch as hex text, eight digits a hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of anchors that two sketched texts have in common, 0 to 1."""
    both = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return 2.0 * shared / (F.size(both) + shared)
