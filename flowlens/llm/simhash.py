"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

The bits of a fingerprint are cut into segments on a ring.  If two fingerprints differ
in at most D bits, then from some segment on every chain of l consecutive segments
differs in at most l * D / segments bits.  The start of such a chain says which
segments must be equal; these bits are the join key.  The rest of the chain prunes the
candidates before the full distance is taken.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from flowlens.llm.arrow_text import text_chunks
from flowlens.operators.components import connected_components

SEED = 42
BITS = 64
SEGMENTS = 7
#: Segments of a chain from which the join key is taken.
KEY_CHAIN = 4


def simhash(text: str, shingle_words: int) -> int:
    """The unsigned 64-bit fingerprint of one text: a bit is set if it is set in over
    half the XXH64 values of the word shingles; 0 for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 1) - lengths - 1
    size = min(shingle_words, len(words))
    ends = (starts + lengths)[size - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends)), "<u8", len(ends))
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column as a signed long; null counts as empty."""
    def prints(texts: pa.Array) -> pa.Array:
        values = [simhash(text, shingle_words) for chunk in text_chunks(texts) for text in chunk]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return arrow_udf(prints, "long")(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def ring_masks(segments: int = SEGMENTS) -> list[int]:
    """Bit masks of the segments, in ring order."""
    cuts = [BITS * i // segments for i in range(segments + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def chain_keys(max_distance: int, segments: int = SEGMENTS, chain: int = KEY_CHAIN) -> list[tuple[int, int]]:
    """(first segment, key mask) pairs such that two fingerprints within the distance
    agree on the key of a chain that keeps all its budgets."""
    budget = [length * max_distance // segments for length in range(chain + 1)]
    masks = ring_masks(segments)
    keys = []
    for first in range(segments):
        for differing in combinations(range(chain), budget[chain]):
            if all(sum(d < length for d in differing) <= budget[length] for length in range(1, chain + 1)):
                keys.append((first, sum(masks[(first + i) % segments] for i in range(chain) if i not in differing)))
    return keys


def _differing(a: Column, b: Column, mask: Column | None = None) -> Column:
    bits = a.bitwiseXOR(b)
    return F.bit_count(bits if mask is None else bits.bitwiseAND(mask))


def near_links(prints: DataFrame, max_distance: int = 3, segments: int = SEGMENTS) -> DataFrame:
    """Links (a, b) between rows (node, fingerprint) of distinct fingerprints that
    differ in at most ``max_distance`` bits; each link comes once."""
    masks = ring_masks(segments)
    keys = chain_keys(max_distance, segments)
    slots = F.array(*(F.struct(F.lit(slot).alias("slot"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("bits"))
                      for slot, (_, mask) in enumerate(keys)))
    keyed = prints.select("node", "fingerprint", F.explode(slots).alias("key")).select("node", "fingerprint", "key.*")
    a, b = keyed.alias("a"), keyed.alias("b")
    left, right = F.col("a.fingerprint"), F.col("b.fingerprint")
    chains = []
    for length in range(KEY_CHAIN + 1, segments):
        by_slot = F.array(*(F.lit(_signed(sum(masks[(first + i) % segments] for i in range(length)))) for first, _ in keys))
        chains.append(_differing(left, right, by_slot[F.col("a.slot")]) <= length * max_distance // segments)
    near = (F.col("a.slot") == F.col("b.slot")) & (F.col("a.bits") == F.col("b.bits")) & (left < right)
    for within in chains:
        near &= within
    near &= _differing(left, right) <= max_distance
    return a.join(b, near).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row (id, fingerprint, component_id) per document.

    ``fingerprint`` is a signed long; ``component_id`` is the smallest id that links of
    at most ``max_distance`` differing bits reach, the document's own included.  Copies
    share a fingerprint and are folded into one node before any join, so a group of
    copies costs one row.  Null and empty texts have fingerprint 0 and are linked like
    others; rows without an id are left out, rows that repeat an id stay.
    """
    prints = (documents.where(F.col(id_column).isNotNull())
              .select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint"))
              .checkpoint())
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("node")).checkpoint()
    roots = connected_components(near_links(nodes, max_distance))
    groups = (nodes.join(roots, "node", "left")
              .select("fingerprint", F.coalesce("root", "node").alias("component_id")))
    return (prints.join(groups, "fingerprint")
            .select(F.col("id").alias(id_column), "fingerprint", "component_id"))
