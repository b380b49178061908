"""Joins documents whose sets of word shingles are alike, through a token-group matrix.

Similar documents are put into groups first.  The matrix says which group holds which
shingle.  How many of its rarest shingles a document finds in a group's union bounds its
overlap with every member, so only groups that reach the bound are opened and compared
document by document.  Nothing similar is missed, and members of one group, such as
thousands of near copies, are never compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from flowlens.llm.arrow_text import text_chunks
from flowlens.operators.components import connected_components

#: Rare shingles that two similar documents must share, if they are long enough.
COMMON = 8
#: Cells that count shingles, and the parts in which they are added up.
COUNT_CELLS = 1 << 20
COUNT_PARTS = 256
#: Ids that are sent to every executor, at most.
BROADCAST_IDS = 1_000_000
#: Rounds that form groups, at most; what they leave apart is compared all the same.
MOST_ROUNDS = 6
#: Holders of each shingle that its other holders are compared with in a round.
CENTRES = 4
#: Bits of a set's parities, in words of 64.
PARITY_WORDS = 16
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a text, A-Z in lower case.

    A text with fewer words is one shingle, one without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(shingle_words, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for at in range(size):
        mixed = (mixed ^ hashes[at:at + len(mixed)]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _shares(n: int, percent: int) -> int:
    """Shingles that a set of n shares at least with a similar one."""
    return -(-percent * n // 100)


def _cell(shingles: np.ndarray) -> np.ndarray:
    """Cells of ``COUNT_CELLS`` that hashes fall into."""
    return (shingles >> np.uint64(32)).view(np.int64) % COUNT_CELLS


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of the cells that hashes fall into, whether it holds an odd number of
    shingles.  Two sets differ in at least as many shingles as their parities in bits."""
    cells = np.bincount((shingles % np.uint64(64 * PARITY_WORDS)).view(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((cells & 1).astype(bool)).view(np.int64)


def shingle_counts(documents: DataFrame, text_column: str, shingle_words: int) -> np.ndarray:
    """Shingles of all documents by cell, into which their hashes fall.

    This tells the shingles of many documents from rare ones in a fixed size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(COUNT_CELLS, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                sets = [shingle_set(text, shingle_words) for text in chunk]
                cells += np.bincount(_cell(np.concatenate(sets)), minlength=COUNT_CELLS)
        parts = [part.tobytes() for part in np.split(cells, COUNT_PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNT_PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "cells"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(cells.as_py(), np.int64) for cells in table["cells"])
        return pa.table({"part": table["part"][:1], "cells": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, cells binary"
    parts = documents.select(text_column).mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    return np.frombuffer(b"".join(part.cells for part in sorted(parts)) or bytes(8 * COUNT_CELLS), np.int64)


def signature(text: str | Column, shingle_words: int, percent: int, counts: np.ndarray) -> Column:
    """struct(n, digest, parity, rare) of a text column: the size of its shingle set, a
    digest of the set (null without words), its parities, and its rarest shingles by
    ``counts``.  Similar sets share ``COMMON`` of the latter, or all that small sets must share."""
    def sign(texts: pa.Array) -> pa.Array:
        sizes, digests, parity, rare = [], [], [], []
        for chunk in text_chunks(texts):
            for text in chunk:
                shingles = shingle_set(text, shingle_words)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                parity.append(parities(shingles))
                shingles = shingles[np.argsort(counts[_cell(shingles)], kind="stable")]
                shared = _shares(len(shingles), percent)
                rare.append(shingles[:len(shingles) - shared + min(COMMON, shared)].view(np.int64))
        ends = np.cumsum([0, *map(len, rare)])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.ListArray.from_arrays(pa.array(range(0, PARITY_WORDS * len(sizes) + 1, PARITY_WORDS), pa.int32()),
                                      pa.array(np.concatenate([*parity, np.empty(0, np.int64)]))),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*rare, np.empty(0, np.int64)])))],
            ["n", "digest", "parity", "rare"])

    return arrow_udf(sign, "struct<n: long, digest: binary, parity: array<long>, rare: array<long>>")(text)


def shingles(text: str | Column, shingle_words: int) -> Column:
    """The whole shingle set of a text column, as hashes."""
    def list_all(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(text, shingle_words).view(np.int64) for chunk in text_chunks(texts) for text in chunk]
        ends = np.cumsum([0, *map(len, sets)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*sets, np.empty(0, np.int64)])))

    return arrow_udf(list_all, "array<long>")(text)


def _needed(n: Column, m: Column, percent: int) -> Column:
    """Rare shingles that a set of n shares at least with a similar one of m, or with a
    group that holds it; null if no such sets are similar.

    Beyond its rare shingles a set has only so many others to share, which leaves the
    rest of the overlap to the rare ones.
    """
    def others(size: Column) -> Column:
        shared = F.ceil(size * percent / 100)
        return shared - F.least(F.lit(COMMON), shared)

    least = F.ceil((n + m) * percent / (100 + percent)) - F.greatest(others(n), others(m))
    return F.when(100 * F.least(n, m) >= percent * F.greatest(n, m), F.greatest(least, F.lit(1)))


def _of_ids(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows whose ids occur in pairs.  While there are few, the ids go to the rows;
    otherwise both are shuffled."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()
    return rows.join(F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted, "id", "left_semi")


def _both(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs with the columns of ``rows`` for a as struct x and for b as struct y."""
    rows = rows.select("id", F.struct(*(c for c in rows.columns if c != "id")).alias("x"))
    return pairs.join(rows.withColumnRenamed("id", "a"), "a").join(rows.withColumnsRenamed({"id": "b", "x": "y"}), "b")


def _linked(pairs: DataFrame, signed: DataFrame, documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ids whose whole shingle sets are similar.

    Parities rule out most others, so few texts are read and few whole sets shuffled.
    """
    pairs = pairs.checkpoint()
    known = _both(pairs, _of_ids(signed.select("id", "n", "parity"), pairs))
    bits = sum((F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    likely = (known.where((100 + percent) * bits <= (100 - percent) * (F.col("x.n") + F.col("y.n")))
              .select("a", "b").distinct().checkpoint())
    both = _both(likely, _of_ids(documents, likely).select("id", shingles("text", shingle_words).alias("shingles")).checkpoint())
    common = F.size(F.array_intersect("x.shingles", "y.shingles"))
    return (both.where(100 * common >= percent * (F.size("x.shingles") + F.size("y.shingles") - common))
            .select("a", "b").checkpoint())


def _grouped(rare: DataFrame, links: DataFrame) -> DataFrame:
    """The rare shingles with the group that links put their document in."""
    return (rare.join(connected_components(links), "node", "left")
            .select(*rare.columns, F.coalesce("root", "node").alias("group")).checkpoint())


def _met(member: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b), some repeated, of documents from two groups, with all that share as many rare shingles as similar ones.

    ``member`` has the rare shingles (node, n, shingle, held) with the document's group.
    """
    needed = _needed(F.col("n"), F.col("m"), percent)
    enough = F.least("held", "most") >= needed

    # The matrix of shingles and groups, whose members of one size m count as a group here, and the groups whose union holds
    # enough of a document's rare shingles.  Where either side shares too few with all others together, nothing is joined.
    inside = member.select(F.col("shingle").alias("s"), F.col("group").alias("other"), F.col("n").alias("m"),
                           F.col("node").alias("b"), F.col("held").alias("most"))
    matrix = inside.groupBy("other", "m", "s").agg(F.max("most").alias("most"), F.count("*").alias("holders"),
                                                   F.min("b").alias("b"), F.max("b").alias("last"))
    opened = (member.join(matrix, (F.col("shingle") == F.col("s")) & (F.col("other") < F.col("group")) & enough)
              .groupBy("node", "n", "other", "m").agg(F.count("*").alias("found"), F.min("b").alias("b"), F.max("last").alias("last"))
              .where(F.col("found") >= needed).checkpoint())

    # A member that alone holds what was found is the only one to compare.  Of several, a similar one holds all but
    # found - needed of these shingles, so it is among the holders of any found - needed + 1: those with the fewest holders.
    several = opened.where("b < last").select("node", F.col("other").alias("g"), F.col("m").alias("size"), "found")
    in_group = (F.col("shingle") == F.col("s")) & (F.col("g") == F.col("other")) & (F.col("size") == F.col("m")) & enough
    fewest_first = F.row_number().over(Window.partitionBy("node", "g", "size").orderBy("holders", "shingle"))
    asked = (member.select("node", "n", "held", "shingle").join(several, "node").join(matrix.drop("b", "last"), in_group)
             .withColumn("turn", fewest_first).where(F.col("turn") <= F.col("found") - needed + 1)
             .select("node", "n", "held", "shingle", "g", "size"))
    return (opened.where("b = last").select(F.col("node").alias("a"), "b")
            .union(asked.join(inside, in_group).select(F.col("node").alias("a"), "b")))


def similar_groups(documents: DataFrame, shingle_words: int = 4, percent: int = 85, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row (id, n_shingles, component_id) per document.

    Two documents link if the shingles they share are at least ``percent`` percent of
    those that one of them has; component_id is the smallest id that links reach, the
    document's own included.  Documents with equal sets are folded into one before any
    join.  Null and empty texts have no shingles and link with nothing.  Rows without an
    id are left out; rows that repeat an id stay and count as linked.  Other columns
    don't matter.
    """
    documents = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = shingle_counts(documents, "text", shingle_words)
    signed = documents.select("id", signature("text", shingle_words, percent, counts).alias("s")).select("id", "s.*").checkpoint()
    first = signed.where("n > 0").groupBy("digest").agg(F.min(F.struct("id", "n", "rare")).alias("s")).select("digest", "s.*")

    # Shingles that nobody else holds say how far a document is from all others; the more holders the rest has, the more
    # central the document is among its near copies.
    rare = first.select(F.col("id").alias("node"), "n", F.explode("rare").alias("shingle"))
    holders, own = F.count("*").over(Window.partitionBy("shingle")), Window.partitionBy("node")
    rare = (rare.withColumn("holders", holders).where("holders > 1")
            .select("node", "n", "shingle", F.count("*").over(own).cast("int").alias("held"),
                    (F.sum("holders").over(own) / F.col("n")).cast("float").alias("central")).checkpoint())

    # Groups: in each round, documents are compared with a few holders of most of their rare shingles, the most central one
    # and others chosen at random, for all holders alike, so that near copies gather around the same ones.
    needed = _needed(F.col("n"), F.col("m"), percent)
    links, member = None, rare.withColumn("group", F.col("node"))
    for turn in range(MOST_ROUNDS):
        holder = F.struct(F.col("node").alias("b"), F.col("n").alias("m"), F.col("group").alias("other"))
        at_random = [F.xxhash64("node", F.lit(turn * CENTRES + i)) for i in range(CENTRES)]
        order = [F.struct(-F.col("central"), at_random[0]), *at_random[1:]]
        chosen = F.array(*(F.min_by(holder, key).over(Window.partitionBy("shingle")) for key in order))
        # Dealt out first, so that the keys above are not shuffled.
        likely = (member.repartition("shingle").withColumn("chosen", chosen)
                  .select("node", "n", "group", F.inline(F.array_distinct("chosen")))
                  .where("group <> other").groupBy("node", "n", "b", "m").count()
                  .where(F.col("count") >= needed)
                  .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct().checkpoint())
        new = _linked(likely, signed, documents, shingle_words, percent)
        tried, found = likely.count(), new.count()
        links = new if links is None else links.union(new)
        if found:
            member = _grouped(rare, links)
        if 20 * found <= tried:
            break

    met = _met(member, percent).distinct()
    links = links.union(_linked(met, signed, documents, shingle_words, percent))

    roots = connected_components(links)
    classes = (signed.where("n > 0").groupBy("digest").agg(F.min("id").alias("node")).join(roots, "node", "left")
               .select("digest", F.coalesce("root", "node").alias("component")))
    return (signed.join(classes, "digest", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))
