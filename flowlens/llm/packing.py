"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Only lengths matter for packing, and there are at most as many lengths as tokens in a
sequence.  So Spark counts the pieces of each length, the search below plans sequences
from these counts, and Spark deals the pieces out by their rank within their length.

The search is bin completion: each step takes the largest length left and completes its
sequence by an undominated filling.  Best-fit decreasing gives the first incumbent, and
the first descent, which takes the filling of least waste each time, may replace it.
Branches whose waste can't beat the incumbent are cut, so a plan never needs more
sequences than best fit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from flowlens.llm.arrow_text import text_chunks
from flowlens.llm.word_tokens import read_definition, word_tokenizer

#: Fillings that one step tries, and search steps for each, before the next best.
BRANCHES = 3
FILL_STEPS = 60
#: Steps of the search after the first full descent.  They bound the time spent on
#: improvements, not the pieces packed.
EXTRA_STEPS = 3_000
#: Parts in which the pieces of one length below the capacity are numbered.
RANK_PARTS = 64


def fillings(counts: np.ndarray, room: int) -> list[tuple[int, tuple[int, ...]]]:
    """(waste, lengths) of undominated fillings of ``room``, least waste first."""
    found: dict[tuple[int, ...], int] = {}
    todo = [(room, room, ())]
    for _ in range(FILL_STEPS):
        if not todo or sum(waste == 0 for waste in found.values()) >= BRANCHES:
            break
        space, top, chosen = todo.pop()
        left = counts[:min(space, top) + 1].copy()
        for length in chosen:
            if length < len(left):
                left[length] -= 1
        sizes = np.flatnonzero(left > 0)
        if not len(sizes):
            # A length that was passed over and would still fit dominates this filling.
            used = Counter(chosen)
            if not any(counts[size] > used[size] for size in np.flatnonzero(counts[:space + 1])):
                found.setdefault(chosen, space)
            continue
        if sizes[-1] != space:
            pairs = sizes[(space - sizes < len(left)) & (2 * sizes >= space)]
            pairs = pairs[left[space - pairs] > (2 * pairs == space)]
            if len(pairs):
                found.setdefault((*chosen, int(pairs[-1]), int(space - pairs[-1])), 0)
                continue
        largest = int(sizes[-1])
        todo.append((space, largest - 1, chosen))
        if largest == space:
            found.setdefault((*chosen, largest), 0)
        else:
            todo.append((space - largest, largest, (*chosen, largest)))
    if not any(waste == 0 for waste in found.values()):
        greedy, space = [], room
        left = counts[:room + 1].copy()
        while len(sizes := np.flatnonzero(left[:space + 1] > 0)):
            greedy.append(int(sizes[-1]))
            left[greedy[-1]] -= 1
            space -= greedy[-1]
        found.setdefault(tuple(greedy), space)
    return sorted((waste, lengths) for lengths, waste in found.items())[:BRANCHES]


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over counted lengths, as (lengths of one sequence, how many).

    Placing one length splits at most one group of equal sequences and opens at most two,
    so there are at most three times as many patterns as lengths.
    """
    groups: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in map(int, np.flatnonzero(counts)[::-1]):
        left = int(counts[length])
        for room in sorted(room for room in groups if room >= length) + [capacity]:
            each = room // length
            waiting = groups.pop(room, []) if room < capacity else [((), left)]
            while waiting and left:
                lengths, times = waiting.pop()
                # Full groups first; what remains of the length goes into one more sequence.
                for number, filled in ((each, min(times, left // each)), (left % each, 1)):
                    if number and filled and times and number <= left:
                        groups.setdefault(room - number * length, []).append((lengths + (length,) * number, filled))
                        times -= filled
                        left -= number * filled
                if times and room < capacity:
                    waiting.append((lengths, times))
            if waiting:
                groups.setdefault(room, []).extend(waiting)
            if not left:
                break
    return [group for same in groups.values() for group in same]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of one sequence, how many such sequences) that hold all counted pieces.

    A pattern repeats until one of its lengths runs out, so the number of patterns is
    bounded by that of lengths, however many pieces there are.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    total = int(left @ np.arange(capacity + 1))
    fewest = max(-(-total // capacity), int(left[capacity // 2 + 1:].sum()))
    best = best_fit(left, capacity)
    best_size = sum(times for _, times in best)
    if best_size <= fewest:
        return best
    path: list[tuple[tuple[int, ...], int]] = []
    branches: list[Iterator] = []
    used = waste = 0
    steps = None
    while True:
        sizes = np.flatnonzero(left)
        if not len(sizes):
            if used < best_size:
                best, best_size = list(path), used
            if best_size <= fewest:
                return best
            steps = EXTRA_STEPS if steps is None else steps
        elif len(branches) == len(path):
            largest = int(sizes[-1])
            left[largest] -= 1
            options = fillings(left, capacity - largest)
            left[largest] += 1
            branches.append(iter([(w, (largest, *rest)) for w, rest in options]))
        while branches:
            if len(path) == len(branches):
                lengths, times = path.pop()
                for length in lengths:
                    left[length] += times
                used -= times
                waste -= times * (capacity - sum(lengths))
            option = next(branches[-1], None)
            # To save a sequence, all waste must fit into what one fewer would leave.
            if option and (steps is None or waste + option[0] <= (best_size - 1) * capacity - total):
                break
            branches.pop()
        if not branches or steps == 0:
            return best
        steps = steps and steps - 1
        lengths = option[1]
        times = min(int(left[length]) // n for length, n in Counter(lengths).items())
        for length in lengths:
            left[length] -= times
        path.append((lengths, times))
        used += times
        waste += times * option[0]


def token_pieces(spark: SparkSession, documents: DataFrame, tokenizer_path: str, capacity: int = 4096,
                 end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenised documents in pieces of at most ``capacity`` tokens.

    Each document is its token ids and ``end_id`` (a null text: just that); only longer
    ones are cut, and their last piece may be shorter.  Returns the id column, piece
    (from 0), start (the document's ids before it), length and ids (little-endian
    unsigned 32-bit).
    """
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_path))
    end = int(end_id).to_bytes(4, "little")

    def cut(texts: pa.Array) -> pa.Array:
        tokenizer = word_tokenizer(definition.value)
        ids = [row + end for chunk in text_chunks(texts) for row in tokenizer.encode(chunk)]
        pieces = [row[at:at + 4 * capacity] for row in ids for at in range(0, len(row), 4 * capacity)]
        ends = np.cumsum([0, *(-(-len(row) // (4 * capacity)) for row in ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pieces, pa.binary()))

    return (documents.select(F.col(id_column), F.posexplode(arrow_udf(cut, "array<binary>")(F.col(text_column))).alias("piece", "ids"))
            .select(id_column, "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                    (F.octet_length("ids") / 4).cast("long").alias("length"), "ids"))


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with the columns sequence_id and offset, which replace columns of these names.

    ``pieces`` needs a column length from 1 to ``capacity`` and is read twice, so it
    should be stored or checkpointed.  Sequences are filled without gaps from offset 0.
    Repeated rows are packed one by one; an empty table stays empty.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    # Long documents leave many pieces of full length, so these are numbered in more parts.
    full_parts = max(RANK_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    part = F.pmod(F.xxhash64(*pieces.columns), F.when(F.col("length") == capacity, full_parts).otherwise(RANK_PARTS))
    parts = pieces.select("length", part.alias("part"), F.struct(*pieces.columns).alias("piece"))
    sizes = parts.groupBy("length", "part").agg(F.count("*").alias("n")).checkpoint()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = {row.length: row.n for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots, sequence, taken = [], 0, Counter()
    for lengths, times in plan_sequences(counts, capacity):
        at = 0
        for length in lengths:
            slots.append((length, taken[length], taken[length] + times, sequence, at))
            taken[length] += times
            at += length
        sequence += times
    # The number of patterns is bounded by that of lengths, which bounds this table.
    dealt = F.broadcast(spark.createDataFrame(slots, "length long, first long, end long, sequence long, offset long"))
    order = Window.partitionBy("length", "part").orderBy(*(f"piece.`{c}`" for c in pieces.columns if c != "length"))
    ranked = (parts.withColumn("place", F.row_number().over(order))
              .join(F.broadcast(offsets), ["length", "part"])
              .withColumn("place", F.col("place") - 1 + F.col("before")))
    return (ranked.join(dealt, "length").where("place >= first AND place < end")
            .select("piece.*", (F.col("sequence") + F.col("place") - F.col("first")).alias("sequence_id"), "offset"))
