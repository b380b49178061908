"""Approximate nearest neighbours by shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert curves,
each with its own projection and shift.  Each order is cut into blocks of equal size.
A query is compared with the blocks around its place on every curve, and the best of
all curves are merged.  How many blocks around a query are needed is measured: exact
neighbours of some queries show the reach that finds the wanted share of them.

The longest vectors are near to queries all over the curves, and would press all others
into a few cells if these were scaled by them.  They form a block of their own, which
every query is compared with.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

CURVES = 3
DIMENSIONS = 8
BITS = 7
#: Vectors in a block, and queries compared with a block in one task.
BLOCK = 16_384
#: Queries whose exact neighbours are found to choose the reach.
MEASURED_QUERIES = 64
#: Share of the exact neighbours that the reach must find.
RECALL = 0.97
#: The number of the block of the longest vectors.
LONGEST = -1


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of integer points (rows) with ``bits`` a coordinate."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i in range(n):
            inverted = (x[i] >> bit & 1).astype(bool)
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inverted, low, swapped)
            x[i] ^= swapped
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(1, bits):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for i in range(n):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _curve_keys(size: int, scale: float, is_query: bool):
    """A column function from vectors to their keys on all curves.

    The nearest by inner product are the nearest by distance once each vector has one
    more component that gives all the same length, and queries have 0 there.
    """
    def keys(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors) / scale
        lengths = np.linalg.norm(x, axis=1, keepdims=True)
        x = np.hstack([x / lengths, 0 * lengths]) if is_query else np.hstack([x, np.sqrt(np.clip(1 - lengths**2, 0, None))])
        columns = []
        for curve in range(CURVES):
            random = np.random.default_rng(curve)
            axes = np.linalg.qr(random.normal(size=(size + 1, size + 1)))[0][:, :DIMENSIONS]
            # Three standard deviations to each side, and room for the shift.
            cells = (x @ axes * math.sqrt(size + 1) + 3 + random.uniform(0, 1, axes.shape[1])) / 7 * (1 << BITS)
            columns.append(hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1), BITS))
        flat = np.stack(columns, axis=1).ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(columns), pa.int32()), pa.array(flat))

    return arrow_udf(keys, "array<long>")


def _best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[list[dict]]:
    """The k vectors of largest inner product for each query, ties to smaller ids."""
    found = []
    for at in range(0, len(queries), 256):
        for scores in queries[at:at + 256] @ vectors.T:
            near = np.arange(len(scores))
            if len(scores) > k:
                near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
            near = near[np.lexsort((ids[near], -scores[near]))][:k]
            found.append([{"point": i, "score": s} for i, s in zip(ids[near].tolist(), scores[near].tolist())])
    return found


FOUND = "array<struct<point: long, score: double>>"


def _compare(k: int):
    kind = pa.list_(pa.struct([("point", pa.int64()), ("score", pa.float64())]))

    def compare(queries: pa.Table, points: pa.Table) -> pa.Table:
        if not len(queries) or not len(points):
            return pa.table({"query": pa.array([], pa.int64()), "found": pa.array([], kind)})
        best = _best(_matrix(queries["vector"].combine_chunks()), _matrix(points["vector"].combine_chunks()), points["point"].to_numpy(), k)
        return pa.table({"query": queries["query"].combine_chunks(), "found": pa.array(best, kind)})

    return compare


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The k best distinct points of each query."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "point")
    return (found.select("query", F.inline("found")).groupBy("query", "point").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank"))


def _reach(points: DataFrame, queries: DataFrame, k: int, blocks: int) -> int:
    """Blocks to each side of a query that hold the wanted share of exact neighbours."""
    sample = queries.orderBy(F.xxhash64("query")).limit(MEASURED_QUERIES).select("query", "vector", "blocks").toPandas()
    wanted, vectors = sample["query"].to_numpy(), np.stack(sample["vector"])
    kind = pa.list_(pa.struct([("point", pa.int64()), ("score", pa.float64())]))

    def scan(batches):
        for batch in batches:
            if len(batch):
                best = _best(vectors, _matrix(batch["vector"]), batch["point"].to_numpy(), k)
                yield pa.RecordBatch.from_arrays([pa.array(wanted), pa.array(best, kind)], ["query", "found"])

    exact = _merged(points.select("point", "vector").mapInArrow(scan, f"query long, found {FOUND}"), k)
    placed = exact.join(points.select("point", "blocks"), "point").select("query", "blocks").collect()
    places = dict(zip(sample["query"], sample["blocks"]))
    away = sorted(0 if row.blocks[0] == LONGEST else min(abs(a - b) for a, b in zip(row.blocks, places[row.query])) for row in placed)
    return min(away[math.ceil(RECALL * len(away)) - 1], blocks)


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` rows of largest inner product with each
    query, without the query itself; nearest first, ties to smaller ids.

    Rows take part if they have an id and a vector of finite numbers that isn't zero and
    has the commonest length.  Equal vectors are compared once and count as separate
    neighbours.  Ids should be unique; rows that repeat one count once.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (rows.where(F.col(id_column).isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0))
              .select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), is_query.alias("is_query")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    # Lengths that all, a half, a quarter... of the vectors don't exceed or exceed.
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.percentile_approx(length, [1.0, *(1 - 0.5**i for i in range(1, 17))], 100_000).alias("lengths"))
    size = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    if size is None:
        return rows.sparkSession.createDataFrame([], f"query_id long, rank int, {id_column} long, score double")
    usable = usable.where(F.size("vector") == size.size).dropDuplicates(["id"])
    # About a block of vectors at most is longer than the scale.
    scale = size.lengths[min(max(math.ceil(math.log2(size.n / BLOCK)), 0), len(size.lengths) - 1)]
    # Of equal vectors, one more than k is enough: one of them may be the query.
    copies = (usable.withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("copy") <= k + 1)
              .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    keyed = copies.select(F.col("ids")[0].alias("point"), "ids", "vector", (length > scale).alias("is_long"),
                          _curve_keys(size.size, scale, False)("vector").alias("keys")).checkpoint()
    blocks = -(-keyed.count() // BLOCK)
    cuts = keyed.where("NOT is_long").agg(*(F.percentile_approx(F.col("keys")[c], [i / blocks for i in range(1, blocks)] or [0.5], 10_000) for c in range(CURVES))).first()
    cuts = [sorted(set(c or [])) if blocks > 1 else [] for c in cuts]

    def block(key: Column, cuts: list[int]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < key)) if cuts else F.lit(0)

    def placed(keys: Column) -> Column:
        return F.array(*(block(keys[curve], at) for curve, at in enumerate(cuts)))

    points = (keyed.withColumn("blocks", F.when(F.col("is_long"), F.array(*[F.lit(LONGEST)] * CURVES)).otherwise(placed(F.col("keys"))))
              .drop("keys", "is_long"))
    queries = (usable.where("is_query").select(F.col("id").alias("query"), F.col("vector").alias("vector"), _curve_keys(size.size, scale, True)("vector").alias("keys"))
               .withColumn("blocks", placed(F.col("keys"))).drop("keys").checkpoint())
    reach = _reach(points, queries, k, blocks) if blocks > 1 and queries.count() else 0
    curves = CURVES
    if CURVES * (2 * reach + 1) >= blocks:
        # All blocks of one curve cost no more than the windows on all curves, and nothing is missed.
        curves, reach = 1, blocks
    around = F.posexplode(F.slice("blocks", 1, curves))
    window = F.sequence(F.greatest(F.col("at") - reach, F.lit(0)), F.least(F.col("at") + reach, F.lit(blocks - 1)))
    asked = (queries.select("query", "vector", around.alias("curve", "at"))
             .select("query", "vector", "curve", F.explode(F.when(F.col("curve") == 0, F.array_append(window, F.lit(LONGEST))).otherwise(window)).alias("block")))
    held = points.select("point", "vector", around.alias("curve", "block"))
    # Many vectors can share a key, so blocks are dealt out in slices, and their queries in parts.
    place = ["curve", "block"]
    dealt = F.broadcast(held.groupBy(*place).agg(F.greatest(F.round(F.count("*") / BLOCK), F.lit(1)).cast("long").alias("slices"))
                        .join(asked.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("parts")), place).checkpoint())

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    asked = asked.join(dealt, place).select("query", F.col("vector").alias("vector"), *place, F.pmod(F.xxhash64("query"), "parts").alias("part"), every("slices").alias("slice"))
    held = held.join(dealt, place).select("point", "vector", *place, every("parts").alias("part"), F.pmod(F.xxhash64("point"), "slices").alias("slice"))
    key = [*place, "part", "slice"]
    found = asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInArrow(_compare(k + 1), f"query long, found {FOUND}")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (_merged(found, k + 1).join(points.select("point", "ids"), "point")
            .select("query", "score", F.explode("ids").alias("id")).where("id <> query")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_column), "score"))
