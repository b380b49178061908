"""Draws documents that resemble a target collection, by importance resampling.

Runs of one and two words are hashed into buckets.  How much more common a bucket is in
the target than in the corpus is its gain, a document's weight is the mean gain of its
runs, and Gumbel noise on the weights turns "the highest scores" into a weighted draw
without replacement.  The score that the draw ends at is found without a sort of the
corpus: the medians of all partitions, weighted by what remains in each, give a pivot
that rules out at least a quarter of the remaining scores in every round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from flowlens.llm.arrow_text import text_chunks

BUCKETS = 10_000
#: Partitions that give a median in each round, at most.
MEDIANS = 2_000
#: So few remaining keys are sorted instead of halved on.
SORTED_KEYS = 10_000
#: Digits, letters and everything beyond ASCII belong to words; only A-Z change case.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def feature_buckets(text: str, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each run of one or two words."""
    words = text.encode("utf-8", "replace").translate(WORD_BYTES).split()
    if not words:
        return 0, np.empty(0, np.int64)
    single = list(map(crc32, words))
    double = map(crc32, words[1:], map(crc32, repeat(b" "), single))
    return len(words), np.fromiter(chain(single, double), np.int64, 2 * len(words) - 1) % buckets


def bucket_counts(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Runs per bucket over all texts; the result has ``buckets`` numbers, whatever the input's size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                for text in chunk:
                    total += np.bincount(feature_buckets(text, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = (texts.select(F.col(text_column)).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, np.int64)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def text_weight(text: str | Column, gains: np.ndarray) -> Column:
    """struct(n_words, n_features, weight) of a text column; weight is the mean gain of the
    text's runs, rounded down, and 0 for null and for texts without words."""
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for chunk in text_chunks(texts):
            for text in chunk:
                n_words, buckets = feature_buckets(text, len(gains))
                rows.append((n_words, len(buckets), int(gains[buckets].sum()) // len(buckets) if n_words else 0))
        return pa.StructArray.from_arrays(list(map(pa.array, np.array(rows, np.int64).reshape(-1, 3).T)),
                                          ["n_words", "n_features", "weight"])

    return arrow_udf(weigh, "struct<n_words: long, n_features: long, weight: long>")(text)


def _noise(id_column: str, seed: int) -> Column:
    """Thousandths of a standard Gumbel number that the id alone decides, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def _before(key: tuple[int, int], strictly: bool = True) -> Column:
    """Rows (score, id) that come before ``key``: higher scores first, then smaller ids."""
    score, row_id = key
    tie = F.col("id") < row_id if strictly else F.col("id") <= row_id
    return (F.col("score") > score) | ((F.col("score") == score) & tie)


def _medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = [batch for batch in batches if batch.num_rows]
    if keys:
        score, row_id = (np.concatenate([k.column(i).to_numpy() for k in keys]) for i in (0, 1))
        middle = np.lexsort((row_id, -score))[(len(score) - 1) // 2]
        yield pa.RecordBatch.from_pydict({"score": [score[middle]], "id": [row_id[middle]], "n": [len(score)]})


def nth_key(keys: DataFrame, n: int) -> tuple[int, int]:
    """The n-th (score, id) of ``keys``, counted from 1, higher scores and then smaller ids first."""
    remaining, size = keys.select("score", "id").coalesce(MEDIANS), keys.count()
    while size > SORTED_KEYS:
        medians = sorted(remaining.mapInArrow(_medians, "score long, id long, n long").collect(),
                         key=lambda m: (-m["score"], m["id"]))
        upto = np.cumsum([m["n"] for m in medians])
        middle = medians[int(np.searchsorted(upto, upto[-1] / 2))]
        pivot = (middle["score"], middle["id"])
        before, reached = remaining.agg(F.count_if(_before(pivot)), F.count_if(_before(pivot, strictly=False))).first()
        if before < n <= reached:
            return pivot
        if n <= before:
            remaining, size = remaining.where(_before(pivot)), before
        else:
            remaining, size, n = remaining.where(~_before(pivot, strictly=False)), size - reached, n - reached
    return tuple(remaining.orderBy(F.desc("score"), "id").collect()[n - 1])


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document as (id, n_features, weight, score, rank), all long.

    Of the documents with at least ``min_words`` words, ``percent`` percent (rounded down)
    are drawn: those of highest score, ties to the smaller id.  rank is their place, null
    for the others.  Ids are whole numbers.  Rows without an id are left out; rows that
    repeat an id are documents of their own, and of equal ones any may be drawn.  Null
    and empty texts have no runs and weight 0.  An empty target or an empty corpus is
    allowed.  Other columns don't matter.
    """
    gains = bucket_gains(bucket_counts(documents.where(F.col(id_column).isNotNull()), text_column),
                         bucket_counts(target, text_column))
    scored = (documents.where(F.col(id_column).isNotNull())
              .select(F.col(id_column).cast("long").alias("id"), text_weight(F.col(text_column), gains).alias("w"))
              .select("id", "w.*").withColumn("score", F.col("weight") + _noise("id", seed)).checkpoint())
    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    result = scored.withColumn("rank", F.lit(None).cast("long"))
    if drawn:
        cutoff = nth_key(scored.where(eligible), drawn)
        inside = eligible & _before(cutoff, strictly=False)
        # Noise spreads the scores, so each score has few winners; their places start after those of higher scores.
        winners = scored.where(inside)
        higher = winners.groupBy("score").count().select(
            F.col("score").alias("_score"), (F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")).alias("_higher"))
        ranked = (winners.join(higher, F.col("score") == F.col("_score"))
                  .withColumn("rank", F.col("_higher") + F.row_number().over(Window.partitionBy("score").orderBy("id")))
                  .withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))))
        result = result.where(~inside).unionByName(ranked.select(result.columns))
    return result.select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")
