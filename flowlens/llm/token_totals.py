"""Token totals that are kept current by signed changes.

A store is a folder with two tables, each with one folder per batch.  ``entries`` holds
signed rows per document: +1 document and its tokens where one is added, the reverse
where one is taken back.  ``totals`` holds their sums by source, language and tokenizer
version.  Sums of signed rows are additive, so a total is the sum over all batches.
Committing a batch again replaces its folders and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["source", "lang", "tokenizer_version"]
ENTRIES = "doc_id long, source string, lang string, tokenizer_version string, documents long, tokens long"
TOTALS = "source string, lang string, tokenizer_version string, documents long, tokens long"


def create_store(spark: SparkSession, store: str) -> None:
    """Make an empty store; an existing one stays as it is."""
    for table, schema in (("entries", ENTRIES), ("totals", TOTALS)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{store}/{table}/batch=0")


def _stored(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch long").parquet(f"{store}/{table}")


def commit_batch(spark: SparkSession, store: str, batch: int, changes: DataFrame, tokenizer_version: str) -> None:
    """Apply the changes of batch 1, 2, 3, ... to the store.

    ``changes`` has doc_id, source, lang and n_tokens.  A new document is inserted, a
    known one is revised, and null n_tokens deletes it; deleting an unknown document
    does nothing.  Where a document comes twice in a batch, the row with most tokens
    counts.  Rows without doc_id are left out.  Counts of other tokenizer versions stay.
    """
    if batch < 1:
        raise ValueError("batches are numbered from 1")
    latest = (changes.where("doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max(F.struct("n_tokens", "source", "lang")).alias("new")))
    before = (_stored(spark, store, "entries", ENTRIES)
              .where((F.col("batch") < batch) & (F.col("tokenizer_version") == tokenizer_version))
              .groupBy("doc_id", *GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
              .where("documents <> 0"))
    taken_back = (before.join(latest.select("doc_id"), "doc_id", "left_semi")
                  .withColumns({"documents": -F.col("documents"), "tokens": -F.col("tokens")}))
    added = latest.where("new.n_tokens IS NOT NULL").select(
        "doc_id", "new.source", "new.lang", F.lit(tokenizer_version).alias("tokenizer_version"),
        F.lit(1).cast("long").alias("documents"), F.col("new.n_tokens").cast("long").alias("tokens"))
    folder = f"{store}/entries/batch={batch}"
    taken_back.unionByName(added).write.mode("overwrite").parquet(folder)
    (spark.read.schema(ENTRIES).parquet(folder).groupBy(*GROUP)
     .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
     .write.mode("overwrite").parquet(f"{store}/totals/batch={batch}"))


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, null values as
    groups of their own; groups without documents are left out."""
    return (_stored(spark, store, "totals", TOTALS).groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0"))
