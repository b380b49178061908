"""Prepares the stored documents for training: language, toxicity, near duplicates, packing.

Each stage takes the documents that its predecessor kept.  ``run`` stores every stage's
result below the shared folder of the session, so a lost executor or a later failure
repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import jobs, language, simhash, toxicity
from flowlens.session import run_dir
from flowlens.sources.tables import table_path


def keep_identified(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in some language; texts without words or of random letters go.

    Texts in languages that too few documents declare to learn them stay.
    """
    languages = jobs.document_languages(documents)
    rejected = languages.where((F.col("language") == language.UNDETERMINED) & F.col("judged")).select("doc_id").distinct()
    return documents.join(rejected, "doc_id", "left_anti").select(documents.columns)


def keep_civil(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity; the labels of the tables teach the score."""
    grammar = toxicity.fit(documents, spark.read.parquet(table_path(tables_dir, "labels")))
    return documents.where(toxicity.toxicity(grammar) < 0.5)


def keep_distinct(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The document of smallest id of each group of near duplicates, once."""
    groups = simhash.near_duplicate_groups(documents, shingle_words=3, max_distance=3)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return documents.join(first, "doc_id", "left_semi").select(documents.columns).dropDuplicates(["doc_id"])


def pack(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all tokens in training sequences of 4,096 tokens."""
    return jobs.pack_documents(spark, documents)


STAGES = [
    ("language ID", keep_identified),
    ("toxicity", keep_civil),
    ("SimHash near-dedup", keep_distinct),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage over the ``documents`` table of ``sf_dir``."""
    rows = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, rows, sf_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
