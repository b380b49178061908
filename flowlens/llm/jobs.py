"""The corpus operators applied to whole stored tables with production parameters.

Each function takes a session and the folder that holds the tables ``{name}.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import (html_text, jaccard, language, licenses, nearest, packing, sentencepiece_codec, simhash, spelling,
                          target_sampling, token_totals, toxicity)
from flowlens.session import run_dir
from flowlens.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of SentencePiece ids per document, with digests of the ids (decimal,
    joined by commas) and of the text decoded from them."""
    code = sentencepiece_codec.round_trip(spark, _vocabulary("piece_bpe_32k.model"))
    coded = _table(spark, tables_dir, "documents").select("doc_id", code("text").alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint (hex) and group of near duplicates of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4,096 tokens."""
    return pack_documents(spark, _table(spark, tables_dir, "documents"))


def pack_documents(spark: SparkSession, documents: DataFrame, capacity: int = 4096) -> DataFrame:
    """Placement of all pieces of ``documents``, with a checksum of each piece's ids."""
    pieces = (packing.token_pieces(spark, documents, _vocabulary("word_bpe_49k.json"), capacity)
              .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).checkpoint())
    return packing.pack(pieces, capacity)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    documents = _table(spark, tables_dir, "documents")
    grammar = toxicity.fit(documents, _table(spark, tables_dir, "labels").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(grammar).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return (_table(spark, tables_dir, "pages").select("page_id", "url", html_text.content_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page from its main text, markup, address and host."""
    host, suffix = language.page_address("url")
    pages = (_table(spark, tables_dir, "pages")
             .select("page_id", "url", html_text.content_text("html").alias("text"), language.declared_language("html").alias("declared")))
    model = language.fit_trigrams(pages, "page_id", "text", "declared")
    return language.identify(pages, model, "page_id", "text", F.col("declared"), host, suffix).drop("judged")


def document_languages(documents: DataFrame) -> DataFrame:
    """Language of every document; its source stands for the host."""
    model = language.fit_trigrams(documents, "doc_id", "text", "lang")
    return language.identify(documents, model, "doc_id", "text", F.col("lang"), F.col("source"), F.lit(""))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences that documents are, or name on a line of their own."""
    return licenses.scan(_table(spark, tables_dir, "documents"), licenses.known_digests(spark))


def neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def token_totals_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and SentencePiece tokens by source and language, from a new store to
    which the stored documents are committed as its first batch."""
    encode = sentencepiece_codec.encoder(spark, _vocabulary("piece_bpe_32k.model"))
    counts = _table(spark, tables_dir, "documents").select("doc_id", "source", "lang", F.size(encode("text")).alias("n_tokens"))
    store = run_dir(spark, "token-totals")
    token_totals.create_store(spark, store)
    token_totals.commit_batch(spark, store, 1, counts, "piece_bpe_32k")
    return token_totals.totals(spark, store)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return jaccard.similar_groups(_table(spark, tables_dir, "documents"))


def spelling_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the documents with their commoner spelling, as read with one letter
    missing in every 97th pair of document and word."""
    counts = spelling.word_counts(_table(spark, tables_dir, "documents"), revise=spelling.drop_letters(97))
    return spelling.spelling_variants(counts)


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    return target_sampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
