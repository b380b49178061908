"""Language identification by fusing evidence with Bayes' rule.

The likelihood of the text under character trigrams of each language is combined with
the language that the markup declares, the suffix of the address and a prior of the
host.  How far each of these can be trusted is counted in the corpus itself, by grouped
aggregation over the languages that the texts alone suggest.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BUCKETS = 1 << 14
#: Texts over all languages from which trigrams are counted, on average.
MAX_TRAINING_TEXTS = 10_000
#: Texts of each language that are counted where it has so many, however rare it is.
TEXTS_PER_LANGUAGE = 1_000
#: Texts that a language needs to be told apart.
MIN_TEXTS = 5
#: Share of a language's letters from which a letter counts as its own, not as quoted.
OWN_LETTER = 1e-4
#: Weight of the wider group (all, domain) against the counts of a narrower one.
SMOOTHING = 5.0
#: Each character is in three trigrams, so their log-likelihoods count a third.
TRIGRAM_WEIGHT = 1 / 3
#: The answer for texts that no language explains better than random letters do.
UNDETERMINED = "und"
CHUNK = 1 << 20


def _trigrams(text: str) -> np.ndarray:
    """Bucket numbers of the trigrams over letters; other characters end words."""
    text = text.lower()
    line = " ".join(text.translate({ord(char): " " for char in set(text) if not char.isalpha()}).split())
    if not line:
        return np.zeros(0, np.uint32)
    codes = np.frombuffer(f" {line} ".encode("utf-32-le", "replace"), "<u4")
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77)) + codes[2:] * np.uint32(0xC2B2AE3D)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - 14)


@dataclass
class TrigramModel:
    languages: list[str]
    #: Log probability of each bucket (rows) in each language and under random letters (last).
    table: np.ndarray
    #: Letters that some language uses.
    letters: frozenset[str]

    def likelihoods(self, text: str) -> list[float]:
        grams = _trigrams(text)
        total = np.zeros(self.table.shape[1])
        for at in range(0, len(grams), CHUNK):
            total += self.table[grams[at:at + CHUNK]].sum(axis=0)
        return (total * TRIGRAM_WEIGHT).tolist()

    def can_read(self, text: str) -> bool:
        """Whether at least half of the text's different letters are in use in some language."""
        letters = {char for char in set(text.lower()) if char.isalpha()}
        return 2 * len(letters & self.letters) >= len(letters)


def fit_trigrams(texts: DataFrame, id_column: str, text_column: str, language_column: str,
                 max_texts: int = MAX_TRAINING_TEXTS) -> TrigramModel:
    """Trigram frequencies per declared language.

    A hash of the id picks about ``max_texts`` texts, and more of the rare languages, so
    that each has ``TEXTS_PER_LANGUAGE`` or all it has.  Declarations may be wrong now
    and then.
    """
    declared = texts.where(F.col(language_column) != "")
    sizes = {r.language: r["count"] for r in declared.groupBy(F.lower(language_column).alias("language")).count()
             .where(F.col("count") >= MIN_TEXTS).collect()}
    everywhere = max_texts / max(sum(sizes.values()), 1)
    limits = [F.lit(x) for language, n in sizes.items()
              for x in (language, int(min(1.0, max(everywhere, TEXTS_PER_LANGUAGE / n)) * (1 << 40)))]
    drawn = F.pmod(F.xxhash64(id_column), F.lit(1 << 40)) < F.try_element_at(F.create_map(*limits), F.lower(language_column)) if limits else F.lit(False)
    rows = (declared.where(drawn).select(F.col(text_column).alias("text"), F.lower(language_column).alias("language"))
            .where("text <> ''").checkpoint())
    known = sorted(r.language for r in rows.groupBy("language").count().where(F.col("count") >= MIN_TEXTS).collect())

    def count(batches):
        counts = {language: np.zeros(BUCKETS, np.int64) for language in known}
        letters = {language: Counter() for language in known}
        for batch in batches:
            for text, language in zip(batch.column(0), batch.column(1).to_pylist()):
                if language in counts:
                    counts[language] += np.bincount(_trigrams(text.as_py()), minlength=BUCKETS)
                    letters[language].update(text.as_py().lower())
        for language, n in counts.items():
            found = np.flatnonzero(n)
            used = {char: times for char, times in letters[language].items() if char.isalpha()}
            yield pa.RecordBatch.from_arrays([pa.array([language] * (len(found) + len(used)), pa.string()),
                                              pa.array([*found.tolist(), *[None] * len(used)], pa.int64()),
                                              pa.array([*[None] * len(found), *used], pa.string()),
                                              pa.array([*n[found].tolist(), *used.values()], pa.int64())],
                                             ["language", "bucket", "letter", "n"])

    table = np.full((BUCKETS, len(known) + 1), 0.5)
    letters = {language: {} for language in known}
    counted = (rows.mapInArrow(count, "language string, bucket long, letter string, n long")
               .groupBy("language", "bucket", "letter").agg(F.sum("n").alias("n")))
    for language, bucket, letter, n in counted.collect():
        if letter is None:
            table[bucket, known.index(language)] += n
        else:
            letters[language][letter] = n
    own = frozenset(letter for used in letters.values() for letter, n in used.items() if n >= OWN_LETTER * sum(used.values()))
    return TrigramModel(known, np.log(table / table.sum(axis=0)), own)


def _likelihoods(model: TrigramModel):
    kind = pa.struct([("text", pa.list_(pa.float64())), ("readable", pa.bool_())])

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([{"text": model.likelihoods(text), "readable": model.can_read(text)}
                         for text in (given.as_py() or "" for given in texts)], kind)

    return arrow_udf(apply, "struct<text: array<double>, readable: boolean>")


def _votes(rows: DataFrame, key: str, size: int) -> DataFrame:
    """How many texts of each key suggest each language."""
    return rows.groupBy(key).agg(F.array(*(F.sum((F.col("best") == i).cast("long")) for i in range(size))).alias(f"{key}_votes"))


def _total(votes: Column) -> Column:
    return F.aggregate(votes, F.lit(0).cast("long"), lambda a, b: a + b)


def identify(rows: DataFrame, model: TrigramModel, id_column: str, text_column: str, declared: Column, host: Column,
             suffix: Column) -> DataFrame:
    """One row (id, language, confidence, text_language, judged) per row.

    ``declared``, ``host`` and ``suffix`` may be null or empty, which counts as a value
    of its own.  Texts without letters, null ones included, and texts that look like
    random letters get the language 'und'.  Ties go to the first language by name.
    Texts in a language that the model hasn't learned can look like random letters;
    ``judged`` is false where the declaration or the letters suggest such a language.
    """
    size = len(model.languages) + 1
    names = F.array(*map(F.lit, [*model.languages, UNDETERMINED]))
    text = F.coalesce(F.col(text_column), F.lit(""))
    known = (rows.select(F.col(id_column).alias("id"), _likelihoods(model)(text).alias("told"),
                         *(F.lower(F.coalesce(c, F.lit(""))).alias(name)
                           for name, c in (("declared", declared), ("host", host), ("suffix", suffix))))
             .select("id", "told.*", "declared", "host", "suffix")
             .withColumn("domain", F.substring_index("host", ".", -2))
             .withColumn("best", F.when(F.array_max("text") == 0, size - 1)
                         .otherwise(F.array_position("text", F.array_max("text")).cast("int") - 1)).checkpoint())
    votes = [0] * size
    for row in known.groupBy("best").count().collect():
        votes[row.best] = row["count"]
    everywhere = [(n + 1) / (sum(votes) + size) for n in votes]
    fused = known
    for key in ("declared", "suffix", "domain", "host"):
        fused = fused.join(_votes(known, key, size), key)

    def posterior(i: int) -> Column:
        own = (F.col("best") == i).cast("int")
        domain = (F.col("domain_votes")[i] - own + SMOOTHING * everywhere[i]) / (_total(F.col("domain_votes")) - 1 + SMOOTHING)
        prior = (F.col("host_votes")[i] - own + SMOOTHING * domain) / (_total(F.col("host_votes")) - 1 + SMOOTHING)
        told = [F.log((F.col(f"{key}_votes")[i] - own + 0.5) / (votes[i] + 1.0)) for key in ("declared", "suffix")]
        return F.col("text")[i] + F.log(prior) + told[0] + told[1]

    top = F.array_max("all")
    return (fused.withColumn("all", F.array(*map(posterior, range(size))))
            .select(F.col("id").alias(id_column),
                    F.when(F.array_max("text") == 0, UNDETERMINED).otherwise(names[F.array_position("all", top).cast("int") - 1]).alias("language"),
                    (1 / F.aggregate("all", F.lit(0.0), lambda a, x: a + F.exp(x - top))).alias("confidence"),
                    names[F.col("best")].alias("text_language"),
                    ((F.array_max("text") == 0) | F.col("readable") & F.col("declared").isin("", *model.languages)).alias("judged")))


def page_address(url: str | Column) -> tuple[Column, Column]:
    """Host and address suffix of a URL.  The suffix is the top-level domain with a
    two-letter first folder, as in 'com/fr'."""
    url = F.lower(url)
    host = F.regexp_extract(url, r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    folder = F.regexp_extract(url, r"^[a-z][a-z0-9+.-]*://[^/?#]+(/[a-z]{2})(?:[/?#]|$)", 1)
    return host, F.concat(F.substring_index(host, ".", -1), folder)


def declared_language(html: str | Column) -> Column:
    """The main part of the lang attribute of a page's html element, '' if there is none."""
    return F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1))
