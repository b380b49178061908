"""Groups spelling variants: each word with the commoner word that is one edit away.

Comparing every word with every other is out of the question, and so is a table of all
one-edit neighbours over a whole alphabet.  Letters are therefore reduced to a few
symbols first.  One edit between two words is at most one edit between their reduced
forms, so the full neighbourhood of each reduced word, a few dozen forms, is joined with
the reduced vocabulary, and the words behind a match are compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from flowlens.llm.arrow_text import text_chunks

#: Symbols to which letters are reduced: with more, neighbourhoods grow; with fewer, more words share a form.
SYMBOLS = 4
#: Different words that a task counts before it passes their counts on.
COUNTED_WORDS = 400_000
#: In Latin-1: letters stay, only A-Z change case, all else separates words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
#: An odd base, so that a letter can be taken out of a hash by its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
CELLS = 4_000_000

#: Takes a document's id and its different words; gives the words that read differently there.
Revise = Callable[[int, list[bytes]], dict[bytes, bytes]]


def drop_letters(one_in: int = 97) -> Revise:
    """A reading that misses one letter of every ``one_in``-th pair of document and word,
    as scanned or mistyped text does.  The pair's checksum decides which."""
    def revise(row_id: int, words: list[bytes]) -> dict[bytes, bytes]:
        encoded = [w if w.isascii() else w.decode("latin-1").encode() for w in words]
        sums = np.fromiter(map(crc32, encoded, repeat(crc32(b"%d:" % row_id))), np.int64, len(words))
        changed = {}
        for i in np.flatnonzero(sums % one_in == 0).tolist():
            word, at = words[i], int(sums[i]) % len(words[i])
            changed[word] = word[:at] + word[at + 1:]
        return changed

    return revise


def word_counts(documents: DataFrame, min_length: int = 5, revise: Revise | None = None, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Occurrences n of each word of at least ``min_length`` letters over all texts.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with only A-Z in lower case.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def counted() -> pa.RecordBatch:
            kept = [word for word, n in total.items() if n and len(word) >= min_length]
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in kept], pa.string()),
                                               pa.array([total[w] for w in kept], pa.int64())], ["word", "n"])

        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for chunk in text_chunks(batch.column(1)):
                for text in chunk:
                    row_id, words = next(ids), text.encode("latin-1", "replace").translate(LETTERS).split()
                    total.update(words)
                    if revise and row_id is not None:
                        for word, read in revise(row_id, list(set(words))).items():
                            n = words.count(word)
                            total[word] -= n
                            total[read] += n
                if len(total) > COUNTED_WORDS:
                    yield counted()
                    total.clear()
        yield counted()

    rows = documents.select(F.col(id_column).cast("long"), F.col(text_column))
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _symbols(words: list[str], length: int, symbols: int) -> np.ndarray:
    """One row of symbols, 1 to ``symbols``, for each of the words, which all have ``length`` letters."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), length).astype(np.uint64)
    return (codes * np.uint64(7) >> np.uint64(2)) % np.uint64(symbols) + np.uint64(1)


def _hashes(forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and hashes of the first 0, 1, 2, ... symbols of each form."""
    powers = np.ones(forms.shape[1] + 1, np.uint64)
    powers[1:] = np.cumprod(np.full(forms.shape[1], BASE, np.uint64))
    upto = np.zeros((len(forms), forms.shape[1] + 1), np.uint64)
    np.cumsum(forms * powers[:-1], axis=1, out=upto[:, 1:])
    return powers, upto


def neighbourhood(forms: np.ndarray, symbols: int) -> np.ndarray:
    """Hashes of all forms at most one edit away from each form, the form's own included."""
    powers, upto = _hashes(forms)
    whole, rest = upto[:, -1:], upto[:, -1:] - upto
    parts = [upto[:, :-1] + rest[:, 1:] * np.uint64(INVERSE)]
    for symbol in range(1, symbols + 1):
        parts.append(whole + (np.uint64(symbol) - forms) * powers[:-1])
        parts.append(upto + np.uint64(symbol) * powers + rest * np.uint64(BASE))
    return np.sort(np.concatenate(parts, axis=1), axis=1)


def _by_length(words: list[str], cells_each: int) -> Iterator[tuple[int, list[int]]]:
    """Positions of the words of each length, in parts of bounded size."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length).tolist()
        step = max(1, CELLS // (cells_each * (length + 1)))
        yield from ((length, rows[at:at + step]) for at in range(0, len(rows), step))


def reduced_form(word: str | Column, symbols: int = SYMBOLS) -> Column:
    """Hash of the reduced form of a word column without nulls."""
    def reduce(column: pa.Array) -> pa.Array:
        words, out = column.to_pylist(), np.zeros(len(column), np.uint64)
        for length, rows in _by_length(words, 1):
            out[rows] = _hashes(_symbols([words[i] for i in rows], length, symbols))[1][:, -1]
        return pa.array(out.view(np.int64))

    return arrow_udf(reduce, "long")(word)


def reduced_neighbours(word: str | Column, symbols: int = SYMBOLS) -> Column:
    """Hashes of all reduced forms at most one edit away from that of a word, each once."""
    def generate(column: pa.Array) -> pa.Array:
        words, out = column.to_pylist(), [np.empty(0, np.int64)] * len(column)
        for length, rows in _by_length(words, 2 * symbols + 1):
            near = neighbourhood(_symbols([words[i] for i in rows], length, symbols), symbols)
            first = np.ones(near.shape, bool)
            first[:, 1:] = near[:, 1:] != near[:, :-1]
            for i, row, new in zip(rows, near.view(np.int64), first):
                out[i] = row[new]
        ends = np.cumsum([0, *map(len, out)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(out) if out else np.empty(0, np.int64)))

    return arrow_udf(generate, "array<long>")(word)


def near_words(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Pairs (word, near, near_n) that differ by one inserted, deleted or replaced letter;
    each pair comes in both directions.  ``vocabulary`` has each word once, with its n."""
    around = vocabulary.select("word", F.explode(reduced_neighbours("word", symbols)).alias("form"))
    forms = vocabulary.select(reduced_form("word", symbols).alias("form"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return around.join(forms, "form").where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that forms lead to, for rows (word, form); each pass doubles the steps taken."""
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = steps.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                         F.col("further").isNotNull().alias("moved")).checkpoint()
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def spelling_variants(counts: DataFrame, min_count: int = 3, ratio: int = 2, symbols: int = SYMBOLS) -> DataFrame:
    """One row (word, form, root, n, n_near, form_n) for each word of ``counts`` (word, n)
    that occurs at least ``min_count`` times.

    form is the commonest word one edit away, ties to the first in code-point order, if
    it occurs at least ``ratio`` (over 1) times as often; else null.  root is where forms
    lead to in the end, the word itself without one.  Null words are left out.
    """
    if ratio <= 1:
        raise ValueError("a form must be commoner than its variants")
    vocabulary = counts.where((F.col("n") >= min_count) & F.col("word").isNotNull()).select("word", "n").checkpoint()
    best = near_words(vocabulary, symbols).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best.near"))
    words = (vocabulary.join(best, "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form"),
                     F.when(form.isNotNull(), -F.col("best.less")).alias("form_n")).checkpoint())
    roots = _roots(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
