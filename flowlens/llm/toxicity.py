"""Toxicity scores from a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, report or the end of a clause.
Small transducers for target, negation and reported speech are composed into one
machine that reads the symbols of a clause and says how each insult or threat in it is
meant.  A logistic model weighs what the matched clauses of a text add up to.

Besides the seed words below, insults and stems of insults are learned from labelled
texts, each with its log-odds as weight.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from flowlens.llm.arrow_text import WordCache, text_chunks

#: Seed words of the grammar in English, German, French and Spanish.
SEEDS = {
    "insult": """idiot idiots moron morons stupid loser losers scum trash pathetic worthless disgusting clown imbecile
        dumb dummkopf trottel abschaum wertlos widerlich dumm connard crétin imbécile débile ordure minable
        idiota estúpido estúpida imbécil basura escoria inútil asqueroso""",
    "threat": """kill murder hurt destroy strangle stab shoot beat töten umbringen verprügeln zerstören erschießen
        tuer frapper détruire égorger matar golpear destruir apuñalar""",
    "target": """you your you're yours he she they them him her these those people du dich dir ihr euch sie tu toi te
        vous ils elles eux tú usted ustedes ellos ellas""",
    "negation": "not no never don't isn't aren't nor nicht kein keine nie niemals pas jamais ni nunca jamás",
    "report": """said says say told wrote quoted called claims claimed according reported sagte sagt schrieb laut
        nannte dit écrit selon appelé dijo dice escribió según llamó""",
}
SEED_WEIGHT = 3.0
CLAUSE_ENDS = ".!?;:"
STEM_LENGTHS = range(3, 9)
#: Labelled texts used at most for learning, on average; half of them give terms, half weights.
MAX_TRAINING_TEXTS = 10_000
#: Texts of each label that are used where it has so many, however rare it is.
TEXTS_PER_LABEL = 1_000
MAX_TERMS = 5_000
MIN_TOXIC_TEXTS = 4
MIN_LOG_ODDS = 2.0

#: What each context transducer does on a symbol; other symbols leave its state alone.
TRANSDUCERS = (
    {("anyone", "target"): "someone"},
    {("plain", "negation"): "negated", ("negated", "negation"): "plain", ("negated", "core"): "plain"},
    {("direct", "report"): "reported"},
)
START = ("anyone", "plain", "direct")


def compose(transducers: tuple[dict, ...], start: tuple[str, ...]) -> dict[tuple, tuple]:
    """One machine that runs all transducers side by side."""
    symbols = {symbol for table in transducers for _, symbol in table}
    states = [sorted({first} | {s for s, _ in table} | set(table.values())) for table, first in zip(transducers, start)]
    return {(state, symbol): tuple(table.get((s, symbol), s) for table, s in zip(transducers, state))
            for state in product(*states) for symbol in symbols}


MACHINE = compose(TRANSDUCERS, START)
#: Ends the last clause of a text.
END = ("", 0.0, True)


def _plain(word: str) -> str:
    """The word in lower case without marks at its ends."""
    word = word.lower()
    start, end = 0, len(word)
    while start < end and not word[start].isalnum():
        start += 1
    while end > start and not word[end - 1].isalnum():
        end -= 1
    return word[start:end]


def terms(text: str) -> set[str]:
    """The words of a text and their stems; a stem ends with '+' and is followed by more."""
    words = {_plain(word) for word in text.split()}
    return {word for word in words if word} | {word[:n] + "+" for word in words for n in STEM_LENGTHS if n < len(word)}


@dataclass
class Grammar:
    """Weights of learned terms and, once fitted, of what clauses add up to."""

    weights: dict[str, float]
    coefficients: np.ndarray | None = None

    def __post_init__(self):
        self.roles = {word: role for role, words in SEEDS.items() for word in words.split()}
        self.cache = WordCache(lambda words: list(map(self.symbol, words)))

    def symbol(self, word: str) -> tuple[str, float, bool] | None:
        """(role, weight, whether the word ends its clause), or None for a word without a role."""
        plain, ends = _plain(word), word[-1:] in CLAUSE_ENDS
        weight = max((self.weights.get(term, 0.0) for term in (plain, *(plain[:n] + "+" for n in STEM_LENGTHS if n < len(plain)))),
                     default=0.0)
        role = self.roles.get(plain, "")
        if role in ("insult", "threat"):
            weight = max(weight, SEED_WEIGHT)
        elif weight and not role:
            role = "insult"
        return (role, weight, ends) if role or ends else None

    def features(self, texts: list[str]) -> np.ndarray:
        split = [text.replace("\n", " . ").split() for text in texts]
        self.cache.add_missing({word for words in split for word in words})
        return np.array([self._add_up(words) for words in split]).reshape(len(texts), -1)

    def _add_up(self, words: list[str]) -> list[float]:
        total = targeted = negated = reported = threats = strongest = 0.0
        state, matched = START, []
        for role, weight, ends in (*filter(None, map(self.cache.__getitem__, words)), END):
            if role in ("insult", "threat"):
                matched.append((role, weight, state))
                state = MACHINE[state, "core"]
            elif role:
                state = MACHINE[state, role]
            if ends:
                for core, value, (_, negation, report) in matched:
                    total += value
                    targeted += value * (state[0] == "someone")
                    negated += value * (negation == "negated")
                    reported += value * (report == "reported")
                    threats += value * (core == "threat")
                    strongest = max(strongest, value)
                state, matched = START, []
        size = max(len(words), 1)
        return [1.0, *(math.log1p(x) for x in (total, targeted, negated, reported, threats, 100 * total / size)),
                strongest, math.log(size)]

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.coefficients, -30, 30)))


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients by Newton steps; the first column is the constant."""
    weights = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


#: Used where no texts are labelled: a text with a seed insult or threat is toxic.
UNFITTED = np.array([-4.0, 4.0, 1.0, -1.0, -1.0, 1.0, 0.0, 0.0, 0.0])


def fit(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic", max_texts: int = MAX_TRAINING_TEXTS) -> Grammar:
    """Learn from the documents that ``labels`` marks 0 or 1; null texts and labels are left out.

    Beyond ``max_texts`` labels, a hash of the id picks about that many, and more of a
    rare label, so that it has ``TEXTS_PER_LABEL`` or all it has; the constant of the
    score makes up for that.  They are few enough to broadcast, so texts aren't shuffled.
    Without texts of both labels the seed words decide.
    """
    given = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("toxic")).dropna()
    sizes = {row.toxic: row["count"] for row in given.groupBy("toxic").count().collect()}
    shares = {label: min(1.0, max(max_texts / sum(sizes.values()), TEXTS_PER_LABEL / sizes[label])) for label in (0, 1) if label in sizes}
    if len(shares) < 2:
        return Grammar({}, UNFITTED)
    limit = F.when(F.col("toxic") == 1, int(shares[1] * (1 << 40))).when(F.col("toxic") == 0, int(shares[0] * (1 << 40)))
    picked = given.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < limit)
    rows = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(picked), "id")
            .where("text IS NOT NULL").select("text", "toxic")
            .withColumn("half", F.pmod(F.xxhash64("text", F.lit("half")), F.lit(2))).checkpoint())
    first = rows.where("half = 0")
    n = {row.toxic: row["count"] for row in first.groupBy("toxic").count().collect()}
    if not (n.get(0) and n.get(1)):
        return Grammar({}, UNFITTED)
    listed = arrow_udf(lambda texts: pa.array([terms(text) for chunk in text_chunks(texts) for text in chunk],
                                              pa.list_(pa.string())), "array<string>")
    log_odds = F.log((F.col("bad") + 0.5) / (n[1] + 1)) - F.log((F.col("n") - F.col("bad") + 0.5) / (n[0] + 1))
    learned = (first.select("toxic", F.explode(listed("text")).alias("term")).groupBy("term")
               .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
               .where(F.col("bad") >= MIN_TOXIC_TEXTS).withColumn("weight", log_odds).where(F.col("weight") >= MIN_LOG_ODDS)
               .orderBy(F.desc(F.col("bad") * F.col("weight")), "term").limit(MAX_TERMS))
    grammar = Grammar({row.term: row.weight for row in learned.collect()})
    features = _per_text(grammar, Grammar.features, "array<double>")
    measured = rows.where("half = 1").select("toxic", features("text").alias("x")).toPandas()
    if measured.toxic.nunique() < 2:
        return Grammar(grammar.weights, UNFITTED)
    coefficients = _fit_logistic(np.stack(measured.x), measured.toxic.to_numpy(float))
    coefficients[0] -= math.log(shares[1] / shares[0])
    return Grammar(grammar.weights, coefficients)


def _per_text(grammar: Grammar, method: Callable, kind: str):
    weights, coefficients = grammar.weights, grammar.coefficients
    made: list[Grammar] = []

    def apply(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Grammar(weights, coefficients))
        return pa.array([x for chunk in text_chunks(texts) for x in method(made[0], chunk).tolist()],
                        pa.float64() if kind == "double" else pa.list_(pa.float64()))

    return arrow_udf(apply, kind)


def toxicity(grammar: Grammar, text: str | Column = "text") -> Column:
    """The score (0 to 1) of a text column; null and empty texts score as texts without matches."""
    return _per_text(grammar, Grammar.scores, "double")(text)
