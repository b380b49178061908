"""Spelling variants, importance resampling and the Jaccard join against plain Python
over made-up texts, with odd rows among them."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from flowlens.llm import jaccard, spelling, target_sampling

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _texts() -> list[str | None]:
    """Made-up texts: random ones, near copies of one of them, a passage that many share, odd ones."""
    draw = random.Random(5)
    words = ["".join(draw.choices("aeinrstÉéß", k=draw.randint(4, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(60)]
    base, passage = draw.choices(words, k=150), " ".join(draw.choices(words, k=40))
    for edits in range(30):
        copy = list(base)
        for at in draw.sample(range(len(copy)), edits % 4):
            copy[at] = draw.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(draw.choices(words, k=30)) + "\n" + passage for _ in range(20)]
    return [*texts, texts[0], texts[0].upper(), None, "", " \t\n", "one", "ONE", "ein zwei", "x y", "word " * 3000, "q" * 20000]


TEXTS = _texts()


@pytest.fixture(scope="module")
def documents(spark):
    """Has columns whose names the operators use themselves, and a row without an id."""
    rows = [(i, text, 1, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "one", 1, "x")], "doc_id long, text string, n long, word string").repartition(5)


def test_jaccard_groups_equal_comparing_all(documents):
    sets = []
    for text in TEXTS:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w]
        sets.append({" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_groups(documents).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert len(set(root)) < len(root) - 10


def test_copies_that_are_alike_only_through_their_original_are_not_all_compared(spark, monkeypatch):
    pick = random.Random(12)
    original = [f"w{i}" for i in range(150)]
    copies = [original]
    for _ in range(400):
        copies.append(list(original))
        for at in (pick.randrange(4, 70), pick.randrange(80, 146)):
            copies[-1][at] = f"x{pick.random()}"
    pick.shuffle(copies)
    compared, linked = [], jaccard._linked
    monkeypatch.setattr(jaccard, "_linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(copies)], "doc_id long, text string")
    assert {r.component_id for r in jaccard.similar_groups(rows).collect()} == {0}
    assert sum(compared) < 10 * len(copies)


def test_documents_meet_few_members_of_a_large_group_but_all_that_may_be_alike(spark):
    pick = random.Random(3)
    rare = {node: {*range(21), 100 + node % 150, *pick.sample(range(100, 250), 2)} for node in range(300)}
    rows = [(node, 200, shingle, len(held), 0 if node < 150 else node) for node, held in rare.items() for shingle in held]
    member = spark.createDataFrame(rows, "node long, n long, shingle long, held int, group long")
    met = [tuple(pair) for pair in jaccard._met(member, 85).collect()]
    # Two sets of 200 share at least 184 shingles if they are alike, and at most 162 of those are not among the rare ones.
    alike = {(a, b) for a in range(150, 300) for b in range(a) if len(rare[a] & rare[b]) >= 22}
    assert len(alike) > 500 and alike <= set(met)
    assert len(met) < 30 * 150


def test_spelling_variants_equal_comparing_all(documents):
    counts = Counter()
    for i, text in enumerate(TEXTS):
        for word in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(LOWER)):
            h = zlib.crc32(f"{i}:{word}".encode())
            counts[word if h % 97 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    expected, forms = {}, {}
    for word, n in known.items():
        around = [w for w in known if near(w, word)]
        best = min(around, key=lambda w: (-known[w], w), default=None)
        forms[word] = best if best and known[best] >= 2 * n else None
        expected[word] = [forms[word], None, n, len(around), known[best] if forms[word] else None]
    for word, row in expected.items():
        row[1] = word
        while forms[row[1]]:
            row[1] = forms[row[1]]
    found = spelling.spelling_variants(spelling.word_counts(documents, revise=spelling.drop_letters(97))).collect()
    assert {r["word"]: list(r[1:]) for r in found} == expected
    assert any(forms.values())


def test_resampling_equals_sorting_all(spark, documents, monkeypatch):
    monkeypatch.setattr(target_sampling, "SORTED_KEYS", 5)
    target = spark.createDataFrame([(t, 2) for t in [*TEXTS[:5], None]], "text string, score int")

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(words), [zlib.crc32(f.encode()) % 10000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]

    rows = [features(t) for t in TEXTS]
    s = Counter(b for _, f in [*rows] for b in f)
    t = Counter(b for text in TEXTS[:5] for b in features(text)[1])
    total_s, total_t = s.total() + 10000, t.total() + 10000
    expected, eligible = {}, []
    for i, (n_words, f) in enumerate(rows):
        gains = [math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in f]
        weight = sum(gains) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [len(f), weight, score, None]
        if n_words >= 20:
            eligible.append((-score, i))
    for place, (_, i) in enumerate(sorted(eligible)[:25 * len(eligible) // 100], 1):
        expected[i][3] = place
    assert {r["doc_id"]: list(r[1:]) for r in target_sampling.resample(documents, target).collect()} == expected


def test_cutoff_among_repeated_keys(spark, monkeypatch):
    monkeypatch.setattr(target_sampling, "SORTED_KEYS", 3)
    keys = [(i % 4, i % 10) for i in range(200)]
    table = spark.createDataFrame(keys, "score long, id long").repartition(6)
    ordered = sorted(keys, key=lambda k: (-k[0], k[1]))
    assert [target_sampling.nth_key(table, n) for n in (1, 77, 200)] == [ordered[0], ordered[76], ordered[199]]


def test_empty_tables(documents):
    none = documents.limit(0)
    assert jaccard.similar_groups(none).collect() == []
    assert spelling.spelling_variants(spelling.word_counts(none)).collect() == []
    assert target_sampling.resample(none, none).collect() == []
