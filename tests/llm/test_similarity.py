import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from flowlens.llm import nearest, syncmers
from flowlens.operators.components import connected_components
from flowlens.llm.nearest import BLOCK, hilbert_keys, nearest_neighbours
from flowlens.llm.simhash import chain_keys, near_duplicate_groups, near_links, simhash


def plain_simhash(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_equals_the_plain_count():
    pick = random.Random(0)
    for n in (0, 1, 2, 3, 4, 50):
        text = "\t ".join(pick.choice(["The", "é", "É", "x", "word\x0b"]) for _ in range(n))
        assert simhash(text, 3) == plain_simhash(text)


def test_every_pair_within_the_distance_shares_a_chain_key():
    pick = random.Random(1)
    keys = [mask for _, mask in chain_keys(3)]
    for _ in range(5000):
        differing = sum(1 << bit for bit in pick.sample(range(64), pick.randrange(1, 4)))
        assert any(differing & mask == 0 for mask in keys)


def test_links_equal_brute_force(spark):
    pick = random.Random(2)
    prints = {pick.getrandbits(64) for _ in range(30)}
    for base in list(prints):
        for _ in range(8):
            prints.add(base ^ sum(1 << bit for bit in pick.sample(range(64), pick.randrange(1, 6))))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long")
    found = {frozenset((r.a, r.b)) for r in near_links(rows, 3).collect()}
    expected = {frozenset((i, j)) for i, a in enumerate(signed) for j, b in enumerate(signed)
                if i < j and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert found == expected and expected


def test_components_of_a_long_path_a_loop_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 51), (51, 52), (52, 50), (50, 50)] + [(99, i) for i in range(60, 70)]
    random.Random(3).shuffle(links)
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 1 for i in range(2, 41)} | {51: 50, 52: 50} | {i: 60 for i in [*range(61, 70), 99]}


def test_groups_of_copies_nulls_and_repeated_rows(spark):
    rows = [(5, "one two three four"), (3, "one  two three\nfour"), (9, "something else entirely here"), (7, None), (8, "  "), (9, "something else entirely here")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    groups = sorted((r.doc_id, r.component_id) for r in near_duplicate_groups(documents).collect())
    assert groups == [(3, 3), (5, 3), (7, 7), (8, 7), (9, 9), (9, 9)]
    assert near_duplicate_groups(documents.limit(0)).count() == 0


def test_equal_texts_have_equal_fingerprints_and_edits_stay_near(spark):
    pick = random.Random(4)
    words = [" ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(300)) for _ in range(2)]
    edited = words[0][:1600] + words[1][:500]
    rows = spark.createDataFrame([(words[0], edited, words[1], None, "x")], "a string, b string, c string, d string, e string")
    s = {c: syncmers.sketch(c) for c in "abcde"}
    got = rows.select(*(syncmers.likeness(s[x], s[y]).alias(x + y) for x, y in ("aa", "ab", "ac", "dd", "de", "ee")),
                      syncmers.fingerprint_text(s["d"]).alias("empty")).first()
    assert got.aa == got.dd == got.ee == 1 and 0.6 < got.ab < 0.95 and got.ac == 0 and got.de < 1 and got.empty


def test_anchors_are_the_same_wherever_a_passage_stands(spark):
    passage = " ".join(f"w{i * 7919 % 1000}" for i in range(60))
    rows = spark.createDataFrame([(passage, "before it all " + passage)], "a string, b string")
    a, b = rows.select(syncmers.anchors("a"), syncmers.anchors("b")).first()
    inner = [(x.position, x.hash) for x in a if 0 <= x.position < 50]
    shift = {(x.position - 4, x.hash) for x in b}
    assert inner and set(inner) <= shift


def test_neighbouring_cells_follow_each_other_on_the_curve():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_neighbours_equal_brute_force_with_odd_rows(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(300, 8)).round(1).tolist()
    vectors[10:40] = [vectors[0]] * 30
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0] * 3, [float("inf")] * 8, []]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    got = nearest_neighbours(rows, F.col("vec_id") % 20 == 0, k=5)
    x = np.array(vectors)
    for query in range(0, 300, 20):
        scores = x @ x[query]
        order = [i for i in np.lexsort((np.arange(300), -scores.round(9))) if i != query][:5]
        assert [r.vec_id for r in got.where(F.col("query_id") == query).orderBy("rank").collect()] == order
    assert nearest_neighbours(rows.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_recall_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("flowlens.llm.nearest.BLOCK", 200)
    random = np.random.default_rng(6)
    centres = random.normal(size=(25, 16))
    x = np.concatenate([c + 0.2 * random.normal(size=(80, 16)) for c in centres])
    rows = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    got = nearest_neighbours(rows, F.col("vec_id") % 20 == 0, k=10).toPandas().groupby("query_id").vec_id.apply(set)
    scores = x @ x[::20].T
    scores[np.arange(0, len(x), 20), np.arange(len(x) // 20)] = -np.inf
    exact = np.argsort(-scores, axis=0)[:10].T
    assert np.mean([len(got[20 * i] & set(e.tolist())) / 10 for i, e in enumerate(exact)]) >= 0.9
    assert BLOCK > 200


def recall(spark, x, k):
    rows = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    got = nearest_neighbours(rows, F.col("vec_id") % 20 == 0, k=k).toPandas().groupby("query_id").vec_id.apply(set)
    scores = x[::20] @ x.T
    scores[np.arange(len(scores)), np.arange(0, len(x), 20)] = -np.inf
    exact = np.argsort(-scores, axis=1)[:, :k]
    return np.mean([len(got[20 * i] & set(e.tolist())) / k for i, e in enumerate(exact)])


@pytest.mark.parametrize("blocks", [3, 5, 7, 9])
def test_recall_without_structure(spark, monkeypatch, blocks):
    monkeypatch.setattr("flowlens.llm.nearest.BLOCK", 200)
    assert recall(spark, np.random.default_rng(blocks).normal(size=(200 * blocks, 32)), 10) >= 0.95


def test_no_task_holds_a_whole_hot_group(spark, monkeypatch):
    monkeypatch.setattr("flowlens.llm.nearest.BLOCK", 100)
    compare_all = nearest._compare

    def limited(k):
        compare = compare_all(k)

        def check(queries, points):
            assert len(points) <= 200 and len(queries) <= 200
            return compare(queries, points)

        return check

    monkeypatch.setattr(nearest, "_compare", limited)
    random = np.random.default_rng(8)
    x = random.normal(size=(2000, 16))
    x[:1000] = x[0] + 1e-6 * random.normal(size=(1000, 16))
    x[1500] *= 1e6
    assert recall(spark, x, 10) >= 0.9
