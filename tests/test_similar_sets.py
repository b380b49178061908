"""Groups of alike sets and the botnets found by them, against comparing all pairs of
sets that the tests make up."""

import random

import pytest

from flowlens.operators.similar_sets import similar_set_groups
from flowlens.plans.botnets import botnet_groups


def _groups(sets: dict, likeness: float) -> dict:
    """The smallest owner reached from each owner, by comparing all pairs."""
    root = {owner: owner for owner in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared >= likeness * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root[a], root[b]))
                root = {o: low if r == high else r for o, r in root.items()}
    return root


@pytest.mark.parametrize("likeness", [0.5, 0.8])
def test_groups_equal_comparing_all(spark, likeness):
    draw = random.Random(3)
    sets = {i: set(draw.sample(range(60), draw.randint(1, 12))) for i in range(120)}
    sets |= {200 + i: set(draw.sample(range(100, 130), 24)) for i in range(60)}
    sets |= {300 + i: {500, 600 + i} for i in range(40)} | {400 + i: set(range(1000, 1000 + 10 * i)) for i in range(1, 12)}
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    members = spark.createDataFrame(rows + rows[:50], "owner long, item long")
    got = {r.owner: r.root for r in similar_set_groups(members, likeness).collect()}
    assert got == _groups(sets, likeness) and 1 < len(set(got.values())) < len(got)
    assert similar_set_groups(members.limit(0), likeness).collect() == []


def test_two_botnets_on_one_port(spark):
    """Made-up attacks: two sets of targets on one port, and sources with targets of their own."""
    draw = random.Random(4)
    rows = []
    for source in range(90):
        targets = {0: [f"198.51.100.{t}" for t in draw.sample(range(10), 8)], 1: [f"203.0.113.{t}" for t in draw.sample(range(10), 8)],
                   2: [f"192.0.2.{source}"]}[source % 3]
        rows += [(f"10.0.0.{source}", target, 6667, 6, 100) for target in targets]
    rows += [("10.0.0.0", "198.51.100.1", 443, 6, 100), ("10.0.0.0", "198.51.100.1", 6667, 17, 100), rows[0]]
    flows = (spark.createDataFrame(rows, "SrcAddr string, DstAddr string, DstPort int, Proto int, Bytes long")
             .selectExpr("*", "timestamp'2024-01-07 12:00:00' AS TimeReceived"))
    got = sorted(tuple(r)[:7] for r in botnet_groups(flows, "2024-01-08 00:00:00", min_sources=20).collect())
    assert got == [(6667, 6, "10.0.0.0", 30, 10, 241, 24100), (6667, 6, "10.0.0.1", 30, 10, 240, 24000)]
