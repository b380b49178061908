"""Every analysis that has reference SQL beside its code returns what the SQL returns,
on the small table set and on the table set with nulls, repeats and odd keys."""

import importlib
import os

import pytest

from flowlens import jobs
from sqlcheck import assert_same, duck

MODULES = ["plans.catalog", "plans.overview", "plans.attacks", "plans.health", "plans.asn", "plans.cgnat", "plans.links",
           "plans.incidents", "plans.ingest", "plans.operations", "plans.gaps", "plans.circuits", "streaming.metrics", "streaming.ingest",
           "streaming.silence", "streaming.heavy_talkers", "streaming.address_days"]
# Streaming jobs replay the whole table through checkpointed queries; they are checked
# on the small table set only.
SLOW = "streaming."


def _pairs():
    found = []
    for mod in MODULES:
        m = importlib.import_module(f"flowlens.{mod}")
        for attr in sorted(dir(m)):
            if attr.endswith("_SQL") and isinstance(getattr(m, attr), str):
                name = attr[:-4].lower()
                if hasattr(jobs, name):
                    found.append((name, getattr(m, attr), mod.startswith(SLOW)))
    return found


PAIRS = _pairs()


def test_sql_coverage():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,slow", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql(spark, data_root, which, name, sql, slow):
    if slow and which != "sf0.001":
        pytest.skip("streaming replay checked on the small table set")
    tables = os.path.join(data_root, which)
    got = getattr(jobs, name)(spark, tables).toPandas()
    want = duck(tables).execute(sql).df()
    assert_same(got, want)
