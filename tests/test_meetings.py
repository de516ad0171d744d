"""Groups of people who meet, on made-up visits."""

from __future__ import annotations

import random
import tempfile

import pytest

from conftest import assert_same, duck_for
from fundlens.operators.groups import linked_groups
from fundlens.plans.meetings import PEOPLE_VISITING_TOGETHER_SQL, people_visiting_together
from fundlens.sources.tables import SCHEMAS


@pytest.mark.parametrize("days", [6, 25])
def test_groups_equal_a_search_of_all_pairs(spark, days):
    """Few days make most people meet; with many days some pairs stay just below the limit."""
    rng = random.Random(days)
    rows = []
    for n in range(700):
        day = "201503" if n % 50 == 0 else f"201503{rng.randint(1, days):02d}"
        rows.append((f"v{n}", f"p{rng.randint(1, 60):02d}", f"h{rng.choice([1, 1, 1, 2, 3, 4])}", None, None, day, None))
    visits = spark.createDataFrame(rows * 2, SCHEMAS["outpatient"])
    folder = tempfile.mkdtemp(prefix="meetings-")
    visits.toPandas().to_parquet(f"{folder}/outpatient.parquet")
    found = people_visiting_together(visits)
    assert_same(found, duck_for(folder), PEOPLE_VISITING_TOGETHER_SQL)
    assert found.count() > 0
    # Crowds count as large from few people on, so that most visits to them are set apart.
    assert_same(people_visiting_together(visits, large_crowd=8), duck_for(folder), PEOPLE_VISITING_TOGETHER_SQL)


def test_long_chains_are_one_group(spark):
    chain = [(f"{a:03d}", f"{b:03d}") for i in range(100) for a, b in ((i, i + 1), (i + 1, i))]
    found = linked_groups(spark.createDataFrame(chain + [("x", "y"), ("y", "x")], "id string, other string")).collect()
    assert {r["id"]: r["group_id"] for r in found} == {f"{i:03d}": "000" for i in range(101)} | {"x": "x", "y": "x"}
