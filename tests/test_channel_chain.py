"""Data-driven credit against a plain statement of its rule on made-up visits and leads."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from adcredit.operators.channel_chain import data_driven_attribution
from tests.fixture_rows import LEADS_DDL, SESSIONS_DDL

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def _rows(seed: int, visitors: int = 60):
    random.seed(seed)
    at = lambda: T0 + dt.timedelta(minutes=random.choice([0, 1, 20, 59, 61, 500, 3000, 3001]))
    sessions, leads = [], []
    for v in [*range(visitors), None]:
        own = []
        for _ in range(random.randrange(7)):
            when = at()
            source, medium = random.choice(["ya", "vk", "tg", None]), random.choice(["cpc", "cpm", "organic", None, "cpc"])
            own.append((None if v is None else f"v{v}", when, "https://example.test/", source, medium, random.choice(["a", None]), None, when))
        sessions += own + own[:1]
        leads += [(f"l{v}{i}", own[0][0], at(), 10, None, random.choice([142, 143])) for i in range(random.randrange(3)) if own]
    return sessions, leads + leads[:2]


def _paths(sessions, leads) -> list[tuple[list, bool]]:
    found = []
    for visitor in {s[0] for s in sessions} - {None}:
        sold = min((l[2] for l in leads if l[1] == visitor and l[5] == 142), default=None)
        own = {s for s in sessions if s[0] == visitor and s[4] not in (None, "organic") and (sold is None or s[1] <= sold)}
        path = sorted(own, key=lambda s: (s[1], s[3] is None, s[3] or "", s[4]))
        if path:
            found.append(([(s[3], s[4]) for s in path], sold is not None))
    return found


def _sale_chance(paths, without=None) -> float:
    """The chance of a sale after very many steps; every step into `without` ends without one."""
    steps = defaultdict(Counter)
    for path, sold in paths:
        for a, b in zip(["start", *path], [*path, sold]):
            steps[a][b] += 1
    at, sale = {"start": 1.0}, 0.0
    for _ in range(3000):
        after = defaultdict(float)
        for state, weight in at.items():
            for to, count in steps[state].items():
                share = weight * count / steps[state].total()
                if to is True:
                    sale += share
                elif to is not False and to != without:
                    after[to] += share
        at = after
    return sale


@pytest.mark.parametrize("seed", [1, 2])
def test_removal_effects_equal_the_plain_rule(spark, seed):
    sessions, leads = _rows(seed)
    found = data_driven_attribution(spark.createDataFrame(sessions, SESSIONS_DDL).repartition(5), spark.createDataFrame(leads, LEADS_DDL)).collect()
    paths = _paths(sessions, leads)
    total = _sale_chance(paths)
    effects = {c: 1 - _sale_chance(paths, c) / total for c in {c for path, _ in paths for c in path}}
    assert {(r["utm_source"], r["utm_medium"]): pytest.approx(r["removal_effect"], abs=1e-9) for r in found} == effects
    sales = sum(sold for _, sold in paths)
    for r in found:
        assert r["credited_sales"] == pytest.approx(sales * effects[r["utm_source"], r["utm_medium"]] / sum(effects.values()))


def test_without_sales_or_paths(spark):
    sessions, leads = _rows(3, 8)
    sessions = spark.createDataFrame(sessions, SESSIONS_DDL)
    found = data_driven_attribution(sessions, spark.createDataFrame(leads, LEADS_DDL).where("status_id = 143")).collect()
    assert found and all(r["removal_effect"] is None and r["credited_sales"] is None for r in found)
    assert data_driven_attribution(sessions.where("medium = 'organic'"), spark.createDataFrame([], LEADS_DDL)).count() == 0
