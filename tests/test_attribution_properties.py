"""Attribution against a brute-force statement of its rule, on random small inputs.

The inputs are made up for the test: a handful of visitors (one of them
NULL), a few instants so that visits tie, paid, organic, case-variant and
NULL media, exact copies of sessions and leads.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adcredit.operators import attribution
from tests.fixture_rows import LEADS_DDL, SESSIONS_DDL

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)
TIMES = [T0 + dt.timedelta(hours=h) for h in (0, 1, 25, 49)]
VISITORS = ["a", "b", "c", None]

session_rows = st.lists(
    st.tuples(
        st.sampled_from(VISITORS),
        st.sampled_from(TIMES),
        st.sampled_from(["ya", "vk", None]),
        st.sampled_from(["cpc", "organic", "Organic", "social", None]),
        st.sampled_from(["c1", "c2", None]),
    ),
    max_size=12,
)
lead_rows = st.lists(
    st.tuples(
        st.sampled_from(["l1", "l2", "l3"]),
        st.sampled_from(VISITORS),
        st.sampled_from(TIMES),
        st.sampled_from([None, 0, 100]),
        st.sampled_from([142, 143, 13]),
    ),
    max_size=8,
)


def brute_force(sessions, leads, pick=max):
    """Every session at its visitor's chosen paid time (latest by default), with each lead created then or later."""
    out = []
    for v in {s[0] for s in sessions if s[0] is not None}:
        paid = [s[1] for s in sessions if s[0] == v and s[3] is not None and s[3] != "organic"]
        if not paid:
            continue
        last = pick(paid)
        for s in (s for s in sessions if s[0] == v and s[1] == last):
            credited = [lead for lead in leads if lead[1] == v and lead[2] >= last]
            base = (v, last.date(), s[2], s[3], s[4])
            if not credited:
                out.append(base + (None, None, None, None))
            for lead in credited:
                out.append(base + (lead[0], lead[2], lead[3], lead[4]))
    return Counter(out)


def _frames(spark, sessions, leads):
    s = spark.createDataFrame(
        [(v, t, "https://example.test/", src, med, camp, None, t) for v, t, src, med, camp in sessions], SESSIONS_DDL
    )
    lds = spark.createDataFrame([(i, v, t, a, None, st_) for i, v, t, a, st_ in leads], LEADS_DDL)
    return s, lds


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sessions=session_rows, leads=lead_rows)
def test_last_paid_attribution_matches_brute_force(spark, sessions, leads):
    s, lds = _frames(spark, sessions, leads)
    got = Counter(tuple(r) for r in attribution.last_paid_attribution(s, lds).collect())
    assert got == brute_force(sessions, leads)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sessions=session_rows, leads=lead_rows)
def test_weighted_rows_expand_to_attribution_rows(spark, sessions, leads):
    s, lds = _frames(spark, sessions, leads)
    expanded = Counter()
    for r in attribution.weighted_attribution(s, lds).collect():
        expanded[tuple(r)[:-1]] += r.weight
    assert expanded == brute_force(sessions, leads)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sessions=session_rows, leads=lead_rows)
def test_first_paid_attribution_matches_brute_force(spark, sessions, leads):
    s, lds = _frames(spark, sessions, leads)
    got = Counter(tuple(r) for r in attribution.first_paid_attribution(s, lds).collect())
    assert got == brute_force(sessions, leads, pick=min)


def single_winner_brute_force(sessions, leads):
    """One paid session per visitor: at the latest paid time, the smallest key with NULLs last."""
    out = []
    for v in {s[0] for s in sessions if s[0] is not None}:
        paid = [s for s in sessions if s[0] == v and s[3] is not None and s[3] != "organic"]
        if not paid:
            continue
        last = max(s[1] for s in paid)
        best = min(
            (s for s in paid if s[1] == last), key=lambda s: tuple((x is None, x or "") for x in (s[2], s[3], s[4]))
        )
        base = (v, last.date(), best[2], best[3], best[4])
        credited = [lead for lead in leads if lead[1] == v and lead[2] >= last]
        if not credited:
            out.append(base + (None, None, None, None))
        for lead in credited:
            out.append(base + (lead[0], lead[2], lead[3], lead[4]))
    return Counter(out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sessions=session_rows, leads=lead_rows)
def test_single_winner_attribution_matches_brute_force(spark, sessions, leads):
    s, lds = _frames(spark, sessions, leads)
    got = Counter(tuple(r) for r in attribution.single_winner_attribution(s, lds).collect())
    assert got == single_winner_brute_force(sessions, leads)
