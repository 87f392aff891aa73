"""Per-lead as-of attribution against a brute-force statement of its rule.

The inputs are made up for the test: visit and lead times on and around
hour-bucket and lookback edges, visits tied at one instant on different
campaign keys, NULL key parts, organic and NULL media, and repeated leads.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adcredit.operators import attribution
from tests.fixture_rows import LEADS_DDL, SESSIONS_DDL

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)
OFFSETS = [0, 1, 3599, 3600, 3601, 7199, 7200, 7201, 10800, 86400]
TIMES = [T0 + dt.timedelta(seconds=s) for s in OFFSETS]

session_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.sampled_from(TIMES),
        st.sampled_from(["ya", "vk", None]),
        st.sampled_from(["cpc", "organic", None]),
        st.sampled_from(["c1", "c2", None]),
    ),
    max_size=12,
)
lead_rows = st.lists(
    st.tuples(
        st.sampled_from(["l1", "l2"]),
        st.sampled_from(["a", "b", None]),
        st.sampled_from(TIMES),
        st.sampled_from([None, 100]),
        st.sampled_from([142, 143]),
    ),
    max_size=6,
)


def _key_order(src, med, camp):
    """Smallest key first, NULLs after any value."""
    return tuple((x is None, x or "") for x in (src, med, camp))


def brute_force(sessions, leads, lookback):
    out = Counter()
    for lead_id, v, created, amount, status in leads:
        if v is None:
            continue
        before = [s for s in sessions if s[0] == v and s[3] is not None and s[3] != "organic" and s[1] <= created]
        click = (None, None, None, None)
        if before:
            latest = max(s[1] for s in before)
            if latest >= created - lookback:
                best = min((s for s in before if s[1] == latest), key=lambda s: _key_order(*s[2:]))
                click = (latest, best[2], best[3], best[4])
        out[(lead_id, v, created, amount, status) + click] += 1
    return out


@pytest.mark.parametrize("lookback_seconds", [3600, 7200, 2 * 86400])
@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sessions=session_rows, leads=lead_rows)
def test_lead_asof_attribution_matches_brute_force(spark, lookback_seconds, sessions, leads):
    s = spark.createDataFrame(
        [(v, t, "https://example.test/", src, med, camp, None, t) for v, t, src, med, camp in sessions], SESSIONS_DDL
    )
    lds = spark.createDataFrame([(i, v, t, a, None, st_) for i, v, t, a, st_ in leads], LEADS_DDL)
    rows = attribution.lead_asof_attribution(s, lds, lookback_seconds=lookback_seconds).collect()
    assert Counter(tuple(r) for r in rows) == brute_force(sessions, leads, dt.timedelta(seconds=lookback_seconds))
