"""Traffic operators give the same rows over the visit rollup as over the raw sessions."""

from __future__ import annotations

import os

import pytest

from adcredit.operators import funnels, traffic
from adcredit.sources import tables

OPERATORS = {
    "visitor_totals": lambda s, leads: traffic.visitor_totals(s),
    "daily_visits": lambda s, leads: traffic.daily_visits(s),
    "daily_paid_channels": lambda s, leads: traffic.paid_channels(s, "day"),
    "weekly_paid_channels": lambda s, leads: traffic.paid_channels(s, "week"),
    "daily_traffic": lambda s, leads: traffic.daily_traffic(s),
    "organic_traffic": lambda s, leads: traffic.daily_traffic_unsorted(s, "organic"),
    "visit_to_lead_rate": lambda s, leads: funnels.visit_to_lead_rate(s, leads),
    "overall_funnel": lambda s, leads: funnels.overall_funnel(s, leads),
    "new_and_returning_visitors": lambda s, leads: traffic.new_and_returning_visitors(s),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_rollup_gives_same_rows(spark, data_root, folder, name):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables")
    sessions, leads = tables.read_sessions(spark, d), tables.read_leads(spark, d)
    rollup = traffic.visit_rollup(sessions)
    raw = OPERATORS[name](sessions, leads)
    folded = OPERATORS[name](rollup, leads)
    assert raw.schema == folded.schema
    assert sorted(map(tuple, raw.collect()), key=repr) == sorted(map(tuple, folded.collect()), key=repr)
