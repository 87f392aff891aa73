"""Reports over the hand-built edge fixture, checked against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from adcredit.operators import attribution, funnels, performance, spend, traffic, unit_costs
from tests.fixture_rows import ADS_DDL, LEADS_DDL, SESSIONS, SESSIONS_DDL, VK_ADS, frames, session, ts

D = dt.date


@pytest.fixture(scope="module")
def fx(spark):
    return frames(spark)


def report_rows(sessions, leads, feeds):
    weighted = attribution.weighted_attribution(sessions, leads)
    rep = performance.campaign_performance(weighted, spend.campaign_day_spend(feeds))
    return [tuple(r) for r in rep.collect()]


def test_last_paid_visit_and_attribution_sizes(fx):
    sessions, leads, _ = fx
    assert attribution.last_paid_visit(sessions).count() == 4
    rows = attribution.last_paid_attribution(sessions, leads).collect()
    assert len(rows) == 6
    # The organic session tied with d's paid click is credited too.
    d_rows = sorted((r.utm_medium, r.lead_id) for r in rows if r.visitor_id == "d")
    assert d_rows == [("organic", "l5"), ("social", "l5")]
    # b's lead precedes the click, so b's winning session has no lead.
    assert [r.lead_id for r in rows if r.visitor_id == "b"] == [None]
    # a lead created exactly at the click time is credited.
    assert {r.lead_id for r in rows if r.visitor_id == "a"} == {"l1", "l2"}


def test_campaign_performance_rows_and_order(fx):
    sessions, leads, feeds = fx
    assert report_rows(sessions, leads, feeds) == [
        (D(2024, 3, 2), "yandex", "cpc", "c1", 2, "201", 2, 1, 1050),
        (D(2024, 3, 3), "google", "organic", None, 1, "", 1, 1, 400),
        (D(2024, 3, 3), "vk", "social", "c2", 1, "", 1, 1, 400),
        (D(2024, 3, 4), "vk", "cpc", "c1", 1, "30", 0, 0, None),
    ]


def test_weighted_and_row_level_attribution_agree(fx):
    sessions, leads, feeds = fx
    extra = SESSIONS + [session("a", "2024-03-02 10:00:00", "yandex", "cpc", "c1")] * 3
    s2, l2, f2 = frames(sessions.sparkSession, sessions=extra)
    spend_rows = spend.campaign_day_spend(f2)
    a = performance.campaign_performance(attribution.last_paid_attribution(s2, l2), spend_rows).collect()
    b = performance.campaign_performance(attribution.weighted_attribution(s2, l2), spend_rows).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_dashboard_table_repeats_rows_per_creative(fx):
    sessions, leads, feeds = fx
    dash = performance.numeric_campaign_performance(
        attribution.weighted_attribution(sessions, leads), spend.content_day_spend(feeds)
    )
    first = sorted(
        (r.total_cost, r.visitors_count, r.leads_count, r.purchases_count, r.revenue)
        for r in dash.where("visit_date = date'2024-03-02'").collect()
    )
    assert first == [(1, 2, 2, 1, 1050), (100, 2, 2, 1, 2100)]
    assert [tuple(r) for r in unit_costs.cost_per_visitor(dash).collect()] == [(Decimal("18.71"),)]
    assert [tuple(r) for r in unit_costs.cost_per_lead(dash).collect()] == [(Decimal("21.83"),)]
    assert [tuple(r) for r in unit_costs.cost_per_purchase(dash).collect()] == [(Decimal("32.75"),)]
    roi = {r.utm_medium: r.roi for r in unit_costs.roi_by_medium(dash).collect()}
    assert roi["cpc"] == Decimal("2304.58")
    assert roi["organic"] is None


def test_spend_traffic_and_funnels(fx):
    sessions, leads, feeds = fx
    assert [tuple(r) for r in spend.daily_spend(feeds).collect()] == [
        (D(2024, 3, 1), 70),
        (D(2024, 3, 2), 201),
        (D(2024, 3, 4), 30),
    ]
    totals = {r.metric_name: r.visit_cnt for r in traffic.visitor_totals(sessions).collect()}
    assert totals == {"visitors": 9, "unique visitors": 6}
    weekly = [tuple(r) for r in traffic.paid_channels(sessions, "week").collect()]
    assert weekly == [(D(2024, 2, 26), "cpc", 3), (D(2024, 2, 26), "social", 1), (D(2024, 3, 4), "cpc", 1)]
    corr = traffic.spend_traffic_correlation(
        spend.daily_spend_unsorted(feeds), traffic.daily_traffic_unsorted(sessions)
    ).first()[0]
    assert corr == pytest.approx(0.732297, abs=1e-6)
    assert funnels.visit_to_lead_rate(sessions, leads).first()[0] == Decimal("55.56")
    assert funnels.lead_to_purchase_rate(leads).first()[0] == Decimal("80.00")
    assert funnels.visit_to_purchase_rate(sessions, leads).first()[0] == Decimal("44.44")
    conv = funnels.campaign_conversion_rates_unsorted(attribution.weighted_attribution(sessions, leads))
    assert {r.metric_name: r.cnt for r in funnels.attributed_funnel(conv).collect()} == {
        "Visitors": 5,
        "Leads": 4,
        "Paid Users": 3,
    }
    assert {r.metric_name: r.visit_cnt for r in funnels.overall_funnel(sessions, leads).collect()} == {
        "visitors": 9,
        "leads": 5,
        "paid_users": 4,
    }
    share = funnels.cumulative_purchase_share(funnels.cumulative_leads(leads))
    assert sorted(tuple(r) for r in share.collect()) == [
        (D(2024, 3, 2), 3, 3, Decimal("75.00")),
        (D(2024, 3, 4), 4, 4, Decimal("100.00")),
        (D(2024, 3, 5), 5, 4, Decimal("100.00")),
    ]
    first = funnels.purchase_share_threshold_day(share, 90).collect()
    assert [tuple(r) for r in first] == [(D(2024, 3, 4), 4, Decimal("100.00"))]


def test_null_visitor_is_a_group_but_never_wins(spark):
    sessions, leads, _ = frames(spark, sessions=SESSIONS + [session(None, "2024-03-05 10:00:00", "vk", "cpc", "c1")])
    assert attribution.last_paid_visit(sessions).count() == 5
    assert attribution.last_paid_attribution(sessions, leads).count() == 6


def test_copied_winning_session_doubles_revenue_only(spark):
    sessions, leads, feeds = frames(spark, sessions=SESSIONS + [SESSIONS[1]])
    first = report_rows(sessions, leads, feeds)[0]
    assert first == (D(2024, 3, 2), "yandex", "cpc", "c1", 2, "201", 2, 1, 2100)


def test_key_in_both_feeds_gives_two_spend_rows(spark):
    vk = VK_ADS + [(ts("2024-03-02 00:00:00"), "yandex", "cpc", "c1", "x", 5)]
    sessions, leads, feeds = frames(spark, vk=vk)
    rows = report_rows(sessions, leads, feeds)
    assert len(rows) == 5
    costs = sorted(r[5] for r in rows if r[0] == D(2024, 3, 2) and r[1] == "yandex")
    assert costs == ["201", "5"]


def test_empty_leads_give_null_rates(spark):
    sessions, leads, feeds = frames(spark, leads=[])
    dash = performance.numeric_campaign_performance(
        attribution.weighted_attribution(sessions, leads), spend.content_day_spend(feeds)
    )
    assert unit_costs.cost_per_lead(dash).first()[0] is None
    assert funnels.lead_to_purchase_rate(leads).first()[0] is None
    assert funnels.cumulative_purchase_share(funnels.cumulative_leads(leads)).count() == 0


def test_constant_spend_gives_null_correlation(spark):
    flat = [
        (ts("2024-03-01 00:00:00"), "vk", "cpc", "c1", "x", 50),
        (ts("2024-03-02 00:00:00"), "vk", "cpc", "c1", "x", 50),
        (ts("2024-03-04 00:00:00"), "vk", "cpc", "c1", "x", 50),
    ]
    sessions, _, feeds = frames(spark, ya=[], vk=flat)
    corr = traffic.spend_traffic_correlation(
        spend.daily_spend_unsorted(feeds), traffic.daily_traffic_unsorted(sessions)
    ).first()[0]
    assert corr is None


def test_visitor_report_text_and_order(fx):
    sessions, leads, _ = fx
    rows = attribution.last_paid_click_report(sessions, leads).collect()
    assert [r.amount for r in rows] == [1000, 400, 400, 50, 0, 0]
    assert rows[0].visit_date == "2024-03-02 10:00:00.000"
    assert rows[0].closing_reason == "оплачено"
    unmatched = [r for r in rows if r.lead_id is None]
    assert all(r.created_at is None and r.amount == 0 for r in unmatched)


def test_single_winner_prefers_smallest_key(spark):
    tie = SESSIONS + [session("a", "2024-03-02 10:00:00", "vk", "cpc", "c1")]
    sessions, leads, _ = frames(spark, sessions=tie)
    rows = attribution.single_winner_attribution(sessions, leads).where("visitor_id in ('a', 'd')").collect()
    winners = {(r.visitor_id, r.utm_source, r.utm_medium) for r in rows}
    assert winners == {("a", "vk", "cpc"), ("d", "vk", "social")}
    assert sorted(r.lead_id for r in rows if r.visitor_id == "a") == ["l1", "l2"]


def test_empty_inputs_do_not_raise(spark):
    sessions = spark.createDataFrame([], SESSIONS_DDL)
    leads = spark.createDataFrame([], LEADS_DDL)
    feeds = {"ya": spark.createDataFrame([], ADS_DDL), "vk": spark.createDataFrame([], ADS_DDL)}
    weighted = attribution.weighted_attribution(sessions, leads)
    assert performance.campaign_performance(weighted, spend.campaign_day_spend(feeds)).count() == 0
    assert funnels.visit_to_lead_rate(sessions, leads).first()[0] is None
    assert traffic.spend_traffic_correlation(
        spend.daily_spend_unsorted(feeds), traffic.daily_traffic_unsorted(sessions)
    ).first()[0] is None

