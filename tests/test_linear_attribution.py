"""Linear multi-touch attribution against a brute-force count of visits per lead.

The inputs are made up for the test: a few visitors (one NULL), visit times
on and around bucket and window edges, paid, organic, NULL and case-variant
media, NULL campaign parts, exact copies, and leads repeated with another
status.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adcredit.operators import multi_touch
from adcredit.plans import reports
from tests.fixture_rows import LEADS_DDL, SESSIONS_DDL

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)
OFFSETS = [0, 1, 1800, 3599, 3600, 5400, 7199, 7200, 7201, 10800, 14400]
TIMES = [T0 + dt.timedelta(seconds=s) for s in OFFSETS]
VISITORS = ["a", "b", None]

session_rows = st.lists(
    st.tuples(
        st.sampled_from(VISITORS),
        st.sampled_from(TIMES),
        st.sampled_from(["ya", None]),
        st.sampled_from(["cpc", "organic", "Organic", None]),
        st.sampled_from(["c1", "c2", None]),
    ),
    max_size=14,
)
lead_rows = st.lists(
    st.tuples(
        st.sampled_from(["l1", "l2", "l3"]),
        st.sampled_from(VISITORS),
        st.sampled_from(TIMES),
        st.sampled_from([None, 0, 100, 250]),
        st.sampled_from([142, 143, 13, None]),
    ),
    max_size=6,
)


def brute_force(sessions, leads, lookback):
    groups = {}
    for lead_id, v, t, amount, status in leads:
        if v is None:
            continue
        won, won_amount = groups.get((lead_id, v, t), (False, None))
        if status == 142:
            won = True
            if amount is not None:
                won_amount = amount if won_amount is None else max(won_amount, amount)
        groups[(lead_id, v, t)] = (won, won_amount)
    out = Counter()
    for (lead_id, v, t), (won, won_amount) in groups.items():
        touches = Counter(
            (src, med, camp)
            for sv, when, src, med, camp in sessions
            if sv == v and med is not None and med != "organic" and t - lookback <= when <= t
        )
        total = sum(touches.values())
        head = (lead_id, v, t, won, won_amount)
        if total == 0:
            out[head + (None, None, None, 0, 0, 1.0)] += 1
        for key, n in touches.items():
            out[head + key + (n, total, round(n / total, 9))] += 1
    return out


def _frames(spark, sessions, leads):
    s = spark.createDataFrame(
        [(v, t, "https://example.test/", src, med, camp, None, t) for v, t, src, med, camp in sessions], SESSIONS_DDL
    )
    lds = spark.createDataFrame([(i, v, t, a, None, st_) for i, v, t, a, st_ in leads], LEADS_DDL)
    return s, lds


@pytest.mark.parametrize("lookback_seconds", [3600, 7200, 30 * 24 * 3600])
def test_lookback_must_be_whole_buckets(spark, lookback_seconds):
    s, lds = _frames(spark, [], [])
    multi_touch.linear_attribution(s, lds, lookback_seconds=lookback_seconds, bucket_seconds=3600)
    with pytest.raises(ValueError):
        multi_touch.linear_attribution(s, lds, lookback_seconds=lookback_seconds + 1, bucket_seconds=3600)


@pytest.mark.parametrize("lookback_seconds", [3600, 7200])
@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sessions=session_rows, leads=lead_rows)
def test_linear_attribution_matches_brute_force(spark, lookback_seconds, sessions, leads):
    s, lds = _frames(spark, sessions, leads)
    rows = multi_touch.linear_attribution(s, lds, lookback_seconds=lookback_seconds, bucket_seconds=3600).collect()
    got = Counter(tuple(r)[:-1] + (round(r.share, 9),) for r in rows)
    assert got == brute_force(sessions, leads, dt.timedelta(seconds=lookback_seconds))


def test_shares_of_every_lead_add_up_to_one(spark):
    sessions = [
        ("a", TIMES[0], "ya", "cpc", "c1"),
        ("a", TIMES[2], "ya", "cpc", "c1"),
        ("a", TIMES[4], "ya", "cpc", None),
        ("a", TIMES[4], "ya", "organic", "c2"),
    ]
    leads = [("l1", "a", TIMES[5], 500, None, 142), ("l2", "b", TIMES[5], None, None, 13)]
    s = spark.createDataFrame(
        [(v, t, "https://example.test/", src, med, camp, None, t) for v, t, src, med, camp in sessions], SESSIONS_DDL
    )
    lds = spark.createDataFrame(leads, LEADS_DDL)
    credit = multi_touch.linear_attribution(s, lds)
    sums = {r.lead_id: r.s for r in credit.groupBy("lead_id").agg({"share": "sum"}).withColumnRenamed("sum(share)", "s").collect()}
    assert sums == {"l1": pytest.approx(1.0), "l2": 1.0}
    rollup = {r.utm_campaign: (r.credited_leads, r.credited_revenue) for r in multi_touch.linear_campaign_credit(credit).collect()}
    assert rollup["c1"] == (Decimal("0.666667"), Decimal("333.333333"))
    assert rollup[None] == (Decimal("0.333333"), Decimal("166.666667"))


def decay_brute_force(sessions, leads, lookback, half_life):
    groups = {}
    for lead_id, v, t, amount, status in leads:
        if v is None:
            continue
        won, won_amount = groups.get((lead_id, v, t), (False, None))
        if status == 142:
            won = True
            if amount is not None:
                won_amount = amount if won_amount is None else max(won_amount, amount)
        groups[(lead_id, v, t)] = (won, won_amount)
    out = {}
    for (lead_id, v, t), (won, won_amount) in groups.items():
        touches, weights = Counter(), Counter()
        for sv, when, src, med, camp in sessions:
            if sv == v and med is not None and med != "organic" and t - lookback <= when <= t:
                touches[(src, med, camp)] += 1
                weights[(src, med, camp)] += 2.0 ** (-(t - when).total_seconds() / half_life)
        total = sum(weights.values())
        head = (lead_id, v, t, won, won_amount)
        if not touches:
            out.setdefault(head + (None, None, None, 0), []).append((0.0, 1.0))
        for key, n in touches.items():
            out.setdefault(head + key + (n,), []).append((weights[key], weights[key] / total))
    return out


@pytest.mark.parametrize("lookback_seconds,half_life", [(3600, 1800), (7200, 3600), (10800, 600)])
@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sessions=session_rows, leads=lead_rows)
def test_time_decay_attribution_matches_brute_force(spark, lookback_seconds, half_life, sessions, leads):
    s, lds = _frames(spark, sessions, leads)
    rows = multi_touch.time_decay_attribution(
        s, lds, half_life_seconds=half_life, lookback_seconds=lookback_seconds, bucket_seconds=3600
    ).collect()
    expected = decay_brute_force(sessions, leads, dt.timedelta(seconds=lookback_seconds), half_life)
    got = {}
    for r in rows:
        got.setdefault(tuple(r)[:-2], []).append((r.weight, r.share))
    assert set(got) == set(expected)
    for k, values in expected.items():
        flat_got = [x for pair in sorted(got[k]) for x in pair]
        flat_expected = [x for pair in sorted(values) for x in pair]
        assert flat_got == pytest.approx(flat_expected, rel=1e-9, abs=1e-9)


def test_time_decay_halves_weight_per_half_life(spark):
    sessions = [
        ("a", T0, "ya", "cpc", "old"),
        ("a", T0 + dt.timedelta(hours=1), "ya", "cpc", "new"),
    ]
    s, lds = _frames(spark, sessions, [("l1", "a", T0 + dt.timedelta(hours=1), 90, 142)])
    rows = {r.utm_campaign: r for r in multi_touch.time_decay_attribution(
        s, lds, half_life_seconds=3600, lookback_seconds=7200
    ).collect()}
    assert rows["new"].weight == 1.0 and rows["old"].weight == 0.5
    assert rows["new"].share == pytest.approx(2 / 3) and rows["old"].share == pytest.approx(1 / 3)
    with pytest.raises(ValueError):
        multi_touch.time_decay_attribution(s, lds, half_life_seconds=60, lookback_seconds=30 * 24 * 3600)


def path_length_brute_force(sessions, leads, lookback):
    groups = {}
    for lead_id, v, t, amount, status in leads:
        if v is None:
            continue
        won, won_amount = groups.get((lead_id, v, t), (False, None))
        if status == 142:
            won = True
            if amount is not None:
                won_amount = amount if won_amount is None else max(won_amount, amount)
        groups[(lead_id, v, t)] = (won, won_amount)
    out = {}
    for (lead_id, v, t), (won, won_amount) in groups.items():
        n = sum(
            1
            for sv, when, src, med, camp in sessions
            if sv == v and med is not None and med != "organic" and t - lookback <= when <= t
        )
        leads_count, purchases, revenue = out.get(n, (0, 0, None))
        if won_amount is not None:
            revenue = won_amount if revenue is None else revenue + won_amount
        out[n] = (leads_count + 1, purchases + (1 if won else 0), revenue)
    return out


@pytest.mark.parametrize("lookback_seconds", [3600, 7200])
@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sessions=session_rows, leads=lead_rows)
def test_path_length_distribution_matches_brute_force(spark, lookback_seconds, sessions, leads):
    s, lds = _frames(spark, sessions, leads)
    rows = multi_touch.path_length_distribution(
        s, lds, lookback_seconds=lookback_seconds, bucket_seconds=3600
    ).collect()
    assert [r.path_length for r in rows] == sorted(r.path_length for r in rows)
    got = {r.path_length: (r.leads_count, r.purchases_count, r.revenue) for r in rows}
    assert got == path_length_brute_force(sessions, leads, dt.timedelta(seconds=lookback_seconds))
    for r in rows:
        assert r.purchase_rate == (Decimal(100 * r.purchases_count) / r.leads_count).quantize(Decimal("0.01"), "ROUND_HALF_UP")


def assisted_brute_force(sessions, leads, lookback):
    won_by_lead = {}
    for lead_id, v, t, amount, status in leads:
        if v is None:
            continue
        won_by_lead[(lead_id, v, t)] = won_by_lead.get((lead_id, v, t), False) or status == 142
    out = {}
    for (lead_id, v, t), won in won_by_lead.items():
        visits = [
            (when, (src, med, camp))
            for sv, when, src, med, camp in sessions
            if sv == v and med is not None and med != "organic" and t - lookback <= when <= t
        ]
        if not visits:
            continue
        latest = max(when for when, _ in visits)
        last = min((key for when, key in visits if when == latest), key=lambda k: [(p is None, p or "") for p in k])
        for key in {key for _, key in visits}:
            counts = out.setdefault(key, [0, 0, 0, 0])
            slot = 0 if key == last else 1
            counts[slot] += 1
            counts[slot + 2] += 1 if won else 0
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("lookback_seconds", [3600, 7200])
@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sessions=session_rows, leads=lead_rows)
def test_assisted_conversions_match_brute_force(spark, lookback_seconds, sessions, leads):
    s, lds = _frames(spark, sessions, leads)
    rows = multi_touch.assisted_conversions(s, lds, lookback_seconds=lookback_seconds, bucket_seconds=3600).collect()
    got = {tuple(r)[:3]: tuple(r)[3:7] for r in rows}
    assert got == assisted_brute_force(sessions, leads, dt.timedelta(seconds=lookback_seconds))
    assert [r.assisted_leads for r in rows] == sorted((r.assisted_leads for r in rows), reverse=True)
    for r in rows:
        expected = None
        if r.last_touch_leads:
            expected = (Decimal(r.assisted_leads) / r.last_touch_leads).quantize(Decimal("0.01"), "ROUND_HALF_UP")
        assert r.assist_ratio == expected


def position_brute_force(sessions, leads, lookback):
    groups = {}
    for lead_id, v, t, amount, status in leads:
        if v is None:
            continue
        won, won_amount = groups.get((lead_id, v, t), (False, None))
        if status == 142:
            won = True
            if amount is not None:
                won_amount = amount if won_amount is None else max(won_amount, amount)
        groups[(lead_id, v, t)] = (won, won_amount)
    out = {}
    for (lead_id, v, t), (won, won_amount) in groups.items():
        visits = [
            (when, (src, med, camp))
            for sv, when, src, med, camp in sessions
            if sv == v and med is not None and med != "organic" and t - lookback <= when <= t
        ]
        head = (lead_id, v, t, won, won_amount)
        if not visits:
            out.setdefault(head + (None, None, None, 0, 0, 0), []).append(1.0)
            continue
        first_t, last_t = min(w for w, _ in visits), max(w for w, _ in visits)
        n = len(visits)
        n_first = sum(1 for w, _ in visits if w == first_t)
        n_last = sum(1 for w, _ in visits if w == last_t)
        for key in {k for _, k in visits}:
            touches = sum(1 for _, k in visits if k == key)
            f = sum(1 for w, k in visits if k == key and w == first_t)
            last = sum(1 for w, k in visits if k == key and w == last_t)
            if first_t == last_t:
                share = touches / n
            elif n == n_first + n_last:
                share = 0.5 * f / n_first + 0.5 * last / n_last
            else:
                share = 0.4 * f / n_first + 0.4 * last / n_last + 0.2 * (touches - f - last) / (n - n_first - n_last)
            out.setdefault(head + key + (touches, f, last), []).append(share)
    return out


@pytest.mark.parametrize("lookback_seconds", [3600, 7200])
@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sessions=session_rows, leads=lead_rows)
def test_position_based_attribution_matches_brute_force(spark, lookback_seconds, sessions, leads):
    s, lds = _frames(spark, sessions, leads)
    rows = multi_touch.position_based_attribution(
        s, lds, lookback_seconds=lookback_seconds, bucket_seconds=3600
    ).collect()
    got = {}
    for r in rows:
        got.setdefault(tuple(r)[:-1], []).append(r.share)
    expected = position_brute_force(sessions, leads, dt.timedelta(seconds=lookback_seconds))
    assert set(got) == set(expected)
    for k, shares in expected.items():
        assert sorted(got[k]) == pytest.approx(sorted(shares), rel=1e-9, abs=1e-12)


def test_position_based_shares_first_and_last(spark):
    sessions = [
        ("a", T0, "ya", "cpc", "first"),
        ("a", T0 + dt.timedelta(hours=1), "ya", "cpc", "mid"),
        ("a", T0 + dt.timedelta(hours=1), "ya", "cpc", "mid"),
        ("a", T0 + dt.timedelta(hours=2), "ya", "cpc", "last"),
        ("a", T0 + dt.timedelta(hours=2), "ya", "organic", "seo"),
    ]
    s, lds = _frames(spark, sessions, [("l1", "a", T0 + dt.timedelta(hours=2), 90, 142)])
    rows = {r.utm_campaign: r.share for r in multi_touch.position_based_attribution(
        s, lds, lookback_seconds=3 * 3600
    ).collect()}
    assert rows == {"first": pytest.approx(0.4), "mid": pytest.approx(0.2), "last": pytest.approx(0.4)}


@pytest.mark.parametrize("report", ["assisted_conversions", "position_based_attribution", "position_based_campaign_credit"])
def test_steps_read_only_visits_that_can_be_credited(spark, sf0001, report):
    files = getattr(reports, report)(spark, sf0001).inputFiles()
    assert files and not [f for f in files if "sessions" in f]
