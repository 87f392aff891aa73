"""Sketch-based reports against exact answers computed by Spark on the same tables."""

from __future__ import annotations

import bisect
import os

import pytest
from pyspark.sql import functions as F

from adcredit.plans import reports

FOLDERS = ["sf0.01", "odd"]


def _tables(data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    return path


def _close(estimate, exact, rel=0.05, absolute=2):
    return abs(estimate - exact) <= max(rel * exact, absolute)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_campaign_visitors_within_five_percent(spark, data_root, folder):
    d = _tables(data_root, folder)
    keys = ["utm_source", "utm_medium", "utm_campaign"]
    approx = {tuple(r[k] for k in keys): r for r in reports.approx_campaign_visitors(spark, d).collect()}
    exact = (
        reports.last_paid_attribution(spark, d)
        .groupBy(*keys)
        .agg(
            F.countDistinct("visitor_id").alias("v"),
            F.countDistinct("lead_id").alias("l"),
            F.countDistinct(F.when(F.col("status_id") == 142, F.col("lead_id"))).alias("p"),
        )
        .collect()
    )
    assert set(approx) == {tuple(r[k] for k in keys) for r in exact}
    good = 0
    for r in exact:
        a = approx[tuple(r[k] for k in keys)]
        good += (
            _close(a.visitors_count, r.v) and _close(a.leads_count, r.l) and _close(a.purchases_count, r.p)
        )
    assert good >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_unique_visitors(spark, data_root, folder):
    d = _tables(data_root, folder)
    approx = {r.visit_date: r for r in reports.approx_daily_unique_visitors(spark, d).collect()}
    sessions = spark.read.parquet(os.path.join(d, "sessions.parquet"))
    exact = (
        sessions.groupBy(F.to_date("visit_date").alias("visit_date"))
        .agg(F.count("visitor_id").alias("n"), F.countDistinct("visitor_id").alias("u"))
        .collect()
    )
    assert set(approx) == {r.visit_date for r in exact}
    assert all(approx[r.visit_date].visit_count == r.n for r in exact)
    good = sum(_close(approx[r.visit_date].approx_unique_visitors, r.u) for r in exact)
    assert good >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_visitor_totals(spark, data_root, folder):
    d = _tables(data_root, folder)
    got = {r.metric_name: r.visit_cnt for r in reports.approx_visitor_totals(spark, d).collect()}
    sessions = spark.read.parquet(os.path.join(d, "sessions.parquet"))
    exact = sessions.agg(F.count("visitor_id").alias("n"), F.countDistinct("visitor_id").alias("u")).first()
    assert set(got) == {"visitors", "unique visitors"}
    assert got["visitors"] == exact.n
    assert abs(got["unique visitors"] - exact.u) <= 0.05 * exact.u


def _rank_ok(sorted_amounts, value, q):
    """True if `value` sits at a 1-based position within 1% of n (at least 1) of q * n."""
    n = len(sorted_amounts)
    lo = bisect.bisect_left(sorted_amounts, value) + 1
    hi = bisect.bisect_right(sorted_amounts, value)
    if lo > hi:
        return False
    target, slack = q * n, max(1.0, 0.01 * n)
    return hi >= target - slack and lo <= target + slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_deal_amount_quantiles_by_rank(spark, data_root, folder):
    d = _tables(data_root, folder)
    got = {r.utm_campaign: r for r in reports.deal_amount_quantiles(spark, d).collect()}
    won = (
        reports.last_paid_attribution(spark, d)
        .where((F.col("status_id") == 142) & F.col("amount").isNotNull())
        .groupBy("utm_campaign")
        .agg(F.sort_array(F.collect_list("amount")).alias("amounts"))
        .collect()
    )
    assert set(got) == {r.utm_campaign for r in won}
    for r in won:
        g = got[r.utm_campaign]
        assert g.deals == len(r.amounts)
        assert _rank_ok(r.amounts, g.p50, 0.5), (r.utm_campaign, g.p50)
        assert _rank_ok(r.amounts, g.p90, 0.9), (r.utm_campaign, g.p90)
