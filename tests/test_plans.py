"""Physical plans of the report jobs: the shapes that matter at scale."""

from __future__ import annotations

import contextlib
import inspect
import io
import os
import re

import pytest

from adcredit.plans import reports

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if fn.__module__ == reports.__name__ and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_flagship_prunes_columns_and_pushes_the_paid_filter(spark, tables_dir):
    plan = _plan(reports.campaign_performance(spark, tables_dir))
    assert "landing_page" not in plan and "loaded_at" not in plan
    assert "Not(EqualTo(medium,organic))" in plan
    assert "closing_reason" not in plan


def test_attribution_needs_no_window_over_visitors(spark, tables_dir):
    plan = _plan(reports.last_paid_attribution(spark, tables_dir))
    assert "Window" not in plan


def _window_partitions(plan: str) -> list[list[str]]:
    """Column names of each Window node's partition spec."""
    specs = []
    for line in plan.splitlines():
        if "Window [" not in line:
            continue
        m = re.search(r"AS [\w#]+\], \[([^\[\]]*)\]", line)
        if m:
            specs.append([c.strip().split("#")[0] for c in m.group(1).split(",") if c.strip()])
    return specs


def test_linear_attribution_windows_never_hold_a_visitor_whole(spark, tables_dir):
    specs = _window_partitions(_plan(reports.linear_attribution(spark, tables_dir)))
    assert specs, "expected window operators"
    for names in specs:
        assert "lead_id" in names or "utm_campaign" in names, names


def test_new_visitors_join_only_per_day_aggregates(spark, tables_dir):
    plan = _plan(reports.new_and_returning_visitors(spark, tables_dir))
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins
    assert all("visitor_id" not in line for line in joins), joins
