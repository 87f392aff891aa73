"""Conversion uploads, paths and restatements on small made-up rows whose results can be told by reading."""

from __future__ import annotations

from adcredit.operators.conversion_paths import conversion_paths
from adcredit.operators.conversion_upload import conversion_upload
from adcredit.operators.landing_pages import landing_page_performance
from adcredit.operators.lead_history import lead_history
from adcredit.operators.restatements import report_restatements
from tests.fixture_rows import LEADS_DDL, SESSIONS_DDL, session, ts

CHANGES_DDL = "lead_id string, changed_at timestamp_ntz, seq bigint, op string, status_id bigint, amount bigint, closing_reason string"


def _lead(lead_id, visitor, created, status=142, amount=100):
    return (lead_id, visitor, ts(created), amount, None, status)


def _change(lead_id, seq, status=None, amount=None, op="update"):
    return (lead_id, ts(f"2024-03-1{seq} 00:00:00"), seq, op, status, amount, None)


def test_upload_follows_each_sale(spark):
    sessions = [
        session("a", "2024-02-01 09:00:00", "vk", "cpc", "c1"),
        session("a", "2024-03-02 08:59:59", "vk", "cpc", "c2"),
        session("a", "2024-03-02 08:59:59", None, "cpc", "c1"),
        session("a", "2024-03-02 09:00:00", "google", "organic", None),
        session("b", "2024-02-01 09:00:00", "vk", "cpc", "c1"),
    ]
    leads = [
        _lead("resold", "a", "2024-03-02 09:00:00"),
        _lead("deleted", "a", "2024-03-02 09:00:00"),
        _lead("open", "a", "2024-03-02 09:00:00", 13),
        _lead("last day", "b", "2024-03-02 09:00:00"),
        _lead("too late", "b", "2024-03-02 09:00:01"),
    ]
    changes = [_change("resold", 1, 143), _change("resold", 2, 142, 250), _change("deleted", 3, amount=7, op="delete")]
    versions = lead_history(spark.createDataFrame(leads, LEADS_DDL), spark.createDataFrame(changes, CHANGES_DDL)).versions
    found = conversion_upload(spark.createDataFrame(sessions, SESSIONS_DDL), versions).collect()
    assert {r["lead_id"]: (r["utm_campaign"], str(r["click_time"]), str(r["sold_at"]), r["amount"], r["is_withdrawn"]) for r in found} == {
        "resold": ("c2", "2024-03-02 08:59:59", "2024-03-02 09:00:00", 250, False),
        "deleted": ("c2", "2024-03-02 08:59:59", "2024-03-02 09:00:00", 100, True),
        "last day": ("c1", "2024-02-01 09:00:00", "2024-03-02 09:00:00", 100, False),
    }


def test_paths_join_equal_steps_across_hours(spark):
    steps = [("09:10", "vk"), ("09:20", "vk"), ("10:05", "vk"), ("10:06", None), ("12:00", None), ("12:01", "ya"), ("13:00", "vk"), ("15:00", "ya")]
    sessions = [session("a", f"2024-03-01 {at}:00", source, "cpc", None) for at, source in steps]
    leads = [_lead("1", "a", "2024-03-01 13:10:00"), _lead("2", "a", "2024-03-09 00:00:00", amount=5), _lead("3", "b", "2024-03-01 00:00:00")]
    rows = conversion_paths(spark.createDataFrame(sessions * 2, SESSIONS_DDL), spark.createDataFrame(leads * 2, LEADS_DDL)).collect()
    assert [tuple(r) for r in rows] == [("vk/cpc > (none)/cpc > ya/cpc > vk/cpc", 1, 105, 4 / 24)]


def test_late_visit_restates_an_earlier_day(spark):
    on_time = session("a", "2024-03-01 09:00:00", "vk", "cpc", "c1")
    late = (*session("a", "2024-03-02 09:00:00", "ya", "cpc", "c2")[:7], ts("2024-03-05 00:00:00"))
    sessions = spark.createDataFrame([on_time, late], SESSIONS_DDL)
    leads = spark.createDataFrame([_lead("1", "a", "2024-03-03 09:00:00")], LEADS_DDL)
    rows = report_restatements(sessions, leads).orderBy("as_of_day", "utm_source").collect()
    assert [(r["as_of_day"].day, r["utm_source"], *tuple(r)[5:]) for r in rows] == [
        (1, "vk", 1, 0, 0, None),
        (3, "vk", 1, 1, 1, 100),
        (5, "vk", 0, 0, 0, None),
        (5, "ya", 1, 1, 1, 100),
    ]


def test_reports_of_empty_tables_are_empty(spark):
    sessions, leads, changes = (spark.createDataFrame([], ddl) for ddl in (SESSIONS_DDL, LEADS_DDL, CHANGES_DDL))
    for report in (conversion_paths, landing_page_performance, report_restatements):
        assert report(sessions, leads).isEmpty()
    assert conversion_upload(sessions, lead_history(leads, changes).versions).isEmpty()
