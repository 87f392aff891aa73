"""The per-creative campaign report, lead timing and new visitors on hand-built rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from adcredit.operators import attribution, lead_timing, performance, spend, traffic
from tests.fixture_rows import ADS_DDL, LEADS_DDL, SESSIONS_DDL, ts

UPDATES_DDL = (
    "lead_id string, changed_at timestamp_ntz, seq bigint, op string, status_id bigint, amount bigint, "
    "closing_reason string"
)


def visit(visitor, when, source, medium, campaign, content):
    return (visitor, ts(when), "https://example.test/", source, medium, campaign, content, ts(when))


def test_each_creative_meets_its_own_summed_spend(spark):
    sessions = spark.createDataFrame(
        [
            visit("p", "2024-03-02 10:00:00", "ya", "cpc", "c1", "x"),
            visit("q", "2024-03-02 11:00:00", "ya", "cpc", "c1", "y"),
            visit("r", "2024-03-02 12:00:00", "ya", "cpc", "c1", None),
        ],
        SESSIONS_DDL,
    )
    leads = spark.createDataFrame([("l1", "p", ts("2024-03-02 10:30:00"), 500, None, 142)], LEADS_DDL)
    day = ts("2024-03-02 00:00:00")
    feeds = {
        "ya": spark.createDataFrame(
            [
                (day, "ya", "cpc", "c1", "x", 100),
                (day, "ya", "cpc", "c1", "x", 5),
                (day, "ya", "cpc", "c1", "y", 40),
                (day, "ya", "cpc", "c1", "z", 7),
            ],
            ADS_DDL,
        ),
        # The other platform reports the same creative key: its spend adds up, not repeats.
        "vk": spark.createDataFrame([(day, "ya", "cpc", "c1", "x", 10)], ADS_DDL),
    }
    rows = performance.content_performance(
        attribution.weighted_attribution(sessions, leads, with_content=True), spend.content_day_spend(feeds)
    ).collect()
    d = dt.date(2024, 3, 2)
    assert [tuple(r) for r in rows] == [
        (d, "ya", "cpc", "c1", "x", 1, 1, 1, 500, 115),
        (d, "ya", "cpc", "c1", "y", 1, 0, 0, None, 40),
        (d, "ya", "cpc", "c1", None, 1, 0, 0, None, None),
    ]


def test_lead_timing_counts_each_lead_once_and_dates_sales_from_the_change_feed(spark):
    sessions = spark.createDataFrame(
        [
            visit("a", "2024-03-01 10:00:00", "ya", "cpc", "c1", "x"),
            visit("b", "2024-03-02 09:00:00", "vk", "social", "c2", "main"),
            visit("b", "2024-03-02 09:00:00", "vk", "social", "c2", "main"),
        ],
        SESSIONS_DDL,
    )
    leads = spark.createDataFrame(
        [
            ("l1", "a", ts("2024-03-01 12:00:00"), 10, None, 143),
            ("l1", "a", ts("2024-03-01 12:00:00"), 10, None, 142),
            ("l2", "a", ts("2024-03-03 08:00:00"), 20, None, 142),
            ("l3", "a", ts("2024-03-04 08:00:00"), None, None, 13),
            ("l4", "a", ts("2024-03-08 08:00:00"), 0, None, 143),
            ("l5", "b", ts("2024-03-03 09:00:00"), None, None, 13),
        ],
        LEADS_DDL,
    )
    updates = spark.createDataFrame(
        [
            ("l1", ts("2024-03-05 10:00:00"), 3, "UPDATE ", 142, None, None),
            ("l1", ts("2024-03-06 10:00:00"), 4, "update", 142, None, None),
            ("l2", ts("2024-03-04 10:00:00"), 5, "delete", 142, None, None),
            ("l9", ts("2024-03-04 10:00:00"), 6, "update", 142, None, None),
        ],
        UPDATES_DDL,
    )
    expected = [
        ("vk", "social", "c2", 1, 1.0, 0, 0, None),
        ("ya", "cpc", "c1", 4, 2.5, 2, 1, 4.0),
    ]
    for rows in (attribution.last_paid_attribution(sessions, leads), attribution.weighted_attribution(sessions, leads)):
        got = [tuple(r) for r in lead_timing.lead_time_to_close(rows, updates).collect()]
        assert got == expected


def test_visitors_are_new_on_their_first_day_only(spark):
    sessions = spark.createDataFrame(
        [
            visit("a", "2024-03-01 10:00:00", "ya", "cpc", "c1", "x"),
            visit("a", "2024-03-01 23:59:59", "google", "organic", None, None),
            visit("a", "2024-03-03 08:00:00", "ya", "cpc", "c1", "x"),
            visit("b", "2024-03-03 09:00:00", "vk", "social", "c2", "main"),
            visit(None, "2024-03-02 09:00:00", "vk", "social", "c2", "main"),
        ],
        SESSIONS_DDL,
    )
    rows = [tuple(r) for r in traffic.new_and_returning_visitors(sessions).collect()]
    assert rows == [(dt.date(2024, 3, 1), 1, 1, 0), (dt.date(2024, 3, 3), 2, 1, 1)]
