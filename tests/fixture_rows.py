"""A small hand-built data set with the edge cases of attribution.

All rows are made up for the tests. Visitor a has a superseded paid click,
a winning one and a later organic visit; b clicks after creating a lead; c is
organic only; d has an organic session tied with its paid click; e has a
NULL medium; f has a paid click and no lead.
"""

from __future__ import annotations

import datetime as dt

SESSIONS_DDL = (
    "visitor_id string, visit_date timestamp_ntz, landing_page string, source string, medium string, "
    "campaign string, content string, loaded_at timestamp_ntz"
)
LEADS_DDL = (
    "lead_id string, visitor_id string, created_at timestamp_ntz, amount bigint, closing_reason string, "
    "status_id bigint"
)
ADS_DDL = (
    "campaign_date timestamp_ntz, utm_source string, utm_medium string, utm_campaign string, "
    "utm_content string, daily_spent bigint"
)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def session(visitor, when, source, medium, campaign):
    return (visitor, ts(when), "https://example.test/", source, medium, campaign, None, ts(when))


SESSIONS = [
    session("a", "2024-03-01 09:00:00", "vk", "cpc", "c1"),
    session("a", "2024-03-02 10:00:00", "yandex", "cpc", "c1"),
    session("a", "2024-03-03 11:00:00", "google", "organic", None),
    session("b", "2024-03-02 12:00:00", "yandex", "cpc", "c1"),
    session("c", "2024-03-02 08:00:00", "google", "organic", None),
    session("d", "2024-03-03 15:00:00", "vk", "social", "c2"),
    session("d", "2024-03-03 15:00:00", "google", "organic", None),
    session("e", "2024-03-04 07:00:00", "vk", None, "c1"),
    session("f", "2024-03-04 00:00:00", "vk", "cpc", "c1"),
]

LEADS = [
    ("l1", "a", ts("2024-03-02 10:00:00"), 1000, "оплачено", 142),
    ("l2", "a", ts("2024-03-05 09:00:00"), 50, None, 143),
    ("l3", "b", ts("2024-03-02 11:59:00"), 700, "won", 142),
    ("l4", "c", ts("2024-03-02 09:00:00"), 300, "won", 142),
    ("l5", "d", ts("2024-03-04 10:00:00"), 400, "won", 142),
]

YA_ADS = [
    (ts("2024-03-02 00:00:00"), "yandex", "cpc", "c1", "x", 100),
    (ts("2024-03-02 00:00:00"), "yandex", "cpc", "c1", "y", 100),
    (ts("2024-03-02 00:00:00"), "yandex", "cpc", "c1", "z", 1),
]

VK_ADS = [
    (ts("2024-03-01 00:00:00"), "vk", "cpc", "c1", "x", 70),
    (ts("2024-03-04 00:00:00"), "vk", "cpc", "c1", "x", 10),
    (ts("2024-03-04 00:00:00"), "vk", "cpc", "c1", "x", 20),
]


def frames(spark, sessions=None, leads=None, ya=None, vk=None):
    """(sessions, leads, feeds) DataFrames of the fixture, with optional replacements."""
    s = spark.createDataFrame(SESSIONS if sessions is None else sessions, SESSIONS_DDL)
    l_ = spark.createDataFrame(LEADS if leads is None else leads, LEADS_DDL)
    feeds = {
        "ya": spark.createDataFrame(YA_ADS if ya is None else ya, ADS_DDL),
        "vk": spark.createDataFrame(VK_ADS if vk is None else vk, ADS_DDL),
    }
    return s, l_, feeds
