"""Declared schemas of the raw inputs.

Every reader checks incoming files against these before any work is done,
so a renamed column or a changed type fails the job instead of silently
producing NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

SESSIONS = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_date", T.TimestampNTZType()),
        T.StructField("landing_page", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

LEADS = T.StructType(
    [
        T.StructField("lead_id", T.StringType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("amount", T.LongType()),
        T.StructField("closing_reason", T.StringType()),
        T.StructField("status_id", T.LongType()),
    ]
)

LEAD_UPDATES = T.StructType(
    [
        T.StructField("lead_id", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("status_id", T.LongType()),
        T.StructField("amount", T.LongType()),
        T.StructField("closing_reason", T.StringType()),
    ]
)

AD_SPEND = T.StructType(
    [
        T.StructField("campaign_date", T.TimestampNTZType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("utm_content", T.StringType()),
        T.StructField("daily_spent", T.LongType()),
    ]
)

# Raw input tables by their file names.
TABLES = {
    "sessions": SESSIONS,
    "leads": LEADS,
    "lead_updates": LEAD_UPDATES,
    "ya_ads": AD_SPEND,
    "vk_ads": AD_SPEND,
}

# Ad platform feeds and the label each gets when stacked.
AD_FEEDS = {"ya": "ya_ads", "vk": "vk_ads"}
