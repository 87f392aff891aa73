"""Advertising spend rollups.

Each platform feed is summed on its own and the sums are stacked, so a day
and campaign key reported by both platforms yields two spend rows, as the
campaign report expects. Spend aggregates combine map-side before their
shuffle, and their output is bounded by days x campaign keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.functions.expressions import day

UTM = ["utm_source", "utm_medium", "utm_campaign"]


def _feed_day_spend(feed: DataFrame, keys: list[str]) -> DataFrame:
    return (
        feed.groupBy(day("campaign_date").alias("campaign_date"), *keys)
        .agg(F.sum("daily_spent").alias("spent"))
    )


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def campaign_day_spend(feeds: dict[str, DataFrame]) -> DataFrame:
    """(campaign_date, UTM, spent): per feed, sum by day and campaign key; feeds stacked."""
    return _stack([_feed_day_spend(f, UTM) for f in feeds.values()])


def content_day_spend(feeds: dict[str, DataFrame]) -> DataFrame:
    """(campaign_date, UTM, utm_content, spent): as campaign_day_spend, split by creative."""
    return _stack([_feed_day_spend(f, UTM + ["utm_content"]) for f in feeds.values()])


def spend_by(content_spend: DataFrame, key: str, cost_name: str) -> DataFrame:
    """Total of `spent` per value of one key column; NULL keys form a group."""
    return content_spend.groupBy(key).agg(F.sum("spent").alias(cost_name))


def spend_by_campaign(content_spend: DataFrame) -> DataFrame:
    out = spend_by(content_spend, "utm_campaign", "utm_campaign_cost")
    return out.orderBy(F.col("utm_campaign_cost").desc_nulls_first())


def spend_by_content(content_spend: DataFrame) -> DataFrame:
    return spend_by(content_spend, "utm_content", "utm_content_cost")


def spend_by_medium(content_spend: DataFrame) -> DataFrame:
    out = spend_by(content_spend, "utm_medium", "utm_medium_cost")
    return out.orderBy(F.col("utm_medium_cost").desc_nulls_first())


def daily_spend_unsorted(feeds: dict[str, DataFrame]) -> DataFrame:
    """(campaign_date, spent): all feeds' raw rows summed per day.

    Summing raw rows directly is the same as summing the per-feed creative
    sums, and lets every row combine map-side.
    """
    rows = _stack([f.select(day("campaign_date").alias("campaign_date"), "daily_spent") for f in feeds.values()])
    return rows.groupBy("campaign_date").agg(F.sum("daily_spent").alias("spent"))


def daily_spend(feeds: dict[str, DataFrame]) -> DataFrame:
    return daily_spend_unsorted(feeds).orderBy(F.col("campaign_date").asc_nulls_last())


def feed_overlap_keys(feeds: dict[str, DataFrame], left: str = "ya", right: str = "vk") -> DataFrame:
    """Day and campaign keys reported by both feeds, with each feed's spend.

    Keys with any NULL part are left out.
    """
    def keyed(df: DataFrame, name: str) -> DataFrame:
        known = df.where(F.col("campaign_date").isNotNull() & F.col("utm_source").isNotNull()
                         & F.col("utm_medium").isNotNull() & F.col("utm_campaign").isNotNull())
        return _feed_day_spend(known, UTM).withColumnRenamed("spent", name)

    return keyed(feeds[left], f"{left}_spent").join(keyed(feeds[right], f"{right}_spent"), ["campaign_date"] + UTM, "inner")
