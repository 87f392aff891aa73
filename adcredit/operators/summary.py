"""Day-level overviews that line up traffic, leads and spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.functions.expressions import day, is_paid, is_won
from adcredit.operators.performance import UTM


def daily_marketing_summary(sessions: DataFrame, leads: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per day seen in any input: visits, distinct visitors, paid visits, spend, leads, won leads.

    Each input is first reduced to one row per day; only those small daily
    tables are stacked and combined.
    """
    visits = sessions.groupBy(day("visit_date").alias("day")).agg(
        F.count("visitor_id").alias("visits"),
        F.countDistinct("visitor_id").alias("unique_visitors"),
        F.count(F.when(is_paid("medium"), F.lit(1))).alias("paid_visits"),
    )
    lead_days = leads.groupBy(day("created_at").alias("day")).agg(
        F.count("lead_id").alias("leads"),
        F.count(F.when(is_won("status_id"), F.col("lead_id"))).alias("purchases"),
    )
    spend_rows = None
    for f in feeds.values():
        part = f.select(day("campaign_date").alias("day"), "daily_spent")
        spend_rows = part if spend_rows is None else spend_rows.unionByName(part)
    spend = spend_rows.groupBy("day").agg(F.sum("daily_spent").alias("spend"))

    stacked = (
        visits.unionByName(lead_days, allowMissingColumns=True)
        .unionByName(spend, allowMissingColumns=True)
        .where(F.col("day").isNotNull())
    )
    combined = stacked.groupBy("day").agg(
        *[F.max(c).alias(c) for c in ["visits", "unique_visitors", "paid_visits", "spend", "leads", "purchases"]]
    )
    zero = F.lit(0).cast("bigint")
    return combined.select(
        "day",
        F.coalesce("visits", zero).alias("visits"),
        F.coalesce("unique_visitors", zero).alias("unique_visitors"),
        F.coalesce("paid_visits", zero).alias("paid_visits"),
        F.col("spend"),
        F.coalesce("leads", zero).alias("leads"),
        F.coalesce("purchases", zero).alias("purchases"),
    ).orderBy("day")


def spend_reconciliation(day_spend: DataFrame, report: DataFrame) -> DataFrame:
    """Per day, raw spend against the cost the campaign report shows."""
    cost = F.when(F.col("total_cost") == "", F.lit(None)).otherwise(F.col("total_cost")).cast("bigint")
    reported = report.groupBy(F.col("visit_date").alias("day")).agg(F.sum(cost).alias("reported_cost"))
    raw = day_spend.where(F.col("campaign_date").isNotNull()).select(
        F.col("campaign_date").alias("day"), F.col("spent").alias("raw_spend")
    )
    joined = raw.join(reported, "day", "left")
    return joined.select("day", "raw_spend", "reported_cost", (F.col("raw_spend") - F.col("reported_cost")).alias("gap"))


def unattributed_spend(campaign_spend: DataFrame, attribution: DataFrame) -> DataFrame:
    """Spend rows with no attributed click on the same day and campaign key.

    The attribution side is reduced to its distinct (day, key) pairs, so the
    anti-join reads a small table. Rows with a NULL key part never match and
    are kept.
    """
    clicked = attribution.select(F.col("visit_date").alias("campaign_date"), *UTM).distinct()
    return campaign_spend.join(clicked, ["campaign_date"] + UTM, "left_anti")
