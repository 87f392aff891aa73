"""How long leads take: from the credited click to the request, and from the request to the sale.

Days are calendar-day differences. Medians are exact: Spark's percentile
aggregate keeps one counter per distinct value, and whole days take a few
dozen values per group, so even a campaign with a large share of all leads
keeps a small buffer and combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.functions.expressions import day, is_won
from adcredit.operators.lead_changes import normalized_op

UTM = ["utm_source", "utm_medium", "utm_campaign"]


def close_times(lead_updates: DataFrame) -> DataFrame:
    """(lead_id, closed_at): the earliest change that sets a lead's status to purchased.

    Only 'update' changes count (op compared trimmed and in lower case);
    exact copies of a change fold away in the minimum.
    """
    won_changes = lead_updates.where((normalized_op() == "update") & is_won("status_id"))
    return won_changes.groupBy("lead_id").agg(F.min("changed_at").alias("closed_at"))


def lead_time_to_close(attribution: DataFrame, lead_updates: DataFrame) -> DataFrame:
    """Per campaign key of the credited click: lead counts and median days to lead and to sale.

    `attribution` has the columns of `last_paid_attribution` (a `weight`
    column is ignored). A credited lead counts once per campaign key however
    many tied sessions or repeated rows credit it; it is won when any of its
    rows has the purchased status. Columns: utm_source, utm_medium,
    utm_campaign, leads_count, median_days_to_lead (click day to creation
    day), purchases_count, timed_purchases_count (won leads whose sale the
    change feed dates), median_days_to_close (creation day to the first
    purchased change). Sorted by campaign key, NULLs last.

    The close times join on lead_id before the per-lead fold, so the fold
    reuses the join's partitioning and needs no shuffle of its own.
    """
    credited = attribution.where(F.col("lead_id").isNotNull()).select(
        *UTM,
        "lead_id",
        F.datediff(day("created_at"), F.col("visit_date")).alias("days_to_lead"),
        day("created_at").alias("lead_day"),
        is_won("status_id").alias("won"),
    )
    per_lead = (
        credited.join(close_times(lead_updates), "lead_id", "left")
        .groupBy("lead_id", *UTM, "days_to_lead", "lead_day")
        .agg(F.max("won").alias("won"), F.min("closed_at").alias("closed_at"))
    )
    days_to_close = F.when(F.col("won"), F.datediff(day("closed_at"), F.col("lead_day")))
    out = per_lead.groupBy(*UTM).agg(
        F.countDistinct("lead_id").alias("leads_count"),
        F.median("days_to_lead").alias("median_days_to_lead"),
        F.countDistinct(F.when(F.col("won"), F.col("lead_id"))).alias("purchases_count"),
        F.countDistinct(F.when(days_to_close.isNotNull(), F.col("lead_id"))).alias("timed_purchases_count"),
        F.median(days_to_close).alias("median_days_to_close"),
    )
    return out.orderBy(*[F.col(c).asc_nulls_last() for c in UTM])
