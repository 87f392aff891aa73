"""Which landing pages turn visitors into leads and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.functions.expressions import is_won, pct
from adcredit.operators.latest_visit import latest_visit_before


def landing_page_performance(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Visits, visitors, leads, purchases and revenue per page, with the leads per hundred visitors.

    A page is its address without query and fragment, so that tracking tails don't split it. A lead
    is credited to the page of its visitor's latest visit, paid or not, at or before the lead; of
    several pages at that instant to the first in code point order. Revenue counts every lead row,
    won or not. Visits without a visitor_id count for nothing, though their page has a row.
    """
    visits = sessions.select("visitor_id", "visit_date", F.regexp_extract("landing_page", "^[^?&#]*", 0).alias("page"))
    visited = (
        visits.groupBy("page", "visitor_id")
        .agg(F.count("visitor_id").alias("visits"))
        .groupBy("page")
        .agg(F.sum("visits").alias("visits"), F.count("visitor_id").alias("visitors_count"))
    )
    landed = latest_visit_before(visits, F.struct("page"), leads).select("visitor_id", "created_at", "visit.page")
    credited = (
        leads.join(landed, ["visitor_id", "created_at"])
        .groupBy("page", "lead_id")
        .agg(F.max(is_won().cast("int")).alias("won"), F.sum("amount").alias("amount"))
        .groupBy("page")
        .agg(
            F.count("lead_id").alias("leads_count"),
            F.count(F.when(F.col("won") == 1, F.col("lead_id"))).alias("purchases_count"),
            F.sum("amount").alias("revenue"),
        )
    )
    counts = ["visits", "visitors_count", "leads_count", "purchases_count"]
    return (
        visited.unionByName(credited, allowMissingColumns=True)
        .groupBy("page")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], F.sum("revenue").alias("revenue"))
        .withColumn("cr_visitor_to_lead", pct("leads_count", "visitors_count"))
    )
