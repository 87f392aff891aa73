"""What weekly cohorts of new visitors do later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.functions.expressions import is_won, week_start


def visitor_cohorts(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Returning visitors, leads, purchases and revenue of each cohort in each later week.

    A cohort holds the visitors whose first visit, paid or not, fell into its week (weeks start on Monday).
    `week_number` counts whole weeks since then. Only leads created at or after their
    visitor's first visit count. Weeks in which a cohort did nothing have no row.

    Visits are folded to one row per visitor and week first, so a visitor with very many costs
    one partial row per task.
    """
    weeks = (
        sessions.where("visitor_id is not null")
        .groupBy("visitor_id", week_start("visit_date").alias("week"))
        .agg(F.min("visit_date").alias("first_visit"))
    )
    firsts = weeks.groupBy("visitor_id").agg(F.min("first_visit").alias("first_visit")).withColumn("cohort_week", week_start("first_visit"))
    active = weeks.select("visitor_id", "week").join(firsts, "visitor_id").groupBy("cohort_week", "week").agg(F.count("*").alias("active_visitors"))
    own_leads = leads.join(firsts, "visitor_id").where("created_at >= first_visit")
    lead_measures = (
        own_leads.groupBy("cohort_week", week_start("created_at").alias("week"), "lead_id")
        .agg(F.max(is_won().cast("int")).alias("won"), F.sum("amount").alias("amount"))
        .groupBy("cohort_week", "week")
        .agg(
            F.count("lead_id").alias("leads_count"),
            F.count(F.when((F.col("won") == 1) & F.col("lead_id").isNotNull(), 1)).alias("purchases_count"),
            F.sum("amount").alias("revenue"),
        )
    )
    counts = ["active_visitors", "leads_count", "purchases_count"]
    sizes = firsts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    return (
        active.unionByName(lead_measures, allowMissingColumns=True)
        .groupBy("cohort_week", "week")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], F.sum("revenue").alias("revenue"))
        .join(sizes, "cohort_week")
        .select("cohort_week", F.expr("cast(datediff(week, cohort_week) div 7 as bigint)").alias("week_number"), "cohort_size", *counts, "revenue")
        .orderBy("cohort_week", "week_number")
    )
