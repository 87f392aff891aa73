"""Campaign performance tables.

The report groups attribution rows joined to spend rows by (day, campaign
key, spend value). Because the join key is exactly the grouping key, every
attribution row of a (day, key) group meets the same spend rows, so the
report can be built from two small aggregates instead of the joined rows:

* measures per (day, key) from the attribution rows: distinct visitors,
  leads and won leads, and the revenue sum;
* spend rows per (day, key, spend value) with their multiplicity m.

Each spend value gives one report row with the group's distinct counts and
m x revenue; a group with no spend row gives one row with NULL spend. This
is the same result as grouping the joined rows, without materialising the
join, and the distinct counts are computed once instead of once per spend
row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcredit.functions.expressions import is_won, week_start

UTM = ["utm_source", "utm_medium", "utm_campaign"]


def campaign_measures(attribution: DataFrame, keys: list[str], won_revenue_only: bool = False) -> DataFrame:
    """Distinct visitors, leads, won leads and revenue per `keys` group.

    `attribution` has the columns of `last_paid_attribution`, optionally with
    a `weight` column (copies of one winning session folded into one row).
    """
    weight = F.col("weight") if "weight" in attribution.columns else F.lit(1)
    amount = F.col("amount") * weight
    if won_revenue_only:
        amount = F.when(is_won("status_id"), amount)
    return attribution.groupBy(*keys).agg(
        F.countDistinct("visitor_id").alias("visitors_count"),
        F.countDistinct("lead_id").alias("leads_count"),
        F.countDistinct(F.when(is_won("status_id"), F.col("lead_id"))).alias("purchases_count"),
        F.sum(amount).alias("revenue"),
    )


def spend_values(spend: DataFrame) -> DataFrame:
    """Spend rows folded to (campaign_date, UTM, spent, copies)."""
    return spend.groupBy("campaign_date", *UTM, "spent").agg(F.count(F.lit(1)).alias("copies"))


def join_spend(measures: DataFrame, spend: DataFrame) -> DataFrame:
    """One row per (visit_date, UTM, spend value), revenue repeated per matching spend row.

    NULL keys never match, and spend with no attributed row that day is
    dropped, as in an inner-to-spend left join of the attribution rows.
    """
    folded = spend_values(spend).withColumnRenamed("campaign_date", "visit_date")
    joined = measures.join(folded, ["visit_date"] + UTM, "left")
    return joined.select(
        "visit_date",
        *UTM,
        F.col("spent").alias("total_cost"),
        "visitors_count",
        "leads_count",
        "purchases_count",
        (F.col("revenue") * F.coalesce(F.col("copies"), F.lit(1))).alias("revenue"),
    )


def performance_order() -> list[Column]:
    return [
        F.col("revenue").desc_nulls_last(),
        F.col("visit_date").asc_nulls_last(),
        F.col("visitors_count").desc_nulls_last(),
        F.col("utm_source").asc_nulls_last(),
        F.col("utm_medium").asc_nulls_last(),
        F.col("utm_campaign").asc_nulls_last(),
    ]


def numeric_campaign_performance(attribution: DataFrame, spend: DataFrame, won_revenue_only: bool = False) -> DataFrame:
    """Unsorted performance rows with numeric total_cost (NULL when no spend)."""
    measures = campaign_measures(attribution, ["visit_date"] + UTM, won_revenue_only)
    return join_spend(measures, spend)


def as_report(numeric: DataFrame) -> DataFrame:
    """The campaign report's columns: total_cost as integer text, '' where there is none."""
    return numeric.select(
        "visit_date",
        *UTM,
        "visitors_count",
        F.coalesce(F.col("total_cost").cast("string"), F.lit("")).alias("total_cost"),
        "leads_count",
        "purchases_count",
        "revenue",
    )


def campaign_performance(attribution: DataFrame, campaign_spend: DataFrame, won_revenue_only: bool = False) -> DataFrame:
    """Flagship report over campaign-level spend, sorted as the campaign script sorts it."""
    return as_report(numeric_campaign_performance(attribution, campaign_spend, won_revenue_only)).orderBy(
        *performance_order()
    )


def dashboard_performance(attribution: DataFrame, content_spend: DataFrame) -> DataFrame:
    """The dashboard's campaign table: measures joined to creative-level spend.

    The join ignores the creative, so creatives with different spend each
    repeat the group's counts and revenue, and n creatives of equal spend
    multiply the revenue by n. Numeric total_cost.
    """
    return numeric_campaign_performance(attribution, content_spend).orderBy(*performance_order())


def top_campaigns(report: DataFrame, k: int = 15) -> DataFrame:
    """First k rows of the campaign report, in the export's column order."""
    order = performance_order() + [F.col("total_cost").asc_nulls_last()]
    return report.orderBy(*order).limit(k).select(
        "visit_date",
        "visitors_count",
        *UTM,
        "total_cost",
        "leads_count",
        "purchases_count",
        "revenue",
    )


def weekly_campaign_performance(attribution: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Measures per Monday-based week and campaign key, with that week's spend for the key."""
    measures = campaign_measures(
        attribution.withColumn("week_start", F.trunc(F.col("visit_date"), "week")), ["week_start"] + UTM
    )
    rows = None
    for feed in feeds.values():
        part = feed.select(week_start("campaign_date").alias("week_start"), *UTM, "daily_spent")
        rows = part if rows is None else rows.unionByName(part)
    weekly_spend = rows.groupBy("week_start", *UTM).agg(F.sum("daily_spent").alias("total_cost"))
    return measures.join(weekly_spend, ["week_start"] + UTM, "left").select(
        "week_start", *UTM, "visitors_count", "leads_count", "purchases_count", "revenue", "total_cost"
    )


def content_performance(attribution: DataFrame, content_spend: DataFrame) -> DataFrame:
    """Campaign report split by creative on both the click and the spend side.

    `attribution` carries the winning session's creative as utm_content (and
    optionally a `weight`). Spend is summed across feeds per (day, campaign
    key, creative), so each report row meets at most one spend row: creatives
    of one campaign neither share nor repeat each other's spend, and a key
    reported by both platforms shows their total. total_cost is NULL where
    no spend matches; NULL keys never match. Sorted as the campaign report,
    then by creative.
    """
    keys = ["visit_date", *UTM, "utm_content"]
    measures = campaign_measures(attribution, keys)
    key_spend = (
        content_spend.withColumnRenamed("campaign_date", "visit_date")
        .groupBy(*keys)
        .agg(F.sum("spent").alias("total_cost"))
    )
    report = measures.join(key_spend, keys, "left").select(
        *keys, "visitors_count", "leads_count", "purchases_count", "revenue", "total_cost"
    )
    return report.orderBy(*performance_order(), F.col("utm_content").asc_nulls_last())
