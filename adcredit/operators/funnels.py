"""Conversion rates, funnels and cumulative lead curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.expressions import day, is_won, pct
from adcredit.functions.frames import side_by_side
from adcredit.operators.performance import UTM, campaign_measures
from adcredit.operators.traffic import count_present


def _lead_counts(leads: DataFrame) -> DataFrame:
    return leads.agg(
        F.count("lead_id").alias("leads"),
        F.count(F.when(is_won("status_id"), F.col("lead_id"))).alias("purchases"),
    )


def _visit_count(sessions: DataFrame) -> DataFrame:
    """Visits with a visitor id, over raw sessions or a visit rollup."""
    return sessions.agg(count_present(sessions, "visitor_id").alias("visits"))


def visit_to_lead_rate(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """All leads as a percentage of all visits; two one-row aggregates side by side."""
    both = side_by_side(_lead_counts(leads), _visit_count(sessions))
    return both.select(pct("leads", "visits").alias("lead_cr"))


def lead_to_purchase_rate(leads: DataFrame) -> DataFrame:
    return _lead_counts(leads).select(pct("purchases", "leads").alias("purchase_cr"))


def visit_to_purchase_rate(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    both = side_by_side(_lead_counts(leads), _visit_count(sessions))
    return both.select(pct("purchases", "visits").alias("visit_purchase_cr"))


def campaign_conversion_rates_unsorted(attribution: DataFrame) -> DataFrame:
    m = campaign_measures(attribution, UTM)
    return m.select(
        *UTM,
        "visitors_count",
        "leads_count",
        "purchases_count",
        pct("leads_count", "visitors_count").alias("cr_click_to_lead"),
        pct("purchases_count", "leads_count").alias("cr_lead_to_purchase"),
        pct("purchases_count", "visitors_count").alias("cr_click_to_purchase"),
    )


def campaign_conversion_rates(attribution: DataFrame) -> DataFrame:
    return campaign_conversion_rates_unsorted(attribution).orderBy(F.col("cr_click_to_lead").desc_nulls_first())


def attributed_funnel(conversion: DataFrame) -> DataFrame:
    """Sums of per-key distinct counts as rows 'Visitors', 'Leads', 'Paid Users'."""
    sums = conversion.agg(
        F.sum("visitors_count").alias("Visitors"),
        F.sum("leads_count").alias("Leads"),
        F.sum("purchases_count").alias("Paid Users"),
    )
    return sums.unpivot([], ["Visitors", "Leads", "Paid Users"], "metric_name", "cnt")


def overall_funnel(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Plain counts as rows 'visitors' (visits), 'leads' and 'paid_users' (won leads)."""
    both = side_by_side(_visit_count(sessions), _lead_counts(leads))
    return both.select(
        F.col("visits").alias("visitors"), F.col("leads"), F.col("purchases").alias("paid_users")
    ).unpivot([], ["visitors", "leads", "paid_users"], "metric_name", "visit_cnt")


def cumulative_leads(leads: DataFrame) -> DataFrame:
    """Leads and won leads per creation day, with running totals.

    The running sums are a window over the daily totals, one row per day, so
    the single window partition stays small however many leads there are.
    A NULL day sorts after every date.
    """
    daily = leads.groupBy(day("created_at").alias("lead_date")).agg(
        F.count("lead_id").alias("leads"),
        F.count(F.when(is_won("status_id"), F.col("lead_id"))).alias("purchases"),
    )
    w = Window.orderBy(F.col("lead_date").asc_nulls_last()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "lead_date",
        "leads",
        "purchases",
        F.sum("leads").over(w).alias("cum_lead"),
        F.sum("purchases").over(w).alias("cum_purchase"),
    )


def cumulative_purchase_share(cumulative: DataFrame) -> DataFrame:
    """Running won leads as a percentage of all won leads, per lead day."""
    total = F.sum("purchases").over(Window.partitionBy())
    return cumulative.select(
        "lead_date",
        "cum_lead",
        "cum_purchase",
        pct(F.col("cum_purchase"), total).alias("purchase_percent"),
    )


def purchase_share_threshold_day(share: DataFrame, percent: float = 90) -> DataFrame:
    """First lead day by which the running share of won leads reaches `percent`."""
    reached = share.where(F.col("purchase_percent") >= F.lit(percent))
    return reached.orderBy(F.col("lead_date").asc_nulls_last()).limit(1).select(
        "lead_date", "cum_purchase", "purchase_percent"
    )


def attribution_model_comparison(first_touch: DataFrame, last_touch: DataFrame) -> DataFrame:
    """Per campaign key: visitors, leads, purchases and revenue credited by first and by last touch.

    Both inputs have the columns of attribution rows (optionally with a
    `weight`); each is reduced to one row per campaign key before the two
    meet, so the join is between two tables bounded by the number of keys.
    Keys match NULL-safely, so a key with a NULL part is one row. A key
    credited under one model only shows 0 counts and NULL revenue for the
    other. Sorted by campaign key, NULLs last.
    """
    measures = ["visitors_count", "leads_count", "purchases_count", "revenue"]

    def side(rows: DataFrame, prefix: str) -> DataFrame:
        m = campaign_measures(rows, UTM)
        return m.select(*[F.col(c).alias(f"{prefix}_{c}") for c in UTM], *[F.col(c).alias(f"{prefix}_{c}") for c in measures])

    first, last = side(first_touch, "first"), side(last_touch, "last")
    on = [first[f"first_{k}"].eqNullSafe(last[f"last_{k}"]) for k in UTM]
    joined = first.join(last, on, "full")
    counts = [c for c in measures if c != "revenue"]
    out = joined.select(
        *[F.coalesce(F.col(f"first_{k}"), F.col(f"last_{k}")).alias(k) for k in UTM],
        *[F.coalesce(F.col(f"first_{c}"), F.lit(0)).alias(f"first_touch_{c}") for c in counts],
        F.col("first_revenue").alias("first_touch_revenue"),
        *[F.coalesce(F.col(f"last_{c}"), F.lit(0)).alias(f"last_touch_{c}") for c in counts],
        F.col("last_revenue").alias("last_touch_revenue"),
    )
    return out.orderBy(*[F.col(k).asc_nulls_last() for k in UTM])
