"""Report jobs: each reads the raw tables from a folder and returns one report.

Every function takes (spark, tables_dir) and returns a lazy DataFrame; the
caller decides whether to show, save or count it. The assisted and position-based
reports first save the visits they need under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adcredit.operators import (
    approx,
    attribution,
    channel_chain,
    closing_reasons,
    cohorts,
    conversion_paths as paths,
    funnels,
    landing_pages,
    lead_changes,
    lead_timing,
    multi_touch,
    performance,
    restatements,
    spend,
    summary,
    traffic,
    unit_costs,
)
from adcredit.plans.inputs import Inputs

# ---- attribution -----------------------------------------------------------


def last_paid_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's latest paid visit time over the whole visit history."""
    return attribution.last_paid_visit(Inputs(spark, tables_dir).sessions)


def last_paid_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads credited to the session(s) at each visitor's latest paid visit."""
    return Inputs(spark, tables_dir).attribution


def last_paid_click_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor-level last-paid-click report, sorted by deal amount."""
    i = Inputs(spark, tables_dir)
    return attribution.last_paid_click_report(i.sessions, i.leads)


def single_winner_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribution with one winning session per visitor."""
    i = Inputs(spark, tables_dir)
    return attribution.single_winner_attribution(i.sessions, i.leads)


def lead_asof_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead credited to the latest paid visit at or before it within 30 days."""
    i = Inputs(spark, tables_dir)
    return attribution.lead_asof_attribution(i.sessions, i.leads)


def unattributed_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads missing from the last-paid-click reports, each with the reason."""
    i = Inputs(spark, tables_dir)
    return attribution.unattributed_leads(i.sessions, i.leads)


def data_driven_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales credited to channels by how many would be lost without each."""
    i = Inputs(spark, tables_dir)
    return channel_chain.data_driven_attribution(i.sessions, i.leads)


def first_paid_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads credited to the session(s) at each visitor's earliest paid visit."""
    i = Inputs(spark, tables_dir)
    return attribution.first_paid_attribution(i.sessions, i.leads)


def lead_time_to_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median days from the credited click to the lead and from the lead to the sale, per campaign key."""
    i = Inputs(spark, tables_dir)
    return lead_timing.lead_time_to_close(i.weighted_attribution, i.lead_updates)


def attribution_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors, leads, purchases and revenue per campaign key under first and last touch."""
    i = Inputs(spark, tables_dir)
    return funnels.attribution_model_comparison(
        attribution.first_paid_attribution(i.sessions, i.leads), i.weighted_attribution
    )


def linear_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead's credit split evenly over its visitor's paid visits in the 30 days before it."""
    i = Inputs(spark, tables_dir)
    return multi_touch.linear_attribution(i.sessions, i.leads)


def linear_campaign_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear multi-touch credit per campaign key: shares of leads, won leads and won revenue."""
    i = Inputs(spark, tables_dir)
    return multi_touch.linear_campaign_credit(multi_touch.linear_attribution(i.sessions, i.leads))


def time_decay_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead's credit split over its paid visits of the last 30 days, halving per week of age."""
    i = Inputs(spark, tables_dir)
    return multi_touch.time_decay_attribution(i.sessions, i.leads)


def path_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads, won leads and revenue by the number of paid visits in the 30 days before each lead."""
    i = Inputs(spark, tables_dir)
    return multi_touch.path_length_distribution(i.sessions, i.leads)


def assisted_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign key, leads closed as the last paid touch against leads only assisted in the 30 days before."""
    i = Inputs(spark, tables_dir)
    return multi_touch.assisted_conversions(i.sessions, i.leads)


def position_based_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead's credit: 40% to its first paid touch of the 30 days before it, 40% to the last, 20% between."""
    i = Inputs(spark, tables_dir)
    return multi_touch.position_based_attribution(i.sessions, i.leads)


def position_based_campaign_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position-based credit per campaign key: shares of leads, won leads and won revenue."""
    i = Inputs(spark, tables_dir)
    return multi_touch.position_based_campaign_credit(multi_touch.position_based_attribution(i.sessions, i.leads))


def time_decay_campaign_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-decay credit per campaign key: shares of leads, won leads and won revenue."""
    i = Inputs(spark, tables_dir)
    return multi_touch.time_decay_campaign_credit(multi_touch.time_decay_attribution(i.sessions, i.leads))


# ---- spend -----------------------------------------------------------------


def campaign_day_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).campaign_spend


def content_day_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).content_spend


def spend_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.spend_by_campaign(Inputs(spark, tables_dir).content_spend)


def spend_by_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.spend_by_content(Inputs(spark, tables_dir).content_spend)


def spend_by_medium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.spend_by_medium(Inputs(spark, tables_dir).content_spend)


def daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.daily_spend(Inputs(spark, tables_dir).feeds)


def feed_overlap_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.feed_overlap_keys(Inputs(spark, tables_dir).feeds)


# ---- campaign performance --------------------------------------------------


def campaign_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: per click day, campaign key and spend value, visitors, leads, purchases, revenue, cost."""
    i = Inputs(spark, tables_dir)
    return performance.campaign_performance(i.weighted_attribution, i.campaign_spend)


def merged_campaign_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """campaign_performance over the CRM's current leads: the change feed is applied first.

    Statuses, amounts and closing reasons take their latest changed values,
    deleted leads drop out, and lead ids whose base rows disagree are left to
    the merge's set-apart output, so revenue and purchases reflect the CRM as
    it stands rather than the lead export's snapshot.
    """
    i = Inputs(spark, tables_dir)
    current = lead_changes.merge_lead_changes(i.leads, i.lead_updates).merged
    weighted = attribution.weighted_attribution(i.sessions, current)
    return performance.campaign_performance(weighted, i.campaign_spend)


def campaign_performance_by_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The campaign report split by creative, each creative with its own spend."""
    i = Inputs(spark, tables_dir)
    return performance.content_performance(
        attribution.weighted_attribution(i.sessions, i.leads, with_content=True), i.content_spend
    )


def won_revenue_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """campaign_performance with revenue from won leads only."""
    i = Inputs(spark, tables_dir)
    return performance.campaign_performance(i.weighted_attribution, i.campaign_spend, won_revenue_only=True)


def dashboard_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return performance.dashboard_performance(i.weighted_attribution, i.content_spend)


def weekly_campaign_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return performance.weekly_campaign_performance(i.weighted_attribution, i.feeds)


def unattributed_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return summary.unattributed_spend(i.campaign_spend, i.weighted_attribution)


def spend_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return summary.spend_reconciliation(spend.daily_spend_unsorted(i.feeds), i.campaign_report)


def daily_marketing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return summary.daily_marketing_summary(i.sessions, i.leads, i.feeds)


# ---- unit costs ------------------------------------------------------------


def cost_per_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_costs.cost_per_visitor(Inputs(spark, tables_dir).dashboard_table)


def cost_per_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_costs.cost_per_lead(Inputs(spark, tables_dir).dashboard_table)


def cost_per_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_costs.cost_per_purchase(Inputs(spark, tables_dir).dashboard_table)


def daily_cost_per_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_costs.daily_metric(Inputs(spark, tables_dir).dashboard_table, "cpu")


def daily_cost_per_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_costs.daily_metric(Inputs(spark, tables_dir).dashboard_table, "cpl")


def daily_cost_per_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_costs.daily_metric(Inputs(spark, tables_dir).dashboard_table, "cppu")


def daily_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_costs.daily_metric(Inputs(spark, tables_dir).dashboard_table, "roi")


def roi_by_medium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_costs.roi_by_medium(Inputs(spark, tables_dir).dashboard_table)


def campaign_unit_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_costs.campaign_unit_economics(Inputs(spark, tables_dir).dashboard_table)


def report_unit_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_costs.report_unit_costs(Inputs(spark, tables_dir).campaign_report)


# ---- traffic ---------------------------------------------------------------


def visitor_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.visitor_totals(Inputs(spark, tables_dir).sessions)


def approx_visitor_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.visitor_totals(Inputs(spark, tables_dir).sessions, approximate=True)


def daily_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.daily_visits(Inputs(spark, tables_dir).sessions)


def new_and_returning_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors per day split into first-day and returning visitors."""
    return traffic.new_and_returning_visitors(Inputs(spark, tables_dir).sessions)


def approx_daily_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_daily_unique_visitors(Inputs(spark, tables_dir).sessions)


def daily_paid_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.paid_channels(Inputs(spark, tables_dir).sessions, "day")


def weekly_paid_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.paid_channels(Inputs(spark, tables_dir).sessions, "week")


def daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.daily_traffic(Inputs(spark, tables_dir).sessions)


def spend_traffic_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return traffic.spend_traffic_correlation(
        spend.daily_spend_unsorted(i.feeds), traffic.daily_traffic_unsorted(i.sessions)
    )


def organic_spend_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return traffic.organic_spend_correlation(spend.daily_spend_unsorted(i.feeds), i.sessions)


# ---- funnels ---------------------------------------------------------------


def visit_to_lead_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return funnels.visit_to_lead_rate(i.sessions, i.leads)


def lead_to_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnels.lead_to_purchase_rate(Inputs(spark, tables_dir).leads)


def visit_to_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return funnels.visit_to_purchase_rate(i.sessions, i.leads)


def campaign_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnels.campaign_conversion_rates(Inputs(spark, tables_dir).weighted_attribution)


def attributed_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnels.attributed_funnel(
        funnels.campaign_conversion_rates_unsorted(Inputs(spark, tables_dir).weighted_attribution)
    )


def overall_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return funnels.overall_funnel(i.sessions, i.leads)


def cumulative_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnels.cumulative_leads(Inputs(spark, tables_dir).leads)


def cumulative_purchase_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnels.cumulative_purchase_share(funnels.cumulative_leads(Inputs(spark, tables_dir).leads))


def purchase_share_threshold_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    share = funnels.cumulative_purchase_share(funnels.cumulative_leads(Inputs(spark, tables_dir).leads))
    return funnels.purchase_share_threshold_day(share, 90)


def visitor_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohorts of new visitors: who returns, and the leads and revenue they bring."""
    i = Inputs(spark, tables_dir)
    return cohorts.visitor_cohorts(i.sessions, i.leads)


def campaign_closing_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each campaign's leads close."""
    i = Inputs(spark, tables_dir)
    return closing_reasons.campaign_closing_reasons(i.sessions, i.leads)


def conversion_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequences of paid channels that lead to a first purchase, and what they bring."""
    i = Inputs(spark, tables_dir)
    return paths.conversion_paths(i.sessions, i.leads)


def landing_page_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, leads and sales per landing page."""
    i = Inputs(spark, tables_dir)
    return landing_pages.landing_page_performance(i.sessions, i.leads)


def report_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each campaign's figures changed after their click day."""
    i = Inputs(spark, tables_dir)
    return restatements.report_restatements(i.sessions, i.leads)


# ---- sketches --------------------------------------------------------------


def approx_campaign_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_campaign_visitors(Inputs(spark, tables_dir).weighted_attribution)


def deal_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.deal_amount_quantiles(Inputs(spark, tables_dir).attribution)
