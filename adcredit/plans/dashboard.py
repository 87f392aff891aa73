"""Dashboard refresh: recompute and save every dashboard dataset in one run.

Datasets are written in dependency order. The ones that others are built
from (attribution rows, creative-level spend, the campaign table and a
rollup of the sessions by day, medium and visitor) are read back from their
written files before their consumers run, which cuts the lineage: a lost
executor later in the run recomputes from those files, not from the raw
tables. Attribution reuses the saved latest paid visits, and the eight
traffic and visit-count datasets all read the rollup, so the sessions, the
largest table, are scanned three times in the whole run (latest paid visits,
winning sessions, rollup) instead of once per dataset.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adcredit.operators import attribution, funnels, performance, spend, traffic, unit_costs
from adcredit.plans.inputs import Inputs
from adcredit.session import run_dir

# Folder, beside the datasets, of the sessions folded to day, medium and visitor.
VISIT_ROLLUP = "_visit_rollup"

# Dataset names in the order the dashboard lists them.
DATASETS = [
    "last_paid_visit",
    "last_paid_attribution",
    "content_day_spend",
    "dashboard_performance",
    "visitor_totals",
    "daily_visits",
    "daily_paid_channels",
    "weekly_paid_channels",
    "cost_per_visitor",
    "daily_cost_per_visitor",
    "cost_per_lead",
    "daily_cost_per_lead",
    "cost_per_purchase",
    "daily_cost_per_purchase",
    "roi_by_medium",
    "daily_roi",
    "campaign_unit_economics",
    "spend_by_campaign",
    "spend_by_content",
    "spend_by_medium",
    "visit_to_lead_rate",
    "lead_to_purchase_rate",
    "visit_to_purchase_rate",
    "campaign_conversion_rates",
    "attributed_funnel",
    "overall_funnel",
    "cumulative_leads",
    "cumulative_purchase_share",
    "daily_spend",
    "daily_traffic",
    "spend_traffic_correlation",
]


def refresh_dashboard(spark: SparkSession, tables_dir: str, output_dir: str) -> dict[str, str]:
    """Write every dataset under `output_dir`; return dataset name -> folder."""
    i = Inputs(spark, tables_dir)
    paths: dict[str, str] = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(output_dir, name)
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
        return spark.read.parquet(path)

    last_visits = save("last_paid_visit", attribution.last_paid_visit(i.sessions))
    # Every traffic series and visit count below reads this rollup, so the
    # sessions are scanned for traffic once; it is kept beside the datasets.
    rollup_path = os.path.join(output_dir, VISIT_ROLLUP)
    traffic.visit_rollup(i.sessions).write.mode("errorifexists").parquet(rollup_path)
    visits = spark.read.parquet(rollup_path)
    attributed = save("last_paid_attribution", attribution.last_paid_attribution(i.sessions, i.leads, last_visits))
    content = save("content_day_spend", i.content_spend)
    dash = save("dashboard_performance", performance.numeric_campaign_performance(attributed, content))

    steps: list[tuple[str, Callable[[], DataFrame]]] = [
        ("visitor_totals", lambda: traffic.visitor_totals(visits)),
        ("daily_visits", lambda: traffic.daily_visits(visits)),
        ("daily_paid_channels", lambda: traffic.paid_channels(visits, "day")),
        ("weekly_paid_channels", lambda: traffic.paid_channels(visits, "week")),
        ("cost_per_visitor", lambda: unit_costs.cost_per_visitor(dash)),
        ("daily_cost_per_visitor", lambda: unit_costs.daily_metric(dash, "cpu")),
        ("cost_per_lead", lambda: unit_costs.cost_per_lead(dash)),
        ("daily_cost_per_lead", lambda: unit_costs.daily_metric(dash, "cpl")),
        ("cost_per_purchase", lambda: unit_costs.cost_per_purchase(dash)),
        ("daily_cost_per_purchase", lambda: unit_costs.daily_metric(dash, "cppu")),
        ("roi_by_medium", lambda: unit_costs.roi_by_medium(dash)),
        ("daily_roi", lambda: unit_costs.daily_metric(dash, "roi")),
        ("campaign_unit_economics", lambda: unit_costs.campaign_unit_economics(dash)),
        ("spend_by_campaign", lambda: spend.spend_by_campaign(content)),
        ("spend_by_content", lambda: spend.spend_by_content(content)),
        ("spend_by_medium", lambda: spend.spend_by_medium(content)),
        ("visit_to_lead_rate", lambda: funnels.visit_to_lead_rate(visits, i.leads)),
        ("lead_to_purchase_rate", lambda: funnels.lead_to_purchase_rate(i.leads)),
        ("visit_to_purchase_rate", lambda: funnels.visit_to_purchase_rate(visits, i.leads)),
    ]
    for name, build in steps:
        save(name, build())

    conversion = save("campaign_conversion_rates", funnels.campaign_conversion_rates(attributed))
    save("attributed_funnel", funnels.attributed_funnel(conversion))
    save("overall_funnel", funnels.overall_funnel(visits, i.leads))
    cumulative = save("cumulative_leads", funnels.cumulative_leads(i.leads))
    save("cumulative_purchase_share", funnels.cumulative_purchase_share(cumulative))
    day_spend = save("daily_spend", spend.daily_spend(i.feeds))
    day_traffic = save("daily_traffic", traffic.daily_traffic(visits))
    save("spend_traffic_correlation", traffic.spend_traffic_correlation(day_spend, day_traffic))
    return paths


def dashboard_refresh(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Refresh all dashboard datasets; return one row per dataset with its folder and row count."""
    out = output_dir or run_dir(spark, "dashboard_refresh")
    paths = refresh_dashboard(spark, tables_dir, out)
    rows = [(name, paths[name], spark.read.parquet(paths[name]).count()) for name in DATASETS]
    return spark.createDataFrame(rows, "dataset string, path string, rows bigint")
