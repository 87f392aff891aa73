"""Unit costs and return on spend.

Every metric is a ratio of sums over the rows of a campaign table, never an
average of per-row ratios. Rows with no cost still add their counts and
revenue to the other sums, and a NULL sum stays NULL (spend with no revenue
has NULL return, not -100).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcredit.functions.expressions import pct, ratio

UTM = ["utm_source", "utm_medium", "utm_campaign"]


def _sums(cost_col: Column) -> list[Column]:
    return [
        F.sum(cost_col).alias("cost"),
        F.sum("visitors_count").alias("visitors"),
        F.sum("leads_count").alias("leads"),
        F.sum("purchases_count").alias("purchases"),
        F.sum("revenue").alias("rev"),
    ]


METRICS = {
    "cpu": lambda: ratio("cost", "visitors"),
    "cpl": lambda: ratio("cost", "leads"),
    "cppu": lambda: ratio("cost", "purchases"),
    "roi": lambda: pct(F.col("rev").cast("decimal(38,0)") - F.col("cost").cast("decimal(38,0)"), "cost"),
}


def unit_costs(table: DataFrame, keys: list[str], metrics: list[str], cost_col: Column | None = None) -> DataFrame:
    """Chosen metrics per `keys` group (one row overall when `keys` is empty).

    `cost_col` defaults to the numeric total_cost column.
    """
    cost = cost_col if cost_col is not None else F.col("total_cost")
    grouped = table.groupBy(*keys) if keys else table.groupBy()
    sums = grouped.agg(*_sums(cost))
    return sums.select(*keys, *[METRICS[m]().alias(m) for m in metrics])


def cost_per_visitor(perf: DataFrame) -> DataFrame:
    return unit_costs(perf, [], ["cpu"])


def cost_per_lead(perf: DataFrame) -> DataFrame:
    return unit_costs(perf, [], ["cpl"])


def cost_per_purchase(perf: DataFrame) -> DataFrame:
    return unit_costs(perf, [], ["cppu"])


def daily_metric(perf: DataFrame, metric: str) -> DataFrame:
    return unit_costs(perf, ["visit_date"], [metric]).orderBy(F.col("visit_date").asc_nulls_last())


def roi_by_medium(perf: DataFrame) -> DataFrame:
    sums = perf.groupBy("utm_medium").agg(*_sums(F.col("total_cost")))
    return sums.select(
        "utm_medium",
        F.col("rev").alias("total_revenue"),
        F.col("cost").alias("total_cost"),
        METRICS["roi"]().alias("roi"),
    ).orderBy(F.col("roi").desc_nulls_first())


def campaign_unit_economics(perf: DataFrame) -> DataFrame:
    out = unit_costs(perf, UTM, ["cpu", "cpl", "cppu", "roi"])
    return out.orderBy(*[F.col(m).asc_nulls_last() for m in ["cpu", "cpl", "cppu", "roi"]])


def report_unit_costs(report: DataFrame) -> DataFrame:
    """All four metrics from the campaign report, whose cost is text ('' meaning none)."""
    cost = F.when(F.col("total_cost") == "", F.lit(None)).otherwise(F.col("total_cost")).cast("bigint")
    return unit_costs(report, [], ["cpu", "cpl", "cppu", "roi"], cost_col=cost)
