"""Sketch-based variants of the counting reports, for very large inputs.

HyperLogLog++ distinct counts and percentile sketches are mergeable
aggregation buffers: each task keeps a fixed-size sketch per group and only
the sketches are shuffled, where exact distinct counts must shuffle every
distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.functions.expressions import is_won
from adcredit.operators.performance import UTM

# Relative standard deviation of the per-campaign distinct-count sketches.
# At 2% a 5% error is 2.5 standard deviations away (about 99% of groups fall
# inside it). Each task keeps one sketch per campaign key and aggregate, so
# the sketch size is paid once per group per task: 2% needs a quarter of the
# registers that 1% needs.
DEFAULT_RSD = 0.02

# Accuracy of the percentile sketch: rank error is at most 1/accuracy of the
# group's row count.
DEFAULT_PERCENTILE_ACCURACY = 1000


def approx_campaign_visitors(attribution: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct visitors, leads and won leads per campaign key."""
    return attribution.groupBy(*UTM).agg(
        F.approx_count_distinct("visitor_id", rsd).alias("visitors_count"),
        F.approx_count_distinct("lead_id", rsd).alias("leads_count"),
        F.approx_count_distinct(F.when(is_won("status_id"), F.col("lead_id")), rsd).alias("purchases_count"),
    )


def deal_amount_quantiles(attribution: DataFrame, accuracy: int = DEFAULT_PERCENTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 90th percentile of won deal amounts per campaign."""
    won = attribution.where(is_won("status_id") & F.col("amount").isNotNull())
    return won.groupBy("utm_campaign").agg(
        F.count(F.lit(1)).alias("deals"),
        F.percentile_approx("amount", 0.5, accuracy).alias("p50"),
        F.percentile_approx("amount", 0.9, accuracy).alias("p90"),
    )
