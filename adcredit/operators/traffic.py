"""Site traffic series and their relation to spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcredit.functions.expressions import ORGANIC_MEDIUM, day, is_paid, pearson, week_start


VISITS = "visits"


def visit_rollup(sessions: DataFrame) -> DataFrame:
    """Sessions folded to (visit_date, medium, visitor_id, visits).

    One row per day, medium and visitor (NULLs form groups) with the number
    of sessions it stands for. Every traffic operator here accepts this table
    in place of the raw sessions and gives the same result, so a run that
    needs many traffic series scans the sessions once. A visitor with a large
    share of all sessions folds to one row per day and medium, combined
    map-side.
    """
    return sessions.groupBy(day("visit_date").alias("visit_date"), "medium", "visitor_id").agg(
        F.count(F.lit(1)).alias(VISITS)
    )


def count_present(df: DataFrame, column: str) -> Column:
    """Number of visits whose `column` is not NULL, over raw sessions or a visit rollup."""
    if VISITS in df.columns:
        return F.coalesce(F.sum(F.when(F.col(column).isNotNull(), F.col(VISITS))), F.lit(0).cast("bigint"))
    return F.count(column)


def visitor_totals(sessions: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Two labelled rows: 'visitors' (visits with a visitor id) and 'unique visitors'.

    With `approximate`, the distinct count is a HyperLogLog++ estimate with
    relative standard deviation `rsd`, which needs no shuffle of the ids.
    """
    distinct = F.approx_count_distinct("visitor_id", rsd) if approximate else F.countDistinct("visitor_id")
    totals = sessions.agg(count_present(sessions, "visitor_id").alias("visitors"), distinct.alias("unique visitors"))
    return totals.unpivot([], ["visitors", "unique visitors"], "metric_name", "visit_cnt")


def daily_visits(sessions: DataFrame) -> DataFrame:
    """(visit_date, visit_count, unique_visitors_count) per calendar day of visit."""
    return sessions.groupBy(day("visit_date").alias("visit_date")).agg(
        count_present(sessions, "visitor_id").alias("visit_count"),
        F.countDistinct("visitor_id").alias("unique_visitors_count"),
    )


def approx_daily_unique_visitors(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily visits (exact) and distinct visitors (HyperLogLog++ estimate)."""
    return sessions.groupBy(day("visit_date").alias("visit_date")).agg(
        F.count("visitor_id").alias("visit_count"),
        F.approx_count_distinct("visitor_id", rsd).alias("approx_unique_visitors"),
    )


def paid_channels(sessions: DataFrame, period: str = "day") -> DataFrame:
    """Paid visits per day or Monday-based week and medium, busiest medium first within a period."""
    if period == "day":
        bucket, name = day("visit_date"), "visit_date"
    elif period == "week":
        bucket, name = week_start("visit_date"), "week_num"
    else:
        raise ValueError(f"period must be 'day' or 'week', not {period!r}")
    counts = (
        sessions.where(is_paid("medium"))
        .groupBy(bucket.alias(name), "medium")
        .agg(count_present(sessions, "medium").alias("cnt"))
    )
    return counts.orderBy(F.col(name).asc_nulls_last(), F.col("cnt").desc_nulls_last())


def daily_traffic_unsorted(sessions: DataFrame, medium: str | None = None) -> DataFrame:
    """(visit_date, visit_cnt): visits with a visitor id per day, optionally of one exact medium."""
    rows = sessions if medium is None else sessions.where(F.col("medium") == F.lit(medium))
    return rows.groupBy(day("visit_date").alias("visit_date")).agg(count_present(rows, "visitor_id").alias("visit_cnt"))


def daily_traffic(sessions: DataFrame) -> DataFrame:
    return daily_traffic_unsorted(sessions).orderBy(F.col("visit_date").asc_nulls_last())


def spend_traffic_correlation(day_spend: DataFrame, day_traffic: DataFrame) -> DataFrame:
    """Pearson correlation of daily spend with daily visits over days that have both.

    Both inputs hold one row per day, so the join is small whatever the
    size of the raw tables.
    """
    pairs = day_spend.join(day_traffic, day_spend["campaign_date"] == day_traffic["visit_date"], "left")
    return pairs.agg(pearson(F.col("spent"), F.col("visit_cnt")).alias("correlation"))


def organic_spend_correlation(day_spend: DataFrame, sessions: DataFrame) -> DataFrame:
    """As spend_traffic_correlation, against organic visits only."""
    organic = daily_traffic_unsorted(sessions, ORGANIC_MEDIUM).where(F.col("visit_cnt") > 0)
    return spend_traffic_correlation(day_spend, organic)


def new_and_returning_visitors(sessions: DataFrame) -> DataFrame:
    """Per day: distinct visitors, those on their first day in the visit log, and the rest.

    Columns: visit_date, visitors_count, new_visitors, returning_visitors;
    sorted by day. Visits without a visitor id are left out. Accepts raw
    sessions or a visit rollup. Built from two aggregates of the distinct
    (visitor, day) pairs, visitors per day and visitors per first day, joined
    on the day, so no visitor's rows are joined one by one and a busy visitor
    folds to one row per day before any shuffle.
    """
    pairs = (
        sessions.where(F.col("visitor_id").isNotNull())
        .select("visitor_id", day("visit_date").alias("visit_date"))
        .distinct()
    )
    per_day = pairs.groupBy("visit_date").agg(F.count(F.lit(1)).alias("visitors_count"))
    first_days = (
        pairs.groupBy("visitor_id")
        .agg(F.min("visit_date").alias("visit_date"))
        .groupBy("visit_date")
        .agg(F.count(F.lit(1)).alias("new_visitors"))
    )
    out = per_day.join(first_days, "visit_date", "left").select(
        "visit_date",
        "visitors_count",
        F.coalesce(F.col("new_visitors"), F.lit(0).cast("bigint")).alias("new_visitors"),
        (F.col("visitors_count") - F.coalesce(F.col("new_visitors"), F.lit(0).cast("bigint"))).alias(
            "returning_visitors"
        ),
    )
    return out.orderBy("visit_date")
