"""The visit that came last before a given moment of the same visitor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.expressions import day


def latest_visit_before(visits: DataFrame, visit: Column, moments: DataFrame) -> DataFrame:
    """visitor_id, created_at, click_time and `visit` for each distinct (visitor_id, created_at) of `moments`.

    `visit` is a struct of columns of `visits`, never null as a whole; among several visits of one
    instant its smallest value counts. Moments without an earlier or simultaneous visit are absent.

    Visits and moments are first folded to one row per visitor and instant. Windows then run over a
    visitor's instants of one hour, and over one row for each of their hours, so that a visitor with a
    large share of all visits is spread over many tasks.
    """
    seen = visits.where("visitor_id is not null").select("visitor_id", F.col("visit_date").alias("at"), visit.alias("visit"), F.lit(False).alias("asked"))
    asked = moments.where("visitor_id is not null").select("visitor_id", F.col("created_at").alias("at"), F.lit(True).alias("asked"))
    hour = {"day": day("at"), "hour": F.hour("at")}
    found = F.when(F.col("visit").isNotNull(), F.struct(F.col("at").alias("click_time"), "visit"))
    instants = (
        seen.unionByName(asked, allowMissingColumns=True)
        .groupBy("visitor_id", "at")
        .agg(F.min("visit").alias("visit"), F.max("asked").alias("asked"))
        .select("visitor_id", "at", "asked", found.alias("found"))
        .withColumns(hour)
    )
    within = Window.partitionBy("visitor_id", "day", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    own = instants.withColumn("own", F.last("found", ignorenulls=True).over(within)).where("asked")
    hours = instants.groupBy("visitor_id", "day", "hour").agg(F.max("found").alias("found"))
    before = Window.partitionBy("visitor_id").orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.select("visitor_id", "day", "hour", F.last("found", ignorenulls=True).over(before).alias("earlier"))
    latest = own.join(earlier, ["visitor_id", "day", "hour"]).withColumn("latest", F.coalesce("own", "earlier"))
    return latest.where("latest is not null").select("visitor_id", F.col("at").alias("created_at"), "latest.click_time", "latest.visit")
