"""The sequences of paid channels that lead to a first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.expressions import day, is_paid, is_won

BETWEEN_STEPS = " > "


def conversion_paths(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Buyers, revenue and mean days to the first sale for each path of channels, most buyers first.

    A buyer's path holds their paid visits up to the creation of their earliest won lead, each as
    source/medium; visits of one instant are ordered by source and medium, and equal steps in a row are
    one. Revenue sums all won leads of a buyer. Repeated rows count once.

    A path is put together from the texts of its hours, so no task sorts all visits of a busy visitor.
    """
    buyers = (
        leads.where(is_won() & F.col("visitor_id").isNotNull())
        .distinct()
        .groupBy("visitor_id")
        .agg(F.min("created_at").alias("first_sale"), F.sum("amount").alias("revenue"))
    )
    order = ["visit_date", F.asc_nulls_last("source"), "medium"]
    hour = Window.partitionBy("visitor_id", "day", "hour").orderBy(*order)
    steps = (
        sessions.where(is_paid())
        .select("visitor_id", "visit_date", "source", "medium")
        .distinct()
        .join(buyers.select("visitor_id", "first_sale"), "visitor_id")
        .where("visit_date <= first_sale")
        .withColumns({"day": day("visit_date"), "hour": F.hour("visit_date"), "step": F.concat(F.coalesce("source", F.lit("(none)")), F.lit("/"), "medium")})
        .withColumns({"before": F.lag("step").over(hour), "place": F.row_number().over(hour)})
        .where("before is null or before != step")
    )
    in_order = F.array_sort(F.collect_list(F.struct("place", "step")))["step"]
    hours = steps.groupBy("visitor_id", "day", "hour").agg(F.min("visit_date").alias("first_visit"), in_order.alias("steps"))
    last_before = F.lag(F.element_at("steps", -1)).over(Window.partitionBy("visitor_id").orderBy("day", "hour"))
    # An hour that begins with the step that ended the one before continues it.
    joined = hours.withColumn("steps", F.when(F.get("steps", F.lit(0)) == last_before, F.slice("steps", 2, F.size("steps"))).otherwise(F.col("steps")))
    parts = F.array_sort(F.collect_list(F.when(F.size("steps") > 0, F.struct("day", "hour", F.array_join("steps", BETWEEN_STEPS).alias("text")))))
    paths = joined.groupBy("visitor_id").agg(F.min("first_visit").alias("first_visit"), F.array_join(parts["text"], BETWEEN_STEPS).alias("path"))
    days = F.timestamp_diff("MICROSECOND", F.col("first_visit"), F.col("first_sale")) / F.lit(86_400_000_000)
    return (
        paths.join(buyers, "visitor_id")
        .groupBy("path")
        .agg(F.count("*").alias("buyers"), F.sum("revenue").alias("revenue"), F.avg(days).alias("mean_days"))
        .orderBy(F.desc("buyers"))
    )
