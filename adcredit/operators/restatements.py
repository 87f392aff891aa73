"""How campaign figures change after their click day, as late visits and new leads arrive.

Nothing is recomputed per day. Each visitor's latest paid visit, as known on a day, only
moves forward; so every credited row holds from one day until another. Where it
starts and ends it adds to and takes from its group's figures, whose running totals are
the figures as of each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.expressions import day, is_paid, is_won
from adcredit.operators.performance import UTM

GROUP = ["visit_date", *UTM]
COUNTS = ["visitors_count", "leads_count", "purchases_count"]


def _winning_times(sessions: DataFrame) -> DataFrame:
    """visitor_id, visit_ts: a latest paid visit as known from the day `since` until the day `until` (null: still)."""
    visitor = Window.partitionBy("visitor_id").orderBy("since")
    loaded = sessions.where(is_paid()).groupBy("visitor_id", day("loaded_at").alias("since")).agg(F.max("visit_date").alias("visit_ts"))
    latest_before = F.max("visit_ts").over(visitor.rowsBetween(Window.unboundedPreceding, -1))
    moved = loaded.withColumn("before", latest_before).where("before is null or visit_ts > before").drop("before")
    return moved.withColumn("until", F.lead("since").over(visitor))


def _changes(rows: DataFrame, **measures) -> DataFrame:
    """What `rows` add to each measure on the day `since`, and take from it on the day `until`, if any."""
    turn = lambda at, sign: F.struct(F.col(at).alias("as_of_day"), F.lit(sign).alias("sign"))
    turns = rows.select("*", F.inline(F.array(turn("since", 1), turn("until", -1)))).where("as_of_day is not null")
    return turns.withColumns({name: value * F.col("sign") for name, value in measures.items()})


def _present(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Changes in the number of distinct `key` per group; a key that several rows hold at once counts once."""
    held = _changes(rows.where(F.col(key).isNotNull()), n=F.lit(1)).groupBy(*GROUP, key, "as_of_day").agg(F.sum("n").alias("n"))
    days = Window.partitionBy(*GROUP, key).orderBy("as_of_day")
    holders = held.select(*GROUP, "as_of_day", F.sum("n").over(days).alias("after"), "n")
    return holders.select(*GROUP, "as_of_day", ((F.col("after") > 0).cast("long") - (F.col("after") > F.col("n")).cast("long")).alias(name))


def report_restatements(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """One row per report group and day on which any of its figures changed, with the new figures.

    The figures as of a day are those of `last_paid_attribution` over the sessions loaded and the
    leads created up to then. A group that loses its last visitor gets a row with zero counts and no revenue.
    """
    named = sessions.where("visitor_id is not null")
    utm = [F.col(c.removeprefix("utm_")).alias(c) for c in UTM]
    visits = named.groupBy("visitor_id", F.col("visit_date").alias("visit_ts"), *utm, day("loaded_at").alias("loaded")).agg(F.count("*").alias("copies"))
    winners = (
        visits.join(_winning_times(named), ["visitor_id", "visit_ts"])
        .withColumns({"since": F.greatest("since", "loaded"), "visit_date": day("visit_ts")})
        .where("until is null or since < until")
        .select(*GROUP, "visitor_id", "visit_ts", "copies", "since", "until")
    )
    credited = (
        winners.join(leads.select("visitor_id", "lead_id", "created_at", "amount", "status_id"), "visitor_id")
        .where("created_at >= visit_ts")
        .withColumn("since", F.greatest("since", day("created_at")))
        .where("until is null or since < until")
    )
    amounts = _changes(credited.where("amount is not null"), revenue=F.col("amount") * F.col("copies"), amounts=F.lit(1))
    changes = (
        _present(winners, "visitor_id", "visitors_count")
        .unionByName(_present(credited, "lead_id", "leads_count"), allowMissingColumns=True)
        .unionByName(_present(credited.where(is_won()), "lead_id", "purchases_count"), allowMissingColumns=True)
        .unionByName(amounts.select(*GROUP, "as_of_day", "revenue", "amounts"), allowMissingColumns=True)
    )
    sums = [*COUNTS, "revenue", "amounts"]
    daily = changes.groupBy(*GROUP, "as_of_day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    group = Window.partitionBy(*GROUP).orderBy("as_of_day")
    totals = daily.select("as_of_day", *GROUP, *[F.sum(c).over(group).alias(c) for c in sums])
    figures = totals.withColumn("revenue", F.when(F.col("amounts") > 0, F.col("revenue"))).drop("amounts")
    now = F.struct(*COUNTS, "revenue")
    nothing = F.struct(*[F.lit(0).cast("long").alias(c) for c in COUNTS], F.lit(None).cast("long").alias("revenue"))
    compared = figures.withColumn("before", F.coalesce(F.lag(now).over(group), nothing))
    return compared.where(~now.eqNullSafe(F.col("before"))).drop("before")
