"""Data-driven attribution: credit channels by the sales that would be lost without them.

The paid visits of all visitors form paths of channels that end with or without a sale.
Their steps give a first-order Markov chain. A channel's removal effect is the
share of the chain's sales that is lost if every step into it ends without one.

Steps are counted without holding a visitor's history in one task. Windows run over
one visitor's visits of one hour, and over the first and last visit of each hour.
Only the counts, one row for each pair of channels that follow each other, are brought
together to solve the chain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.expressions import day, is_paid, is_won

LEAST_EFFECT = 1e-12


def path_steps(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """How often each station follows another on the visitors' paths: source, medium, next_source, next_medium, kind, steps.

    `kind` is 'start' (the next channel begins a path), 'step', 'sale' or 'no sale' (the
    path ends after the channel). Steps from a channel to itself are left out: they change
    neither where a path ends nor which channels it meets. For the same reason equal
    visits of one instant count once.

    A path of a visitor with a won lead ends at the earliest of them; later visits don't
    count, and a visitor without earlier ones has no path.
    """
    sales = leads.where(is_won() & F.col("visitor_id").isNotNull()).groupBy("visitor_id").agg(F.min("created_at").alias("sold_at"))
    visits = (
        sessions.where(F.col("visitor_id").isNotNull() & is_paid())
        .select("visitor_id", "visit_date", "source", "medium")
        .distinct()
        .join(sales, "visitor_id", "left")
        .where("sold_at is null or visit_date <= sold_at")
        .withColumns({"day": day("visit_date"), "hour": F.hour("visit_date"), "channel": F.struct("source", "medium")})
    )
    order = ["visit_date", F.asc_nulls_last("source"), F.asc_nulls_last("medium")]
    hour = Window.partitionBy("visitor_id", "day", "hour").orderBy(*order)
    placed = visits.withColumns({"before": F.lag("channel").over(hour), "after": F.lead("channel").over(hour)})
    visitor = Window.partitionBy("visitor_id").orderBy(*order)
    edges = placed.where("before is null or after is null").withColumns(
        {"before_hour": F.lag("channel").over(visitor), "after_hour": F.lead("channel").over(visitor)}
    )

    def steps(rows: DataFrame, at: str, to: str, kind) -> DataFrame:
        ends = [F.col(f"{side}.{name}").alias(prefix + name) for side, prefix in ((at, ""), (to, "next_")) for name in ("source", "medium")]
        return rows.select(*ends, kind.alias("kind"))

    start = F.when(F.col("before_hour").isNull(), "start").otherwise("step")
    end = F.when(F.col("sold_at").isNull(), "no sale").otherwise("sale")
    found = (
        steps(placed.where("before is not null"), "before", "channel", F.lit("step"))
        .unionByName(steps(edges.where("before is null"), "before_hour", "channel", start))
        .unionByName(steps(edges.where("after_hour is null"), "channel", "after_hour", end))
    )
    same = F.col("source").eqNullSafe(F.col("next_source")) & F.col("medium").eqNullSafe(F.col("next_medium"))
    return found.where((F.col("kind") != "step") | ~same).groupBy(found.columns).agg(F.count("*").alias("steps"))


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """Solve the chain given by the rows of `path_steps`: one row for each channel.

    Without a channel the sales of the paths that would meet it are lost: the chance to meet it
    times the chance of a sale from there.
    """
    text = lambda value: None if value is None or value != value else value
    ends = {side: [(text(s), text(m)) for s, m in zip(steps[f"{side}source"], steps[f"{side}medium"], strict=True)] for side in ("", "next_")}
    kinds, counts = steps["kind"].tolist(), steps["steps"].tolist()
    rows = list(zip(ends[""], ends["next_"], kinds, counts, strict=True))
    channels = {c: i for i, c in enumerate(dict.fromkeys(to for _, to, kind, _ in rows if kind in ("start", "step")), 1)}
    moves, sales = np.zeros((len(channels) + 1, len(channels) + 1)), np.zeros(len(channels) + 1)
    leaving, sold = np.zeros(len(channels) + 1), 0
    for at, to, kind, count in rows:
        own = 0 if kind == "start" else channels[at]
        leaving[own] += count
        if kind in ("start", "step"):
            moves[own, channels[to]] += count
        elif kind == "sale":
            sales[own] += count
            sold += count
    visits = np.linalg.inv(np.eye(len(leaving)) - moves / leaving[:, None])
    chance = visits @ (sales / leaving)
    effect = credited = np.full(len(channels), None)
    if sold:
        effect = visits[0, 1:] / visits.diagonal()[1:] * chance[1:] / chance[0]
        effect = np.where(effect < LEAST_EFFECT, 0, effect)
        credited = sold * effect / effect.sum()
    sources, media = zip(*channels, strict=True)
    return pd.DataFrame({"utm_source": sources, "utm_medium": media, "removal_effect": effect, "credited_sales": credited})


def data_driven_attribution(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Removal effect and credited sales of every paid channel: utm_source, utm_medium, removal_effect, credited_sales.

    The visitors who bought are shared among the channels in proportion to their removal effects.
    Both are NULL if nobody bought. The chain is solved in one task, whose memory grows with the
    square of the number of channels (not of visits): about 1 GB at 5,000.
    """
    result = "utm_source string, utm_medium string, removal_effect double, credited_sales double"
    return path_steps(sessions, leads).groupBy().applyInPandas(removal_effects, result)
