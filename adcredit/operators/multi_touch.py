"""Linear multi-touch attribution.

A lead is credited in equal parts to every paid visit of its visitor from
`lookback` before its creation up to its creation, both ends included; a
campaign key's share of the lead is its number of such visits over the
total. Leads are taken once per (lead_id, visitor_id, created_at): exact
repeats and the rows of a lead that appear with different statuses fold
into one lead, which is won when any of its rows is won.

Counting visits in a sliding window per lead, without pairing each lead with
each visit, works on fixed time buckets (an hour by default; the lookback is
a whole number of buckets). For a lead at time t in bucket b, the window
[t - lookback, t] covers

* the whole buckets strictly between the window's first bucket and b, read
  from a running sum over one row per (visitor, key, bucket) with a fixed
  range frame;
* the visits of bucket b up to t and those of the first bucket from
  t - lookback on, read from running sums over the visits of one (visitor,
  key, bucket), folded first to one row per instant.

Window partitions therefore hold one visitor's buckets of one key, or one
bucket's instants and leads of one key, so a visitor with a large share of
all visits or leads is spread over many tasks, and the work grows with visits plus leads times
the campaign keys of their visitor, never with leads times visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.expressions import floor_div, int_div, is_paid, is_won, pct, ratio
from adcredit.operators.attribution import lead_asof_attribution
from adcredit.session import saved

KEY = ["utm_source", "utm_medium", "utm_campaign"]
LEAD = ["lead_id", "visitor_id", "created_at"]


def _micros(c: str) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(c))


def _creditable_visits(sessions: DataFrame, leads: DataFrame, lookback_seconds: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(paid visits, leads, visitors): the visits that can lie in the window of a lead, and the leads with a visitor.

    These are each visitor's visits from a lookback before their first lead up to their last one. In both
    tables visitor_id is a short number; `visitors` has it as `number` beside the visitor_id that it stands for.
    All are saved, as reports read them in many steps, each of which would otherwise shuffle the
    whole visit history with its long ids.
    """
    lookback = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(int(lookback_seconds)))
    reach = (
        leads.where(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg((F.min("created_at") - lookback).alias("_from"), F.max("created_at").alias("_to"))
    )
    visitors = saved(reach.withColumn("number", F.monotonically_increasing_id()), "lead_visitors")
    visits = (
        sessions.where(is_paid("medium"))
        .join(visitors, "visitor_id")
        .where("visit_date between _from and _to")
        .select(F.col("number").alias("visitor_id"), "visit_date", "source", "medium", "campaign")
    )
    own = leads.join(visitors, "visitor_id").select("lead_id", F.col("number").alias("visitor_id"), "created_at", "amount", "status_id")
    return saved(visits, "creditable_visits"), saved(own, "visitors_leads"), visitors.select("number", "visitor_id")


def _lead_key_touches(
    sessions: DataFrame,
    leads: DataFrame,
    lookback_seconds: int,
    bucket_seconds: int,
    half_life_seconds: float | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Per lead and campaign key, the paid visits in the lead's window.

    Returns (lead_rows, touched): lead_rows has LEAD, won and won_amount, one
    row per lead; touched has LEAD, KEY, touches (visits in the window) and
    weight (sum of 2^(-age / half-life) over those visits, 0.0 without a
    half-life), for keys with at least one visit.

    Decayed sums never use large exponents: a visit's weight is kept
    relative to the start of its own bucket, and the whole-bucket sums
    relative to the start of an epoch one lookback before the bucket's
    epoch (an epoch is one lookback long). Each bucket total is therefore
    copied into its own epoch and the next, so that every lead finds the
    buckets of its window in one partition, and no exponent exceeds twice
    the lookback in half-lives.
    """
    if lookback_seconds % bucket_seconds or lookback_seconds < bucket_seconds:
        raise ValueError("lookback_seconds must be a positive multiple of bucket_seconds")
    decay = half_life_seconds is not None
    if decay and (half_life_seconds <= 0 or lookback_seconds > 256 * half_life_seconds):
        raise ValueError("half_life_seconds must be positive and at least 1/256 of lookback_seconds")
    bucket = int(bucket_seconds) * 1_000_000
    lookback = int(lookback_seconds) * 1_000_000
    span = lookback // bucket

    def pow2(micros: F.Column) -> F.Column:
        """2^(micros / half-life) when decaying, else 0.0 (the weight is then unused)."""
        if not decay:
            return F.lit(0.0)
        return F.pow(F.lit(2.0), micros / F.lit(float(half_life_seconds) * 1_000_000))

    touch = (
        sessions.where(F.col("visitor_id").isNotNull() & is_paid("medium"))
        .select(
            "visitor_id",
            F.col("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"),
            F.col("campaign").alias("utm_campaign"),
            _micros("visit_date").alias("t"),
        )
        .groupBy("visitor_id", *KEY, "t")
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("bucket", floor_div(F.col("t"), bucket))
    )
    touch = touch.withColumn("w", F.col("c") * pow2(F.col("t") - F.col("bucket") * F.lit(bucket)))
    lead_rows = (
        leads.where(F.col("visitor_id").isNotNull())
        .groupBy(*LEAD)
        .agg(
            F.max(F.coalesce(is_won("status_id"), F.lit(False))).alias("won"),
            F.max(F.when(is_won("status_id"), F.col("amount"))).alias("won_amount"),
        )
        .withColumn("t", _micros("created_at"))
        .withColumn("bucket", floor_div(F.col("t"), bucket))
    )

    def epoch_of(b: F.Column) -> F.Column:
        return floor_div(b, span)

    # One query row per lead and campaign key its visitor clicked in the lead's epoch (a lookback
    # long) or the one before, which together hold the window. The epoch also spreads a busy visitor.
    clicked = F.explode(F.array(epoch_of(F.col("bucket")), epoch_of(F.col("bucket")) + 1)).alias("epoch")
    visitor_keys = touch.select("visitor_id", *KEY, clicked).distinct()
    queries = (
        lead_rows.select(*LEAD, "t", "bucket", epoch_of(F.col("bucket")).alias("epoch"))
        .join(visitor_keys, ["visitor_id", "epoch"], "inner")
        .drop("epoch")
    )
    no_lead = [
        F.lit(None).cast("string").alias("lead_id"),
        F.col("visitor_id"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
    ]

    # Edge buckets: visits of bucket b up to t, and of the first bucket from
    # t - lookback on. Order at one instant: window-start query, visits, lead.
    # Both query rows of a lead and key come from one pass over `queries`;
    # each keeps the lead's time (lt) to age the bucket's sums.
    visit_rows = touch.select(
        *no_lead, *KEY, "bucket", "t", F.lit(1).alias("kind"), "c", "w", F.lit(None).cast("bigint").alias("lt")
    )
    ends = F.explode(
        F.array(
            F.struct(F.lit(2).alias("kind"), F.col("bucket").alias("bucket"), F.col("t").alias("t")),
            F.struct(
                F.lit(0).alias("kind"),
                (F.col("bucket") - F.lit(span)).alias("bucket"),
                (F.col("t") - F.lit(lookback)).alias("t"),
            ),
        )
    ).alias("q")
    query_rows = queries.select(*LEAD, *KEY, F.col("t").alias("lt"), ends).select(
        *LEAD,
        *KEY,
        "q.bucket",
        "q.t",
        "q.kind",
        F.lit(0).cast("bigint").alias("c"),
        F.lit(0.0).alias("w"),
        "lt",
    )
    part = Window.partitionBy("visitor_id", *KEY, "bucket")
    running = part.orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_end = F.col("kind") == 2
    age = pow2(F.col("bucket") * F.lit(bucket) - F.col("lt"))
    edges = (
        visit_rows.unionByName(query_rows)
        .withColumn("run_c", F.sum("c").over(running))
        .withColumn("run_w", F.sum("w").over(running))
        .withColumn("total_c", F.sum("c").over(part))
        .withColumn("total_w", F.sum("w").over(part))
        .where(F.col("kind") != 1)
        .select(
            *LEAD,
            *KEY,
            F.when(at_end, F.col("run_c")).otherwise(F.col("total_c") - F.col("run_c")).alias("n"),
            (F.when(at_end, F.col("run_w")).otherwise(F.col("total_w") - F.col("run_w")) * age).alias("d"),
        )
    )

    # Whole buckets strictly inside the window: buckets b - span + 1 .. b - 1.
    # The window runs over distinct query buckets, so a partition holds at most
    # one row per bucket however many leads a visitor has; the sums are then
    # joined back to the leads, NULL-safely since key parts may be NULL.
    counts = edges
    if span > 1:
        anchor = (F.col("epoch") - F.lit(1)) * F.lit(span)
        per_bucket = (
            touch.groupBy("visitor_id", *KEY, "bucket")
            .agg(F.sum("c").alias("c"), F.sum("w").alias("w"))
            .withColumn("epoch", F.explode(F.array(epoch_of(F.col("bucket")), epoch_of(F.col("bucket")) + 1)))
            .withColumn("w", F.col("w") * pow2((F.col("bucket") - anchor) * F.lit(bucket)))
            .withColumn("is_query", F.lit(False))
        )
        query_buckets = (
            queries.select("visitor_id", *KEY, "bucket")
            .distinct()
            .withColumn("epoch", epoch_of(F.col("bucket")))
            .withColumn("c", F.lit(None).cast("bigint"))
            .withColumn("w", F.lit(None).cast("double"))
            .withColumn("is_query", F.lit(True))
        )
        w_full = Window.partitionBy("visitor_id", *KEY, "epoch").orderBy("bucket").rangeBetween(-(span - 1), -1)
        sums = (
            per_bucket.unionByName(query_buckets)
            .withColumn("n", F.coalesce(F.sum("c").over(w_full), F.lit(0).cast("bigint")))
            .withColumn("dw", F.coalesce(F.sum("w").over(w_full), F.lit(0.0)))
            .where(F.col("is_query"))
            .select(
                *[F.col(c).alias(f"w_{c}") for c in ["visitor_id", *KEY, "bucket"]],
                "n",
                (F.col("dw") * pow2((anchor - F.col("bucket")) * F.lit(bucket))).alias("dw"),
            )
        )
        on = [queries[c].eqNullSafe(sums[f"w_{c}"]) for c in ["visitor_id", *KEY, "bucket"]]
        whole = queries.join(sums, on, "inner").select(
            *LEAD, *KEY, "n", (F.col("dw") * pow2(F.col("bucket") * F.lit(bucket) - F.col("t"))).alias("d")
        )
        counts = counts.unionByName(whole)

    # Grouping (not joining) combines the parts, so NULL key parts match.
    touched = (
        counts.groupBy(*LEAD, *KEY)
        .agg(F.sum("n").alias("touches"), F.sum("d").alias("weight"))
        .where(F.col("touches") > 0)
    )
    return lead_rows.select(*LEAD, "won", "won_amount"), touched


def _credit_rows(lead_rows: DataFrame, touched: DataFrame, by: str) -> DataFrame:
    """Touched keys with their share of each lead by column `by`; a lead with none gets one NULL-key row."""
    credited = touched.select(
        *LEAD,
        *KEY,
        "touches",
        "weight",
        F.lit(None).cast("boolean").alias("won"),
        F.lit(None).cast("bigint").alias("won_amount"),
        F.lit(False).alias("is_base"),
    )
    base = lead_rows.select(
        *LEAD,
        *[F.lit(None).cast("string").alias(k) for k in KEY],
        F.lit(0).cast("bigint").alias("touches"),
        F.lit(0.0).alias("weight"),
        "won",
        "won_amount",
        F.lit(True).alias("is_base"),
    )
    per_lead = Window.partitionBy(*LEAD)
    return (
        credited.unionByName(base)
        .withColumn("won", F.max("won").over(per_lead))
        .withColumn("won_amount", F.max("won_amount").over(per_lead))
        .withColumn("lead_touches", F.sum(F.when(~F.col("is_base"), F.col("touches"))).over(per_lead))
        .withColumn("lead_total", F.sum(F.when(~F.col("is_base"), F.col(by))).over(per_lead))
        .where(~F.col("is_base") | F.col("lead_touches").isNull())
        .withColumn("share", F.coalesce(F.col(by) / F.col("lead_total"), F.lit(1.0)))
        .withColumn("lead_touches", F.coalesce(F.col("lead_touches"), F.lit(0).cast("bigint")))
    )


def linear_attribution(
    sessions: DataFrame,
    leads: DataFrame,
    lookback_seconds: int = 30 * 24 * 3600,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Each lead's credit split over the campaign keys of its paid visits in the lookback.

    One row per lead and credited key: lead_id, visitor_id, created_at, won,
    won_amount (largest amount among the lead's won rows), utm_source,
    utm_medium, utm_campaign, touches (visits of that key in the window),
    lead_touches (the lead's visits in the window over all keys) and share
    (touches / lead_touches). A lead with no paid visit in the window gives
    one row with NULL key, 0 touches and share 1.0, so each lead's shares add
    up to 1. Leads with a NULL visitor_id are left out.
    """
    lead_rows, touched = _lead_key_touches(sessions, leads, lookback_seconds, bucket_seconds)
    rows = _credit_rows(lead_rows, touched, "touches")
    return rows.select(*LEAD, "won", "won_amount", *KEY, "touches", "lead_touches", "share")


def time_decay_attribution(
    sessions: DataFrame,
    leads: DataFrame,
    half_life_seconds: int = 7 * 24 * 3600,
    lookback_seconds: int = 30 * 24 * 3600,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Each lead's credit split over its paid visits in the lookback, recent visits counting more.

    A visit at age a (lead time minus visit time) weighs 2^(-a / half-life).
    Rows as `linear_attribution`, with weight (the key's summed weights,
    rounded to 9 places) before share (the key's weight over the lead's).
    The lookback may be at most 256 half-lives, beyond which a visit's
    weight is below 2^-256 and would only risk overflow in the sums.
    """
    lead_rows, touched = _lead_key_touches(sessions, leads, lookback_seconds, bucket_seconds, half_life_seconds)
    rows = _credit_rows(lead_rows, touched, "weight")
    return rows.select(
        *LEAD,
        "won",
        "won_amount",
        *KEY,
        "touches",
        F.round("weight", 9).alias("weight"),
        "share",
    )


def _millionths(value: str) -> F.Column:
    """value x touches / lead_touches in millionths, rounded half up, as an exact integer."""
    doubled = F.expr(f"CAST(CAST({value} AS DECIMAL(38,0)) * touches * 2000000 + lead_touches AS DECIMAL(38,0))")
    return int_div(doubled, F.expr("CAST(2 * lead_touches AS DECIMAL(38,0))"))


def _sum_of_millionths(c: F.Column) -> F.Column:
    return (F.sum(c) / F.lit(1_000_000)).cast("decimal(38,6)")


def linear_campaign_credit(credit: DataFrame) -> DataFrame:
    """Linear credit per campaign key: shares of leads, won leads and won revenue.

    Over the rows of `linear_attribution` that credit a key (touches > 0):
    credited_leads (sum of shares), credited_purchases (sum of shares of won
    leads) and credited_revenue (sum of share x won_amount), as decimals with
    six places. Each row's part is rounded half up to millionths in integer
    arithmetic before summing, so the totals are exact and do not depend on
    the order in which partitions are added. Sorted by credited_revenue desc
    with NULLs last, then key.
    """
    parts = credit.where(F.col("touches") > 0).select(
        *KEY,
        _millionths("1").alias("lead_part"),
        F.when(F.col("won"), _millionths("1")).otherwise(F.lit(0).cast("decimal(38,0)")).alias("purchase_part"),
        _millionths("won_amount").alias("revenue_part"),
    )
    out = parts.groupBy(*KEY).agg(
        _sum_of_millionths(F.col("lead_part")).alias("credited_leads"),
        _sum_of_millionths(F.col("purchase_part")).alias("credited_purchases"),
        _sum_of_millionths(F.col("revenue_part")).alias("credited_revenue"),
    )
    return out.orderBy(F.col("credited_revenue").desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in KEY])


def time_decay_campaign_credit(credit: DataFrame) -> DataFrame:
    """Time-decay credit per campaign key: shares of leads, won leads and won revenue.

    Over the rows of `time_decay_attribution` that credit a key: sums of
    share (credited_leads), of share for won leads (credited_purchases), both
    rounded to 6 places, and of share x won_amount (credited_revenue, rounded
    to kopecks). Sorted by credited_revenue desc with NULLs last, then key.
    """
    out = credit.where(F.col("touches") > 0).groupBy(*KEY).agg(
        F.round(F.sum("share"), 6).alias("credited_leads"),
        F.round(F.sum(F.when(F.col("won"), F.col("share")).otherwise(F.lit(0.0))), 6).alias("credited_purchases"),
        F.round(F.sum(F.col("share") * F.col("won_amount")), 2).alias("credited_revenue"),
    )
    return out.orderBy(F.col("credited_revenue").desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in KEY])


def path_length_distribution(
    sessions: DataFrame,
    leads: DataFrame,
    lookback_seconds: int = 30 * 24 * 3600,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Leads by the length of their conversion path: paid visits in the lookback up to the lead.

    Leads are folded as in `linear_attribution`; a lead's path length is the
    number of its visitor's paid visits from `lookback_seconds` before its
    creation up to its creation, both ends included (0 when there is none).
    One row per path length: path_length, leads_count, purchases_count (won
    leads), revenue (sum of the won leads' largest won amount, NULL when
    there is none) and purchase_rate (purchases as a percentage of leads).
    Sorted by path_length.

    Per-lead totals come from grouping the lead rows with their per-key
    touch counts (no join), and the final grouping has few groups, so it
    combines map-side before its shuffle.
    """
    lead_rows, touched = _lead_key_touches(sessions, leads, lookback_seconds, bucket_seconds)
    amount_type = lead_rows.schema["won_amount"].dataType
    per_lead = (
        lead_rows.select(*LEAD, "won", "won_amount", F.lit(0).cast("bigint").alias("touches"))
        .unionByName(
            touched.select(
                *LEAD,
                F.lit(None).cast("boolean").alias("won"),
                F.lit(None).cast(amount_type).alias("won_amount"),
                F.col("touches").cast("bigint").alias("touches"),
            )
        )
        .groupBy(*LEAD)
        .agg(
            F.sum("touches").alias("path_length"),
            F.max("won").alias("won"),
            F.max("won_amount").alias("won_amount"),
        )
    )
    out = per_lead.groupBy("path_length").agg(
        F.count(F.lit(1)).alias("leads_count"),
        F.count(F.when(F.col("won"), F.lit(1))).alias("purchases_count"),
        F.sum("won_amount").alias("revenue"),
    )
    return out.select(
        "path_length",
        "leads_count",
        "purchases_count",
        "revenue",
        pct("purchases_count", "leads_count").alias("purchase_rate"),
    ).orderBy(F.col("path_length").asc_nulls_last())


def assisted_conversions(
    sessions: DataFrame,
    leads: DataFrame,
    lookback_seconds: int = 30 * 24 * 3600,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Per campaign key, leads it closed as last touch and leads it assisted.

    Leads are folded as in `linear_attribution`. A lead's last touch is its
    `lead_asof_attribution` click within the same lookback (latest paid
    visit at or before the lead, ties to the smallest key). Every other key
    with a paid visit in the lead's window assisted it. Columns: utm_source,
    utm_medium, utm_campaign, last_touch_leads, assisted_leads,
    last_touch_purchases, assisted_purchases (the same counts over won
    leads) and assist_ratio (assisted over last-touch leads, NULL when the
    key closed none). Sorted by assisted_leads desc, then key.

    Both inputs to the final join hold one row per lead (the as-of pick) or
    per lead and key (the window counts), so no lead is paired with visits.
    """
    sessions, leads, _ = _creditable_visits(sessions, leads, lookback_seconds)
    _, touched = _lead_key_touches(sessions, leads, lookback_seconds, bucket_seconds)
    picks = (
        lead_asof_attribution(sessions, leads, lookback_seconds)
        .groupBy(*LEAD)
        .agg(
            F.max(F.when(F.col("click_time").isNotNull(), F.struct(*KEY))).alias("_last"),
            F.max(F.coalesce(is_won("status_id"), F.lit(False))).alias("won"),
        )
        .select(*[F.col(c).alias(f"_p_{c}") for c in LEAD], "_last", "won")
    )
    on = [touched[c].eqNullSafe(picks[f"_p_{c}"]) for c in LEAD]
    flagged = touched.join(picks, on, "inner").select(
        *KEY,
        "won",
        F.coalesce(
            F.col("_last").isNotNull()
            & F.col("_last.utm_source").eqNullSafe(F.col("utm_source"))
            & F.col("_last.utm_medium").eqNullSafe(F.col("utm_medium"))
            & F.col("_last.utm_campaign").eqNullSafe(F.col("utm_campaign")),
            F.lit(False),
        ).alias("is_last"),
    )
    out = flagged.groupBy(*KEY).agg(
        F.count(F.when(F.col("is_last"), F.lit(1))).alias("last_touch_leads"),
        F.count(F.when(~F.col("is_last"), F.lit(1))).alias("assisted_leads"),
        F.count(F.when(F.col("is_last") & F.col("won"), F.lit(1))).alias("last_touch_purchases"),
        F.count(F.when(~F.col("is_last") & F.col("won"), F.lit(1))).alias("assisted_purchases"),
    )
    return out.select(
        *KEY,
        "last_touch_leads",
        "assisted_leads",
        "last_touch_purchases",
        "assisted_purchases",
        ratio("assisted_leads", "last_touch_leads").alias("assist_ratio"),
    ).orderBy(F.col("assisted_leads").desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in KEY])


# Timestamps are mirrored around this instant to turn "earliest at or after"
# into "latest at or before"; it lies mid-way in the timestamp range, so every
# valid timestamp mirrors to a valid one.
_MIRROR_CENTER = "5000-01-01 00:00:00"


def _mirror(c: F.Column) -> F.Column:
    """center - (c - center): reverses time order and keeps durations."""
    center = F.lit(_MIRROR_CENTER).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", -F.timestamp_diff("MICROSECOND", center, c), center)


def _window_instants(sessions: DataFrame, lead_rows: DataFrame, lookback_seconds: int) -> DataFrame:
    """Per lead (LEAD), the first and last instants of paid visits in [t - lookback, t].

    The last instant is the as-of pick of `lead_asof_attribution`. The first
    is the same as-of lookup over mirrored time, asked at the mirrored window
    start: its lookback then ends the search at the lead. Leads without a
    paid visit in the window get NULL instants.
    """
    folded = lead_rows.select(
        *LEAD, F.lit(None).cast("bigint").alias("amount"), F.lit(None).cast("bigint").alias("status_id")
    )
    last = lead_asof_attribution(sessions, folded, lookback_seconds).select(
        *LEAD, F.col("click_time").alias("last_t")
    )
    shift = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(int(lookback_seconds)))
    mirrored_sessions = sessions.select(
        "visitor_id", _mirror(F.col("visit_date")).alias("visit_date"), "source", "medium", "campaign"
    )
    mirrored_starts = folded.withColumn("created_at", _mirror(F.col("created_at") - shift))
    first = lead_asof_attribution(mirrored_sessions, mirrored_starts, lookback_seconds).select(
        "lead_id",
        "visitor_id",
        (_mirror(F.col("created_at")) + shift).alias("created_at"),
        _mirror(F.col("click_time")).alias("first_t"),
    )
    return last.join(first, [last[c].eqNullSafe(first[c]) for c in LEAD], "inner").select(
        *[last[c] for c in LEAD], "first_t", "last_t"
    )


def position_based_attribution(
    sessions: DataFrame,
    leads: DataFrame,
    lookback_seconds: int = 30 * 24 * 3600,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """U-shaped credit: 40% to the first paid touch, 40% to the last, 20% to those between.

    Over a lead's paid visits in the lookback (leads folded as in
    `linear_attribution`), the visits at the earliest instant share 40% and
    those at the latest instant share 40%, each group split by visit count,
    and the visits strictly between share 20% evenly. With no visit between
    the two instants each end gets 50%; with a single instant its visits
    split the whole lead. Rows as `linear_attribution`, with first_touches
    and last_touches (the key's visits at either instant) before share.
    """
    sessions, leads, visitors = _creditable_visits(sessions, leads, lookback_seconds)
    lead_rows, touched = _lead_key_touches(sessions, leads, lookback_seconds, bucket_seconds)
    instants = _window_instants(sessions, lead_rows, lookback_seconds).where(
        F.col("last_t").isNotNull()
    )
    at_instant = (
        sessions.where(F.col("visitor_id").isNotNull() & is_paid("medium"))
        .groupBy(
            "visitor_id",
            F.col("visit_date").alias("_t"),
            F.col("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"),
            F.col("campaign").alias("utm_campaign"),
        )
        .agg(F.count(F.lit(1)).alias("_c"))
    )

    zero = F.lit(0).cast("bigint")

    def at(col: str) -> DataFrame:
        """Visits per key at each lead's `col` instant; the join hashes on (visitor, instant)."""
        picked = instants.select(*LEAD, F.col(col).alias("_t")).join(at_instant, ["visitor_id", "_t"], "inner")
        return picked.select(*LEAD, *KEY, F.col("_c").alias("n"))

    first = at("first_t").select(*LEAD, *KEY, zero.alias("touches"), F.col("n").alias("f"), zero.alias("l"))
    last = at("last_t").select(*LEAD, *KEY, zero.alias("touches"), zero.alias("f"), F.col("n").alias("l"))
    window_counts = touched.select(*LEAD, *KEY, F.col("touches").cast("bigint"), zero.alias("f"), zero.alias("l"))
    parts = (
        window_counts.unionByName(first)
        .unionByName(last)
        .groupBy(*LEAD, *KEY)
        .agg(F.sum("touches").alias("touches"), F.sum("f").alias("first_touches"), F.sum("l").alias("last_touches"))
    )
    per_lead = Window.partitionBy(*LEAD)
    n = F.sum("touches").over(per_lead)
    nf = F.sum("first_touches").over(per_lead)
    nl = F.sum("last_touches").over(per_lead)
    shared = parts.withColumn("_n", n).withColumn("_nf", nf).withColumn("_nl", nl)
    middle = F.col("_n") - F.col("_nf") - F.col("_nl")
    first_part = F.col("first_touches") / F.col("_nf")
    last_part = F.col("last_touches") / F.col("_nl")
    mid_part = (F.col("touches") - F.col("first_touches") - F.col("last_touches")) / middle
    # One instant: both ends are the same visits, counted in first and last.
    one_instant = F.col("_nf") == F.col("_n")
    share = (
        F.when(one_instant, F.col("touches") / F.col("_n"))
        .when(middle == 0, 0.5 * first_part + 0.5 * last_part)
        .otherwise(0.4 * first_part + 0.4 * last_part + 0.2 * mid_part)
    )
    credited = shared.select(
        *LEAD,
        *KEY,
        "touches",
        "first_touches",
        "last_touches",
        share.alias("share"),
        F.lit(None).cast("boolean").alias("won"),
        F.lit(None).cast(lead_rows.schema["won_amount"].dataType).alias("won_amount"),
        F.lit(False).alias("is_base"),
    )
    base = lead_rows.select(
        *LEAD,
        *[F.lit(None).cast("string").alias(k) for k in KEY],
        zero.alias("touches"),
        zero.alias("first_touches"),
        zero.alias("last_touches"),
        F.lit(1.0).alias("share"),
        "won",
        "won_amount",
        F.lit(True).alias("is_base"),
    )
    return (
        credited.unionByName(base)
        .withColumn("won", F.max("won").over(per_lead))
        .withColumn("won_amount", F.max("won_amount").over(per_lead))
        .withColumn("_credited", F.max(~F.col("is_base")).over(per_lead))
        .where(~F.col("is_base") | ~F.col("_credited"))
        .withColumnRenamed("visitor_id", "number")
        .join(visitors, "number")
        .select(*LEAD, "won", "won_amount", *KEY, "touches", "first_touches", "last_touches", "share")
    )


def position_based_campaign_credit(credit: DataFrame) -> DataFrame:
    """Position-based credit per campaign key, as `time_decay_campaign_credit` sums its shares."""
    return time_decay_campaign_credit(credit)
