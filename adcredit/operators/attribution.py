"""Last-paid-click attribution.

A visitor's winning time is the latest visit_date of their paid sessions over
all history. Every session of that visitor at exactly that time wins, paid or
not, so tied sessions share the credit. Each winning session is paired with
every lead of the visitor created at or after the winning time; a winning
session with no such lead still gives one row. First-touch attribution
applies the same rule to the earliest paid visit time.

Plan shape, chosen for very large and skewed inputs:

* The winning time comes from an aggregate (`last_paid_visit`), which
  combines map-side, so a visitor with a large share of all sessions costs
  one partial row per task before the shuffle.
* The winning sessions are found with an equi-join on (visitor_id,
  visit_date). Hashing on both columns spreads a busy visitor's sessions over
  all partitions; only exact copies of one session share a partition, and
  adaptive execution splits such a partition because the join is inner.
* Leads are paired with an inner join (both sides can be split by adaptive
  skew handling), and winning sessions without a lead come from a join with
  the latest lead time per visitor, a one-row-per-visitor aggregate. An outer
  join would pin a busy visitor's leads to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcredit.functions.expressions import day, is_paid, millis_text
from adcredit.operators.latest_visit import latest_visit_before

ATTRIBUTION_COLUMNS = [
    "visitor_id",
    "visit_date",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "lead_id",
    "created_at",
    "amount",
    "status_id",
]

LEAD_FIELDS = ["lead_id", "created_at", "amount", "closing_reason", "status_id"]


def last_paid_visit(sessions: DataFrame) -> DataFrame:
    """Latest paid visit time per visitor: (visitor_id, last_visit).

    A NULL visitor_id is one group of its own; visitors without a paid
    session are absent.
    """
    return (
        sessions.where(is_paid("medium"))
        .groupBy("visitor_id")
        .agg(F.max("visit_date").alias("last_visit"))
    )


def first_paid_visit(sessions: DataFrame) -> DataFrame:
    """Earliest paid visit time per visitor: (visitor_id, first_visit).

    The first-touch counterpart of `last_paid_visit`, with the same grouping.
    """
    return (
        sessions.where(is_paid("medium"))
        .groupBy("visitor_id")
        .agg(F.min("visit_date").alias("first_visit"))
    )


def sessions_at(sessions: DataFrame, times: DataFrame, with_content: bool = False) -> DataFrame:
    """Every session of a visitor at that visitor's chosen time, copies kept.

    `times` holds (visitor_id, visit_date), one row per visitor. Columns:
    visitor_id, visit_ts, utm_source, utm_medium, utm_campaign, and
    utm_content when `with_content`. NULL visitors never match.
    """
    known = sessions.where(F.col("visitor_id").isNotNull())
    extra = ["content"] if with_content else []
    picked = known.select("visitor_id", "visit_date", "source", "medium", "campaign", *extra).join(
        times.where(F.col("visitor_id").isNotNull()), ["visitor_id", "visit_date"], "inner"
    )
    return picked.select(
        "visitor_id",
        F.col("visit_date").alias("visit_ts"),
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        *[F.col("content").alias("utm_content") for _ in extra],
    )


def winning_sessions(
    sessions: DataFrame, last_visits: DataFrame | None = None, with_content: bool = False
) -> DataFrame:
    """Every session at its visitor's latest paid visit time, copies kept.

    Columns: visitor_id, visit_ts (full timestamp), utm_source, utm_medium,
    utm_campaign, and utm_content when `with_content`. Sessions with a NULL
    visitor_id never win. `last_visits` is `last_paid_visit(sessions)` when
    it has already been computed (a run that saves it passes the saved table
    and scans the sessions once less).
    """
    if last_visits is None:
        last_visits = last_paid_visit(sessions.where(F.col("visitor_id").isNotNull()))
    return sessions_at(sessions, last_visits.withColumnRenamed("last_visit", "visit_date"), with_content)


def first_winning_sessions(sessions: DataFrame, with_content: bool = False) -> DataFrame:
    """Every session at its visitor's earliest paid visit time, copies kept; columns as `winning_sessions`."""
    first = first_paid_visit(sessions.where(F.col("visitor_id").isNotNull()))
    return sessions_at(sessions, first.withColumnRenamed("first_visit", "visit_date"), with_content)


def credit_leads(winners: DataFrame, leads: DataFrame, lead_fields: list[str] | None = None) -> DataFrame:
    """Pair each winning session with the visitor's leads created at or after it.

    `winners` needs visitor_id and visit_ts; any other winner column is kept.
    A winner with no such lead gives one row whose lead fields are NULL.
    Leads with a NULL visitor_id never match.
    """
    fields = lead_fields or LEAD_FIELDS
    lead_rows = leads.where(F.col("visitor_id").isNotNull()).select(
        F.col("visitor_id").alias("_lead_visitor"), *fields
    )
    matched = winners.join(
        lead_rows,
        (winners["visitor_id"] == lead_rows["_lead_visitor"]) & (lead_rows["created_at"] >= winners["visit_ts"]),
        "inner",
    ).drop("_lead_visitor")

    latest = (
        leads.where(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(F.max("created_at").alias("_latest_lead"))
    )
    lead_types = {f.name: f.dataType for f in leads.schema.fields}
    unmatched = (
        winners.join(latest, "visitor_id", "left")
        .where(F.col("_latest_lead").isNull() | (F.col("_latest_lead") < F.col("visit_ts")))
        .select(*winners.columns, *[F.lit(None).cast(lead_types[f]).alias(f) for f in fields])
    )
    return matched.unionByName(unmatched)


def _attribution_rows(winners: DataFrame, leads: DataFrame) -> DataFrame:
    credited = credit_leads(winners, leads, ["lead_id", "created_at", "amount", "status_id"])
    extra = [c for c in winners.columns if c in ("utm_content", "weight")]
    return credited.select(
        "visitor_id",
        day("visit_ts").alias("visit_date"),
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "lead_id",
        "created_at",
        "amount",
        "status_id",
        *extra,
    )


def last_paid_attribution(sessions: DataFrame, leads: DataFrame, last_visits: DataFrame | None = None) -> DataFrame:
    """Attribution rows with visit_date as a day, repeated rows each kept.

    Columns: visitor_id, visit_date (date), utm_source, utm_medium,
    utm_campaign, lead_id, created_at, amount, status_id. `last_visits` as
    in `winning_sessions`.
    """
    return _attribution_rows(winning_sessions(sessions, last_visits), leads)


def first_paid_attribution(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """First-touch attribution: leads credited to the session(s) of the earliest paid visit.

    The same rule and columns as `last_paid_attribution` with the earliest
    paid time in place of the latest: every session at that instant wins,
    each is paired with every lead of the visitor created at or after it,
    and a winner without such a lead gives one row with NULL lead fields.
    Comparing both tells the channels that bring visitors in from the ones
    that close them.
    """
    return _attribution_rows(first_winning_sessions(sessions), leads)


def weighted_attribution(
    sessions: DataFrame, leads: DataFrame, with_content: bool = False, last_visits: DataFrame | None = None
) -> DataFrame:
    """Attribution rows with identical winning sessions folded into a weight.

    Same rows as `last_paid_attribution`, except that exact copies of a
    winning session appear once with `weight` = the number of copies. Sums
    over attribution rows are sums of value * weight; distinct counts are
    unchanged. Folding happens inside the join's partitions (they are already
    hashed on visitor_id and visit time), so it costs no extra shuffle and
    keeps copies from multiplying with the visitor's leads. With
    `with_content` the winning session's creative is kept as utm_content.
    `last_visits` as in `winning_sessions`.
    """
    winners = winning_sessions(sessions, last_visits, with_content)
    winners = winners.groupBy(*winners.columns).agg(F.count(F.lit(1)).alias("weight"))
    return _attribution_rows(winners, leads)


def unattributed_leads(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Every lead that `last_paid_attribution` credits to no session, with the first reason that holds.

    'no visitor' (the lead names none), 'unknown visitor' (without a session), 'no paid visit', or
    'before last paid visit' (created earlier than that visit, which `last_visit` then shows).
    Repeated rows are kept. Columns: lead_id, visitor_id, created_at, amount, status_id, reason, last_visit.
    """
    visitors = (
        sessions.where(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(F.max(F.when(is_paid("medium"), F.col("visit_date"))).alias("last_visit"), F.lit(True).alias("known"))
    )
    own = ["lead_id", "visitor_id", "created_at", "amount", "status_id"]
    reason = (
        F.when(F.col("known").isNull(), "unknown visitor")
        .when(F.col("last_visit").isNull(), "no paid visit")
        .when(F.col("created_at") < F.col("last_visit"), "before last paid visit")
    )
    named = leads.where(F.col("visitor_id").isNotNull()).select(*own).join(visitors, "visitor_id", "left")
    nameless = leads.where(F.col("visitor_id").isNull()).select(*own, F.lit("no visitor").alias("reason"))
    explained = named.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*own, "reason", "last_visit")
    return explained.unionByName(nameless, allowMissingColumns=True)


def last_paid_click_report(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Visitor-level report: winning sessions with their credited leads.

    amount is 0 where NULL or unmatched; visit_date and created_at are
    millisecond text. Sorted by amount desc, then visit_date, utm_source,
    utm_medium, utm_campaign ascending with NULLs last.
    """
    credited = credit_leads(winning_sessions(sessions), leads)
    report = credited.select(
        "visitor_id",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "lead_id",
        "closing_reason",
        "status_id",
        F.coalesce(F.col("amount"), F.lit(0).cast("bigint")).alias("amount"),
        millis_text("visit_ts").alias("visit_date"),
        millis_text("created_at").alias("created_at"),
    )
    return report.orderBy(*report_order())


def report_order() -> list[Column]:
    """Sort keys of the visitor-level report."""
    return [
        F.col("amount").desc_nulls_last(),
        F.col("visit_date").asc_nulls_last(),
        F.col("utm_source").asc_nulls_last(),
        F.col("utm_medium").asc_nulls_last(),
        F.col("utm_campaign").asc_nulls_last(),
    ]


def top_attributed_deals(report: DataFrame, k: int = 10) -> DataFrame:
    """First k rows of the visitor-level report, in the export's column order.

    Ties are broken on every remaining column so the k rows are well defined.
    `orderBy().limit()` plans a per-partition top-k, never a full sort.
    """
    order = report_order() + [
        F.col(c).asc_nulls_last() for c in ["visitor_id", "lead_id", "created_at", "closing_reason", "status_id"]
    ]
    return report.orderBy(*order).limit(k).select(
        "visitor_id",
        "visit_date",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "lead_id",
        "created_at",
        "amount",
        "closing_reason",
        "status_id",
    )


def _rank_key(prefix_desc_time: Column) -> Column:
    """Ordering key: latest time first, then smallest (source, medium, campaign), NULLs last.

    `min` of this struct picks that session; strings compare by UTF-8 bytes,
    which is code point order.
    """
    return F.struct(
        prefix_desc_time.alias("neg_time"),
        F.col("source").isNull().alias("n1"),
        F.col("source").alias("source"),
        F.col("medium").isNull().alias("n2"),
        F.col("medium").alias("medium"),
        F.col("campaign").isNull().alias("n3"),
        F.col("campaign").alias("campaign"),
    )


def _epoch_micros(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def single_winner_attribution(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Attribution with exactly one winning session per visitor.

    Among paid sessions at the latest paid time, the smallest (source,
    medium, campaign) by code point, NULLs last. One aggregate finds it (no
    join back to sessions, no window), so a busy visitor costs one partial
    row per task.
    """
    best = (
        sessions.where(F.col("visitor_id").isNotNull() & is_paid("medium"))
        .groupBy("visitor_id")
        .agg(F.min(_rank_key(-_epoch_micros("visit_date")).alias("k")).alias("k"), F.max("visit_date").alias("visit_ts"))
        .select(
            "visitor_id",
            "visit_ts",
            F.col("k.source").alias("utm_source"),
            F.col("k.medium").alias("utm_medium"),
            F.col("k.campaign").alias("utm_campaign"),
        )
    )
    credited = credit_leads(best, leads, ["lead_id", "created_at", "amount", "status_id"])
    return credited.select(
        "visitor_id",
        day("visit_ts").alias("visit_date"),
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "lead_id",
        "created_at",
        "amount",
        "status_id",
    )


def lead_asof_attribution(sessions: DataFrame, leads: DataFrame, lookback_seconds: int = 30 * 24 * 3600) -> DataFrame:
    """Credit each lead to the visitor's latest paid visit at or before it, within a lookback.

    One output row per leads row with a non-null visitor_id (repeats kept):
    the lead's columns plus click_time, utm_source, utm_medium, utm_campaign
    of the chosen session (NULL if none). Ties at click_time go to the
    smallest (source, medium, campaign), NULLs last.
    """
    utm = {"utm_source": "source", "utm_medium": "medium", "utm_campaign": "campaign"}
    nulls_last = [c for name, column in utm.items() for c in (F.col(column).isNull().alias(f"no_{name}"), F.col(column).alias(name))]
    clicks = latest_visit_before(sessions.where(is_paid()), F.struct(*nulls_last), leads)
    lookback = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(int(lookback_seconds)))
    recent = clicks.where(F.col("click_time") >= F.col("created_at") - lookback)
    return (
        leads.where(F.col("visitor_id").isNotNull())
        .join(recent, ["visitor_id", "created_at"], "left")
        .select("lead_id", "visitor_id", "created_at", "amount", "status_id", "click_time", *[F.col(f"visit.{name}").alias(name) for name in utm])
    )
