"""Won leads with the paid click before them, to report back to the platforms that sold the clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.functions.expressions import is_paid, is_won
from adcredit.operators.latest_visit import latest_visit_before

CLICK = {"utm_source": "source", "utm_medium": "medium", "utm_campaign": "campaign", "utm_content": "content"}


def conversion_upload(sessions: DataFrame, versions: DataFrame, lookback_days: int = 30) -> DataFrame:
    """One row for each lead that was ever won and has a paid click in the `lookback_days` up to its creation.

    `versions` are those of `lead_history`. `sold_at` is when the lead was first won, `amount` its
    value when it was last won, and `is_withdrawn` says that it is no longer won, or deleted: the
    platform should take that sale back. The click is the visitor's latest paid visit at or before the
    lead; of several at that instant the first by source, medium, campaign and content, nulls last.
    """
    sale = F.coalesce(is_won(), F.lit(False)) & ~F.col("is_deleted")
    sales = (
        versions.groupBy("lead_id")
        .agg(
            F.min(F.struct("version", "visitor_id", F.col("valid_from").alias("created_at"))).alias("created"),
            F.min(F.when(sale, F.struct("version", "valid_from"))).alias("first_sale"),
            F.max(F.when(sale, F.struct("version", "amount"))).alias("last_sale"),
            F.max("version").alias("last_version"),
        )
        .where("first_sale is not null")
        .select(
            "lead_id",
            "created.visitor_id",
            "created.created_at",
            F.col("first_sale.valid_from").alias("sold_at"),
            "last_sale.amount",
            (F.col("last_sale.version") < F.col("last_version")).alias("is_withdrawn"),
        )
    )
    nulls_last = [c for name, column in CLICK.items() for c in (F.col(column).isNull().alias(f"no_{name}"), F.col(column).alias(name))]
    clicks = latest_visit_before(sessions.where(is_paid()), F.struct(*nulls_last), sales)
    return (
        sales.join(clicks, ["visitor_id", "created_at"])
        .where(F.col("click_time") >= F.col("created_at") - F.make_dt_interval(F.lit(int(lookback_days))))
        .select("lead_id", "visitor_id", "created_at", "click_time", *[f"visit.{name}" for name in CLICK], "sold_at", "amount", "is_withdrawn")
    )
