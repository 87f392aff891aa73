"""Why the leads of each campaign close."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.functions.expressions import is_won, pct
from adcredit.operators.attribution import credit_leads, winning_sessions
from adcredit.operators.performance import UTM


def composed_texts(texts: DataFrame, column: str) -> DataFrame:
    """Each distinct text of `column` with its form for comparison, `reason`: trimmed, lower case, composed letters.

    Python composes the letters, once for each text that occurs and not once a row.
    """

    @F.pandas_udf("string")
    def composed(values: pd.Series) -> pd.Series:
        return values.map(lambda value: unicodedata.normalize("NFC", value), na_action="ignore")

    distinct = texts.select(column).where(F.col(column).isNotNull()).distinct()
    return distinct.withColumn("reason", F.nullif(composed(F.lower(F.trim(column))), F.lit("")))


def campaign_closing_reasons(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads and purchases per campaign key and closing reason, and the reason's share of the campaign's leads.

    Leads are credited to last paid clicks. Reasons that differ only in case, outer spaces or
    composed against decomposed letters are one. A lead listed with two reasons counts
    under both, so shares may add up to more than 100.
    """
    winners = winning_sessions(sessions).distinct()
    fields = ["lead_id", "created_at", "closing_reason", "status_id"]
    credited = credit_leads(winners, leads, fields).where("lead_id is not null")
    folded = credited.groupBy(*UTM, "lead_id", "closing_reason").agg(F.max(is_won().cast("int")).alias("won"))
    reasons = folded.join(composed_texts(leads, "closing_reason"), "closing_reason", "left")
    per_reason = (
        reasons.groupBy(*UTM, "reason", "lead_id")
        .agg(F.max("won").alias("won"))
        .groupBy(*UTM, "reason")
        .agg(F.count("*").alias("leads_count"), F.count(F.when(F.col("won") == 1, 1)).alias("purchases_count"))
    )
    totals = folded.select(*[F.col(c).alias(f"of_{c}") for c in UTM], "lead_id").distinct()
    totals = totals.groupBy(*[f"of_{c}" for c in UTM]).agg(F.count("*").alias("total"))
    same = F.lit(True)
    for c in UTM:
        same &= F.col(c).eqNullSafe(F.col(f"of_{c}"))
    return per_reason.join(totals, same).select(*UTM, "reason", "leads_count", "purchases_count", pct("leads_count", "total").alias("lead_share"))
