"""The states that each lead has been in, for reports as of a past date.

The base row is a lead's first version, and each change gives the next: what the change
leaves open is filled forward from the version before. A lead's versions are numbered
and filled in two steps, first within stretches of the change feed and then over the
stretches, so that a lead with very many changes is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.expressions import floor_div
from adcredit.operators.lead_changes import CHANGED_FIELDS, base_leads, normalized_op

STRETCH = 1_000_000
"""Change numbers in one stretch."""
HISTORY_COLUMNS = ["lead_id", "version", "valid_from", "valid_to", "is_deleted", "visitor_id", *CHANGED_FIELDS]


@dataclass
class LeadHistory:
    """All versions, plus the rows that have none."""

    versions: DataFrame
    conflicting_leads: DataFrame  # base rows of lead_ids whose distinct rows disagree
    unknown_changes: DataFrame  # changes naming a lead_id absent from leads


def lead_history(leads: DataFrame, changes: DataFrame, stretch: int = STRETCH) -> LeadHistory:
    """One row per lead and version, in order of the changes' `seq`; exact copies of a change count once.

    A version holds from `valid_from` to the next one's, the last without an end. `is_deleted`
    says whether its change deleted the lead; an update after that revives it.
    """
    base, conflicting_ids = base_leads(leads)
    filled = ["visitor_id", *CHANGED_FIELDS]
    changed = changes.join(base.select("lead_id"), "lead_id", "left_semi").dropDuplicates(["lead_id", "seq"])
    first = base.select("lead_id", F.lit(None).cast("bigint").alias("seq"), F.col("created_at").alias("valid_from"), F.lit(False).alias("is_deleted"), *filled)
    later = changed.select(
        "lead_id", "seq", F.col("changed_at").alias("valid_from"), F.coalesce(normalized_op() == "delete", F.lit(False)).alias("is_deleted"), *CHANGED_FIELDS
    )
    events = first.unionByName(later, allowMissingColumns=True).withColumn("part", F.coalesce(floor_div(F.col("seq"), stretch), F.lit(-(1 << 62))))

    part = Window.partitionBy("lead_id", "part").orderBy("seq")
    so_far = part.rowsBetween(Window.unboundedPreceding, 0)
    own = events.select(
        "lead_id",
        "part",
        "valid_from",
        "is_deleted",
        F.row_number().over(part).alias("number"),
        F.lead("valid_from").over(part).alias("next_from"),
        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in filled],
    )

    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("seq", F.col(c).alias("value"))))["value"]
    parts = events.groupBy("lead_id", "part").agg(
        F.count("*").alias("rows"), F.min(F.struct("seq", "valid_from"))["valid_from"].alias("starts"), *[latest(c).alias(c) for c in filled]
    )
    lead = Window.partitionBy("lead_id").orderBy("part")
    earlier = lead.rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(
        "lead_id",
        "part",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.lead("starts").over(lead).alias("next_part_from"),
        *[F.last(c, ignorenulls=True).over(earlier).alias(f"earlier_{c}") for c in filled],
    )
    versions = own.join(carried, ["lead_id", "part"]).withColumns(
        {
            "version": F.col("number") + F.col("rows_before") - 1,
            "valid_to": F.coalesce("next_from", "next_part_from"),
            **{c: F.coalesce(c, f"earlier_{c}") for c in filled},
        }
    )
    return LeadHistory(
        versions.select(*HISTORY_COLUMNS),
        leads.join(conflicting_ids, "lead_id", "left_semi"),
        changes.join(leads.select("lead_id").distinct(), "lead_id", "left_anti"),
    )
