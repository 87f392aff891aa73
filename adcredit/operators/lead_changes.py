"""Applying the CRM change feed to the leads table.

A lead's changes are folded with order-free aggregates: the latest change
by `seq` decides whether the lead is deleted, and each field takes the value
of the latest change that sets it. `max(struct(seq, value))` is such a fold,
so exact copies of a change count once, arrival order does not matter, and
the fold can be applied batch by batch (see the streaming job) with the same
result as one pass over all changes. Every aggregate here combines map-side,
so a lead with very many changes costs one partial row per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAD_COLUMNS = ["lead_id", "visitor_id", "created_at", "amount", "closing_reason", "status_id"]
CHANGED_FIELDS = ["status_id", "amount", "closing_reason"]


@dataclass
class MergeResult:
    """Merged leads plus the rows the merge set apart."""

    merged: DataFrame
    conflicting_leads: DataFrame  # base rows of lead_ids whose distinct rows disagree
    unknown_changes: DataFrame  # changes naming a lead_id absent from leads
    invalid_changes: DataFrame  # changes whose op is neither update nor delete


def normalized_op(col: str = "op"):
    return F.lower(F.trim(F.col(col)))


def base_leads(leads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split leads into one row per consistent lead_id and the conflicting lead_ids.

    Exact repeats collapse. A lead_id whose distinct rows differ in any
    column is conflicting. One aggregate (min and max of the whole row) tells
    the two apart.
    """
    row = F.struct(*[F.col(c) for c in LEAD_COLUMNS])
    folded = leads.groupBy("lead_id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    consistent = folded.where(F.col("lo").eqNullSafe(F.col("hi"))).select(
        *[F.col(f"lo.{c}").alias(c) for c in LEAD_COLUMNS]
    )
    conflicting_ids = folded.where(~F.col("lo").eqNullSafe(F.col("hi"))).select("lead_id")
    return consistent, conflicting_ids


def fold_changes(changes: DataFrame) -> DataFrame:
    """Per lead_id: the latest change's op and, per field, the latest non-NULL value with its seq."""
    aggs = [F.max(F.struct(F.col("seq"), normalized_op().alias("op"))).alias("last_op")]
    for f in CHANGED_FIELDS:
        aggs.append(F.max(F.when(F.col(f).isNotNull(), F.struct(F.col("seq"), F.col(f).alias("v")))).alias(f"last_{f}"))
    return changes.groupBy("lead_id").agg(*aggs)


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change rows that still matter, in the same columns as `changes`.

    Per lead: the latest change, and for each changed field the latest change
    that sets it. `fold_changes` of these rows equals `fold_changes` of all
    rows, so a long change history can be replaced by them.
    """
    row = F.struct(*[F.col(c) for c in changes.columns])
    keyed = F.struct(F.col("seq"), row.alias("r"))
    aggs = [F.max(keyed).alias("last")] + [
        F.max(F.when(F.col(f).isNotNull(), keyed)).alias(f"last_{f}") for f in CHANGED_FIELDS
    ]
    kept = changes.groupBy("lead_id").agg(*aggs)
    picks = F.array(*[F.col(a)["r"] for a in ["last"] + [f"last_{f}" for f in CHANGED_FIELDS]])
    return (
        kept.select(F.explode(picks).alias("r"))
        .where(F.col("r").isNotNull())
        .select(*[F.col(f"r.{c}").alias(c) for c in changes.columns])
        .distinct()
    )


def apply_folded(base: DataFrame, folded: DataFrame) -> DataFrame:
    """Merged leads from consistent base rows and folded changes of known leads."""
    joined = base.join(folded, "lead_id", "left")
    deleted = F.coalesce(F.col("last_op.op") == F.lit("delete"), F.lit(False))
    out = joined.where(~deleted)
    cols = []
    for c in LEAD_COLUMNS:
        if c in CHANGED_FIELDS:
            cols.append(F.coalesce(F.col(f"last_{c}.v"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def split_changes(changes: DataFrame, leads: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(valid changes of known leads, changes of unknown leads, changes with an unknown op)."""
    op = normalized_op()
    valid_op = op.isin("update", "delete")
    known_ids = leads.select("lead_id").distinct()
    usable = changes.where(valid_op)
    invalid = changes.where(~valid_op | op.isNull())
    known = usable.join(known_ids, "lead_id", "left_semi")
    unknown = usable.join(known_ids, "lead_id", "left_anti")
    return known, unknown, invalid


def merge_lead_changes(leads: DataFrame, changes: DataFrame) -> MergeResult:
    base, conflicting_ids = base_leads(leads)
    known, unknown, invalid = split_changes(changes, leads)
    merged = apply_folded(base, fold_changes(known))
    conflicting = leads.join(conflicting_ids, "lead_id", "left_semi")
    return MergeResult(merged, conflicting, unknown, invalid)
