"""Counts that the load jobs report, and rows that merging lead changes sets apart; all rows are made up."""

from __future__ import annotations

from adcredit.operators.lead_changes import merge_lead_changes
from tests.fixture_rows import LEADS_DDL, ts

LEAD = ("l1", "a", ts("2024-03-01 09:00:00"), 5, None, 13)


def test_rows_that_merging_sets_apart(spark):
    leads = spark.createDataFrame([LEAD, ("l2", *LEAD[1:]), ("l2", *LEAD[1:5], 142)], LEADS_DDL)
    changes = [("l1", 1, "update"), ("l1", 2, "merge"), ("l1", 3, None), ("l9", 4, "delete")]
    changes = spark.createDataFrame(
        [(lead, ts("2024-03-02 09:00:00"), seq, op, 17, None, None) for lead, seq, op in changes],
        "lead_id string, changed_at timestamp_ntz, seq bigint, op string, status_id bigint, amount bigint, closing_reason string",
    )
    result = merge_lead_changes(leads, changes)
    assert [tuple(r) for r in result.merged.collect()] == [(*LEAD[:5], 17)]
    assert [r["status_id"] for r in result.conflicting_leads.orderBy("status_id").collect()] == [13, 142]
    assert [r["seq"] for r in result.unknown_changes.collect()] == [4]
    assert sorted(r["seq"] for r in result.invalid_changes.collect()) == [2, 3]
