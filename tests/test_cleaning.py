"""Clean tables and lead histories on rows made up for the tests."""

from __future__ import annotations

import os

import pytest
from adcredit.operators.lead_history import lead_history
from adcredit.plans import reports
from tests.fixture_rows import LEADS_DDL, ts


def _rows(table) -> list[tuple]:
    return sorted((tuple(r) for r in table.collect()), key=repr)


@pytest.mark.parametrize("stretch", [1, 3, 1000])
def test_lead_history_fills_forward_over_stretches(spark, stretch):
    leads = [("l1", "a", ts("2024-03-01 09:00:00"), None, None, 13), ("l2", "b", ts("2024-03-01 09:00:00"), 5, None, 13), ("l2", "b", ts("2024-03-01 09:00:00"), 6, None, 13)]
    day = lambda n: ts(f"2024-03-0{n} 12:00:00")
    change = ("l1", day(2), 4, "update", None, 100, None)
    changes = [change, change, ("l1", day(4), 9, " DELETE", None, None, None), ("l1", day(3), 5, "UPDATE ", 142, None, "won"), ("l1", day(5), 12, "update", 143, None, None)]
    changes += [("l2", day(2), 6, "update", 1, None, None), ("l9", day(2), 7, "update", 1, None, None)]
    history = lead_history(
        spark.createDataFrame(leads + leads[:1], LEADS_DDL),
        spark.createDataFrame(changes, "lead_id string, changed_at timestamp_ntz, seq bigint, op string, status_id bigint, amount bigint, closing_reason string"),
        stretch,
    )
    assert _rows(history.versions) == [
        ("l1", 0, ts("2024-03-01 09:00:00"), day(2), False, "a", 13, None, None),
        ("l1", 1, day(2), day(3), False, "a", 13, 100, None),
        ("l1", 2, day(3), day(4), False, "a", 142, 100, "won"),
        ("l1", 3, day(4), day(5), True, "a", 142, 100, "won"),
        ("l1", 4, day(5), None, False, "a", 143, 100, "won"),
    ]
    assert {r["lead_id"] for r in history.conflicting_leads.collect()} == {"l2"}
    assert {r["lead_id"] for r in history.unknown_changes.collect()} == {"l9"}


def test_every_lead_is_credited_or_explained(spark, sf0001):
    credited = reports.last_paid_attribution(spark, sf0001).where("lead_id is not null").select("lead_id", "visitor_id", "created_at", "amount", "status_id")
    explained = reports.unattributed_leads(spark, sf0001).select(credited.columns)
    leads = spark.read.parquet(os.path.join(sf0001, "leads.parquet")).select(credited.columns)
    assert _rows(credited.unionByName(explained).distinct()) == _rows(leads.distinct())
    assert not credited.intersect(explained).count()
