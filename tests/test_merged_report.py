"""The campaign report over merged leads equals the report run on a folder holding those leads."""

from __future__ import annotations

import os

import pytest

from adcredit.operators.lead_changes import merge_lead_changes
from adcredit.plans import reports
from adcredit.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_report_round_trip(spark, data_root, folder, tmp_path):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables")
    staged = str(tmp_path / "tables")
    for name in ["sessions", "lead_updates", "ya_ads", "vk_ads"]:
        spark.read.parquet(tables.table_path(d, name)).write.parquet(tables.table_path(staged, name))
    merged = merge_lead_changes(tables.read_leads(spark, d), tables.read_lead_updates(spark, d)).merged
    merged.write.parquet(tables.table_path(staged, "leads"))

    got = reports.merged_campaign_performance(spark, d)
    want = reports.campaign_performance(spark, staged)
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)
    # The change feed does change the report on these tables.
    assert _rows(reports.campaign_performance(spark, d)) != _rows(got)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
