"""The campaign report kept by a stream: equal to the batch report, and rewritten only where it changes.

All rows are made up.
"""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from adcredit.operators import attribution, performance, spend
from adcredit.streaming import jobs
from tests.compare import diff
from tests.fixture_rows import ADS_DDL, LEADS, LEADS_DDL, SESSIONS, SESSIONS_DDL, VK_ADS, YA_ADS, session, ts

DDL = {"sessions": SESSIONS_DDL, "leads": LEADS_DDL, "ya_ads": ADS_DDL, "vk_ads": ADS_DDL}
FIRST = {"sessions": SESSIONS, "leads": LEADS, "ya_ads": YA_ADS, "vk_ads": VK_ADS}
# A later click takes visitor f from 4 March to 6 March, and a refund lands for 2 March.
SECOND = {"sessions": [session("f", "2024-03-06 10:00:00", "vk", "cpc", "c1")], "ya_ads": [(ts("2024-03-02 00:00:00"), "yandex", "cpc", "c1", "x", -50)]}


def _land(spark, landings, wave):
    for name, path in landings.items():
        spark.createDataFrame(wave.get(name, []), DDL[name]).coalesce(1).write.mode("append").parquet(path)


def _maintain(spark, landings, state):
    return jobs.maintain_campaign_performance(spark, landings, state, buckets=2, compact_every=2)


def _problem(spark, report_path):
    rows = {name: spark.createDataFrame([*FIRST[name], *SECOND.get(name, [])], DDL[name]) for name in DDL}
    credited = attribution.last_paid_attribution(rows["sessions"], rows["leads"])
    expected = performance.campaign_performance(credited, spend.campaign_day_spend({"ya": rows["ya_ads"], "vk": rows["vk_ads"]}))
    found = jobs.read_campaign_performance(spark, report_path)
    assert found.columns == expected.columns
    return diff([tuple(r) for r in found.collect()], [tuple(r) for r in expected.collect()])


def _files(report_path):
    days = [d for d in os.listdir(report_path) if d.startswith("visit_date=")]
    return {d.removeprefix("visit_date="): sorted(os.listdir(os.path.join(report_path, d))) for d in days}


@pytest.fixture
def landings(tmp_path):
    return {name: str(tmp_path / "landing" / name) for name in DDL}


def test_only_changed_days_are_rewritten(spark, tmp_path, landings):
    _land(spark, landings, FIRST)
    before = _files(_maintain(spark, landings, str(tmp_path / "state")))
    _land(spark, landings, SECOND)
    report = _maintain(spark, landings, str(tmp_path / "state"))
    after = _files(report)
    assert {day for day in after if after[day] != before.get(day)} == {"2024-03-02", "2024-03-04", "2024-03-06"}
    assert "2024-03-03" in before
    assert _problem(spark, report) == ""


def test_a_batch_that_stopped_before_its_report_is_made_up_for(spark, tmp_path, landings, monkeypatch):
    _land(spark, landings, FIRST)
    _maintain(spark, landings, str(tmp_path / "state"))
    _land(spark, landings, SECOND)
    write = jobs.overwrite_partitions

    def stop_at_report(df, path, *rest):
        if path.endswith("campaign_performance"):
            raise RuntimeError("stopped by the test")
        write(df, path, *rest)

    monkeypatch.setattr(jobs, "overwrite_partitions", stop_at_report)
    with pytest.raises(StreamingQueryException):
        _maintain(spark, landings, str(tmp_path / "state"))
    monkeypatch.undo()
    assert _problem(spark, _maintain(spark, landings, str(tmp_path / "state"))) == ""


def test_credit_is_worked_out_from_the_snapshot_of_the_batch(spark, tmp_path, landings, monkeypatch):
    weighted, read = attribution.weighted_attribution, []

    def watched(sessions, leads, **options):
        read.append([file for table in (sessions, leads) for file in table.inputFiles()])
        return weighted(sessions, leads, **options)

    monkeypatch.setattr(attribution, "weighted_attribution", watched)
    for wave in (FIRST, SECOND):
        _land(spark, landings, wave)
        report = _maintain(spark, landings, str(tmp_path / "state"))
    without, with_snapshot = read
    assert without and not any("/_snapshots/" in file for file in without)
    assert with_snapshot and all("/_snapshots/batch_id=1/" in file for file in with_snapshot)
    assert _problem(spark, report) == ""
