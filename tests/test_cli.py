"""The command-line runner: job discovery, saving, and refusing to replace data."""

from __future__ import annotations

import os

import pytest

from adcredit import cli
from adcredit.plans import reports


def test_every_report_job_is_listed():
    jobs = cli.report_jobs()
    assert "campaign_performance" in jobs and "linear_campaign_credit" in jobs
    assert jobs["daily_visits"] is reports.daily_visits
    assert all(not name.startswith("_") for name in jobs)


def test_run_saves_a_report_and_never_replaces_a_path(spark, sf0001, tmp_path):
    out = str(tmp_path / "daily")
    cli.run(spark, "daily_visits", sf0001, out)
    saved = spark.read.parquet(out)
    assert sorted(saved.collect()) == sorted(reports.daily_visits(spark, sf0001).collect())
    with pytest.raises(Exception):
        cli.run(spark, "daily_visits", sf0001, out)
    assert os.path.isdir(out)


def test_unknown_report_is_refused(spark, sf0001):
    with pytest.raises(SystemExit):
        cli.run(spark, "no_such_report", sf0001, None)


def test_list_prints_names(capsys):
    assert cli.main(["--list"]) == 0
    assert "campaign_performance" in capsys.readouterr().out.split()
