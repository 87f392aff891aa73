"""Visit tables kept by a stream: right for odd rows, and built from a snapshot where the batch writes one.

All rows are made up.
"""

from __future__ import annotations

from datetime import date

from adcredit.streaming import jobs
from tests.fixture_rows import SESSIONS_DDL, session, ts

# Repeated rows, visits without a visitor or a medium, an empty id, and a late visit in the second delivery.
DELIVERIES = [
    [
        session("a", "2024-03-01 09:00:00", "vk", "cpc", "c1"),
        session("a", "2024-03-01 09:00:00", "vk", "cpc", "c1"),
        session(None, "2024-03-01 10:00:00", "vk", "cpc", "c1"),
        session("b", "2024-03-02 10:00:00", "google", "organic", None),
        session(None, "2024-03-03 10:00:00", "vk", "cpc", "c1"),
    ],
    [
        session("a", "2024-03-01 08:00:00", "vk", "cpc", "c1"),
        session("b", "2024-03-02 11:00:00", "vk", "cpc", "c1"),
        session("c", "2024-03-02 12:00:00", "vk", None, "c1"),
        session("", "2024-03-02 13:00:00", "vk", "cpc", "c1"),
    ],
]


def _maintained(spark, tmp_path, monkeypatch, maintain, **options):
    """The output after one batch for each delivery, the second with a snapshot; the files that each batch's output came from."""
    write, sources = jobs.overwrite_partitions, []

    def watched(df, *rest):
        sources.append(df.inputFiles())
        write(df, *rest)

    monkeypatch.setattr(jobs, "overwrite_partitions", watched)
    for rows in DELIVERIES:
        landing = str(tmp_path / "landing")
        spark.createDataFrame(rows, SESSIONS_DDL).coalesce(1).write.mode("append").parquet(landing)
        output = maintain(spark, landing, str(tmp_path / "state"), compact_every=2, **options)
    return output, sources


def _only_from_snapshot(sources):
    first, second = sources
    assert first and not any("/_snapshots/" in file for file in first)
    assert second and all("/_snapshots/batch_id=1/" in file for file in second)


def test_last_paid_visits(spark, tmp_path, monkeypatch):
    output, sources = _maintained(spark, tmp_path, monkeypatch, jobs.maintain_last_paid_visit, buckets=2)
    assert {tuple(row) for row in jobs.read_last_paid_visit(spark, output).collect()} == {
        ("a", ts("2024-03-01 09:00:00")),
        ("b", ts("2024-03-02 11:00:00")),
        ("", ts("2024-03-02 13:00:00")),
        (None, ts("2024-03-03 10:00:00")),
    }
    assert jobs.read_last_paid_visit(spark, output).count() == 4
    _only_from_snapshot(sources)


def test_daily_visits(spark, tmp_path, monkeypatch):
    output, sources = _maintained(spark, tmp_path, monkeypatch, jobs.maintain_daily_visits)
    assert sorted(tuple(row) for row in jobs.read_daily_visits(spark, output).collect()) == [
        (date(2024, 3, 1), 3, 1),
        (date(2024, 3, 2), 4, 3),
        (date(2024, 3, 3), 0, 0),
    ]
    _only_from_snapshot(sources)
