"""Snapshots of streaming history when a batch runs again after a restart."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from adcredit.streaming import tables
from adcredit.streaming.jobs import _exists

SCHEMA = "k string, n bigint"


def _store(spark, root, batch, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{root}/{tables.BATCH_COLUMN}={batch}")


def _total(spark, root, batch):
    return tables.read_history(spark, root, SCHEMA, batch).agg(F.sum("n")).first()[0]


def test_a_replayed_batch_keeps_all_history(spark, tmp_path):
    root = str(tmp_path / "state")
    # The fold joins its own input, as a fold that broadcasts part of the history does.
    fold = lambda rows: rows.join(F.broadcast(rows.select("k").distinct()), "k").groupBy("k").agg(F.sum("n").alias("n"))
    for batch in (0, 1):
        _store(spark, root, batch, [("a", 1), ("b", 10)])
    tables.compact(spark, root, SCHEMA, 1, fold)
    assert _total(spark, root, 1) == 22
    _store(spark, root, 1, [("a", 1), ("b", 10)])
    tables.compact(spark, root, SCHEMA, 1, fold)
    assert _total(spark, root, 1) == 22
    _store(spark, root, 2, [("a", 100)])
    assert _total(spark, root, 2) == 122


def test_only_touched_partitions_are_read(spark, tmp_path):
    path = str(tmp_path / "state")
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", None)], "k string, bucket int")
    rows.write.partitionBy("bucket").parquet(path)
    for values, keys in (([1, 3, 3], "ac"), ([2, None], "bd"), ([], "")):
        touched = spark.createDataFrame([(v,) for v in values], "bucket int")
        found = tables.only_touched(spark.read.parquet(path), "bucket", touched)
        assert sorted(r["k"] for r in found.collect()) == list(keys)
        assert len({r[0] for r in found.select(F.input_file_name()).collect()}) == len(keys)
    plan = tables.only_touched(spark.read.parquet(path), "bucket", rows.where("bucket = 1"))
    plan = plan._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*\(bucket#\d+ = 1\)", plan) and "Join" not in plan


def test_history_is_found_without_a_job(spark, tmp_path):
    root = str(tmp_path / "state")
    for batch in (0, 1, 2):
        _store(spark, root, batch, [("a", 1)])
    for batch in (0, 1):
        tables.compact(spark, root, SCHEMA, batch, lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    spark.sparkContext.setJobGroup("history", "look for stored batches")
    found = {upto: tables.latest_snapshot(spark, root, upto) for upto in (0, 1, 2)}
    recent, folded = (tables.read_history(spark, root, SCHEMA, upto) for upto in (2, 1))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("history")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not list(jobs)
    assert found == {0: 0, 1: 1, 2: 1}
    assert recent.agg(F.sum("n")).first()[0] == 3
    assert folded.drop(tables.BATCH_COLUMN).collect() == [("a", 2)]
    assert tables.latest_snapshot(spark, str(tmp_path / "nothing"), 5) is None


def test_listed_partitions_are_replaced(spark, tmp_path):
    path = str(tmp_path / "table")
    ddl = "k string, day date"
    first, second = date(2024, 3, 1), date(2024, 3, 2)
    for rows, touched in (([("a", first), ("b", second), ("c", None)], [first, second, None]), ([("d", first)], [first, None]), ([], [])):
        tables.overwrite_partitions(spark.createDataFrame(rows, ddl), path, ["day"], touched)
    assert sorted(tables.live_rows(spark, path, ddl).select("k", "day").collect()) == [("b", second), ("d", first)]


def test_a_missing_snapshot_raises(spark, tmp_path):
    root = str(tmp_path / "state")
    _store(spark, root, 0, [("a", 1)])
    spark.range(1).select(F.lit(True).alias("done")).write.parquet(
        f"{root}/{tables.SNAPSHOTS_DONE}/{tables.BATCH_COLUMN}=0"
    )
    with pytest.raises(AnalysisException):
        _total(spark, root, 0)


def test_only_a_missing_table_counts_as_absent(spark, tmp_path):
    assert not _exists(spark, str(tmp_path / "nothing"))
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not a Parquet file, made up for this test")
    with pytest.raises(Exception):
        _exists(spark, str(tmp_path / "broken"))
