"""Spark session settings and the shared work folder.

The settings that matter for these jobs:

* adaptive execution, so shuffle partitions are coalesced to their real
  size, sort-merge joins become broadcast joins only when a side measures
  below the threshold at run time, and skewed join partitions are split;
* a UTC session time zone, although every timestamp here is time-zone free
  and no expression depends on it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "adcredit", conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the defaults above plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def sizing_conf(
    input_bytes: int,
    scan_partition_bytes: int = 256 * 1024**2,
    input_bytes_per_shuffle_partition: int = 1024**3,
    max_shuffle_partitions: int = 65536,
) -> dict[str, str]:
    """Partition settings for a run over `input_bytes` of Parquet input.

    Scan tasks read up to `scan_partition_bytes` each. The exchanges in these
    jobs carry a few narrow columns or partial aggregates, far less than the
    input, so shuffles start with one partition per
    `input_bytes_per_shuffle_partition` of input, between 200 and
    `max_shuffle_partitions`: the cap keeps map tasks x reduce partitions (the
    number of shuffle blocks) manageable at 100 TB. Adaptive execution then
    coalesces small partitions to the advisory size and splits a join
    partition far above the skew threshold.
    """
    partitions = min(max_shuffle_partitions, max(200, int(input_bytes // input_bytes_per_shuffle_partition)))
    return {
        "spark.sql.files.maxPartitionBytes": str(scan_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024**2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024**2),
    }


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    Jobs write their outputs, streaming checkpoints and lineage cuts below it.
    When it is unset and Spark runs in local mode, a fresh local folder is
    made and registered; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adcredit-"))
    return spark.sparkContext.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` under the shared folder."""
    return os.path.join(shared_dir(spark), "adcredit", job, uuid.uuid4().hex)


def saved(table: DataFrame, name: str) -> DataFrame:
    """`table` written as Parquet under the shared folder and read back.

    This computes the table once and cuts its lineage: when an executor is
    lost, later steps read the files again instead of repeating earlier ones.
    """
    path = run_dir(table.sparkSession, name)
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
