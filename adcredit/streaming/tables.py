"""Table helpers for micro-batch jobs.

Streaming jobs here keep their state as Parquet tables in a shared folder and
update them from `foreachBatch`. Two rules make a replayed batch harmless
(Spark replays the last batch after a failure):

* a batch's own rows go to a folder named after its batch id, written with
  overwrite, so a replay replaces them instead of adding them twice;
* derived tables are rewritten partition by partition from those per-batch
  folders, so the result depends only on which batches exist, never on how
  often one ran.

Every few batches a job folds its stored batches into a snapshot
(`compact`), and later batches read the snapshot plus the batches after it
(`read_history`), so a long-running job does not reread all of its history.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "batch_id"


def read_or_empty(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """The table at `path`, or no rows where nothing has been written yet; any other error is raised.

    The schema is given, so that no job has to look for it in the files.
    """
    try:
        return spark.read.schema(schema_ddl).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema_ddl)
        raise


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one batch's rows to `root/batch_id=<id>`, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(root, f"{BATCH_COLUMN}={int(batch_id)}"))


def read_batches(spark: SparkSession, root: str, schema_ddl: str, upto: int | None = None) -> DataFrame:
    """All rows written by `write_batch` under `root` (empty if none), optionally up to a batch id."""
    df = read_or_empty(spark, root, schema_ddl + f", {BATCH_COLUMN} bigint")
    if upto is not None:
        df = df.where(F.col(BATCH_COLUMN) <= F.lit(int(upto)))
    return df


def write_batch_once(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write one batch's rows unless an earlier attempt has finished doing so; return what is stored.

    For rows that compare a derived table with its next state: once the table has been
    rewritten, a batch that runs again would find no difference.
    """
    path, done = (os.path.join(folder, f"{BATCH_COLUMN}={int(batch_id)}") for folder in (root, root + "_done"))
    if not read_or_empty(df.sparkSession, done, "done boolean").inputFiles():
        df.write.mode("overwrite").parquet(path)
        df.sparkSession.range(1).select(F.lit(True).alias("done")).write.mode("overwrite").parquet(done)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Snapshots of folded history live beside the per-batch folders; names that
# start with "_" are skipped when Spark lists the batch folders.
SNAPSHOTS = "_snapshots"
SNAPSHOTS_DONE = "_snapshots_done"


def _snapshot_path(root: str, batch_id: int) -> str:
    return os.path.join(root, SNAPSHOTS, f"{BATCH_COLUMN}={int(batch_id)}")


def latest_snapshot(spark: SparkSession, root: str, upto: int) -> int | None:
    """Batch id of the newest completed snapshot at or before `upto`, if any.

    The ids are in the names of the markers' folders, so the markers are listed, not read.
    """
    done = read_or_empty(spark, os.path.join(root, SNAPSHOTS_DONE), f"done boolean, {BATCH_COLUMN} bigint")
    ids = [int(os.path.basename(os.path.dirname(file)).removeprefix(f"{BATCH_COLUMN}=")) for file in done.inputFiles()]
    return max((i for i in ids if i <= int(upto)), default=None)


def read_history(spark: SparkSession, root: str, schema_ddl: str, upto: int) -> DataFrame:
    """Everything stored under `root` up to batch `upto`: newest snapshot plus later batches.

    Batch folders at or before the snapshot are pruned by their batch id, so
    the work grows with the snapshot and the batches since, not with the
    whole history.
    """
    snap = latest_snapshot(spark, root, upto)
    if snap is None:
        return read_batches(spark, root, schema_ddl, upto)
    # A completed snapshot that cannot be read must fail: an empty one would lose all history before it.
    base = spark.read.schema(schema_ddl).parquet(_snapshot_path(root, snap))
    base = base.withColumn(BATCH_COLUMN, F.lit(int(snap)))
    if snap == int(upto):
        return base
    recent = read_batches(spark, root, schema_ddl, upto)
    return recent.where(F.col(BATCH_COLUMN) > F.lit(int(snap))).unionByName(base.select(*recent.columns))


def compact(
    spark: SparkSession,
    root: str,
    schema_ddl: str,
    batch_id: int,
    fold: Callable[[DataFrame], DataFrame],
    partition_by: list[str] | None = None,
) -> None:
    """Fold the history up to `batch_id` into a snapshot that later batches read instead.

    `fold` must give rows with the same columns whose further folding gives
    the same result as the rows it replaces (maxima, sums, distinct rows, the
    latest change). The snapshot counts only once its done marker exists, so
    a run stopped while writing it leaves the history as it was. A batch that
    runs again after a restart keeps its finished snapshot, which it also reads.
    """
    if latest_snapshot(spark, root, batch_id) == batch_id:
        return
    history = read_history(spark, root, schema_ddl, batch_id).drop(BATCH_COLUMN)
    writer = fold(history).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(_snapshot_path(root, batch_id))
    spark.range(1).select(F.lit(True).alias("done")).write.mode("overwrite").parquet(
        os.path.join(root, SNAPSHOTS_DONE, f"{BATCH_COLUMN}={int(batch_id)}")
    )


def touched_values(touched: DataFrame, column: str) -> list:
    """The distinct values of `column`, at most one per bucket or day, fetched.

    A batch that needs them more than once fetches them once and passes the list on.
    """
    return [row[0] for row in touched.select(column).distinct().collect()]


def only_touched(rows: DataFrame, column: str, touched: DataFrame | list) -> DataFrame:
    """Rows whose `column` has one of the values in `touched` (NULL equals NULL).

    The values are put into the filter, so that partitions without them are
    not read; a join would read all.
    """
    values = touched if isinstance(touched, list) else touched_values(touched, column)
    wanted = F.col(column).isin([value for value in values if value is not None])
    return rows.where(wanted | F.col(column).isNull() if None in values else wanted)


LIVE_COLUMN = "_live"


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: list[str], touched: DataFrame | list, sort_by: list[str] | None = None
) -> None:
    """Replace the partitions of `path` listed in `touched` with the rows of `df`.

    `touched` is a table with the columns `partition_by`, or a list of values of its only column.

    Each touched partition also gets one placeholder row (`_live` false), so
    a partition whose rows all went away is still replaced, and emptied,
    rather than left as it was. Readers keep rows with `_live` true
    (`live_rows`). Files sorted by `sort_by` let readers skip parts by those columns.
    """
    if isinstance(touched, list):
        (column,) = partition_by
        ddl = f"{column} {df.schema[column].dataType.simpleString()}"
        placeholders = df.sparkSession.createDataFrame([(value,) for value in touched], ddl).coalesce(1)
    else:
        placeholders = touched.select(*partition_by).distinct()
    for f in df.schema.fields:
        if f.name not in partition_by:
            placeholders = placeholders.withColumn(f.name, F.lit(None).cast(f.dataType))
    rows = df.withColumn(LIVE_COLUMN, F.lit(True)).unionByName(
        placeholders.select(*df.columns).withColumn(LIVE_COLUMN, F.lit(False))
    )
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def live_rows(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Rows of a table written by `overwrite_partitions`, placeholders removed."""
    df = read_or_empty(spark, path, schema_ddl + f", {LIVE_COLUMN} boolean")
    return df.where(F.col(LIVE_COLUMN)).drop(LIVE_COLUMN)


def bucket_of(col: str, buckets: int):
    """Stable bucket number of a key, for partitioning state by key."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(int(buckets))).cast("int")
