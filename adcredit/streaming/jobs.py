"""Structured Streaming jobs that keep the main tables and reports current.

Sources are folders where new Parquet files land; each job reads them with
the declared schema, and a restart resumes from the checkpoint, processing
only files not yet committed. Jobs that keep aggregates follow one pattern
(see `adcredit.streaming.tables`): each micro-batch stores a compact partial
result under its batch id, and the output partitions the batch touched are
rebuilt from all stored partials. Partials are order-free (sums, maxima,
distinct pairs), so batch boundaries, arrival order and replays after a
failure never change the result, and rows that arrive days late simply
update their old day.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcredit.functions.expressions import day, is_paid
from adcredit.operators import attribution, lead_changes, performance, spend
from adcredit.sources import schemas
from adcredit.streaming.tables import (
    bucket_of,
    compact,
    live_rows,
    only_touched,
    overwrite_partitions,
    read_history,
    touched_values,
    write_batch,
    write_batch_once,
)

# Batches between snapshots of a job's stored history.
COMPACT_EVERY = 16


def _snapshot_due(batch_id: int, every: int) -> bool:
    return (int(batch_id) + 1) % max(1, int(every)) == 0


def read_landing(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files landing in `path`."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def run_until_caught_up(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str
) -> None:
    """Process everything that has landed, in micro-batches, then stop.

    `availableNow` keeps the micro-batch sizes of `maxFilesPerTrigger` but
    ends when the backlog is done; a scheduler runs the job again later and
    it resumes from `checkpoint`.
    """
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---- sessions ingest -------------------------------------------------------


def ingest_sessions(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Append landing session rows to the typed table partitioned by visit_day.

    The file sink commits each batch's files in its own log, so a batch that
    is replayed after a failure is written once.
    """
    stream = read_landing(spark, landing, schemas.SESSIONS, max_files_per_trigger)
    query = (
        stream.withColumn("visit_day", day("visit_date"))
        .writeStream.queryName("sessions_ingest")
        .format("parquet")
        .partitionBy("visit_day")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table_path)
    )
    query.awaitTermination()


# ---- daily visits ----------------------------------------------------------

DAILY_VISITS_DDL = "visit_date date, visit_count bigint, unique_visitors_count bigint"


def maintain_daily_visits(
    spark: SparkSession,
    landing: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> str:
    """Keep daily visits and distinct visitors current; return the output table's path."""
    counts_root = os.path.join(state_dir, "day_counts")
    pairs_root = os.path.join(state_dir, "day_visitors")
    output = os.path.join(state_dir, "daily_visits")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(day("visit_date").alias("visit_date"), "visitor_id").persist()
        write_batch(batch.groupBy("visit_date").agg(F.count("visitor_id").alias("visit_count")), counts_root, batch_id)
        write_batch(
            batch.where(F.col("visitor_id").isNotNull()).distinct(), pairs_root, batch_id, ["visit_date"]
        )
        touched = touched_values(batch, "visit_date")
        folded = _snapshot_due(batch_id, compact_every)
        if folded:
            compact(
                spark,
                counts_root,
                "visit_date date, visit_count bigint",
                batch_id,
                lambda h: h.groupBy("visit_date").agg(F.sum("visit_count").alias("visit_count")),
            )
            compact(spark, pairs_root, "visitor_id string, visit_date date", batch_id, lambda h: h.distinct(), ["visit_date"])
        counts = read_history(spark, counts_root, "visit_date date, visit_count bigint", batch_id)
        pairs = read_history(spark, pairs_root, "visitor_id string, visit_date date", batch_id)
        totals = only_touched(counts, "visit_date", touched).groupBy("visit_date").agg(
            F.sum("visit_count").alias("visit_count")
        )
        # The snapshot of this batch already has each visitor of a day once.
        visitors = F.count("visitor_id") if folded else F.countDistinct("visitor_id")
        uniques = only_touched(pairs, "visit_date", touched).groupBy("visit_date").agg(
            visitors.alias("unique_visitors_count")
        )
        rows = totals.join(uniques, totals["visit_date"].eqNullSafe(uniques["visit_date"]), "left").select(
            totals["visit_date"],
            "visit_count",
            F.coalesce("unique_visitors_count", F.lit(0).cast("bigint")).alias("unique_visitors_count"),
        )
        overwrite_partitions(rows, output, ["visit_date"], touched)
        batch.unpersist()

    run_until_caught_up(
        read_landing(spark, landing, schemas.SESSIONS, max_files_per_trigger),
        handle,
        os.path.join(state_dir, "_checkpoint"),
        "daily_visits",
    )
    return output


def read_daily_visits(spark: SparkSession, output: str) -> DataFrame:
    return live_rows(spark, output, DAILY_VISITS_DDL).select("visit_date", "visit_count", "unique_visitors_count")


# ---- last paid visit -------------------------------------------------------

LAST_PAID_VISIT_DDL = "visitor_id string, last_visit timestamp_ntz, bucket int"


def maintain_last_paid_visit(
    spark: SparkSession,
    landing: str,
    state_dir: str,
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> str:
    """Keep each visitor's latest paid visit current, rewriting only touched visitor buckets."""
    partial_root = os.path.join(state_dir, "partials")
    output = os.path.join(state_dir, "last_paid_visit")

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = attribution.last_paid_visit(batch).withColumn("bucket", bucket_of("visitor_id", buckets)).persist()
        write_batch(partial, partial_root, batch_id, ["bucket"])
        touched = touched_values(partial, "bucket")
        partial.unpersist()
        folded = _snapshot_due(batch_id, compact_every)
        if folded:
            compact(spark, partial_root, LAST_PAID_VISIT_DDL, batch_id, _latest_per_visitor, ["bucket"])
        history = only_touched(read_history(spark, partial_root, LAST_PAID_VISIT_DDL, batch_id), "bucket", touched)
        # The snapshot of this batch already has one row per visitor.
        rows = history.drop("batch_id") if folded else _latest_per_visitor(history)
        overwrite_partitions(rows, output, ["bucket"], touched)

    run_until_caught_up(
        read_landing(spark, landing, schemas.SESSIONS, max_files_per_trigger),
        handle,
        os.path.join(state_dir, "_checkpoint"),
        "last_paid_visit",
    )
    return output


def _latest_per_visitor(partials: DataFrame) -> DataFrame:
    return (
        partials.groupBy("bucket", "visitor_id")
        .agg(F.max("last_visit").alias("last_visit"))
        .select("visitor_id", "last_visit", "bucket")
    )


def read_last_paid_visit(spark: SparkSession, output: str) -> DataFrame:
    return live_rows(spark, output, LAST_PAID_VISIT_DDL).select("visitor_id", "last_visit")


# ---- daily spend -----------------------------------------------------------

DAILY_SPEND_DDL = "campaign_date date, spent bigint"


def _feed_streams(
    spark: SparkSession, landings: dict[str, str], max_files_per_trigger: int | None
) -> DataFrame:
    parts = [
        read_landing(spark, path, schemas.AD_SPEND, max_files_per_trigger).select(
            F.lit(label).alias("feed"), *schemas.AD_SPEND.fieldNames()
        )
        for label, path in landings.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def maintain_daily_spend(
    spark: SparkSession,
    landings: dict[str, str],
    state_dir: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> str:
    """Keep total spend per day over all feeds current; return the output table's path."""
    partial_root = os.path.join(state_dir, "partials")
    output = os.path.join(state_dir, "daily_spend")

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = (
            batch.groupBy(day("campaign_date").alias("campaign_date"))
            .agg(F.sum("daily_spent").alias("spent"), F.count("daily_spent").alias("n"))
            .persist()
        )
        write_batch(partial, partial_root, batch_id)
        touched = partial.select("campaign_date")
        history = read_history(spark, partial_root, "campaign_date date, spent bigint, n bigint", batch_id)
        rows = _day_totals(only_touched(history, "campaign_date", touched)).select(
            "campaign_date", F.when(F.col("n") > 0, F.col("spent")).alias("spent")
        )
        overwrite_partitions(rows, output, ["campaign_date"], touched)
        if _snapshot_due(batch_id, compact_every):
            compact(spark, partial_root, "campaign_date date, spent bigint, n bigint", batch_id, _day_totals)
        partial.unpersist()

    run_until_caught_up(
        _feed_streams(spark, landings, max_files_per_trigger),
        handle,
        os.path.join(state_dir, "_checkpoint"),
        "daily_spend",
    )
    return output


def _day_totals(partials: DataFrame) -> DataFrame:
    """Spend and number of non-NULL spend rows per day, summed over partials."""
    return partials.groupBy("campaign_date").agg(F.sum("spent").alias("spent"), F.sum("n").alias("n"))


def read_daily_spend(spark: SparkSession, output: str) -> DataFrame:
    return live_rows(spark, output, DAILY_SPEND_DDL).select("campaign_date", "spent")


# ---- lead changes ----------------------------------------------------------

MERGED_LEADS_DDL = (
    "lead_id string, visitor_id string, created_at timestamp_ntz, amount bigint, "
    "closing_reason string, status_id bigint, bucket int"
)


def maintain_leads(
    spark: SparkSession,
    leads: DataFrame,
    changes_landing: str,
    state_dir: str,
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> str:
    """Keep the merged leads table current as CRM changes land; return its path.

    On the first run the consistent base rows are written, bucketed by
    lead_id; conflicting base rows are set apart. Each batch stores its
    changes of known leads by bucket, sets apart changes of unknown leads
    and unknown ops, and rebuilds the touched buckets of the merged table
    from the base and the fold of every stored change.
    """
    base_path = os.path.join(state_dir, "base")
    changes_root = os.path.join(state_dir, "changes")
    output = os.path.join(state_dir, "leads")
    known_ids_path = os.path.join(state_dir, "known_lead_ids")
    if not _exists(spark, known_ids_path):
        # First run: seed the base and the merged table. The list of known
        # lead ids is written last and marks a completed seed.
        base, conflicting_ids = lead_changes.base_leads(leads)
        base.withColumn("bucket", bucket_of("lead_id", buckets)).write.mode("overwrite").partitionBy(
            "bucket"
        ).parquet(base_path)
        leads.join(conflicting_ids, "lead_id", "left_semi").write.mode("overwrite").parquet(
            os.path.join(state_dir, "conflicting_leads")
        )
        seeded = spark.read.parquet(base_path)
        overwrite_partitions(seeded.select(*lead_changes.LEAD_COLUMNS, "bucket"), output, ["bucket"], seeded)
        leads.select("lead_id").distinct().write.mode("overwrite").parquet(known_ids_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        known_ids = spark.read.parquet(known_ids_path)
        known, unknown, invalid = lead_changes.split_changes(batch, known_ids)
        write_batch(unknown, os.path.join(state_dir, "unknown_lead_changes"), batch_id)
        write_batch(invalid, os.path.join(state_dir, "invalid_lead_changes"), batch_id)
        keyed = known.withColumn("bucket", bucket_of("lead_id", buckets))
        write_batch(keyed, changes_root, batch_id, ["bucket"])
        touched = keyed.select("bucket").distinct()
        history = read_history(spark, changes_root, _ddl(schemas.LEAD_UPDATES) + ", bucket int", batch_id)
        folded = lead_changes.fold_changes(only_touched(history, "bucket", touched))
        base = only_touched(spark.read.parquet(base_path), "bucket", touched)
        merged = lead_changes.apply_folded(base, folded).withColumn("bucket", bucket_of("lead_id", buckets))
        overwrite_partitions(merged, output, ["bucket"], touched)
        if _snapshot_due(batch_id, compact_every):
            compact(
                spark,
                changes_root,
                _ddl(schemas.LEAD_UPDATES) + ", bucket int",
                batch_id,
                lead_changes.latest_changes,
                ["bucket"],
            )
        batch.unpersist()

    run_until_caught_up(
        read_landing(spark, changes_landing, schemas.LEAD_UPDATES, max_files_per_trigger),
        handle,
        os.path.join(state_dir, "_checkpoint"),
        "lead_changes",
    )
    return output


def read_leads(spark: SparkSession, output: str) -> DataFrame:
    return live_rows(spark, output, MERGED_LEADS_DDL).select(*lead_changes.LEAD_COLUMNS)


# ---- campaign performance --------------------------------------------------

ATTRIBUTION_STATE_DDL = (
    "visitor_id string, visit_date date, utm_source string, utm_medium string, utm_campaign string, "
    "lead_id string, created_at timestamp_ntz, amount bigint, status_id bigint, weight bigint, bucket int"
)

SESSION_STATE_DDL = (
    "visitor_id string, visit_date timestamp_ntz, source string, medium string, campaign string, bucket int"
)
LEAD_STATE_DDL = (
    "lead_id string, visitor_id string, created_at timestamp_ntz, amount bigint, "
    "closing_reason string, status_id bigint, bucket int"
)

CAMPAIGN_PERFORMANCE_DDL = (
    "visit_date date, utm_source string, utm_medium string, utm_campaign string, visitors_count bigint, "
    "total_cost string, leads_count bigint, purchases_count bigint, revenue bigint"
)

SPEND_STATE_DDL = "feed string, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in schemas.AD_SPEND.fields
)

_ENVELOPE = {
    "s": schemas.SESSIONS,
    "l": schemas.LEADS,
    "a": schemas.AD_SPEND,
}


def maintain_campaign_performance(
    spark: SparkSession,
    landings: dict[str, str],
    state_dir: str,
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> str:
    """Keep the campaign report current as sessions, leads and spend land; return its path.

    `landings` names folders for 'sessions', 'leads', 'ya_ads' and 'vk_ads'.
    Attribution is a per-visitor result, so it is kept by visitor bucket: a
    batch rebuilds the attribution rows of the buckets its visitors fall in,
    from the stored sessions and leads of those buckets only. A later paid
    visit thereby moves the visitor's credit. Days on which attribution rows
    came, went or changed, or for which spend landed, then get new report
    rows from the attribution state and the stored spend of those days; the
    report's other days are left as they are.

    Snapshots keep only sessions and leads that can still be credited: a
    visitor's latest paid time never moves back, so sessions and leads
    before it, and rows without a visitor, can never win again.
    """
    sessions_root = os.path.join(state_dir, "sessions")
    leads_root = os.path.join(state_dir, "leads")
    spend_root = os.path.join(state_dir, "spend")
    days_root = os.path.join(state_dir, "changed_days")
    attribution_path = os.path.join(state_dir, "attribution")
    report_path = os.path.join(state_dir, "campaign_performance")

    def envelope(kind: str, df: DataFrame, feed: str | None = None) -> DataFrame:
        cols = []
        for k, sch in _ENVELOPE.items():
            if k == kind:
                cols.append(F.struct(*[F.col(c) for c in sch.fieldNames()]).alias(k))
            else:
                cols.append(F.lit(None).cast(sch).alias(k))
        return df.select(F.lit(kind).alias("kind"), F.lit(feed).cast("string").alias("feed"), *cols)

    stream = envelope("s", read_landing(spark, landings["sessions"], schemas.SESSIONS, max_files_per_trigger))
    stream = stream.unionByName(
        envelope("l", read_landing(spark, landings["leads"], schemas.LEADS, max_files_per_trigger))
    )
    for label, name in schemas.AD_FEEDS.items():
        stream = stream.unionByName(
            envelope("a", read_landing(spark, landings[name], schemas.AD_SPEND, max_files_per_trigger), label)
        )

    session_cols = ["visitor_id", "visit_date", "source", "medium", "campaign"]
    lead_cols = ["lead_id", "visitor_id", "created_at", "amount", "closing_reason", "status_id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new_sessions = batch.where(F.col("kind") == "s").select("s.*").select(*session_cols)
        new_leads = batch.where(F.col("kind") == "l").select("l.*").select(*lead_cols)
        new_spend = batch.where(F.col("kind") == "a").select("feed", "a.*")
        write_batch(new_sessions.withColumn("bucket", bucket_of("visitor_id", buckets)), sessions_root, batch_id, ["bucket"])
        write_batch(new_leads.withColumn("bucket", bucket_of("visitor_id", buckets)), leads_root, batch_id, ["bucket"])
        write_batch(new_spend, spend_root, batch_id)

        visitors = batch.where("kind != 'a'").select(F.coalesce("s.visitor_id", "l.visitor_id").alias("visitor_id"))
        touched = touched_values(visitors.select(bucket_of("visitor_id", buckets).alias("bucket")), "bucket")
        last = None
        if _snapshot_due(batch_id, compact_every):
            # Taken before the attribution, which then reads the shorter snapshots and the same latest visits.
            last = attribution.last_paid_visit(read_history(spark, sessions_root, SESSION_STATE_DDL, batch_id)).persist()
            compact(spark, sessions_root, SESSION_STATE_DDL, batch_id,
                    lambda h: _still_creditable(h, last, "visit_date"), ["bucket"])
            compact(spark, leads_root, LEAD_STATE_DDL, batch_id,
                    lambda h: _still_creditable(h, last, "created_at"), ["bucket"])
            compact(spark, spend_root, SPEND_STATE_DDL, batch_id, _spend_per_day)
        sess = read_history(spark, sessions_root, SESSION_STATE_DDL, batch_id)
        lds = read_history(spark, leads_root, LEAD_STATE_DDL, batch_id)
        sess = only_touched(sess, "bucket", touched).drop("batch_id")
        lds = only_touched(lds, "bucket", touched).drop("batch_id")
        rows = attribution.weighted_attribution(sess, lds, last_visits=last)
        rows = rows.withColumn("bucket", bucket_of("visitor_id", buckets)).persist()
        before = only_touched(live_rows(spark, attribution_path, ATTRIBUTION_STATE_DDL), "bucket", touched)
        spend_days = new_spend.select(day("campaign_date").alias("visit_date"))
        changed = write_batch_once(_changed_days(before, rows).unionByName(spend_days).distinct(), days_root, batch_id)
        days = touched_values(changed, "visit_date")
        overwrite_partitions(rows, attribution_path, ["bucket"], touched, ["visit_date"])
        rows.unpersist()
        if last is not None:
            last.unpersist()
        batch.unpersist()

        state = only_touched(live_rows(spark, attribution_path, ATTRIBUTION_STATE_DDL), "visit_date", days).drop("bucket")
        ads = read_history(spark, spend_root, SPEND_STATE_DDL, batch_id).withColumn("visit_date", day("campaign_date"))
        ads = only_touched(ads, "visit_date", days).drop("visit_date", "batch_id")
        feeds = {label: ads.where(F.col("feed") == label).drop("feed") for label in schemas.AD_FEEDS}
        report = performance.as_report(
            performance.numeric_campaign_performance(state, spend.campaign_day_spend(feeds))
        )
        overwrite_partitions(report, report_path, ["visit_date"], days)

    run_until_caught_up(stream, handle, os.path.join(state_dir, "_checkpoint"), "campaign_performance")
    return report_path


def _changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days on which the two tables differ in any row, or in how often they have it."""
    columns = after.columns
    either = before.select(*columns, F.lit(-1).alias("n")).unionByName(after.select(*columns, F.lit(1).alias("n")))
    return either.groupBy(*columns).agg(F.sum("n").alias("n")).where("n != 0").select("visit_date").distinct()


def _spend_per_day(rows: DataFrame) -> DataFrame:
    """Spend rows summed per feed, day (as midnight), campaign key and creative; same columns."""
    return (
        rows.groupBy(
            "feed",
            day("campaign_date").cast("timestamp_ntz").alias("campaign_date"),
            "utm_source",
            "utm_medium",
            "utm_campaign",
            "utm_content",
        )
        .agg(F.sum("daily_spent").alias("daily_spent"))
        .select(*rows.columns)
    )


def _still_creditable(rows: DataFrame, last_visits: DataFrame, time_col: str) -> DataFrame:
    """Rows of known visitors at or after the visitor's latest paid visit (all rows if none yet)."""
    known = rows.where(F.col("visitor_id").isNotNull())
    last = last_visits.where(F.col("visitor_id").isNotNull())
    joined = known.join(last, "visitor_id", "left")
    return joined.where(F.col("last_visit").isNull() | (F.col(time_col) >= F.col("last_visit"))).select(*rows.columns)


def read_campaign_performance(spark: SparkSession, report_path: str) -> DataFrame:
    """The current report, sorted."""
    report = live_rows(spark, report_path, CAMPAIGN_PERFORMANCE_DDL).select(*[c.split()[0] for c in CAMPAIGN_PERFORMANCE_DDL.split(", ")])
    return report.orderBy(*performance.performance_order())


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a table at `path`. Any error but a missing path is raised, not taken for a first run."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
