"""Schema-checked readers for the raw inputs.

A reader compares the file's own schema with the declared one (names and
types, order free) and then reads the files with the declared schema, so
only those columns reach the Parquet scan and later column pruning still
applies.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcredit.sources import schemas


class SchemaMismatch(ValueError):
    """Input files whose columns or types differ from the declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table under a directory of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def check_schema(df: DataFrame, declared: T.StructType, what: str) -> DataFrame:
    """Fail unless `df` has exactly the declared columns and types; return them in declared order."""
    found = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in declared.fields}
    problems = []
    for name, dtype in wanted.items():
        if name not in found:
            problems.append(f"missing column {name} {dtype.simpleString()}")
        elif found[name] != dtype:
            problems.append(f"column {name} is {found[name].simpleString()}, declared {dtype.simpleString()}")
    for name in found:
        if name not in wanted:
            problems.append(f"unexpected column {name}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    if list(found) == list(wanted):
        return df
    return df.select(*[F.col(n) for n in wanted])


FOOTERS_AT_ONCE = 16


def check_every_file(table: DataFrame, path: str, declared: T.StructType, what: str) -> None:
    """Fail unless each file of `table` has the declared columns and types.

    Schema inference looks at one file, and a column that another file lacks
    would be read as NULL. Only the footers are read, several at a time.
    """
    files = [unquote(f) for f in table.inputFiles()]
    if len(files) < 2:
        return
    reader = table.sparkSession.read.option("basePath", path)
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for _ in pool.map(lambda f: check_schema(reader.parquet(f), declared, f"{what}, {f}"), files):
            pass


# (application id, path) pairs whose files have matched their declared schema.
_CHECKED: set[tuple[str, str]] = set()


def read_table(
    spark: SparkSession, path: str, declared: T.StructType, what: str | None = None, recheck: bool = False
) -> DataFrame:
    """Read Parquet at `path` with the declared schema, after checking the files against it.

    The check reads the files' own schema from a Parquet footer. It runs on
    the first read of a path in a Spark application (or always, with
    `recheck`, which looks at every file); later reads go straight to the declared schema, which spares
    the footer read and schema inference that every report would otherwise
    repeat. A file that later changes a column's type still fails when it
    is scanned.
    """
    key = (spark.sparkContext.applicationId, path)
    if recheck or key not in _CHECKED:
        found = spark.read.parquet(path)
        check_schema(found, declared, what or path)
        if recheck:
            check_every_file(found, path, declared, what or path)
        _CHECKED.add(key)
    return spark.read.schema(declared).parquet(path)


def read_sessions_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sessions table as delivered, or as a job wrote it in folders by visit_day, without that column."""
    path = table_path(tables_dir, "sessions")
    check_schema(spark.read.parquet(path).drop("visit_day"), schemas.SESSIONS, "sessions")
    return spark.read.schema(schemas.SESSIONS).parquet(path).select(*schemas.SESSIONS.names)


def read_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "sessions"), schemas.SESSIONS, "sessions")


def read_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "leads"), schemas.LEADS, "leads")


def read_lead_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "lead_updates"), schemas.LEAD_UPDATES, "lead_updates")


def read_ad_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """One spend DataFrame per ad platform, keyed by feed label ('ya', 'vk')."""
    return {
        label: read_table(spark, table_path(tables_dir, name), schemas.AD_SPEND, name)
        for label, name in schemas.AD_FEEDS.items()
    }


def stack_ad_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """All feeds as one table with a leading `feed` label column; rows kept as they are."""
    parts = [df.select(F.lit(label).alias("feed"), *df.columns) for label, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
