"""CSV export of small, bounded reports.

The exported reports are top-k tables, so they are computed once, brought to
Spark's driver and written as one file. Every field is quoted, quotes within
a field are doubled, lines end with CRLF and text is UTF-8 and otherwise
unchanged. NULL and empty text are both written as "".
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame


def export_report_csv(report: DataFrame, path: str) -> DataFrame:
    """Write the few rows of `report` as one CSV file in the new folder `path`; return the rows written."""
    spark, rows = report.sparkSession, report.collect()
    text = io.StringIO()
    writer = csv.writer(text, quoting=csv.QUOTE_ALL, lineterminator="\r\n")
    writer.writerow(report.columns)
    writer.writerows(rows)
    lines = spark.createDataFrame([(text.getvalue().removesuffix("\r\n"),)], "value string")
    lines.coalesce(1).write.mode("errorifexists").option("lineSep", "\r\n").text(path)
    return spark.createDataFrame(rows, report.schema)
