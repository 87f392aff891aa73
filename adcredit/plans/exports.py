"""Export jobs: the top rows of the two main reports, saved as CSV.

Each job writes into a new folder under the cluster's shared folder (or the
folder given) and returns the rows it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adcredit.operators import attribution, performance
from adcredit.plans.inputs import Inputs
from adcredit.session import run_dir
from adcredit.sources.export import export_report_csv


def top_attributed_deals(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 10) -> DataFrame:
    """The k largest credited deals of the visitor-level report, saved as CSV."""
    i = Inputs(spark, tables_dir)
    top = attribution.top_attributed_deals(attribution.last_paid_click_report(i.sessions, i.leads), k)
    return export_report_csv(top, output_dir or run_dir(spark, "top_attributed_deals"))


def top_campaigns(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 15) -> DataFrame:
    """The k highest-revenue rows of the campaign report, saved as CSV."""
    i = Inputs(spark, tables_dir)
    top = performance.top_campaigns(i.campaign_report, k)
    return export_report_csv(top, output_dir or run_dir(spark, "top_campaigns"))
