"""The four raw inputs of one run and the intermediate tables shared by reports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from adcredit.operators import attribution, performance, spend
from adcredit.sources import tables


class Inputs:
    """Schema-checked inputs read from a folder of Parquet tables.

    Derived tables are built lazily and once per instance, so reports that
    share an instance share one logical plan for them.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @cached_property
    def sessions(self) -> DataFrame:
        return tables.read_sessions(self.spark, self.tables_dir)

    @cached_property
    def leads(self) -> DataFrame:
        return tables.read_leads(self.spark, self.tables_dir)

    @cached_property
    def lead_updates(self) -> DataFrame:
        return tables.read_lead_updates(self.spark, self.tables_dir)

    @cached_property
    def feeds(self) -> dict[str, DataFrame]:
        return tables.read_ad_feeds(self.spark, self.tables_dir)

    @cached_property
    def attribution(self) -> DataFrame:
        """Row-level last-paid attribution (every repeated row kept)."""
        return attribution.last_paid_attribution(self.sessions, self.leads)

    @cached_property
    def weighted_attribution(self) -> DataFrame:
        """Attribution with copies of a winning session folded into a weight; for aggregates."""
        return attribution.weighted_attribution(self.sessions, self.leads)

    @cached_property
    def campaign_spend(self) -> DataFrame:
        return spend.campaign_day_spend(self.feeds)

    @cached_property
    def content_spend(self) -> DataFrame:
        return spend.content_day_spend(self.feeds)

    @cached_property
    def dashboard_table(self) -> DataFrame:
        """The dashboard's campaign table, unsorted, numeric cost."""
        return performance.numeric_campaign_performance(self.weighted_attribution, self.content_spend)

    @cached_property
    def campaign_report(self) -> DataFrame:
        """The campaign report, unsorted, text cost."""
        return performance.as_report(
            performance.numeric_campaign_performance(self.weighted_attribution, self.campaign_spend)
        )
