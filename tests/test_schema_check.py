"""Input files whose columns differ from the declared schema are refused."""

from __future__ import annotations

import os

import pytest
from adcredit.sources import tables


def test_wrong_type_missing_and_extra_columns_are_named(spark, tmp_path):
    path = str(tmp_path / "leads.parquet")
    spark.createDataFrame(
        [(1, "v", 5)], "lead_id bigint, visitor_id string, surplus int"
    ).write.parquet(path)
    with pytest.raises(tables.SchemaMismatch) as err:
        tables.read_leads(spark, str(tmp_path))
    text = str(err.value)
    assert "column lead_id is bigint, declared string" in text
    assert "missing column created_at" in text
    assert "unexpected column surplus" in text


def test_matching_files_read_in_declared_order(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    first = tables.read_sessions(spark, d)
    again = tables.read_sessions(spark, d)
    assert first.schema == again.schema
    assert first.columns[:3] == ["visitor_id", "visit_date", "landing_page"]
    assert first.count() == again.count() > 0
