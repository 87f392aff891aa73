"""The dashboard refresh writes every dataset, each equal to its own statement's rows."""

from __future__ import annotations

import os

import pytest

from adcredit.plans import dashboard, report_sql
from tests.compare import diff, duck_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_writes_every_dataset_as_its_statement(spark, data_root, folder, tmp_path):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    out = str(tmp_path / "dashboard")
    paths = dashboard.refresh_dashboard(spark, tables_dir, out)
    assert set(paths) == set(dashboard.DATASETS)
    assert len(dashboard.DATASETS) == 31
    for name in dashboard.DATASETS:
        sql = getattr(report_sql, f"{name.upper()}_SQL")
        cols, expected = duck_rows(tables_dir, sql)
        df = spark.read.parquet(paths[name])
        assert df.columns == cols, name
        problem = diff([tuple(r) for r in df.collect()], expected)
        assert problem == "", f"{name}: {problem}"
