"""Replacing a change history by its latest changes leaves the fold unchanged."""

from __future__ import annotations

import os

import pytest

from adcredit.operators import lead_changes
from adcredit.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_changes_fold_like_all_changes(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables")
    changes = tables.read_lead_updates(spark, d)
    kept = lead_changes.latest_changes(changes)
    assert kept.columns == changes.columns
    assert kept.count() < changes.count()

    def folded(df):
        return sorted(map(tuple, lead_changes.fold_changes(df).collect()), key=repr)

    assert folded(kept) == folded(changes)
