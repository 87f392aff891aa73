"""Bytes and rows of an exported report."""

from __future__ import annotations

from pathlib import Path

from adcredit.sources.export import export_report_csv


def test_text_is_written_unchanged(spark, tmp_path):
    texts = ['a "quoted" word', "two\nlines", "back\\slash", "  outer spaces ", "", "Оплата получена", None]
    rows = [(i, text) for i, text in enumerate(texts)]
    report = spark.createDataFrame(rows, "n int, reason string").orderBy("n")
    written = export_report_csv(report, str(tmp_path / "report"))
    assert [tuple(r) for r in written.collect()] == rows
    (part,) = Path(tmp_path / "report").glob("part-*")
    cells = [("n", "reason"), *((str(i), (text or "").replace('"', '""')) for i, text in rows)]
    assert part.read_bytes() == "".join(f'"{a}","{b}"\r\n' for a, b in cells).encode()
