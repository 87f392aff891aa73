"""Values at the edges of number and time types."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adcredit.functions.expressions import floor_div, millis_text
from adcredit.operators.multi_touch import _millionths


def test_time_text_does_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = ["2023-03-12 02:30:00", "2023-06-01 10:00:00.5", "2023-06-01 10:00:00.123999", None]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t string")
        found = rows.orderBy("i").select(millis_text(F.col("t").cast("timestamp_ntz"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in found] == ["2023-03-12 02:30:00.000", "2023-06-01 10:00:00.500", "2023-06-01 10:00:00.123", None]


def test_floor_div_is_exact_beyond_doubles(spark):
    hour = 3_600_000_000
    values = [hour * 5_000_000 - 1, hour * 5_000_000, -1, 0, -hour]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert [r[0] for r in rows.select(floor_div(F.col("v"), hour)).collect()] == [v // hour for v in values]


def test_credit_of_a_very_large_deal(spark):
    row = spark.createDataFrame([(10**13, 1, 3)], "won_amount long, touches long, lead_touches long")
    assert int(row.select(_millionths("won_amount")).first()[0]) == (10**13 * 2_000_000 + 3) // 6
