"""Sets of numbers as bitmaps of fixed size, small enough for every task whatever the data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = 4096
"""Bytes of the pieces in which Spark builds a bitmap."""


def bitmap(numbers: DataFrame, column: str, bits: int) -> np.ndarray:
    """2**bits bits, of which those at the numbers in `column` (0 to 2**bits - 1) are set."""
    number = F.col(column) + 1
    parts = numbers.groupBy(F.bitmap_bucket_number(number).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")
    )
    table = np.zeros(1 << (bits - 3), np.uint8)
    for part, found in parts.collect():  # bounded by the size of the table
        table[(part - 1) * PART : part * PART] = np.frombuffer(found, np.uint8)
    return table


def holds(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether the bits at some numbers are set."""
    return (table[numbers >> 3] >> (numbers & 7).astype(np.uint8) & 1).astype(bool)
