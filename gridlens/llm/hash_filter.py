"""Bloom filters of fixed size over columns of 64-bit hashes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 18  # 64 bits each: 2 MB


def filter_of(rows: DataFrame, column: str) -> np.ndarray:
    """Two bits for every hash in ``column``, in FILTER_WORDS 64-bit words, whatever the number of rows."""
    bits = rows.select(F.explode(F.array(column, F.shiftrightunsigned(column, 32))).alias("h"))
    found = (bits.groupBy(F.shiftright("h", 6).bitwiseAND(F.lit(FILTER_WORDS - 1)).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(h & 63 as int))")).alias("bits")).toPandas())
    table = np.zeros(FILTER_WORDS, np.int64)
    table[found["word"].to_numpy(int)] = found["bits"].to_numpy(np.int64)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among those of the filter; never false for one that is."""
    def bit(h: np.ndarray) -> np.ndarray:
        return (table[(h >> 6) & (FILTER_WORDS - 1)] >> (h & 63)) & 1 == 1

    held = bit(hashes)
    held[held] = bit((hashes[held].view(np.uint64) >> np.uint64(32)).view(np.int64))
    return held
