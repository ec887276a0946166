"""Keep the current version of revised or repeated rows.

``latest_by`` resolves revisions with one aggregation: the maximum of
``struct(version, value)`` picks the value of the latest version, and among
rows tied on the version the largest non-null value (NULL sorts below every
value in struct ordering). It aggregates partially before the shuffle, so a
hot key costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], version: str,
              values: Sequence[str], keep_version: bool = True) -> DataFrame:
    """One row per key: each value from the latest ``version``, ties to the largest."""
    aggs = [F.max(F.struct(F.col(version).alias("v"), F.col(c).alias("x"))).alias(f"_m_{c}")
            for c in values]
    aggs.append(F.max(version).alias(version))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col(f"_m_{c}.x").alias(c) for c in values]]
    if keep_version:
        cols.append(version)
    return out.select(*cols)


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             values: Sequence[str]) -> DataFrame:
    """One row per key: the whole row that is smallest by ``order``."""
    out = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order])).alias("_first"))
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in values])
