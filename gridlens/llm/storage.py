"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from ..session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the session's checkpoint folder.

    Cuts the lineage, is computed once however often it is read, and outlives lost executors. The
    folder's owner clears it like other checkpoints, since returned frames may still read from it.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
