"""Reading corpus tables and model files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 1000


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus folder ``root``, on any file system that Spark can read.

    Texts are long, so the session is set to pass BATCH_ROWS rows at a time to Python instead of 10,000, which would take
    several times their size in memory of every task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR.

    The driver reads the file once and tasks get its bytes with their function, so executors
    need no copy of it. Such files hold a few MB at most.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
