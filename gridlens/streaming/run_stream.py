"""Training-log analytics as Structured Streaming jobs.

The log is read as a file stream. Each micro-batch parses its lines, appends
lines not seen before to an append-only line store (keyed by file and line
number, so a replayed batch adds nothing), recomputes the affected runs or
models from the store with the batch operators, and commits a new version of
the result table. Offsets live in the stream checkpoint, so a restart
resumes without losing or double-counting lines, and results do not depend
on arrival order or batch boundaries because every recomputation sees all
lines of the affected keys.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.runs import (completed_results, leaderboard, overfit_alert_rows, parse_lines, run_state,
                          unique_events)
from ..sources.sinks import append_new, read_current, table_location, write_table
from ..sources.tables import table_path

RUN_LOG_SCHEMA = "log_path string, line_no long, line string"
BUCKETS = 64


def stream_source(root: str, name: str = "run_log") -> str:
    """Stream path of an input: its folder, or a glob matching a single-file table."""
    path = table_path(root, name)
    return path if os.path.isdir(path) else path[:-1] + "[" + path[-1] + "]"


def read_run_log_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RUN_LOG_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def bucket(runs: Column) -> Column:
    """The part of the line store that holds a run."""
    return F.pmod(F.xxhash64(runs), F.lit(BUCKETS)).cast("int")


def refresh(batch: DataFrame, lines_path: str, result_path: str, compute: Callable[[DataFrame], DataFrame]) -> None:
    """Store the new lines of a micro-batch, recompute the runs they belong to, and commit the result table.

    Lines are kept by buckets of runs, so only the buckets of the batch's runs are read.
    """
    spark = batch.sparkSession
    parsed = parse_lines(batch).withColumn("bucket", bucket(F.col("run_id")))
    touched = parsed.select("run_id", "bucket").distinct()
    lines = append_new(parsed, lines_path, ["log_path", "line_no"], ["bucket"])
    buckets = [row.bucket for row in touched.select("bucket").distinct().collect()]
    runs = touched.select("run_id")
    fresh = compute(unique_events(lines.where(F.col("bucket").isin(buckets)).join(runs, "run_id", "left_semi")))
    current = read_current(spark, result_path, fresh.schema)
    if current is not None:
        fresh = current.join(runs, "run_id", "left_anti").unionByName(fresh)
    write_table(fresh, result_path)


def _run_stream(spark: SparkSession, root: str, name: str, compute: Callable[[DataFrame], DataFrame],
                source: str | None = None) -> DataFrame:
    base = table_location(spark, name, root)
    query = (read_run_log_stream(spark, source or stream_source(root)).writeStream
             .foreachBatch(lambda batch, _: refresh(batch, f"{base}/lines", f"{base}/result", compute))
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    empty = compute(unique_events(parse_lines(spark.createDataFrame([], RUN_LOG_SCHEMA))))
    result = read_current(spark, f"{base}/result", empty.schema)
    return empty if result is None else result


def run_event_stream_state(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Live state per run from the log read as a stream (written after each micro-batch)."""
    return _run_stream(spark, root, "run_state_stream", run_state, source)


def _completed(events: DataFrame) -> DataFrame:
    return completed_results(events)


def run_leaderboard_stream(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Cross-run leaderboard per model name, maintained from the log stream."""
    results = _run_stream(spark, root, "run_results_stream", _completed, source)
    return leaderboard(results)


def overfit_alert_stream(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Overfitting alerts maintained from the log stream; equal to the batch alerts."""
    return _run_stream(spark, root, "overfit_alert_stream", overfit_alert_rows, source)
