"""Training-run analytics in batch and streaming form."""

import json
import os

import pytest
from gridlens.streaming import run_stream as RS


def test_line_with_infinity_alone_in_a_batch_counts(spark, tmp_path):
    # Made-up log: the second file holds one line only, with a bare Infinity.
    lines = ['{"event": "session_start", "ts": 1.0, "run_id": "r", "seq": 1}',
             '{"event": "epoch", "ts": 2.0, "run_id": "r", "seq": 2, "name": "m", "epoch": 1, "best_val_loss": Infinity}']
    (tmp_path / "inputs").mkdir()
    for i, line in enumerate(lines):
        spark.createDataFrame([("l", i, line)], RS.RUN_LOG_SCHEMA).write.parquet(str(tmp_path / "src" / f"part{i}"))
        state = RS.run_event_stream_state(spark, str(tmp_path / "inputs"), source=str(tmp_path / "src" / "*"))
    assert [r.n_events for r in state.collect()] == [2]
