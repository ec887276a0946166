"""Columns computed from the texts of a table in Python, with all other columns left as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ROWS = 1000  # texts handled at once


def replace_text(docs: DataFrame, added: dict[str, T.DataType], compute: Callable[[list[str | None]], list[pa.Array]],
                 finish: Callable[[], None] | None = None) -> DataFrame:
    """``docs`` with the ``added`` columns in place of ``text``.

    ``compute`` takes texts and gives one array for each added column. Columns that have an added name are
    replaced. The others pass through in Arrow, so that nulls and large numbers stay exact. ``finish`` is called
    at the end of each task, to let go of what the next job in the same process doesn't need.
    """
    rest = [field for field in docs.schema.fields if field.name not in added and field.name != "text"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                columns = [batch.column(field.name) for field in rest] + compute(batch.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(columns, [*(field.name for field in rest), *added])
        if finish:
            finish()
        pa.default_memory_pool().release_unused()

    schema = T.StructType([*rest, *(T.StructField(name, kind) for name, kind in added.items())])
    return docs.select(*(field.name for field in rest), "text").mapInArrow(apply, schema)


def keep_texts(docs: DataFrame, keep: Callable[[list[str | None]], np.ndarray]) -> DataFrame:
    """Rows of ``docs`` whose text ``keep`` marks as true, with all their columns."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                yield batch.filter(pa.array(keep(batch.column("text").to_pylist()), pa.bool_()))
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(apply, docs.schema)
