"""Stored tables: earlier frames stay readable, empty results can be stored, loads merge by day."""

from __future__ import annotations

from pyspark.sql import functions as F
from gridlens.sources.sinks import read_current, table_location, write_table


def test_frames_returned_earlier_stay_readable(spark, tmp_path):
    path = str(tmp_path / "table")
    first = write_table(spark.range(3), path)
    second = write_table(spark.range(5), path)
    assert (first.count(), second.count(), read_current(spark, path, second.schema).count()) == (3, 5, 5)


def test_empty_partitioned_result(spark, tmp_path):
    stored = write_table(spark.range(0).withColumn("zone", F.lit("Z")), str(tmp_path / "table"), ["zone"])
    assert stored.columns == ["id", "zone"] and stored.count() == 0


def test_location_does_not_depend_on_the_form_of_the_path(spark, tmp_path):
    assert table_location(spark, "t", str(tmp_path)) == table_location(spark, "t", f"file:{tmp_path}/")


def merge_in_two_loads(spark, tmp_path, table, rows, job, key):
    """Results of ``job`` after a first load of even days and a second of the other days only, and of all at once."""
    even = F.dayofyear(key) % 2 == 0
    for part, root in ((rows.where(even), "in"), (rows.where(~even), "in"), (rows, "all")):
        part.write.mode("overwrite").parquet(str(tmp_path / root / f"{table}.parquet"))
        result = job(spark, str(tmp_path / root)).persist()
        counted = result.count()
        if root == "in":
            merged = result
    assert counted == merged.count()
    assert result.exceptAll(merged).count() == 0
