"""Spark session settings and shared output locations.

Jobs never pick a machine-local folder on a cluster: intermediate and output
tables live under the shared folder named by ``spark.checkpoint.dir``. Only
when that setting is missing (local runs and tests) is a fresh scratch folder
created and registered on the session.
"""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.gridlens.outputDir"


def build_session(master: str = "local[8]", app: str = "gridlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Window and Python stages are compute-heavy for their bytes; a small floor keeps
        # their parallelism on small inputs. Large inputs are sized by the advisory size.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64KB")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply session-level settings every job relies on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registered on the context.

    Read from ``spark.checkpoint.dir``. A local session that names none gets a scratch folder; on a
    cluster other machines could not read it, so there the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        path = tempfile.mkdtemp(prefix="gridlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for the output table ``name``.

    ``spark.gridlens.outputDir`` wins when set; otherwise tables go under the
    shared checkpoint folder.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = os.path.join(checkpoint_dir(spark), "tables")
    return os.path.join(root, name)
