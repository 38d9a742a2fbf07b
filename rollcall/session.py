"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job in this package is written against: UTC session time,
# ANSI semantics and adaptive execution (runtime coalescing, size-checked
# broadcast of small join sides, skew-join splitting).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def create_session(master: str | None = None, app_name: str = "rollcall",
                   conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a SparkSession with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for job output under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint directory), which on a cluster names shared storage that
    every executor can reach. When nothing is configured on a cluster, jobs
    raise. Only a local master, where one machine does all the work, gets a
    temporary folder of its own.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^]]*\])?", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that persist intermediate tables")
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside send their Python functions at most ``rows`` rows at once.

    A batch lies in an executor's memory several times while it is sent, so large rows need small batches. The
    session's own setting holds again afterwards; a lower one is kept.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    own = spark.conf.get(name)
    if not 0 < int(own) <= rows:
        spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, own)
