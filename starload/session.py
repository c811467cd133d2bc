"""Session helpers: shared work folders and checkpoint location.

Jobs that write (staging, error log, star versions) or cut lineage put their
files under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
It is read from the session; only when it is unset is a folder under the
session's warehouse directory used instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Inputs of more order lines than this are large: they are dealt out to tasks of LINES_IN_TASK lines.
SMALL_INPUT = 1_000_000
LINES_IN_TASK = 250_000
# How much of a file one task of a larger input reads.
LARGE_INPUT_SPLIT = "16m"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when none is configured."""
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return conf or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, configuring one under the warehouse if unset."""
    current = checkpoint_dir(spark)
    if current:
        return current
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    chosen = warehouse.rstrip("/") + "/_starload_checkpoints"
    spark.sparkContext.setCheckpointDir(chosen)
    return checkpoint_dir(spark) or chosen


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name for one run's outputs, under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/starload-runs/{label}-{uuid.uuid4().hex[:12]}"


def tasks_for(spark: SparkSession, lines: int) -> int | None:
    """How many tasks should share the ``lines`` of a large input; None for a small one, where the session's own number will do."""
    if lines <= SMALL_INPUT:
        return None
    return max(-(-lines // LINES_IN_TASK), int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def sized_for(lines: int, *sessions: SparkSession) -> Iterator[None]:
    """Give the jobs that run inside as many tasks as ``lines`` order lines need, so that none sorts more than fits its memory.

    The sessions get their own settings back at the end.
    """
    before = []
    try:
        for spark in sessions:
            tasks = tasks_for(spark, lines)
            if tasks:
                for name, value in (("spark.sql.shuffle.partitions", str(tasks)), ("spark.sql.files.maxPartitionBytes", LARGE_INPUT_SPLIT)):
                    before.append((spark, name, spark.conf.get(name)))
                    spark.conf.set(name, value)
        yield
    finally:
        for spark, name, value in reversed(before):
            spark.conf.set(name, value)
