"""Session helpers: building a session for command-line jobs and stable working folders.

Jobs that materialise intermediate results (checkpoints, streaming state, written tables)
take their folder from the session's ``spark.checkpoint.dir``. On a cluster that setting
must name shared storage; only a local-mode session may fall back to a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(
    app_name: str = "gridcast",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for these jobs: AQE on, UTC clock, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, or None when it names none."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's written tables and stream progress.

    It lies under the session's checkpoint folder. A local-mode session without one gets a
    private temporary folder; a cluster session without one is an error, because every
    executor must reach the folder.
    """
    base = checkpoint_dir(spark)
    name = f"{purpose}-{uuid.uuid4().hex[:12]}"
    if base:
        return base.rstrip("/") + "/" + name
    if is_local(spark):
        return os.path.join(tempfile.mkdtemp(prefix="gridcast-"), name)
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
    )


_pinned: ContextVar[list[DataFrame] | None] = ContextVar("pinned", default=None)


@contextmanager
def released_pins() -> Iterator[None]:
    """Free what ``pin`` keeps on the executors within this block, or decorated function, at its end.

    Results that build on it must be written or collected by then. Without such a block they
    stay for as long as the session, since a returned DataFrame may still read them.
    """
    outer = _pinned.set([])
    try:
        yield
    finally:
        for kept in _pinned.get():
            kept.unpersist()
        _pinned.reset(outer)


def pin(df: DataFrame, durable: bool = True) -> DataFrame:
    """Materialise ``df`` once so that later branches of a plan see the same rows.

    ``durable`` results go to the checkpoint folder when the session names one: the rows
    are written there and the lineage is cut, so a lost executor does not force a
    recomputation from the sources. Otherwise, and for short-lived intermediates, the rows
    are persisted in memory and on local disk; a lost block is rebuilt from the same
    plan, shuffle partitioning included.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if durable and checkpoint_dir(df.sparkSession):
        saved = kept.checkpoint(eager=True)
        kept.unpersist()
        return saved
    if (pinned := _pinned.get()) is not None:
        pinned.append(kept)
    return kept
