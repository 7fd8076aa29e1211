"""Where stored tables live, and how they are written and replaced.

Stored tables go under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees them and a lost executor's
work is recomputed from files rather than from a long lineage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows.
BROADCAST_ROW_LIMIT = 1_000_000
# Of stored trips: surrogate keys are hexadecimal digits, which zstd halves and Parquet's default codec leaves as they are.
COMPRESSION = "zstd"
# In force while stored trips are written. A trip takes about ten times more memory than space in a file, so a task that
# sorts a whole default split of 128 MB spills; and rows that lie by date already need no sort before they are written by date.
_WRITE_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.maxConcurrentOutputFileWriters": "16"}
# In force while a model is fitted. Learners keep their rows in memory, where a trip takes several times more space than in a
# file, and every pass reads a whole split of them in one task.
_TRAINING_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``; when the session names none, a folder
    under the SQL warehouse is registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(fallback)
    return fallback


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by registering the shared folder.

    A remote (Spark Connect) session has no local context; its server uses
    its own ``spark.checkpoint.dir``.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder."""
    return f"{shared_dir(spark)}/tripmarts-{label}-{uuid.uuid4().hex[:12]}"


def trip_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Settings under which large trip tables are written without spilling; the session's own return afterwards."""
    return _settings(spark, _WRITE_SETTINGS)


def training(spark: SparkSession) -> AbstractContextManager[None]:
    """Settings under which a model is fitted to stored trips in small tasks; the session's own return afterwards."""
    return _settings(spark, _TRAINING_SETTINGS)


@contextmanager
def _settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after proving ``df`` has at most ``max_rows`` rows.

    Beyond the limit the frame is returned unhinted and Spark plans a shuffle join.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
