"""Monthly trip files arriving in a watched folder, as a Structured Streaming source.

Deliveries drift in their column types, so one fixed-schema Parquet stream
cannot read them all. The stream therefore tracks *which files* have
arrived (a file-listing source with its own checkpoint), and each
micro-batch reads its new files itself and conforms them by position to the
declared raw schema. A month may be one file or a folder of part files; the new
files of a month are one delivery, and deliveries are taken in month order.
Every action is keyed by its batch and month and replaces its own output, so
replaying a batch after a failure writes the same result again rather than
appending twice.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from fnmatch import fnmatch

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmarts.sources.trips import RAW_TRIP_SCHEMA, conform, table_name

log = logging.getLogger(__name__)

# Schema of the file-listing source; the content column is never selected, so files are not read by it.
_LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
SOURCE = "source_table"


def arriving_files(spark: SparkSession, folder: str, pattern: str = "trips_*.parquet") -> DataFrame:
    """Stream of (path, modificationTime) for every new file that matches ``pattern``, or lies in a folder that does."""
    return (
        spark.readStream.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .load(f"{folder}/{pattern}")
        .select("path", "modificationTime")
    )


def deliveries(paths: list[str], pattern: str) -> dict[str, list[str]]:
    """Files by the table they belong to, in the order of the tables' names."""
    tables: dict[str, list[str]] = {}
    for path in sorted(paths):
        parts = path.split("/")
        table = next((p for p in reversed(parts) if fnmatch(p, pattern)), parts[-1])
        tables.setdefault(table_name(table), []).append(path)
    return dict(sorted(tables.items()))


def conformed_rows(spark: SparkSession, table: str, paths: list[str]) -> DataFrame:
    """Rows of one table's files conformed to the raw schema, tagged with the table's name.

    A value that cannot be cast fails the batch, so a bad file stops the
    stream instead of losing rows.
    """
    return conform(spark.read.parquet(*paths), RAW_TRIP_SCHEMA).withColumn(SOURCE, F.lit(table))


BatchAction = Callable[[DataFrame, str], None]


def run_on_arrivals(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    action: BatchAction,
    pattern: str = "trips_*.parquet",
    name: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that hands the conformed rows of each new delivery to ``action``.

    ``action(rows, key)`` must replace, not append, its output for a key. With ``available_now`` the query processes what has arrived and
    stops; otherwise it keeps watching the folder.
    """

    def on_batch(files: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in files.select("path").collect()]
        for table, some in deliveries(paths, pattern).items():
            log.info("batch %d: %s, %d files", batch_id, table, len(some))
            action(conformed_rows(spark, table, some), f"{batch_id:06d}-{table}")

    writer = arriving_files(spark, folder, pattern).writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def write_batch(df: DataFrame, table: str, key: str) -> None:
    """Replace batch ``key``'s folder of ``table`` with ``df`` (a replay rewrites the same folder)."""
    df.write.mode("overwrite").parquet(f"{table}/batch={key}")


def read_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """All batches written to ``table`` by ``write_batch``, without the batch column; None before the first."""
    try:
        return spark.read.parquet(table).drop("batch")
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
