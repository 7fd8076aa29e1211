"""Column expressions on text, and the storage step shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmarts.sources.storage import bounded_broadcast, ensure_checkpoint_dir, fresh_dir

#: A word is a run of anything but blank, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words as a long, 0 for a null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later steps read the stored rows, so nothing is computed twice and a lost
    executor costs no more than rereading a file.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, label: str) -> DataFrame:
    """Like ``stored``, as a compressed table: for rows that are many and used column by column."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``dropped``; columns of any other name may stand beside it."""
    own = docs.select(F.col("doc_id").alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    gone = stored(dropped.select(F.col("doc_id").alias("key")))
    return own.join(bounded_broadcast(gone), "key", "left_anti").select("row.*")
