"""Mix text sources to target weights.

Every source gets a share of the mix by its weight. A source that would have
to repeat more than ``max_epochs`` times is held there, and what it can't
supply goes to the others by their weights, until no source is above its
bound. A source's documents are then taken in a seeded random order: all of
them for each whole repetition, and for the fraction that remains the
documents that come first in that order. Only the last of these may be counted
in part, so each source's words add up to its target. The mixed corpus holds
whole texts only, so there a source may miss its target by part of one text.

No source is handled in one task: its documents are split by the leading bits
of their random draw, and only the sums of these buckets are added up per
source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripmarts.llm.text import stored, word_count

#: Leading bits of the random draw that split a source's documents.
BUCKET_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Target words per source from ``sizes(source, source_size)``.

    Sources in code-point order, null last, take the weights in turn. The
    targets add up to all words of all sources. With no words at all every
    target is 0. Returns source, source_size and target.
    """
    rank = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weighted = sizes.select(
        "source",
        "source_size",
        (F.lit(max_epochs) * F.col("source_size")).cast("double").alias("bound"),
        F.get(cycle, (rank - 1) % len(weights)).alias("weight"),
    )
    # In order of bound per weight, the sources fill up one after the other. The
    # level offered to each grows while they fill and falls from the first that doesn't.
    by_bound = W.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_bound.rowsBetween(W.unboundedPreceding, -1)
    later = by_bound.rowsBetween(W.currentRow, W.unboundedFollowing)
    everything = W.partitionBy()
    offered = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(earlier), F.lit(0.0))
    ) / F.sum("weight").over(later)
    level = weighted.withColumn("offered", offered).withColumn("level", F.max("offered").over(everything))
    return level.select(
        "source", "source_size", F.least("bound", F.col("level") * F.col("weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs doc_id, text and source; other columns are ignored. Returns
    one row per row of ``docs``: doc_id, size (words in the text), source_size,
    target (words the mix takes from the source) and taken (words it takes from
    this document, repetitions counted). A null source is a source of its own;
    null and empty texts have size 0 and are taken 0 times. Repeated rows count
    as documents of their own. An empty table gives an empty result.
    """
    draw = F.xxhash64(F.col("doc_id"), F.lit(seed))
    sized = stored(
        docs.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"), draw.alias("draw")
        ).withColumn("bucket", F.shiftrightunsigned("draw", 64 - BUCKET_BITS))
    )
    buckets = stored(sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, max_epochs)

    earlier_buckets = W.partitionBy("source").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    offsets = buckets.withColumn("before", F.coalesce(F.sum("bucket_size").over(earlier_buckets), F.lit(0)))
    plan = (
        offsets.alias("o")
        .join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source")))
        .select("o.source", "o.bucket", "o.before", "t.source_size", "t.target")
    )
    earlier_docs = (
        W.partitionBy("source", "bucket").orderBy("draw", "doc_id", "size").rowsBetween(W.unboundedPreceding, -1)
    )
    placed = sized.withColumn("within", F.coalesce(F.sum("size").over(earlier_docs), F.lit(0)))
    joined = placed.alias("d").join(
        plan.alias("p"),
        F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.bucket") == F.col("p.bucket")),
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    part = F.least(F.greatest(rest - F.col("before") - F.col("within"), F.lit(0)), F.col("size"))
    return joined.select(
        "d.doc_id",
        "d.size",
        "p.source_size",
        "p.target",
        (whole * F.col("size") + part).cast("long").alias("taken"),
    )


def repeat_documents(docs: DataFrame, taken: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it.

    ``taken`` is the result of ``mix_sources`` on the same ``docs``. Columns and
    types are those of ``docs``. Texts stay whole: a share of a text, which at
    most one document per source has, counts as a repetition from one half on,
    and always if it is the text's only one. Rows with one doc_id are all
    repeated equally often, by their common share. Documents without words go.
    """
    taken = taken.groupBy("doc_id").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"))
    share = taken.filter("taken > 0").select(
        F.col("doc_id").alias("taken_id"),
        F.greatest(F.round(F.col("taken") / F.col("size")), F.lit(1)).cast("int").alias("repetitions"),
    )
    packed = docs.select(F.col("doc_id").alias("row_id"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    rows = packed.join(share, F.col("row_id") == F.col("taken_id")).withColumn(
        "repetition", F.explode(F.sequence(F.lit(1), "repetitions"))
    )
    return rows.select(*(F.col(f"row.`{c}`").alias(c) for c in docs.columns))
