"""Find licence texts by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, spelling and the
names in their copyright lines. A canonical form removes these differences, so
two copies have the same digest and a plain hash join finds them. Whole texts
are looked up, and so is every line, as many texts state their licence in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.llm.known_licenses import KNOWN_DIGESTS, KNOWN_NOTICES, KNOWN_TEXTS
from tripmarts.sources.storage import bounded_broadcast

#: Spellings that count as one; the left form is replaced by the right one.
EQUIVALENT_SPELLINGS = [
    ("licence", "license"),
    ("licenced", "licensed"),
    ("sublicence", "sublicense"),
    ("merchantibility", "merchantability"),
    ("non infringement", "noninfringement"),
    ("organisation", "organization"),
    ("copyright owner", "copyright holder"),
]
_COPYRIGHT_LINE = r"(?im)^[^\p{L}\n]*(?:copyright\b|\(c\)|©)[^\n]*(?:\d{4}|\(c\)|©)[^\n]*$|^[^\p{L}\n]*all rights reserved\.?[^\p{L}\n]*$"


def canonical(text: Column) -> Column:
    """Lower-case words joined by one blank, without copyright lines and punctuation."""
    bare = F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, _COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}]+", " "))
    for spelling, standard in EQUIVALENT_SPELLINGS:
        bare = F.replace(bare, F.lit(spelling), F.lit(standard))
    return bare


def digest(text: Column) -> Column:
    """Digest of the canonical form; null for a text of which nothing remains."""
    return F.when(canonical(text) != "", F.sha2(canonical(text), 256))


def known_digests(spark: SparkSession, texts: DataFrame | None = None) -> DataFrame:
    """digest and license_id of the known licences and notices; ``texts(license_id, text)`` replaces them."""
    given = texts if texts is not None else spark.createDataFrame(KNOWN_TEXTS + KNOWN_NOTICES, "license_id string, text string")
    digests = given.select(digest(F.col("text")).alias("digest"), "license_id")
    if texts is None:
        digests = digests.unionByName(spark.createDataFrame(KNOWN_DIGESTS, "license_id string, digest string"))
    return digests.dropna().dropDuplicates(["digest"])


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Licences of every document.

    ``docs`` needs doc_id and text; ``known`` has digest and license_id, each
    digest once. Returns one row per row of ``docs``: doc_id, digest (of the
    whole text), license_id (the licence that the whole text is, else null) and
    notices (sorted licences named by single lines). Null and empty texts have a
    null digest and no notices. Rows that share a doc_id share their notices.
    """
    known = bounded_broadcast(known if known is not None else known_digests(docs.sparkSession))
    whole = known.select(F.col("digest").alias("whole_digest"), "license_id")
    line = known.select(F.col("digest").alias("line_digest"), F.col("license_id").alias("notice"))
    lines = docs.select(F.col("doc_id").alias("key"), F.explode(F.split("text", "\n")).alias("line")).filter(
        F.lower("line").rlike("licen[cs]|copyright|public domain")
    )
    notices = (
        lines.select("key", digest(F.col("line")).alias("line_digest"))
        .join(line, "line_digest")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("notice")).alias("notices"))
    )
    return (
        docs.select("doc_id", digest(F.col("text")).alias("digest"))
        .join(whole, F.col("digest") == F.col("whole_digest"), "left")
        .join(notices, F.col("doc_id") == F.col("key"), "left")
        .select("doc_id", "digest", "license_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
    )
