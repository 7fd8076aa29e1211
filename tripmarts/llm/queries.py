"""The operators applied to the tables of an input folder.

Every job takes the session and the folder and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.llm import alignment, bpe, hard_negatives, jaccard_join, language_id, license_scan, line_dedup, mixture, page_text, quality_model, quality_rules, top_k, toxicity

#: File of the byte-level vocabulary in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"
#: File of the sentence-piece model there.
PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One input table."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(parts: int) -> Column:
    """The part, from 0, that a document belongs to when documents are split for held-out tests."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def vocabulary_path(name: str = VOCABULARY) -> str:
    """Path of a vocabulary file, by default that of the byte-level vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that an earlier document or line already has."""
    return line_dedup.remove_repeated_lines(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document good text? Labels of one part in three are held out."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = quality_model.fit_quality(docs, labels.filter(fold(3) != 1))
    return _scored(quality_model.score_quality(docs, model), fold(3) == 1)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weight?"""
    return mixture.mix_sources(read(spark, folder, "documents"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Which language is each document in? One part in four is never learned from."""
    docs = read(spark, folder, "documents")
    dictionaries = language_id.language_dictionaries(docs.filter(fold(4) != 2))
    found = language_id.identify(docs, dictionaries)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def voted_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents do the weighted quality rules keep?"""
    return quality_rules.filter_by_votes(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Which ten vectors have the highest inner product with every hundredth one?"""
    vectors = top_k.scaled_vectors(read(spark, folder, "embeddings"))
    return top_k.top_k(vectors, F.col("vec_id") % 100 == 0)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are a licence text or name their licence?"""
    return license_scan.scan_licenses(read(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them."""
    vocabulary = vocabulary_path()
    encoded = bpe.encode_texts(read(spark, folder, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        "ids",
    )
    decoded = bpe.decode_ids(encoded, vocabulary)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share at least nine tenths of their three-word shingles, directly or through others?"""
    return jaccard_join.near_duplicate_groups(read(spark, folder, "documents"), width=3, percent=90)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document toxic? Labels of one part in five are held out."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(fold(5) != 0))
    return _scored(toxicity.score_toxicity(docs, model), fold(5) == 0)


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Which vectors of another label come closest to the positives of every fiftieth vector?

    Every seventh vector takes the next label first, so that labels aren't given away by the vectors alone.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = hard_negatives.labelled_vectors(read(spark, folder, "embeddings"), label)
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is the main text of each web page, and how long is it?"""
    texts = page_text.extract_texts(read(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How do the tokens of two tokenizers match in each document, and how usual are its matches in the corpus?"""
    vocabularies = alignment.read_vocabularies(vocabulary_path(), vocabulary_path(PIECE_MODEL))
    aligned = alignment.align_texts(read(spark, folder, "documents"), vocabularies)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = alignment.with_link_statistics(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
