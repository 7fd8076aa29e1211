"""Language identification by compression.

A text compresses best with a dictionary of its own language. One zstandard
dictionary per language holds raw sample text; every text is encoded with each
of them, and the smallest result names the language. The dictionary helps less
the more text it has to cover, so long texts are encoded in pieces and the
sizes added up. Only letters count, in lower case.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmarts.llm.hashing import text_bytes

#: Sample text per language, and documents it is taken from, at most.
DICTIONARY_BYTES = 64 << 10
DOCUMENTS_PER_LANGUAGE = 400
#: Parts that a language's documents are split into for the draw.
DRAW_PARTS = 64
PIECE_BYTES = 2048
LEVEL = 3
UNKNOWN = "und"


def _letters(text: Column) -> Column:
    """The words of a text in lower case, without signs and digits."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}]+", " ")


def language_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Sample text per language from ``labelled(doc_id, text, lang)``.

    The documents are drawn by the hash of doc_id and share a dictionary equally,
    each with the start of its text. Rows with a null or empty text, or without
    a language, are left out.
    """
    chosen = labelled.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(DRAW_PARTS)).alias("part")).dropna()
    # The first of each part, then the first of these: no task sees all documents of a language.
    for group in (["lang", "part"], ["lang"]):
        by_hash = W.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(by_hash)).filter(F.col("place") <= DOCUMENTS_PER_LANGUAGE)
    share = DICTIONARY_BYTES // DOCUMENTS_PER_LANGUAGE * 4
    texts = labelled.select("doc_id", _letters(F.substring("text", 1, share)).alias("start")).filter(F.col("start") != "")
    samples = texts.join(F.broadcast(chosen.select("doc_id", "lang", "place")), "doc_id").select("lang", "place", "start").collect()
    drawn = Counter(lang for lang, _, _ in samples)
    joined: dict[str, bytes] = {}
    for lang, _, start in sorted(samples):
        joined[lang] = joined.get(lang, b"") + start.encode()[: DICTIONARY_BYTES // drawn[lang] - 1] + b"\n"
    return joined


def identify(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.01) -> DataFrame:
    """The language of every row of ``docs(doc_id, text)``.

    Returns doc_id, lang_pred, score (0 to 1: how far the runner-up's size lies
    above the smallest) and accepted (false if the runner-up is less than
    ``margin`` larger). Null texts, texts without a letter, and all texts when
    there is no dictionary are ``und`` with score 0, and aren't accepted.
    """
    languages = sorted(dictionaries)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = []
        for lang in languages:
            raw = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            encoders.append(zstandard.ZstdCompressor(dict_data=raw, write_content_size=False, write_checksum=False, write_dict_id=False))
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            view, lengths = memoryview(data), np.diff(offsets)
            sizes = np.zeros((len(encoders), batch.num_rows))
            for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                for at in range(start, end, PIECE_BYTES):
                    piece = view[at : min(at + PIECE_BYTES, end)]
                    for k, encoder in enumerate(encoders):
                        sizes[k, row] += len(encoder.compress(piece))
            ranked = np.sort(sizes, 0)
            best, second = ranked[0], ranked[min(1, len(encoders) - 1)]
            known = batch["letters"].to_numpy(zero_copy_only=False) & (lengths > 0)
            lead = np.where(known, (second - best) / np.maximum(second, 1), 0.0)
            names = np.where(known, np.array(languages, object)[sizes.argmin(0)], UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(1 - np.exp(-lead / margin)), pa.array(known & (lead >= margin))],
                ["doc_id", "lang_pred", "score", "accepted"],
            )

    rows = docs.select("doc_id", _letters(F.col("text")).alias("text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if not languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    schema = T.StructType([
        rows.schema["doc_id"], T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType()),
    ])
    return rows.mapInArrow(classify, schema)
