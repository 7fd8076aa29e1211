"""Remove lines and passages that repeat across a corpus.

A text is a row of sentences; a line feed ends one, too. Every passage of whole
sentences with at least ``MIN_WORDS`` words goes if it repeats an earlier one,
within a document as well as across documents; the first in the order of doc_id
and position stays. Passages are compared by the digest of their words, so case,
punctuation and spacing don't matter. A shorter sentence or line repeats by
chance or gives a text its structure: it goes only as part of a longer passage.

To find passages of any length, the shortest long enough one is looked up from
each sentence on, forwards and backwards, and so is each line. Together these
cover every repeated passage, whatever stands around it.

The digests are shuffled once with their places, to find the first place of each. Where
documents read together share a passage, all but the first of them lose it whatever the
others hold, so only that one is compared further: a passage that millions of texts
share is spread over many tasks. The texts are shuffled once as well, to meet the
numbers of the sentences they lose.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmarts.llm.text import written
from tripmarts.llm.workers import lean

#: Passages with fewer words stay, unless the caller says otherwise.
MIN_WORDS = 8
#: So many characters count as a word in scripts that put no blanks between words.
CHARS_PER_WORD = 3
#: Documents whose passages are held in memory at a time.
CHUNK = 500
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType())]))

_WORD = re.compile(r"[^\W_]+")
_STOP = re.compile(r"[.!?\u2026]+[\"')\]\u201d\u2019\u00bb]*\s+|[\u3002\uff01\uff1f]+[\u201d\u2019\u300d\u300f\uff09]*")
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile(r"[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")


class Sentence(NamedTuple):
    """A sentence's line, its offsets in that line, its words in lower case and their number."""

    line: int
    start: int
    end: int
    words: str
    size: int


def sentences(text: str) -> list[Sentence]:
    """The sentences of a text in order. Those of a line cover it; a line without a word has none."""
    found: list[Sentence] = []
    unspaced = _UNSPACED.search(text) is not None
    for number, line in enumerate(text.split("\n")):
        start, before = 0, len(found)
        for end in [*(m.end() for m in _STOP.finditer(line)), len(line)]:
            words = _WORD.findall(line[start:end].lower())
            if words:
                size = len(words)
                if unspaced:
                    chars = len(_UNSPACED.findall(line[start:end]))
                    size = max(1, sum(not _UNSPACED.search(w) for w in words) + chars // CHARS_PER_WORD)
                found.append(Sentence(number, start, end, " ".join(words), size))
                start = end
        if len(found) > before:
            found[-1] = found[-1]._replace(end=len(line))
    return found


def passages(row: list[Sentence], min_words: int = MIN_WORDS) -> set[tuple[int, int]]:
    """First and last sentence of every passage that is looked up."""
    found = set()
    first = total = 0
    for last, sentence in enumerate(row):
        total += sentence.size
        while total >= min_words:
            # The shortest from ``first`` on; the last of these is also the shortest up to ``last``.
            found.add((first, last))
            total -= row[first].size
            first += 1
        if first:
            back, size = last, sentence.size
            while size < min_words:
                back -= 1
                size += row[back].size
            found.add((back, last))
    start = 0
    for at in range(1, len(row) + 1):
        if at == len(row) or row[at].line != row[start].line:
            if sum(s.size for s in row[start:at]) >= min_words:
                found.add((start, at - 1))
            start = at
    return found


def _repeats_within(digests: np.ndarray, document: np.ndarray, span: np.ndarray) -> np.ndarray:
    """True for each passage that repeats one of an earlier document here, or one further up in its own.

    ``document`` numbers the documents in their order.
    """
    order = np.lexsort((span, document, digests[:, 1], digests[:, 0]))
    rows = digests[order]
    new = np.ones(len(order), bool)
    new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    repeats = np.empty(len(order), bool)
    repeats[order] = (document[order] != document[first]) | (span[order] >> 32 > span[first] & 0xFFFFFFFF)
    return repeats


def _digests(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Digest (a, b) and place of every passage; ``span`` holds its first and last sentence in 32 bits each.

    ``known`` marks repeats of a passage in the same chunk. These need no comparison, so
    their place stands in (a, b) and spreads them over the tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                owners, spans, digests = [], [], []
                for owner, text in enumerate(part["text"].to_pylist()):
                    row = sentences(text)
                    words = [s.words for s in row]
                    for first, last in passages(row, min_words):
                        owners.append(owner)
                        spans.append(first << 32 | last)
                        digests.append(blake2b(" ".join(words[first : last + 1]).encode("utf-8", "replace"), digest_size=16).digest())
                # NULL comes first, as in Spark's order.
                keys = [(i is not None, i, c) for i, c in zip(part["doc_id"].to_pylist(), part["copy"].to_pylist())]
                places = {key: n for n, key in enumerate(sorted(set(keys)))}
                owner, span = np.array(owners, np.int64), np.array(spans, np.int64)
                halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                known = _repeats_within(halves, np.array([places[key] for key in keys], np.int64)[owner], span)
                copy = part["copy"].to_numpy()[owner]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.where(known, copy, halves[:, 0])), pa.array(np.where(known, span, halves[:, 1])),
                        part["doc_id"].take(pa.array(owner)), pa.array(copy), pa.array(span), pa.array(known),
                    ],
                    ["a", "b", "doc_id", "copy", "span", "known"],
                )

    return run


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``docs(doc_id, text)`` that repeat an earlier one: doc_id, copy and span.

    ``copy`` tells rows with the same doc_id apart: it is the hash of the text.
    Rows that agree in both are one document. ``span`` is the number of the first
    sentence times 2^32 plus that of the last one.
    """
    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("copy"), "text")
    long = T.LongType()
    schema = T.StructType([
        T.StructField("a", long), T.StructField("b", long), T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("copy", long), T.StructField("span", long), T.StructField("known", T.BooleanType()),
    ])
    first = F.min(F.struct("doc_id", "copy", "span")).over(Window.partitionBy("a", "b", "known"))
    placed = texts.mapInArrow(lean(_digests(min_words)), schema).withColumn("first", first)
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("copy") == F.col("first.copy"))
    # A passage that overlaps the first one is part of it, as in a refrain.
    apart = F.shiftright("span", 32) > F.col("first.span").bitwiseAND(F.lit(0xFFFFFFFF))
    return placed.filter(F.col("known") | ~same_text | apart).select("doc_id", "copy", "span")


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without repeated lines and passages, plus ``removed_spans``.

    ``docs`` needs doc_id and text; all its columns are kept. Passages with fewer than
    ``min_words`` words stay. removed_spans lists
    what was cut as (start, length) in characters of the original text, for a whole
    line with the following line feed; it is empty where nothing was cut. Null and
    empty texts stay as they are. Equal rows with one doc_id count as one document. A
    column named removed_spans in ``docs`` is replaced.
    """
    cuts = (
        repeated_passages(docs, min_words)
        .groupBy("doc_id", "copy")
        .agg(F.collect_set("span").alias("cut"))
        .select(F.col("doc_id").alias("cut_id"), "copy", "cut")
    )
    cuts = written(cuts, "cuts")
    kept = [c for c in docs.columns if c != "removed_spans"]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("cut_id")) & (F.xxhash64("row.text") == F.col("copy"))
    marked = rows.join(cuts, same, "left").select("row", "cut")
    touched = F.when(F.col("cut").isNotNull(), F.col("row.text"))
    done = marked.withColumn("done", _without_passages(touched, F.col("cut")))
    return done.select(
        *(
            F.when(F.col("cut").isNotNull(), F.col("done.text")).otherwise(F.col("row.text")).alias("text")
            if c == "text" else F.col(f"row.`{c}`").alias(c)
            for c in kept
        ),
        F.coalesce("done.spans", F.array().cast(SPANS)).alias("removed_spans"),
    )


def without_passages(text: str, cut: list[int]) -> tuple[str, list[dict[str, int]]]:
    """The text without the passages in ``cut``, and where they were."""
    gone = {k for span in cut for k in range(span >> 32, (span & 0xFFFFFFFF) + 1)}
    by_line: dict[int, list[tuple[bool, Sentence]]] = {}
    for k, sentence in enumerate(sentences(text)):
        by_line.setdefault(sentence.line, []).append((k in gone, sentence))
    lines, kept, spans, at = text.split("\n"), [], [], 0
    for number, line in enumerate(lines):
        row = by_line.get(number, [])
        if row and all(cut_out for cut_out, _ in row):
            spans.append({"start": at, "length": len(line) + (number + 1 < len(lines))})
        else:
            end = -1
            for _, sentence in (x for x in row if x[0]):
                if sentence.start == end:
                    spans[-1]["length"] += sentence.end - sentence.start
                else:
                    spans.append({"start": at + sentence.start, "length": sentence.end - sentence.start})
                end = sentence.end
            kept.append("".join(line[s.start : s.end] for cut_out, s in row if not cut_out) if row else line)
        at += len(line) + 1
    return "\n".join(kept), spans


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("spans", SPANS)]))
def _without_passages(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
    """``without_passages`` for each text; null where there is nothing to cut."""
    out = [(None, None) if text is None or cut is None else without_passages(text, [int(x) for x in cut]) for text, cut in zip(texts, cuts)]
    return pd.DataFrame(out, columns=["text", "spans"])
