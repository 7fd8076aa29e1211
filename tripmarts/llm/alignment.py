"""Align the tokens of two tokenizers on the bytes of a text.

A text is encoded twice: by a byte-level vocabulary (A) and by a sentence-piece
model (B). Where tokens of both end at the same byte, a group ends. An A token
and a B token are linked wherever their bytes overlap. How often a pair of ids is
linked across the corpus tells which B token usually stands for an A token.

All steps inside a task work on whole Arrow columns. The lists of ids are
flattened, with their document's number beside them; running sums of the tokens'
bytes, started anew in every document, give each token's end. A hash join on
document and end brings both sides together. In the order of the ends, every row
of that join is one link: the A and the B token that cover the bytes up to it.

Documents travel in blocks of a few megabytes of text. A block counts its pairs
itself, Spark adds the counts up, and only pairs that a block has asked for come
back to it. So no task needs the counts of the whole corpus, and a pair that every
document holds costs one row per block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmarts.llm.bpe import BytePairTokenizer
from tripmarts.llm.hashing import text_chunks
from tripmarts.llm.text import stored

#: How the byte-level tokenizer splits a text into words.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Parts of a text start at blanks before a visible character, unless more white space stands before them.
PART_START = re.compile(r"(?<=\S)(?= +\S)")
WHOLE_TEXT = re.compile(r"(?!)")
#: Bytes of text in a block; one longer text is a block of its own.
BLOCK_BYTES = 2 << 20


class Vocabularies(NamedTuple):
    """Both vocabularies as plain values: the bytes of every id, and the piece model's file content."""

    byte_level: list[bytes]
    specials: frozenset[int]
    pieces: list[bytes]
    piece_model: bytes


def read_vocabularies(byte_level_path: str, piece_path: str) -> Vocabularies:
    """Read both files on the driver: a byte-level vocabulary (JSON) and a sentence-piece model."""
    with open(byte_level_path, encoding="utf-8") as file:
        tokenizer = BytePairTokenizer(file.read())
    with open(piece_path, "rb") as file:
        model = file.read()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [
        bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(map(processor.id_to_piece, range(processor.get_piece_size())))
    ]
    known = [tokenizer.pieces.get(i, b"") for i in range(max(tokenizer.pieces) + 1)]
    return Vocabularies(known, frozenset(tokenizer.special.values()), pieces, model)


class _Encoders:
    """Both tokenizers, built once per task."""

    def __init__(self, vocabularies: Vocabularies) -> None:
        ranks = {token: i for i, token in enumerate(vocabularies.byte_level) if token and i not in vocabularies.specials}
        self.byte_level = tiktoken.Encoding("byte-level", pat_str=WORD_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.piece_model)
        self.bytes_of = [pa.array(tokens, pa.binary()) for tokens in (vocabularies.byte_level, vocabularies.pieces)]
        crossing = any(b" " in piece.lstrip(b" ") for piece in vocabularies.pieces)
        self.parts = WHOLE_TEXT if crossing else PART_START

    def encode(self, texts: list[str]) -> list[pa.ListArray]:
        """Ids of a blank and the text in A, and of the text in B, which puts the blank there itself.

        No token crosses the start of a part, so every distinct part is encoded once.
        """
        parts = [self.parts.split(" " + text) if text else [] for text in texts]
        known = pa.array(chain.from_iterable(parts), pa.string()).dictionary_encode()
        distinct = known.dictionary.to_pylist()
        until = pa.array([0, *accumulate(map(len, parts))], pa.int64())
        sides = []
        for ids in (map(self.byte_level.encode_ordinary, distinct), self.pieces.encode([part[1:] for part in distinct], num_threads=1)):
            of_part = pa.array(ids, pa.list_(pa.int32())).take(known.indices)
            sides.append(pa.ListArray.from_arrays(of_part.offsets.take(until), of_part.values))
        return sides


def _spells(ids: pa.ListArray, bytes_of: pa.Array, wanted: pa.Array) -> pa.Array:
    """Do the tokens' bytes, joined, give the wanted ones?"""
    tokens = pa.ListArray.from_arrays(ids.offsets, bytes_of.take(ids.values))
    return pc.equal(pc.binary_join(tokens, b""), wanted)


def _ends(ids: pa.ListArray, bytes_of: pa.Array, name: str) -> pa.Table:
    """Each token's id under ``name``; ``key`` is its document's number (upper half) and its end in that document."""
    document = pc.cast(pc.list_parent_indices(ids), pa.int64())
    token = pc.list_flatten(ids)
    running = pc.cumulative_sum(pc.cast(pc.binary_length(bytes_of), pa.int64()).take(token))
    earlier = _after_zero(running).take(ids.offsets[:-1])  # bytes of all documents before
    return pa.table({"key": pc.add(pc.shift_left(document, 32), pc.subtract(running, earlier.take(document))), name: token})


def _after_zero(running: pa.Array) -> pa.Array:
    return pa.concat_arrays([pa.array([0], running.type), running])


def _joined(ids: pa.Array, groups: pa.Array) -> pa.Array:
    """The ids up to each of the rows ``groups`` as text, with commas."""
    offsets = _after_zero(pc.cumulative_sum(pc.cast(pc.is_valid(ids), pa.int32())).take(groups))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pc.cast(pc.drop_null(ids), pa.string())), ",")


def align(texts: pa.Array, encoders: _Encoders) -> tuple[pa.Table, pa.Table]:
    """Align a column of texts.

    Returns n_a, n_b, n_groups, n_links and groups for every text, and the links: row, a
    and b for every pair of ids that the text at ``row`` links, and how many times.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    sides = encoders.encode(texts.to_pylist())
    wanted = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
    whole = pc.greater(pc.binary_length(texts), 0)
    for ids, bytes_of in zip(sides, encoders.bytes_of):
        whole = pc.and_(whole, _spells(ids, bytes_of, wanted))
    a, b = (pc.if_else(whole, ids, pa.scalar([], ids.type)) for ids in sides)

    ends = [_ends(ids, bytes_of, name) for ids, bytes_of, name in zip((a, b), encoders.bytes_of, "ab")]
    met = ends[0].join(ends[1], "key", join_type="full outer", use_threads=False).sort_by("key")
    key, end_a, end_b = (pa.concat_arrays([pa.array([], kind), *met[name].chunks]) for name, kind in (("key", pa.int64()), ("a", pa.int32()), ("b", pa.int32())))
    document = pc.shift_right(key, 32)
    links = pa.table({"row": document, "a": pc.fill_null_backward(end_a), "b": pc.fill_null_backward(end_b)})
    links = links.group_by(["row", "a", "b"], use_threads=False).aggregate([([], "count_all")]).rename_columns(["row", "a", "b", "times"])

    closes = pc.and_(pc.is_valid(end_a), pc.is_valid(end_b))
    groups = pc.indices_nonzero(closes)
    written = pc.binary_join_element_wise(_joined(end_a, groups), _joined(end_b, groups), "|")
    rows = pa.array(np.searchsorted(document.to_numpy(), np.arange(len(texts) + 1)))
    offsets = _after_zero(pc.cumulative_sum(pc.cast(closes, pa.int32()))).take(rows)
    told = pa.table({
        "n_a": pc.list_value_length(a),
        "n_b": pc.list_value_length(b),
        "n_groups": pc.subtract(offsets[1:], offsets[:-1]),
        "n_links": pc.subtract(rows[1:], rows[:-1]),
        "groups": pc.binary_join(pa.ListArray.from_arrays(offsets, written), ";"),
    })
    return told, links


def _packed(links: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, links.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(links)
    return sink.getvalue().to_pybytes()


def _unpacked(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()


_PER_TEXT = "block long, row long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"


def align_texts(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """The alignment of every whole text.

    ``docs`` needs doc_id and text. Returns one row per row of ``docs``: doc_id,
    n_a and n_b (tokens), n_groups, n_links and groups, which lists the groups as
    ``a1,a2|b1;a3|b2,b3`` in decimal ids; further block, row and links, which
    ``with_link_statistics`` reads. The strings of special tokens are plain text. A text
    that is null or empty, or that one of the vocabularies can't give back byte by
    byte, has no tokens: zeros and an empty ``groups``. Repeated rows are documents of
    their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _Encoders(vocabularies)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for low, high in text_chunks(batch["text"], BLOCK_BYTES):
                told, links = align(batch["text"].slice(low, high - low), encoders)
                size = high - low
                columns = {
                    "doc_id": batch["doc_id"].slice(low, size),
                    "block": pa.array([block] * size, pa.int64()),
                    "row": pa.array(range(size), pa.int64()),
                    "links": pa.array([_packed(links), *[None] * (size - 1)], pa.binary()),
                } | {name: told[name].combine_chunks() for name in told.column_names}
                types = {name: pa.int64() for name in ("n_a", "n_b", "n_groups", "n_links")}
                yield pa.RecordBatch.from_pydict({f.name: columns[f.name].cast(types.get(f.name, columns[f.name].type)) for f in schema})
                block += 1

    rows = docs.select("doc_id", "text")
    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL(_PER_TEXT)])
    return rows.mapInArrow(run, schema)


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of its texts each block links a pair."""
    for batch in batches:
        for block, packed in zip(batch["block"], batch["links"]):
            pairs = _unpacked(packed.as_py()).group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
            blocks = pa.array([block.as_py()] * len(pairs), pa.int64())
            yield from pa.table([blocks, *pairs.columns], ["block", "a", "b", "texts"]).combine_chunks().to_batches()


def _block_sums(key: tuple, packed: pa.Table, answers: pa.Table) -> pa.Table:
    """For every text of one block the sums over its links."""
    links = pa.concat_tables([_unpacked(p.as_py()) for p in packed["links"]])
    known = links.join(answers.select(["a", "b", "texts", "is_best"]), ["a", "b"], use_threads=False)
    times = known["times"]
    summed = (
        pa.table({"row": known["row"], "n_best": pc.multiply(times, known["is_best"]), "count_sum": pc.multiply(times, known["texts"])})
        .group_by("row", use_threads=False).aggregate([("n_best", "sum"), ("count_sum", "sum")])
    )
    return pa.table([pa.array([key[0].as_py()] * len(summed), pa.int64()), *summed.columns], ["block", "row", "n_best", "count_sum"])


def with_link_statistics(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_best and count_sum in place of block, row and links.

    ``aligned`` is the result of ``align_texts``, with or without further columns. The
    count of a pair of ids is the number of texts that link it. n_best is the number
    of a text's links whose pair has the highest count of all with the same A id, ties
    included; count_sum adds up the counts over all its links.
    """
    aligned = stored(aligned)
    blocks = aligned.filter("links IS NOT NULL").select("block", "links")
    asked = stored(blocks.mapInArrow(_pair_counts, "block long, a int, b int, texts long"))
    counts = asked.groupBy("a", "b").agg(F.sum("texts").alias("texts"))
    best = (F.col("texts") == F.max("texts").over(W.partitionBy("a"))).cast("long").alias("is_best")
    answers = asked.select("block", "a", "b").join(counts.select("a", "b", "texts", best), ["a", "b"])
    sums = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_block_sums, "block long, row long, n_best long, count_sum long")
    found = aligned.drop("links").join(sums, ["block", "row"], "left").drop("block", "row")
    return found.fillna(0, ["n_best", "count_sum"])
