"""Byte-level BPE: encode whole texts to token ids, and decode them again.

The tokenizer comes from a vocabulary file in the JSON format of the
tokenizers library; ids equal that library's. A text is split into short
words, and each word is merged on its own: two arrays hold the parts' ids and
the rank of every adjacent pair, the lowest rank is looked up again and again,
its boundary is deleted and only the two neighbouring ranks are refreshed. The
words that are new in a batch take these steps together, as rows of one matrix.
Words repeat, so each task keeps the ids of those it has seen, up to a fixed
number.
"""

from __future__ import annotations

import heapq
import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripmarts.llm.hashing import text_chunks
from tripmarts.llm.workers import lean, shared

#: How a text falls into words. White space is the Unicode property, not Python's notion of it.
WORD_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A word always starts at a blank before a visible character, so a text can be cut there.
CHUNK_START = re.compile(r"(?= \S)")
NO_RANK = np.iinfo(np.int32).max
#: Longer words are merged with a heap; scanning all their ranks again and again would be quadratic.
SHORT_WORD = 64
#: Parts of texts whose ids a task remembers, besides those of the texts at hand.
REMEMBERED_WORDS = 300_000
#: Bytes of text encoded together; fewer leave too few new words to merge side by side.
CHUNK_BYTES = 1 << 21


def _byte_symbols() -> list[str]:
    """The character that stands for each byte in the vocabulary file.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class BytePairTokenizer:
    """Encoder and decoder for one vocabulary file's content."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        vocab = spec["model"]["vocab"]
        symbols = _byte_symbols()
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.byte_ids = [vocab[s] for s in symbols]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)}
        self.merged = np.array([new for _, new in self.merges.values()] + [0], np.int32)
        pairs = np.array([(a << 32) | b for a, b in self.merges], np.int64)
        self.pair_ranks = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.pair_ranks]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = {i: bytes(byte_of[c] for c in s) for s, i in vocab.items() if s not in self.special}
        self.pieces |= {i: s.encode() for s, i in self.special.items()}
        self.words = regex.compile(WORD_SPLIT)
        self.specials = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None
        self.known_words: dict[bytes, bytes] = {}
        self.known: dict[str, bytes] = {}
        self._forget()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, ``NO_RANK`` where they don't merge."""
        pair = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], NO_RANK)

    def _merge_short(self, words: list[bytes]) -> list[bytes]:
        """Ids of many words, merged side by side; one row of the arrays is one word."""
        width = max(map(len, words)) + 1
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
        columns, sizes = np.arange(width), np.fromiter(map(len, words), np.int64, len(words))
        ids = np.where(columns < sizes[:, None], np.array(self.byte_ids, np.int32)[raw], -1)
        ranks = np.full(ids.shape, NO_RANK, np.int32)
        ranks[:, :-1] = self._ranks(ids[:, :-1], ids[:, 1:])
        done, rows = np.full_like(ids, -1), np.arange(len(words))
        while len(rows):
            lowest = ranks.argmin(1)
            rank = ranks[np.arange(len(rows)), lowest]
            live = rank < NO_RANK
            done[rows[~live]] = ids[~live]
            rows, ids, ranks, lowest, rank = (x[live] for x in (rows, ids, ranks, lowest, rank))
            each = np.arange(len(rows))
            ids[each, lowest] = self.merged[rank]
            kept = np.minimum(columns + (columns > lowest[:, None]), width - 1)
            ids, ranks = np.take_along_axis(ids, kept, 1), np.take_along_axis(ranks, kept, 1)
            ranks[each, lowest] = self._ranks(ids[each, lowest], ids[each, lowest + 1])
            ahead = np.maximum(lowest - 1, 0)
            ranks[each, ahead] = self._ranks(ids[each, ahead], ids[each, ahead + 1])
        counts = (done >= 0).sum(1)
        flat, ends = done[done >= 0].tobytes(), np.cumsum(4 * counts).tolist()
        return [flat[start:end] for start, end in pairwise([0, *ends])]

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges in the same order, with the ranks in a heap."""
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        heap = [(m[0], i, pair) for i, pair in enumerate(pairwise(ids)) if (m := self.merges.get(pair))]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = self.merges[pair][1], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (m := self.merges.get((ids[left], ids[right]))):
                    heapq.heappush(heap, (m[0], left, (ids[left], ids[right])))
        return [i for i in ids if i >= 0]

    def _forget(self) -> None:
        self.known_words.clear()
        self.known = {s: np.int32(i).tobytes() for s, i in self.special.items()}

    def _learn(self, chunks: set[str]) -> None:
        """Remember the ids of parts of texts that no word crosses."""
        split = {c: [w.encode() for w in self.words.findall(c)] for c in chunks}
        fresh = sorted({w for words in split.values() for w in words} - self.known_words.keys(), key=len)
        short = bisect_right(fresh, SHORT_WORD, key=len)
        for start in range(0, short, 4096):
            some = fresh[start : min(start + 4096, short)]
            self.known_words.update(zip(some, self._merge_short(some)))
        for word in fresh[short:]:
            self.known_words[word] = np.array(self._merge_long([self.byte_ids[b] for b in word]), np.int32).tobytes()
        self.known.update((c, b"".join([self.known_words[w] for w in words])) for c, words in split.items())

    def _chunks(self, text: str) -> list[str]:
        """Parts of a text that no word crosses; special tokens are parts of their own."""
        parts = self.specials.split(text) if self.specials else [text]
        return [c for part in parts for c in ([part] if part in self.special else CHUNK_START.split(part))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; a special token's string in a text becomes that token."""
        chunks = [self._chunks(text) for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        self._learn({c for some in chunks for c in some}.difference(self.known))
        return [np.frombuffer(b"".join([self.known[c] for c in some]), np.int32) for some in chunks]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; ids outside the vocabulary stand for nothing."""
        return b"".join([self.pieces.get(i, b"") for i in ids]).decode(errors="replace")


def _tokenizer(content: str) -> BytePairTokenizer:
    """The tokenizer with the words it remembers, the same one for successive tasks of a Python worker."""
    return shared(content, BytePairTokenizer)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text.

    ``docs`` needs doc_id and text; ``vocabulary`` is the path of the file, read
    on the driver. Returns one row per row of ``docs``: doc_id and ids
    (array<int>, empty for null and empty texts).
    """
    content = _read(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(content)
        for batch in batches:
            for low, high in text_chunks(batch["text"], CHUNK_BYTES):
                part = batch.slice(low, high - low)
                ids = tokenizer.encode([text or "" for text in part["text"].to_pylist()])
                offsets = pa.array([0, *accumulate(map(len, ids))], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))], ["doc_id", "ids"]
                )

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(lean(encode, sharing=True), T.StructType([rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The texts of token ids: column ids gives way to text, other columns stay.

    Null ids give an empty text. Bytes that aren't UTF-8 become U+FFFD.
    """
    content = _read(vocabulary)
    others = [c for c in encoded.columns if c != "ids"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(content)
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                texts = [tokenizer.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in part["ids"]]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in others), pa.array(texts, pa.string())], [*others, "text"])

    schema = T.StructType([encoded.schema[c] for c in others] + [T.StructField("text", T.StringType())])
    return encoded.select(*(f"`{c}`" for c in others), "ids").mapInArrow(lean(decode, sharing=True), schema)
