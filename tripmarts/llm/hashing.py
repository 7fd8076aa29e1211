"""Word and n-gram hashes of whole Arrow columns of text.

The bytes of all texts in a batch are hashed together with numpy, so a task
spends its time in a few array operations and not in a loop over words. A
word's hash depends on its bytes alone; the same word has the same hash in
every task and on every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)

#: Bytes of the text handled at once; one longer text is still handled whole.
CHUNK_BYTES = 1 << 19


def byte_class(keep, fold_case: bool = True) -> np.ndarray:
    """Code per byte value, zero for the bytes that separate words.

    ``keep`` says for a byte value whether it belongs to a word. With
    ``fold_case`` the letters A to Z get the codes of a to z.
    """
    codes = np.array([_BYTE_CODES[b] if keep(b) else 0 for b in range(256)], dtype=np.uint64)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


#: Words are runs of anything but blanks, tabs and line ends; A to Z count as a to z.
BLANK_SEPARATED = byte_class(lambda b: b != 32 and not 9 <= b <= 13)
#: Words are runs of letters; bytes beyond ASCII count as letters.
LETTERS_ONLY = byte_class(lambda b: b >= 128 or 97 <= b <= 122 or 65 <= b <= 90)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of the multiplier and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(1024, 1 << (n - 1).bit_length())
            for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 2**64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


_POWERS = _Powers()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each text starts (one more entry than texts)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def word_hashes(
    texts: pa.Array, codes: np.ndarray = BLANK_SEPARATED, stem: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of each text's first word (one more entry than texts).

    With ``stem`` only the first so many bytes of each word count.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    coded = codes[data]
    inside = coded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    if stem:
        own_start = np.repeat(np.append(0, starts), np.diff(starts, prepend=0, append=len(data)))
        coded[np.arange(len(data)) - own_start >= stem] = 0
    _POWERS.reach(len(data))
    coded *= _POWERS.up[: len(data)]
    return mix(np.add.reduceat(coded, starts) * _POWERS.down[starts]), np.searchsorted(starts, offsets)


def combine(*parts: np.ndarray) -> np.ndarray:
    """One hash for each tuple of hashes; order and number of parts matter."""
    total = np.full(len(parts[0]), len(parts), dtype=np.uint64)
    for part in parts:
        total = mix(total * np.uint64(_MULTIPLIER) + part)
    return total


def text_chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a column that hold at most ``most`` bytes, or a single text."""
    _, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        yield row, min(upto, len(texts))
        row = upto


def shingle_sets(texts: pa.Array, width: int, codes: np.ndarray = BLANK_SEPARATED) -> Iterator[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted hashes.

    A text with fewer words has its whole word sequence as one shingle; a
    text without words has none.
    """
    for low, high in text_chunks(texts):
        words, offsets = word_hashes(texts.slice(low, high - low), codes)
        full = combine(*(words[k : len(words) - width + 1 + k] for k in range(width))) if len(words) >= width else words[:0]
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if end - start >= width:
                yield np.unique(full[start : end - width + 1])
            elif end > start:
                yield combine(*(words[k : k + 1] for k in range(start, end)))
            else:
                yield words[:0]


def grams(words: np.ndarray, offsets: np.ndarray, *steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Text row and hash of the words at positions (i, i + step, ...) for every i where all lie in one text."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    last = max(steps, default=0)
    if len(words) <= last:
        return row[:0], words[:0]
    whole = np.flatnonzero(row[: len(row) - last] == row[last:])
    return row[whole], combine(words[whole], *(words[whole + step] for step in steps), np.full(len(whole), last, np.uint64))


def first_of_each(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop repetitions of a hash within its row."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]
