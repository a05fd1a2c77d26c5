"""Split Arrow string columns into hashed words with numpy, many texts at once.

A word pattern is a 256-entry byte table: bytes of class 0 separate words, and
a word is a maximal run of bytes of one other class.  UTF-8 bytes of letters
beyond ASCII are all 0x80 or more, so byte classes express every pattern whose
ASCII part is a character class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

PIECE_BYTES = 1 << 20       # texts are processed in groups of about this size
SLICE_BYTES = 1 << 18       # bytes hashed at a time, so that arrays stay in cache
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_MIX = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Pattern:
    """``classes``: the class of each byte; ``fold``: the byte it counts as."""

    classes: np.ndarray
    fold: np.ndarray


def _pattern(separators: bytes, lower: bool, marks: bytes = b"") -> Pattern:
    classes = np.ones(256, np.uint8)
    classes[list(separators)] = 0
    classes[list(marks)] = 2
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[65:91] += 32
        classes[65:91] = 1
    return Pattern(classes, fold)


SPACES = bytes([0x20, *range(0x09, 0x0E)])
_ASCII_MARKS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61),
                      *range(0x7B, 0x80)])
#: Lower-cased runs of letters, digits and everything beyond ASCII.
ALNUM = _pattern(_ASCII_MARKS, lower=True)
#: Runs of anything but white space, unchanged.
SPACED = _pattern(SPACES, lower=False)
#: Runs of letters and digits, and runs of other marks, as separate words; case is kept.
MARKED = _pattern(SPACES, lower=False, marks=bytes(set(_ASCII_MARKS) - set(SPACES)))


@dataclass
class Words:
    """Words of a group of texts: byte ranges in ``data``, hashes, and where
    each text's words begin (``first[i]:first[i + 1]``).  ``heads`` has hashes
    of the first bytes of longer words, one row for each length asked for; they
    differ from the hash of a word that ends there."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    heads: np.ndarray

    def text(self, i: int, j: int) -> bytes:
        """The bytes from word i up to the end of word j - 1."""
        return self.data[self.start[i]:self.end[j - 1]].tobytes()


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n - 1, base, np.uint64))])


_POWER: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWER or len(_POWER["up"]) < n:
        _POWER["up"] = _powers(_BASE, n)
        _POWER["down"] = _powers(pow(_BASE, -1, 1 << 64), n)
    return _POWER["up"], _POWER["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def split_words(texts: pa.Array, pattern: Pattern, heads: tuple[int, ...] = ()) -> Words:
    """Words of every text of ``texts``; null texts have none.  A shorter word's
    hash is zero in the rows of ``heads``."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    buffers = texts.buffers()
    bounds = np.frombuffer(buffers[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(buffers[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    n = len(data)
    cls = pattern.classes[data]
    edge = np.empty(n + 1, bool)          # a word may begin or end before byte i
    edge[0] = edge[n] = True
    np.not_equal(cls[1:], cls[:-1], out=edge[1:n])
    edge[bounds] = True
    at = np.flatnonzero(edge)
    start, end = at[:-1], at[1:]
    real = cls[start] > 0 if n else np.zeros(0, bool)
    start, end = start[real[:len(start)]], end[real[:len(end)]]
    hashes = np.empty(len(start), np.uint64)
    begun = np.zeros((len(heads), len(start)), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + SLICE_BYTES, "right")))
        a, b = int(start[i]), int(end[j - 1])
        up, down = _power_tables(max(b - a, SLICE_BYTES))
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum((pattern.fold[data[a:b]].astype(np.uint64) + np.uint64(1)) * up[:b - a],
                  out=sums[1:])
        s, e = start[i:j] - a, end[i:j] - a
        hashes[i:j] = (sums[e] - sums[s]) * down[s]
        for row, n in zip(begun, heads):
            long = e - s > n
            row[i:j][long] = mix(~((sums[s[long] + n] - sums[s[long]]) * down[s[long]]))
        i = j
    return Words(data, start, end, mix(hashes), np.searchsorted(start, bounds), begun)


def combine(parts: Iterable[np.ndarray], size: int) -> np.ndarray:
    """A hash of the entries that stand at the same place in each of ``parts``."""
    out = np.zeros(size, np.uint64)
    for part in parts:
        out *= np.uint64(_BASE)
        out += part
    return mix(out)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` consecutive entries; texts' borders are not looked at."""
    size = max(0, len(hashes) - n + 1)
    return combine((hashes[k:k + size] for k in range(n)), size)


def slices(batch: pa.RecordBatch, ends: np.ndarray, limit: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch in which a column, row i of which takes the range
    ``ends[i]:ends[i + 1]``, has about ``limit`` units; a longer row is a slice
    of its own."""
    i = 0
    while i < len(ends) - 1:
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + limit, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def pieces(batches, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of record batches whose texts have about ``limit`` bytes."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        yield from slices(batch, ends, limit)


def add_columns(df: DataFrame, text: str, schema: str,
                compute: Callable[[], Callable[[pa.Array, pa.RecordBatch], list]],
                limit: int = PIECE_BYTES) -> DataFrame:
    """Append the columns of ``schema``, computed from the column ``text``.

    ``compute`` is called once in each task and returns the function from a
    piece's texts, and the piece itself, to the new columns.  Input columns that have the name of a
    new one are replaced.
    """
    added = StructType.fromDDL(schema)
    names = {f.name.lower() for f in added}
    kept = [c for c in df.columns if c.lower() not in names]
    source = text if text in kept else "_text"
    rows = df.select(*[df[f"`{c}`"] for c in kept],
                     *([] if source == text else [df[f"`{text}`"].alias(source)]))

    def run(batches):
        columns = compute()
        for piece in pieces(batches, source, limit):
            new = columns(piece.column(source), piece)
            yield pa.RecordBatch.from_arrays(
                [piece.column(c) for c in kept] + [pa.array(x) if not isinstance(x, pa.Array)
                                                   else x for x in new],
                names=[*kept, *added.names])

    return rows.mapInArrow(run, StructType([rows.schema[c] for c in kept] + list(added)))
