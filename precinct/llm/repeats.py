"""Remove passages that an earlier document already has, by recompression.

Every text is a sequence of word symbols.  In each round, neighbouring symbols
are joined into one where a hash bit says so: the name of the new symbol is a
hash of its parts, so equal passages get equal names everywhere, wherever they
lie.  Runs of one word are named as well.  From the symbols that depend on
nothing outside a window of words, each window keeps one of the highest level.
Only windows whose symbol occurs in several documents can repeat; those alone
are compared word for word, by hashes of the whole window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.llm.arrays import gather
from precinct.llm.words import SPACED, Words, mix, ngram_hashes, pieces, split_words
from precinct.session import discard, materialize

WINDOW_WORDS = 13
ROUNDS = 3
_NONE = np.uint64(2 ** 64 - 1)
_LEVEL = np.uint64(61)          # the level is kept in the highest bits of a key


def _key(names: np.ndarray, level: int) -> np.ndarray:
    """Sorts before the keys of all lower levels."""
    return (names >> np.uint64(3)) | (np.uint64(ROUNDS + 1 - level) << _LEVEL)


def _join_pairs(name, low, high, text, level):
    """One round: symbols, the range of words that each depends on, and which of
    them are new."""
    right = (mix(name + np.uint64(level)) & np.uint64(1)).astype(bool)
    beside = text[1:] == text[:-1]
    joins = ~right[:-1] & right[1:] & beside
    first, second = np.append(joins, False), np.append(False, joins)
    # A symbol that stays single does so because of the neighbour it could have
    # joined; at the border of a text that neighbour is unknown.
    far = WINDOW_WORDS * 4
    next_high = np.append(np.where(beside, high[1:], high[:-1] + far), high[-1:] + far)
    before_low = np.append(low[:1] - far, np.where(beside, low[:-1], low[1:] - far))
    new_low = np.where(right & ~second, np.minimum(low, before_low), low)
    new_high = np.where(~right, np.maximum(high, next_high), high)
    at = np.flatnonzero(first)
    name = name.copy()
    name[at] = mix(name[at] * np.uint64(0x9E3779B97F4A7C15) + mix(name[at + 1]))
    new_low[at], new_high[at] = (np.minimum(low[at], low[at + 1]),
                                 np.maximum(high[at], high[at + 1]))
    kept = ~second
    return name[kept], new_low[kept], new_high[kept], text[kept], first[kept]


def window_symbols(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For every window of words inside one text: its first word, and the key of
    its symbol, which depends on the window's words alone."""
    n = len(words.hash)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    starts = np.arange(max(0, n - WINDOW_WORDS + 1))
    starts = starts[text[starts] == text[starts + WINDOW_WORDS - 1]]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    inside = np.full((WINDOW_WORDS + 1, n), _NONE)      # by the length of a symbol's range
    inside[1] = _key(words.hash, 0)
    name, low, high, owner = words.hash, np.arange(n), np.arange(n) + 1, text
    for level in range(1, ROUNDS + 1):
        name, low, high, owner, new = _join_pairs(name, low, high, owner, level)
        new = new & (high - low <= WINDOW_WORDS)
        np.minimum.at(inside, (high[new] - low[new], low[new]), _key(name[new], level))
    equal = np.append(False, words.hash[1:] == words.hash[:-1]).cumsum()
    runs = starts[equal[starts + WINDOW_WORDS - 1] - equal[starts] == WINDOW_WORDS - 1]
    inside[WINDOW_WORDS, runs] = _key(mix(~words.hash[runs]), ROUNDS + 1)
    best = inside[1]
    for size in range(2, WINDOW_WORDS + 1):
        shorter = np.minimum(best[:-1], best[1:])
        best = np.minimum(shorter, inside[size, :len(shorter)])
    return starts, best[starts]


def _by_text(words: Words, starts: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.first, starts, "right") - 1


def _symbols_of_documents(docs: DataFrame) -> DataFrame:
    def symbols(batches):
        for piece in pieces(batches, "text"):
            words = split_words(piece.column("text"), SPACED)
            starts, keys = window_symbols(words)
            text = _by_text(words, starts)
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[new].view(np.int64)), piece.column("id").take(pa.array(text[new]))],
                names=["symbol", "id"])
    return docs.mapInArrow(symbols, "symbol bigint, id bigint")


def _listed(column, i: int) -> np.ndarray:
    """Row i of a column of arrays of hashes; none where it is null."""
    at = np.asarray(column.offsets)
    return np.asarray(column.values)[at[i]:at[i + 1]].view(np.uint64) \
        if column[i].is_valid else np.zeros(0, np.uint64)


def _windows_to_compare(docs: DataFrame) -> DataFrame:
    """Hashes of the windows whose symbol is in the document's list."""
    def windows(batches):
        for piece in pieces(batches, "text"):
            words = split_words(piece.column("text"), SPACED)
            starts, keys = window_symbols(words)
            hashes = ngram_hashes(words.hash, WINDOW_WORDS)[starts]
            bounds = np.searchsorted(starts, words.first)
            shared = [np.unique(hashes[a:b][np.isin(keys[a:b], _listed(piece.column("shared"), i))])
                      for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            ids = np.repeat(np.asarray(piece.column("id")), [len(s) for s in shared])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(shared).view(np.int64)), pa.array(ids)],
                names=["window", "id"])
    return docs.mapInArrow(windows, "window bigint, id bigint")


def _in_several(rows: DataFrame, key: str, only_later: bool) -> DataFrame:
    """For each document, the keys that other documents have too, or that one
    with a smaller id has."""
    lowest = (rows.groupBy(key).agg(F.min("id").alias("low"), F.max("id").alias("high"))
              .filter("low < high"))
    found = rows.join(lowest, key)
    if only_later:
        found = found.filter("low < id")
    return found.groupBy("id").agg(F.collect_list(key).alias("shared"))


def _remove(docs: DataFrame) -> DataFrame:
    def kept(batches):
        for piece in pieces(batches, "text"):
            words = split_words(piece.column("text"), SPACED)
            covered = np.zeros(len(words.hash) + 1, np.int64)
            hashes = ngram_hashes(words.hash, WINDOW_WORDS)
            for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
                listed = _listed(piece.column("shared"), i)
                if len(listed) and b - a >= WINDOW_WORDS:
                    at = a + np.flatnonzero(np.isin(hashes[a:b - WINDOW_WORDS + 1], listed))
                    covered[at] += 1
                    covered[at + WINDOW_WORDS] -= 1
            gone = np.cumsum(covered)[:-1] > 0
            total = np.append(0, np.cumsum(gone))[words.first]
            size = np.where(gone, 0, words.end - words.start + 1)
            # One byte more than each word, which becomes the space after it.
            data = np.append(words.data, np.uint8(0))
            text = gather(data, words.start, size)
            ends = np.append(0, np.cumsum(size))
            text[ends[1:][~gone] - 1] = 0x20
            bounds = ends[words.first]
            texts = [text[a:max(a, b - 1)].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(np.diff(words.first)), pa.array(np.diff(total)),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                names=["id", "n_words", "n_removed", "kept"])
    return docs.mapInArrow(kept, "id bigint, n_words bigint, n_removed bigint, kept string")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and ``kept``, the words that stay,
    joined by one space, for each row of ``docs``.

    A word goes if it lies in a window of 13 words that also starts in a
    document with a smaller id.  Null and empty texts have no words.  Rows of
    one id do not count as repeats of each other; rows without an id come last
    of all.
    """
    last = (1 << 63) - 1
    docs = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(last)).alias("id"),
                       F.col(text_col).alias("text"))
    symbols = materialize(_symbols_of_documents(docs), "symbols")
    shared = materialize(_in_several(symbols, "symbol", only_later=False), "shared")
    discard(symbols)
    windows = materialize(_windows_to_compare(docs.join(shared, "id")), "windows")
    discard(shared)
    repeated = materialize(_in_several(windows, "window", only_later=True), "repeated")
    discard(windows)
    return (_remove(docs.join(repeated, "id", "left"))
            .withColumn("id", F.expr(f"nullif(id, {last})")).withColumnRenamed("id", id_col))
