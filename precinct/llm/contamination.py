"""Find benchmark passages in training texts by winnowing.

Every 7-word gram is hashed, and from each 7 consecutive grams the smallest
hash is kept.  Two texts that share 13 consecutive words share one such set of
grams and so keep the same hash from it: looking the kept hashes of a document
up among those of the benchmark misses no shared span of 13 words.  Each hit is
then extended to the windows of 13 words around it, and those count whose words
all equal a window of the benchmark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.llm.words import ALNUM, Words, add_columns, combine, ngram_hashes, split_words
from precinct.session import discard, materialize

WINDOW_WORDS = 13
GRAM_WORDS = 7
GRAMS_PER_WINDOW = WINDOW_WORDS - GRAM_WORDS + 1
#: Benchmark texts of about this size are held by a task at a time.
BLOCK_BYTES = 32 << 20


def _sliding(best, values: np.ndarray, width: int) -> np.ndarray:
    out = values[:max(0, len(values) - width + 1)].copy()
    for k in range(1, width):
        best(out, values[k:k + len(out)], out=out)
    return out


def winnow(grams: np.ndarray, width: int = GRAMS_PER_WINDOW) -> np.ndarray:
    """Positions of hashes that are the smallest of some ``width`` consecutive
    ones; equal ones are all kept."""
    if len(grams) < width:
        return np.flatnonzero(grams == grams.min()) if len(grams) else np.zeros(0, np.int64)
    low = _sliding(np.minimum, grams, width)
    rim = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(_sliding(np.maximum, np.concatenate([rim, low, rim]), width) == grams)


def _inside(first: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Whether the ``n`` words from each position lie in one text."""
    return at + n <= first[np.searchsorted(first, at, "right")]


#: Columns for what earlier blocks of the benchmark hit.
MASK_BEFORE, ITEMS_BEFORE = "hit_mask of earlier blocks", "hit_items of earlier blocks"


class Windows:
    """The distinct windows of ``n`` words among the items: a place where each
    stands, and the items that have it (``owner[first[i]:first[i + 1]]``)."""

    def __init__(self, words: np.ndarray, at: np.ndarray, owner: np.ndarray, n: int):
        self.words, self.n = words, n
        keys = self._keys(words, at)
        order = np.lexsort((owner, keys))
        keys, owner, at = keys[order], owner[order], at[order]
        new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
        other = new | np.append(True, owner[1:] != owner[:-1])[:len(keys)]
        self.key, self.at, self.owner = keys[new], at[new], owner[other]
        self.first = np.append(np.flatnonzero(new[other]), len(self.owner))

    def _keys(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        return combine((words[at + k] for k in range(self.n)), len(at))

    def find(self, words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those positions of ``at`` where one of the windows begins, and which."""
        keys = self._keys(words, at)
        window = np.minimum(np.searchsorted(self.key, keys), len(self.key) - 1)
        same = self.key[window] == keys
        at, window = at[same], window[same]
        same = np.ones(len(at), bool)
        for k in range(self.n):
            same &= words[at + k] == self.words[self.at[window] + k]
        return at[same], window[same]


class BenchmarkIndex:
    """Kept hashes of the items, and their windows by length: 13 words, or all
    words of a shorter item."""

    def __init__(self, ids: list, texts: list):
        words = split_words(pa.array(texts, pa.string()), ALNUM)
        self.ids = np.array(["" if x is None else str(x) for x in ids], object)
        grams = ngram_hashes(words.hash, GRAM_WORDS)
        at = winnow(grams)
        self.key = np.unique(grams[at[_inside(words.first, at, GRAM_WORDS)]])
        self.seen = np.zeros(1 << 16, bool)
        self.seen[self.key >> np.uint64(48)] = True
        sizes = np.diff(words.first)
        self.windows = []
        for n in np.unique(np.minimum(sizes[sizes > 0], WINDOW_WORDS)):
            items = np.flatnonzero(sizes == n if n < WINDOW_WORDS else sizes >= n)
            count = sizes[items] - n + 1
            at = np.arange(count.sum()) + np.repeat(words.first[items] - np.cumsum(count) + count,
                                                    count)
            self.windows.append(Windows(words.hash, at, np.repeat(items, count), int(n)))

    def _near_kept(self, h: np.ndarray) -> np.ndarray:
        """Where a window begins that holds a kept hash of the benchmark."""
        grams = ngram_hashes(h, GRAM_WORDS)
        at = winnow(grams)
        at = at[self.seen[grams[at] >> np.uint64(48)]]
        at = at[np.isin(grams[at], self.key)]
        begins = np.zeros(len(h), bool)
        for k in range(GRAMS_PER_WINDOW):
            begins[at[at >= k] - k] = True
        return np.flatnonzero(begins)

    def mark(self, words: Words) -> tuple[np.ndarray, dict[int, set]]:
        """Which words lie in a shared window, and the items found per text.

        A kept hash is extended to all windows around it.  Each is looked up
        once, however often it stands in the benchmark, so that the time grows
        with the length of the text also where one passage repeats.
        """
        h, first = words.hash, words.first
        hit, items = np.zeros(len(h), bool), {}
        for windows in self.windows:
            at = (self._near_kept(h) if windows.n == WINDOW_WORDS
                  else np.arange(max(0, len(h) - windows.n + 1)))
            at, window = windows.find(h, at[_inside(first, at, windows.n)])
            for k in range(windows.n):
                hit[at + k] = True
            text = np.searchsorted(first, at, "right") - 1
            for pair in np.unique(text * len(windows.key) + window):
                d, i = divmod(int(pair), len(windows.key))
                owners = windows.owner[windows.first[i]:windows.first[i + 1]]
                items.setdefault(d, set()).update(self.ids[owners])
        return hit, items


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[BenchmarkIndex]:
    """One block of items after another; each is read when it is asked for."""
    rows = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    rows = rows.filter(F.col("text").isNotNull()).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(size / BLOCK_BYTES))
    for k in range(n):
        part = rows.filter(F.pmod(F.xxhash64("text"), F.lit(n)) == k).collect()
        yield BenchmarkIndex([r.id for r in part], [r.text for r in part])


def _marker(index):
    def compute():
        benchmark = index.value

        def columns(texts, piece):
            words = split_words(texts, ALNUM)
            hit, found = benchmark.mark(words)
            masks, names = [], []
            for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
                mine, items = hit[a:b], found.get(i, set())
                if MASK_BEFORE in piece.schema.names:
                    before = np.frombuffer(piece.column(MASK_BEFORE)[i].as_py(), np.uint8)
                    mine = mine | np.unpackbits(before, count=b - a).astype(bool)
                    items = items | set(piece.column(ITEMS_BEFORE)[i].as_py())
                hit[a:b] = mine
                masks.append(np.packbits(mine).tobytes())
                names.append(sorted(items))
            total = np.concatenate([[0], np.cumsum(hit)])[words.first]
            return [np.diff(words.first), np.diff(total), pa.array(masks, pa.binary()),
                    pa.array(names, pa.list_(pa.string()))]
        return columns
    return compute


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Append ``n_words``, ``n_hit`` (words inside a shared window), ``hit_mask``
    (a bit for each word, the first word in the highest bit) and ``hit_items``
    (sorted ids, as text, of the items found).

    A window is 13 consecutive words of an item, or the whole of a shorter item.
    Null and empty texts have no words, and such items match nothing; an item
    without an id is listed as an empty string; repeated items count once.  The
    benchmark is held in blocks of bounded size, one at a time; each block adds
    its hits to those of the blocks before it, which are written in between.
    """
    schema = "n_words bigint, n_hit bigint, hit_mask binary, hit_items array<string>"
    context = docs.sparkSession.sparkContext
    marked = written = shared = None
    for block in _blocks(benchmark, item_id_col, item_text_col):
        if marked is not None:
            before, written = written, materialize(marked, "marked")
            shared.destroy()
            if before is not None:
                discard(before)
            docs = written.withColumnsRenamed({"hit_mask": MASK_BEFORE, "hit_items": ITEMS_BEFORE})
        shared = context.broadcast(block)
        marked = add_columns(docs, text_col, schema, _marker(shared)).drop(MASK_BEFORE, ITEMS_BEFORE)
    return marked


def is_contaminated(share: int = 20):
    """Whether at least one word in ``share`` lies in a shared window."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))
