"""Find passages that repeat themselves back to back, such as looped text.

The words of a passage build a suffix automaton, whose suffix links form a tree
of all its substrings.  Every word then accesses the path from its prefix to
the root, as in a link-cut tree, and colours it with its own position.  A
stretch of one old colour on that path stands for suffixes that last ended at
that position; where the distance to it lies within their lengths, the words
just read are a square: one string twice in a row.  Squares are extended to
whole runs.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from precinct.llm.arrays import gather
from precinct.llm.words import SPACED, Words, add_columns, mix, ngram_hashes, split_words

SHORTEST_RUN = 12
_GRAM = SHORTEST_RUN // 2       # a run repeats this many words at the distance of its period
SCHEMA = ("n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
          "collapsed string")
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Longest length and suffix link of each state, and the state of each prefix."""
    length, link, step, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        step.append({})
        at, last = last, new
        while at >= 0 and word not in step[at]:
            step[at][word] = new
            at = link[at]
        if at >= 0:
            target = step[at][word]
            if length[target] > length[at] + 1:
                whole, target = target, len(length)
                length.append(length[at] + 1)
                link.append(link[whole])
                step.append(dict(step[whole]))
                link[whole] = target
                while at >= 0 and step[at].get(word) == whole:
                    step[at][word] = target
                    at = link[at]
            link[new] = target
        prefixes.append(new)
    return length, link, prefixes


def _path_tops(length: list[int], link: list[int]) -> list[int]:
    """The tree of suffix links as heavy paths, none of which holds the root: the
    top state of each state's path."""
    rising = np.argsort(length, kind="stable").tolist()[1:]
    size, heavy = [1] * len(length), [0] * len(length)
    for state in reversed(rising):
        above = link[state]
        size[above] += size[state]
        if not heavy[above] or size[state] > size[heavy[above]]:
            heavy[above] = state
    top = list(range(len(length)))
    for state in rising:
        if link[state] and heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def _squares(words: list):
    """End and half length of every square of a string that is no repetition itself."""
    length, link, prefixes = _automaton(words)
    top = _path_tops(length, link)
    # Of each heavy path, the coloured stretches: length of the lowest state and
    # last end.  Every access colours from the top, so the last one is topmost.
    colours = defaultdict(list)
    for end, state in enumerate(prefixes):
        while state:
            first = top[state]
            shorter, longest = length[link[first]], length[state]
            stack = colours[first]
            while stack and shorter < longest:
                deepest, before = stack[-1]
                if deepest <= longest:
                    stack.pop()
                half = end - before
                if shorter < half <= min(deepest, longest):
                    yield end, half
                shorter = deepest
            stack.append((longest, end))
            state = link[first]


def periodic_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs of at least ``SHORTEST_RUN`` words
    and two periods, by start and period."""
    found, until = [], {}
    for end, period in _squares(words):
        if end < until.get(period, 0):
            continue        # inside the run of an earlier square
        start, stop = end + 1 - 2 * period, end + 1
        while stop < len(words) and words[stop] == words[stop - period]:
            stop += 1
        until[period] = stop
        if stop - start >= SHORTEST_RUN:
            found.append((start, stop - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(words: Words) -> list[tuple[int, int, int]]:
    """Text, first word and end of the parts that can hold runs.

    In a run, at most five neighbouring words in a row do not begin six words
    that the same text has again.
    """
    n = len(words.hash) - _GRAM + 1
    if n <= 0:
        return []
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    grams = mix(ngram_hashes(words.hash, _GRAM) ^ mix(text[:n].astype(np.uint64)))
    at = np.flatnonzero(text[:n] == text[_GRAM - 1:])
    at = at[np.argsort(grams[at], kind="stable")]
    same = grams[at[1:]] == grams[at[:-1]]
    at = np.sort(at[np.append(same, False) | np.append(False, same)])
    if not len(at):
        return []
    cut = np.flatnonzero((np.diff(at) > _GRAM) | (np.diff(text[at]) > 0)) + 1
    first, last = at[np.append(0, cut)], at[np.append(cut, len(at)) - 1]
    long = last + _GRAM - first >= SHORTEST_RUN
    return [(int(text[a]), int(a), int(b) + _GRAM) for a, b in zip(first[long], last[long])]


def _joined(words: Words, gone: np.ndarray) -> pa.Array:
    """The words that are not gone, joined by one space, for each text."""
    size = np.where(gone, 0, words.end - words.start + 1)
    flat = gather(np.append(words.data, np.uint8(0)), words.start, size)
    ends = np.append(0, np.cumsum(size))
    flat[ends[1:][~gone] - 1] = 0x20    # the byte after each word
    bounds = ends[words.first]
    return pa.array([flat[a:max(a, b - 1)].tobytes() for a, b in zip(bounds, bounds[1:])],
                    pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to every row.

    Words are separated by ASCII white space and numbered from 0.  A run is a
    longest stretch in which words one (smallest) period apart are equal, over
    at least two periods and twelve words.  ``runs`` has all of them by start,
    then period; ``collapsed`` is the text with one period left of each, joined
    by single spaces.  A null or empty text has no words, no runs and an empty
    ``collapsed``.  Existing columns of these names are replaced.  Memory grows
    with the repetitive part of the longest text.
    """
    def columns():
        def compute(texts, _):
            words = split_words(texts, SPACED)
            runs = [[] for _ in range(len(texts))]
            gone = np.zeros(len(words.hash), bool)
            for text, a, b in _stretches(words):
                passage = [words.text(i, i + 1) for i in range(a, b)]
                for start, length, period in periodic_runs(passage):
                    gone[a + start + period:a + start + length] = True
                    runs[text].append({"start": a + start - int(words.first[text]),
                                       "length": length, "period": period})
            return [np.diff(words.first), pa.array(runs, _RUNS), _joined(words, gone)]
        return compute
    return add_columns(docs, text_col, SCHEMA, columns)
