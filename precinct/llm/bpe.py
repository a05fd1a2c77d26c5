"""Byte-pair encoding and decoding with a published word-level vocabulary.

Words are encoded together: each word has a segment tree over the ranks of its
adjacent pairs.  The root yields the leftmost pair of the lowest rank; merging
it changes three leaves, whose paths to the root are updated, until no pair of
the vocabulary is left.  One numpy step merges one pair in every open word.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.llm.arrays import gather
from precinct.llm.words import add_columns

#: Distinct strings whose tokens a task remembers before it starts afresh.
REMEMBERED_STRINGS = 300_000
PIECE_BYTES = 2 << 20
_NONE = np.int64(1) << 62
#: Characters at which str.split() divides although they are not white space.
_SEPARATORS = frozenset("\x1c\x1d\x1e\x1f")


def _byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies use for each byte:
    itself where it is printable, else the next letter from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Vocabulary:
    """A word-level BPE vocabulary file: tokens, merges, the pattern of words
    and the special tokens that are recognised in texts."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        ids = dict(model["vocab"])
        letters = _byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.last = np.array([ids[c + suffix] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.rank = np.argsort(keys, kind="stable")
        self.pair = keys[self.rank]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids |= self.special
        self.tokens = [t for t, _ in sorted(ids.items(), key=lambda x: x[1])]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = split["pattern"]["Regex"].replace("\\s", "\\p{White_Space}")

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of tokens; ``_NONE`` where there is none."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        return np.where(self.pair[at] == key, self.rank[at], _NONE)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of non-empty words: those of word i are
        ``flat[start[i]:start[i] + size[i]]``."""
        sizes = np.array([len(w) for w in words])
        depth = np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)
        flat, start, size, n = [], np.zeros(len(words), int), np.zeros(len(words), int), 0
        for d in np.unique(depth):
            group = np.flatnonzero(depth == d)
            room = max(1, (1 << 18) >> d)
            for part in (group[i:i + room] for i in range(0, len(group), room)):
                tokens, size[part] = self._merge([words[i] for i in part], sizes[part], 1 << int(d))
                start[part] = n + np.cumsum(size[part]) - size[part]
                flat.append(tokens)
                n += len(tokens)
        return np.concatenate(flat), start, size

    def _merge(self, words: list[bytes], sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(words)
        text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8)
        text = text.reshape(n, width)
        row, at = np.arange(n), np.arange(width)
        symbol = self.inner[text]
        symbol[row, sizes - 1] = self.last[text[row, sizes - 1]]
        after = np.tile(at + 1, (n, 1))        # position of the next living symbol
        before = np.tile(at - 1, (n, 1))
        alive = at < sizes[:, None]
        tree = np.full((n, 2 * width), _NONE)  # node i has children 2i and 2i + 1
        leaf = self.ranks(symbol[:, :-1], symbol[:, 1:])
        paired = alive[:, 1:] & (leaf < _NONE)
        tree[:, width:-1] = np.where(paired, leaf * width + at[:-1], _NONE)
        low = width
        while low > 1:
            np.minimum(tree[:, low:2 * low:2], tree[:, low + 1:2 * low:2],
                       out=tree[:, low // 2:low])
            low //= 2
        while len(row := row[tree[row, 1] < _NONE]):
            rank, a = np.divmod(tree[row, 1], width)
            b = after[row, a]
            c = after[row, b]
            symbol[row, a] = self.merged[rank]
            alive[row, b] = False
            after[row, a] = c
            inside = c < sizes[row]
            before[row[inside], c[inside]] = a[inside]
            c = np.where(inside, c, a)
            z = before[row, a]
            first = z < 0
            z = np.where(first, a, z)
            right = self.ranks(symbol[row, a], symbol[row, c])
            left = self.ranks(symbol[row, z], symbol[row, a])
            tree[row, width + b] = _NONE
            tree[row, width + z] = np.where(left < _NONE, left * width + z, _NONE)
            tree[row, width + a] = np.where(inside & (right < _NONE), right * width + a, _NONE)
            rows, node = np.tile(row, 3), width + np.concatenate([a, b, z])
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        return symbol[alive].astype(np.int32), alive.sum(axis=1)


class Encoder:
    """Encodes texts, remembering the tokens of the strings between white space
    that it has met; no word reaches over white space."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(vocabulary.pattern)
        self.space = regex.compile(r"\p{White_Space}+")
        self.marks = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")
        self._forget()

    def _forget(self) -> None:
        special = self.vocabulary.special
        self.known = {("", token): i for i, token in enumerate(special)}
        self.start = np.arange(len(special))
        self.size = np.ones(len(special), np.int64)
        self.flat = np.array([*special.values()], np.int32)

    def _split(self, text: str) -> list:
        """Strings between white space, and special tokens as pairs."""
        found = []
        for k, part in enumerate(self.marks.split(text)):
            if k % 2:
                found.append(("", part))
            elif _SEPARATORS.isdisjoint(part):
                found += part.split()
            else:
                found += filter(None, self.space.split(part))
        return found

    def _learn(self, new: list[str]) -> None:
        owner, words = [], []
        for i, string in enumerate(new):
            if not string.isascii():
                # Letters are lowered one by one, without a special final sigma.
                string = unicodedata.normalize("NFC", string).replace("Σ", "σ")
            inside = self.words.findall(string.lower())
            words += inside
            owner += [i] * len(inside)
        size = np.zeros(len(new), np.int64)
        if words:
            distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
            flat, start, sizes = self.vocabulary.encode_words([w.encode() for w in distinct])
            at = np.fromiter(map(distinct.__getitem__, words), np.int64, len(words))
            np.add.at(size, owner, sizes[at])
            self.start = np.concatenate([self.start, len(self.flat) + np.cumsum(size) - size])
            self.flat = np.concatenate([self.flat, gather(flat, start[at], sizes[at])])
        else:
            self.start = np.concatenate([self.start, size])
        self.size = np.concatenate([self.size, size])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        if len(self.known) > REMEMBERED_STRINGS:
            self._forget()
        split = [self._split(t) if t and "<|" in t or t and not _SEPARATORS.isdisjoint(t)
                 else (t or "").split() for t in texts]
        if new := [*set().union(*split).difference(self.known)]:
            self._learn(new)
        counts = np.array([len(s) for s in split], np.int64)
        at = np.concatenate([np.fromiter(map(self.known.__getitem__, s), np.int64, len(s))
                             for s in split])
        size = self.size[at]
        bounds = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(counts)])]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                        pa.array(gather(self.flat, self.start[at], size)))


def encode_tokens(docs: DataFrame, vocabulary_path: str, text_col: str = "text",
                  ids_col: str = "token_ids") -> DataFrame:
    """Append the token ids of each text as an array; null and empty texts, and
    texts of white space, have none.  Special tokens written in a text are
    recognised."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path))

    def compute():
        encoder = Encoder(shared.value)
        return lambda texts, _: [encoder.encode(texts.to_pylist())]

    return add_columns(docs, text_col, f"`{ids_col}` array<int>", compute, PIECE_BYTES)


def decode_tokens(encoded: DataFrame, vocabulary_path: str, ids_col: str = "token_ids",
                  text_col: str = "decoded") -> DataFrame:
    """Append the text of each array of token ids: the vocabulary's strings with
    a space between them.  A null or empty array gives an empty text.

    Spark looks the strings up itself: a Python worker beside the one that
    encodes would double the memory that each task takes."""
    tokens = F.from_json(F.lit(json.dumps(Vocabulary(vocabulary_path).tokens)), "array<string>")
    kept = [encoded[f"`{c}`"] for c in encoded.columns if c.lower() != text_col.lower()]
    strings = F.transform(encoded[f"`{ids_col}`"], lambda token: tokens[token])
    return encoded.select(*kept, F.coalesce(F.array_join(strings, " "), F.lit("")).alias(text_col))
