"""Score texts for toxicity by their nearest labelled examples.

Terms are words and their beginnings.  Similarity is the exact cosine of TF-IDF
vectors over the terms that tell the examples' classes apart.  The index keeps,
for every term, its largest weight in each block of examples; a block whose
summed bound is below the current nearest examples is never opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.llm.labelled import choose_examples
from precinct.llm.words import ALNUM, add_columns, pieces, split_words

HEAD_BYTES = (4, 5, 6, 7, 8)
MAX_EXAMPLES = 6000         # labelled rows that are fitted on, chosen by a hash of their id
MAX_TERMS = 1500
MIN_EXAMPLES_PER_TERM = 4
MIN_CHI_SQUARE = 15
OTHER_WORDS = 0.5           # weight of a word outside the vocabulary
BLOCK = 64
NEIGHBOURS = 15
DOUBT = 0.3                 # similarity that counts for the examples' mean label


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and its beginnings, and the text each belongs to."""
    words = split_words(texts, ALNUM, HEAD_BYTES)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    terms = [words.hash, *words.heads]
    kept = [t != 0 for t in terms]
    return (np.concatenate([t[k] for t, k in zip(terms, kept)]),
            np.concatenate([owner[k] for k in kept]))


class Terms:
    """Positions of hashes in a sorted vocabulary."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and count of each term of the vocabulary in each text."""
        hashes, owner = term_counts(texts)
        likely = self.seen[hashes >> np.uint64(44)]
        hashes, owner = hashes[likely], owner[likely]
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        real = self.hashes[at] == hashes if len(self.hashes) else likely[:0]
        pair, count = np.unique(owner[real] * len(self.hashes) + at[real], return_counts=True)
        return *np.divmod(pair, max(1, len(self.hashes))), count


def _vectors(texts: pa.Array, terms: Terms, idf: np.ndarray) -> Iterator[tuple]:
    """The terms and weights of each text's unit vector.

    Words outside the vocabulary make up one last term, so that a long text with
    a single telling word stays far from a short one.
    """
    owner, term, count = terms.find(texts)
    weight = (1 + np.log(count)) * idf[term]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    lengths = np.diff(split_words(texts, ALNUM).first)
    for a, b, n in zip(bounds, bounds[1:], lengths):
        all_terms = np.append(term[a:b], len(idf))
        weights = np.append(weight[a:b], OTHER_WORDS * np.sqrt(n))
        yield all_terms, (weights / max(np.sqrt(weights @ weights), 1e-9)).astype(np.float32)


class ExampleIndex:
    """Block-max index of the examples' TF-IDF vectors."""

    def __init__(self, ids, labels, vectors: np.ndarray):
        order = np.lexsort((vectors.argmax(axis=1), labels))    # similar ones share blocks
        self.order = order
        self.ids = np.asarray(ids, np.int64)[order]
        self.labels = np.asarray(labels, float)[order]
        self.mean = float(self.labels.mean()) if len(labels) else 0.0
        pad = -len(labels) % BLOCK
        weights = np.pad(vectors[order], ((0, pad), (0, 0))).astype(np.float32)
        self.blocks = np.ascontiguousarray(
            weights.reshape(-1, BLOCK, vectors.shape[1]).transpose(2, 0, 1))
        self.highest = self.blocks.max(axis=2, initial=0)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, without: int = -1
                ) -> tuple[np.ndarray, np.ndarray]:
        """The most similar examples and their cosines, at most ``NEIGHBOURS``."""
        bound = weights @ self.highest[terms]
        found, cosine, worst = np.zeros(0, int), np.zeros(0, np.float32), 0.0
        order = np.argsort(-bound, kind="stable")
        for i in range(0, len(order), 4):
            some = order[i:i + 4]
            some = some[(bound[some] > 0) & (bound[some] > worst + 1e-6)]
            if not len(some):
                break
            near = np.einsum("t,tbe->be", weights, self.blocks[terms[:, None], some])
            at = some[:, None] * BLOCK + np.arange(BLOCK)
            real = (near > 0) & (at != without)
            found, cosine = np.append(found, at[real]), np.append(cosine, near[real])
            best = np.lexsort((found, -cosine))[:NEIGHBOURS]
            found, cosine = found[best], cosine[best]
            worst = cosine[-1] if len(best) == NEIGHBOURS else 0.0
        return found, cosine

    def vote(self, found: np.ndarray, cosine: np.ndarray) -> float:
        """The similarity-weighted share of positive neighbours, drawn to the mean
        label where there are few or distant ones."""
        return float((cosine @ self.labels[found] + DOUBT * self.mean) / (cosine.sum() + DOUBT))


def rising_steps(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: points between which a rising calibration is linear."""
    order = np.argsort(votes, kind="stable")
    pools: list[list[float]] = []
    for v, y in zip(votes[order], labels[order]):
        pools.append([v, y, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    x, y, n = np.array(pools).T
    return x / n, y / n


class ToxicityModel:
    """Labelled examples, and the step from their votes to a probability."""

    def __init__(self, terms: Terms, idf: np.ndarray, ids: list[int], labels: list[int],
                 vectors: list[tuple[np.ndarray, np.ndarray]]):
        self.terms, self.idf = terms, idf
        dense = np.zeros((len(ids), len(idf) + 1), np.float32)
        for row, (term, weight) in zip(dense, vectors):
            row[term] = weight
        self.index = ExampleIndex(ids, labels, dense)
        votes = np.array([self.index.vote(*self.index.nearest(*vectors[i], without=k))
                          for k, i in enumerate(self.index.order)])
        self.steps = rising_steps(votes, self.index.labels) if len(votes) else ([0], [0])

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list]:
        votes, evidence = [], []
        for terms, weights in _vectors(texts, self.terms, self.idf):
            found, cosine = self.index.nearest(terms, weights)
            votes.append(self.index.vote(found, cosine))
            evidence.append(self.index.ids[found])
        return np.interp(votes, *self.steps), evidence


def _telling_terms(examples: DataFrame) -> np.ndarray:
    """Terms found mostly in positive examples whose presence depends on the
    label (chi-square)."""
    def present(batches):
        for piece in pieces(batches, "text"):
            hashes, owner = term_counts(piece.column("text"))
            order = np.lexsort((hashes, owner))
            hashes, owner = hashes[order], owner[order]
            new = np.ones(len(order), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            labels = np.asarray(piece.column("label"))[owner[new]]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[new].view(np.int64)),
                                              pa.array(labels)], names=["term", "label"])

    share = examples.agg(F.avg("label")).first()[0] or 0.0
    expected = F.col("n") * share
    spread = (F.col("positive") - expected) ** 2 / (expected * (1 - share))
    terms = (examples.select("text", "label").mapInArrow(present, "term bigint, label int")
             .groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("positive"))
             .filter((F.col("n") >= MIN_EXAMPLES_PER_TERM) & (2 * F.col("positive") > F.col("n")))
             .withColumn("spread", spread).filter(F.col("spread") > MIN_CHI_SQUARE)
             .orderBy(F.desc("spread"), "term").limit(MAX_TERMS)) if 0 < share < 1 else None
    rows = terms.select("term").collect() if terms is not None else []
    return np.array([r.term for r in rows], np.int64).view(np.uint64)


def _document_counts(docs: DataFrame, terms: Terms) -> tuple[int, np.ndarray]:
    """The number of documents, and of those that hold each term."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    size = len(terms.hashes)

    def count(batches):
        total, n = np.zeros(size, np.int64), 0
        for piece in pieces(batches, "text"):
            total += np.bincount(shared.value.find(piece.column("text"))[1], minlength=size)
            n += piece.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)),
                                          pa.array(np.append(total, n))], names=["term", "n"])

    rows = (docs.select("text").mapInArrow(count, "term bigint, n bigint")
            .groupBy("term").agg(F.sum("n").alias("n")).collect())
    found = np.zeros(size + 1, np.int64)
    for r in rows:
        found[r.term] = r.n
    return int(found[-1]), found[:-1]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from the labelled documents; document frequencies come from all.

    An id with several labels counts as toxic if one of them says so.  Without
    any labels every score is 0.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    labels = labels.select(F.col(id_col).cast("bigint").alias("id"),
                           F.col(label_col).alias("label"))
    examples = choose_examples(docs, labels, MAX_EXAMPLES)
    terms = Terms(_telling_terms(examples))
    n, found = _document_counts(docs, terms)
    idf = np.log((1 + n) / (1 + found)) + 1

    def vectors(batches):
        for piece in pieces(batches, "text"):
            term, weight = zip(*_vectors(piece.column("text"), terms, idf))
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), piece.column("label"),
                 pa.array([t.tolist() for t in term], pa.list_(pa.int32())),
                 pa.array([w.tolist() for w in weight], pa.list_(pa.float32()))],
                names=["id", "label", "term", "weight"])

    rows = examples.select("id", "text", "label").mapInArrow(
        vectors, "id bigint, label int, term array<int>, weight array<float>").collect()
    rows.sort(key=lambda r: (r.id, r.term, r.weight))
    return ToxicityModel(terms, idf, [r.id for r in rows], [r.label for r in rows],
                         [(np.array(r.term), np.array(r.weight, np.float32)) for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Append ``toxicity`` (the probability that a text is toxic) and ``evidence``
    (ids of its nearest examples, nearest first).  Null and empty texts resemble
    no example and get the score of the examples' mean label."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute():
        def columns(texts, _):
            score, evidence = shared.value.score(texts)
            return [score, pa.array([e.tolist() for e in evidence], pa.list_(pa.int64()))]
        return columns

    return add_columns(docs, text_col, "toxicity double, evidence array<bigint>", compute)
