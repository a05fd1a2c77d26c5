"""Score texts for quality with word vectors and a small neural network.

Random indexing gives every word bucket a fixed sparse vector and adds up, over
the whole corpus, the vectors of the words found near it.  A text is the mean
and the spread of its words' vectors; a two-layer network rates it, and a
temperature fitted on rows kept from training turns ratings into probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.llm.labelled import choose_examples
from precinct.llm.words import MARKED, add_columns, pieces, split_words

BUCKETS = 1 << 14           # words are hashed into this many rows of vectors
SIZE = 32
NONZERO = 2                 # entries of a word's own sparse vector
REACH = 2                   # words on either side that count as near
MAX_EXAMPLES = 8000         # labelled rows that are fitted on, chosen by a hash of their id
HIDDEN = 32
ROUNDS = 400


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, and where each text's words begin."""
    words = split_words(texts, MARKED)
    return (words.hash % np.uint64(BUCKETS)).astype(np.int64), words.first


def _sparse_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the entries of each bucket's own vector."""
    rng = np.random.default_rng(7)
    return (rng.integers(0, SIZE, (NONZERO, BUCKETS)),
            rng.choice([-1.0, 1.0], (NONZERO, BUCKETS)))


def _add_contexts(sums: np.ndarray, bucket: np.ndarray, first: np.ndarray,
                  place: np.ndarray, sign: np.ndarray) -> None:
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at, value = [], []
    for far in range(1, REACH + 1):
        near = text[far:] == text[:-far]
        left, right = bucket[:-far][near], bucket[far:][near]
        for a, b in ((left, right), (right, left)):
            for p, s in zip(place, sign):
                at.append(a * SIZE + p[b])
                value.append(s[b])
    sums += np.bincount(np.concatenate(at), np.concatenate(value), len(sums))


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """A unit vector for each word bucket, from the contexts of all documents."""
    names = [f"v{i}" for i in range(SIZE)]

    def contexts(batches):
        place, sign = _sparse_vectors()
        sums = np.zeros(BUCKETS * SIZE)
        for piece in pieces(batches, "text"):
            _add_contexts(sums, *_buckets(piece.column("text")), place, sign)
        table = sums.reshape(BUCKETS, SIZE)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(c) for c in table[used].T)], names=["bucket", *names])

    summed = (docs.select(F.col(text_col).alias("text"))
              .mapInArrow(contexts, "bucket bigint, " + ", ".join(f"{n} double" for n in names))
              .groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names]).toArrow())
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    if summed.num_rows:
        rows = np.stack([summed[n].to_numpy() for n in names], axis=1)
        norm = np.sqrt((rows ** 2).sum(axis=1, keepdims=True))
        vectors[summed["bucket"].to_numpy()] = rows / np.maximum(norm, 1e-9)
    return vectors


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean and the spread of each text's word vectors; zeros without words."""
    bucket, first = _buckets(texts)
    n = np.diff(first)
    out = np.zeros((len(n), 2 * SIZE), np.float32)
    full = np.flatnonzero(n)
    if len(full):
        words, size = vectors[bucket], n[full, None]
        mean = np.add.reduceat(words, first[full], axis=0) / size
        square = np.add.reduceat(words * words, first[full], axis=0) / size
        out[full] = np.hstack([mean, np.sqrt(np.maximum(square - mean ** 2, 0))])
    return out


class Network:
    """Two layers, trained by Adam on the log loss, and a temperature."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, seed: int = 11):
        rng = np.random.default_rng(seed)
        kept = np.arange(len(labels)) % 5 == 0      # for the temperature
        self.shift = features.mean(axis=0)
        self.scale = features.std(axis=0) + 1e-4
        width = features.shape[1]
        self.weights = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN),
                        rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        self._train((features[~kept] - self.shift) / self.scale, labels[~kept])
        rating = self.rate(features[kept])
        wrong = np.where(labels[kept] == 1, -rating, rating)
        grid = np.geomspace(0.2, 10, 80)
        self.temperature = float(min(grid, key=lambda t: np.logaddexp(0, wrong / t).mean()))

    def _train(self, x: np.ndarray, y: np.ndarray, rate: float = 0.01, decay: float = 1e-3):
        momentum = [np.zeros_like(w) for w in self.weights]
        energy = [np.zeros_like(w) for w in self.weights]
        for step in range(1, ROUNDS + 1):
            inner, bias, outer, base = self.weights
            hidden = np.tanh(x @ inner + bias)
            error = (1 / (1 + np.exp(-(hidden @ outer + base))) - y) / len(y)
            back = np.outer(error, outer) * (1 - hidden ** 2)
            slopes = [x.T @ back + decay * inner, back.sum(axis=0),
                      hidden.T @ error + decay * outer, error.sum(keepdims=True)]
            for w, g, m, e in zip(self.weights, slopes, momentum, energy):
                m += 0.1 * (g - m)
                e += 0.01 * (g * g - e)
                w -= rate * m / (1 - 0.9 ** step) / (np.sqrt(e / (1 - 0.99 ** step)) + 1e-8)

    def rate(self, features: np.ndarray) -> np.ndarray:
        inner, bias, outer, base = self.weights
        x = (features - self.shift) / self.scale
        return (np.tanh(x @ inner + bias) @ outer + base) / self.temperature

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.rate(features)))


class QualityModel:
    def __init__(self, vectors: np.ndarray, features: np.ndarray, labels: np.ndarray):
        self.vectors = vectors
        self.share = float(labels.mean()) if len(labels) else 0.5
        self.network = Network(features, labels) if 0 < self.share < 1 and len(labels) > 9 else None

    def score(self, texts: pa.Array) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), self.share)
        return self.network.probability(pool(texts, self.vectors))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn word vectors from all documents and the network from labelled ones.

    An id with several labels counts as good if one of them says so.  With
    fewer than ten labelled rows, or labels of one kind, every score is the mean
    label (0.5 without labels).
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def features(batches):
        for piece in pieces(batches, "text"):
            pooled = pool(piece.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays(
                [piece.column("label"), pa.array(pooled.tolist(), pa.list_(pa.float32()))],
                names=["label", "features"])

    rows = sorted((tuple(r.features), r.label) for r in
                  choose_examples(docs, labels, MAX_EXAMPLES).select("text", "label")
                  .mapInArrow(features, "label int, features array<float>").collect())
    order = np.random.default_rng(3).permutation(len(rows))
    return QualityModel(vectors, np.array([rows[i][0] for i in order], np.float32),
                        np.array([rows[i][1] for i in order], np.float32))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Append ``quality``, the probability that a text is good.  Null and empty
    texts are rated like any other, by a vector of zeros."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute():
        return lambda texts, _: [pa.array(shared.value.score(texts).astype(np.float64))]

    return add_columns(docs, text_col, "quality double", compute)
