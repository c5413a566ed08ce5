"""Quality classifier: similarity-weighted voting of labelled neighbours in a latent space.

A text becomes counts of character-class trigrams (``Aaa``, ``***``, ``a, ``)
and of its words, hashed, plus its share of distinct words; inverse document frequency and a truncated
singular value decomposition turn these into a short latent-semantic vector.
The labelled vectors, a bounded number of them, are broadcast; every text is
compared with all of them by blocked cosine products, and its nearest ones
vote with their similarity as weight.

Null texts count as empty.  A text without a feature gets the mean of the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_workers_import
from .running import shuffled_position
from .words import Words, text_slices

# Labelled texts taken per label value; this bounds the broadcast model.
EXAMPLES_PER_LABEL = 1500
RANK = 48
NEIGHBOURS = 15

# One class per kind of character; bytes of non-ASCII letters form one class.
_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\x0b\x0c", "\n", ".,;:?'", "!", "|",
            "*$#&%<>", "()[]{}\"-/_=+@\\^~`"]
_OTHER = len(_CLASSES)
_WIDTH = _OTHER + 1
_CLASS_OF = np.full(256, _OTHER, dtype=np.int32)
for _number, _characters in enumerate(_CLASSES):
    _CLASS_OF[np.frombuffer(_characters.encode(), dtype=np.uint8)] = _number
_TRIGRAMS = _WIDTH**3
# The share of distinct words fills one of these extra features.
_SHARES = 10
SHARE_WEIGHT = 0.5
# Words are counted by the leading bits of their hashes.
_TERM_BITS = 12
TERM_WEIGHT = 0.1
_TERMS = _TRIGRAMS + _SHARES
FEATURES = _TERMS + (1 << _TERM_BITS)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of term frequencies per text: trigrams add up to 1, words to ``TERM_WEIGHT``, the distinct-word share to ``SHARE_WEIGHT``."""
    words = Words(texts)
    sizes = np.diff(words.text_starts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    kind = _CLASS_OF[words.data]
    out = np.zeros((len(sizes), FEATURES), dtype=np.float32)
    if len(kind) > 2:
        gram = (kind[:-2] * _WIDTH + kind[1:-1]) * _WIDTH + kind[2:]
        whole = owner[:-2] == owner[2:]
        cells = owner[:-2][whole] * _TRIGRAMS + gram[whole]
        counts = np.bincount(cells, minlength=len(sizes) * _TRIGRAMS).reshape(len(sizes), _TRIGRAMS)
        out[:, :_TRIGRAMS] = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    n_words = np.diff(words.first)
    text_of_word = np.repeat(np.arange(len(sizes)), n_words)
    distinct = np.unique(np.stack([text_of_word.astype(np.uint64), words.hashes]).T.copy().view("u8,u8"))
    kinds = np.bincount(distinct["f0"].astype(np.int64).ravel(), minlength=len(sizes))
    filled = np.flatnonzero(n_words)
    share = np.minimum((_SHARES * kinds[filled] / n_words[filled]).astype(int), _SHARES - 1)
    out[filled, _TRIGRAMS + share] = SHARE_WEIGHT
    terms = (text_of_word << _TERM_BITS) + (words.hashes >> np.uint64(64 - _TERM_BITS)).astype(np.int64)
    counts = np.bincount(terms, minlength=len(sizes) << _TERM_BITS).reshape(len(sizes), -1)
    out[:, _TERMS:] = TERM_WEIGHT * counts / np.maximum(n_words, 1)[:, None]
    return out


@dataclass
class NeighbourVote:
    """A fitted classifier: term weights, the latent projection, and labelled unit vectors."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, features: np.ndarray) -> np.ndarray:
        return self.project(np.sqrt(features) * self.weights)

    def project(self, weighted: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space of features that are weighted already."""
        latent = weighted @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Similarity-weighted mean label of each text's nearest labelled vectors."""
        if not len(self.labels):
            return np.full(len(features), 0.5)
        similar = self.embed(features) @ self.vectors.T
        k = min(self.neighbours, similar.shape[1])
        near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(similar, near, axis=1), 0).astype(float) ** 8
        total = weight.sum(axis=1)
        votes = (weight * self.labels[near]).sum(axis=1)
        return np.where(total > 0, votes / np.where(total > 0, total, 1), self.labels.mean())


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", rank: int = RANK,
        neighbours: int = NEIGHBOURS, per_label: int = EXAMPLES_PER_LABEL) -> NeighbourVote:
    """Fit on about ``per_label`` rows of each value (0 and 1) of ``label``, drawn repeatably by key.

    ``labels`` has key and label; other values of the label are ignored.
    """
    ensure_workers_import(docs.sparkSession)
    known = labels.filter(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("_label"))
    share = {r["_label"]: per_label / r["count"] for r in known.groupBy("_label").count().collect()}
    limit = F.when(F.col("_label") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0)) * float(2**63)
    drawn = docs.select(key, text).join(F.broadcast(known.filter(shuffled_position(key, seed=1) < limit)), key).select("_label", text)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch.column(1)):
                features = text_features(batch.column(1).slice(start, end - start))
                filled = [np.flatnonzero(row).astype(np.uint16) for row in features]
                yield pa.record_batch({"label": batch.column(0).slice(start, end - start), "places": pa.array([f.tobytes() for f in filled], pa.binary()),
                                       "values": pa.array([row[f].tobytes() for row, f in zip(features, filled)], pa.binary())})

    # Only filled features travel; the driver holds the dense matrix once and weights it in place.
    found = drawn.mapInArrow(featurise, "label int, places binary, values binary").toArrow()
    labels = found["label"].to_numpy().astype(float)
    features = np.zeros((len(labels), FEATURES), dtype=np.float32)
    for row, places, values in zip(features, found["places"], found["values"]):
        row[np.frombuffer(places.as_py(), np.uint16)] = np.frombuffer(values.as_py(), np.float32)
    del found
    # Collected rows arrive in no set order: sort them, so that equal input gives an equal model.
    order = np.lexsort((features @ np.random.default_rng(2).random(FEATURES), labels))
    features, labels = features[order], labels[order]
    weights = np.log((1 + len(features)) / (1 + (features > 0).sum(axis=0))).astype(np.float32) + 1
    matrix = np.sqrt(features, out=features)
    matrix *= weights
    rank = min(rank, *matrix.shape) if len(matrix) else 0
    # Randomised range finder: a few products with a thin matrix span the leading singular vectors.
    basis = np.random.default_rng(3).standard_normal((FEATURES, rank + 16)).astype(np.float32)
    for _ in range(3):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    _, _, leading = np.linalg.svd(matrix @ basis, full_matrices=False)
    model = NeighbourVote(weights, (basis @ leading[:rank].T).astype(np.float32), np.empty((0, rank), np.float32), labels, neighbours)
    model.vectors = model.project(matrix)
    return model


def score_quality(docs: DataFrame, model: NeighbourVote, text: str = "text", into: str = "score", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the column ``into``: 0 to 1, higher if label 1 is likelier.

    ``keep`` names the columns to return with it, by default all; a column
    that is already called ``into`` is replaced.
    """
    ensure_workers_import(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in (docs.columns if keep is None else keep) if c != into]
    rows = docs.select(*kept, F.col(text).alias("_scored"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(kept))
            scores = [shared.value.score(text_features(texts.slice(start, end - start))) for start, end in text_slices(texts)]
            added = pa.array(np.concatenate(scores or [np.empty(0)]).clip(0, 1), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], added], [*kept, into])

    return rows.mapInArrow(score, T.StructType([*(rows.schema[c] for c in kept), T.StructField(into, T.DoubleType())]))
