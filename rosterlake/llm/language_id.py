"""Language identification with interpolated Kneser-Ney character models.

Each language has a character model of order ``ORDER`` over its words, with
word boundaries as symbols.  All n-grams of one order stand in one sorted
array of 64-bit hashes, with a column of log-probabilities per language, so
scoring is binary search.  A text gets the language with the lowest
cross-entropy per symbol.  Thresholds calibrated on held-back texts reject
texts that are unlike every learned language, and turn the lead over the
other languages into a confidence.

Null texts and texts without a letter get ``und`` with score 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_workers_import
from .running import shuffled_position
from .words import mix, text_slices

ORDER = 4
DISCOUNT = 0.75
# Texts per language that calibrate the models, and the largest share of its texts; the models learn from all others.
CALIBRATION_TEXTS = 80
CALIBRATION_SHARE = 0.2
UNKNOWN = "und"

_LETTERS = re.compile(r"[^\W\d_]+")
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of words joined by boundary symbols: n-gram hashes [ORDER, symbols], usable order, word of each symbol.

    Row ``n - 1`` holds the hash of the n symbols that end at each place; the
    usable order reaches back to the boundary before the word.  The first
    boundary is not a symbol to predict.
    """
    symbols = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = mix(symbols.astype(np.uint64) + np.uint64(11))
    edges = np.flatnonzero(symbols == 0)
    places = np.arange(1, len(symbols))
    word = np.searchsorted(edges, places) - 1
    usable = np.minimum(places - edges[word] + 1, ORDER)
    hashes = np.empty((ORDER, len(symbols)), dtype=np.uint64)
    hashes[0] = codes
    for n in range(1, ORDER):
        hashes[n] = codes
        hashes[n, n:] += hashes[n - 1, n - 1:-1] * _STEP
        hashes[n, n:] = mix(hashes[n, n:])
    return hashes, usable, word


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


@dataclass
class LanguageModels:
    """Sorted n-gram hashes with log-probabilities, and context hashes with log back-off weights, by order."""

    languages: list[str]
    grams: list[np.ndarray]
    log_probability: list[np.ndarray]
    contexts: list[np.ndarray]
    log_backoff: list[np.ndarray]
    unseen: float
    most_entropy: np.ndarray | None = None
    sharpness: float = 1.0

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word (with its end) in each language."""
        hashes, usable, word = _grams(words)
        places = np.arange(1, hashes.shape[1])
        scores = np.zeros((len(places), len(self.languages)), dtype=np.float32)
        waiting = np.ones(len(places), dtype=bool)
        for n in range(ORDER, 0, -1):
            now = np.flatnonzero(waiting & (usable >= n))
            at, known = _find(self.grams[n - 1], hashes[n - 1, places[now]])
            scores[now[known]] += self.log_probability[n - 1][at[known]]
            waiting[now[known]] = False
            missed = now[~known]
            if n > 1:
                at, known = _find(self.contexts[n - 1], hashes[n - 2, places[missed] - 1])
                scores[missed[known]] += self.log_backoff[n - 1][at[known]]
            else:
                scores[missed] += self.unseen
        return np.add.reduceat(scores, np.flatnonzero(np.r_[True, word[1:] != word[:-1]]), axis=0)

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per symbol [texts, languages], and the number of symbols of each text."""
        found = [_LETTERS.findall(t.lower()) if t else [] for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(f) for f in found])
        if not len(owner):
            return np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        codes, words = pd.factorize(np.array([w for f in found for w in f], dtype=object))
        lengths = np.array([len(w) + 1 for w in words])
        scores = self.word_scores(list(words))
        symbols = np.bincount(owner, weights=lengths[codes], minlength=len(texts))
        total = np.stack([np.bincount(owner, weights=column[codes], minlength=len(texts)) for column in scores.T], axis=1)
        return -total / np.maximum(symbols, 1)[:, None], symbols

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, confidence and rejection of each text."""
        entropies, symbols = self.entropies(texts)
        best = entropies.argmin(axis=1)
        least = entropies[np.arange(len(texts)), best]
        lead = np.exp(-self.sharpness * np.sqrt(symbols)[:, None] * (entropies - least[:, None]))
        known = symbols > 0
        language = np.where(known, np.array(self.languages, dtype=object)[best], UNKNOWN)
        return language, np.where(known, 1 / lead.sum(axis=1), 0.0), ~known | (least > self.most_entropy[best])


def count_grams(counts: pd.DataFrame) -> pd.DataFrame:
    """N-grams by language, of words in columns language, word and count.

    ``context`` and ``suffix`` are the n-gram without its last and without
    its first symbol; ``initial`` marks those at the start of a word.
    """
    hashes, usable, word = _grams(counts["word"].tolist())
    places, language, weight = np.arange(1, hashes.shape[1]), counts["language"].to_numpy()[word], counts["count"].to_numpy()[word]
    tables = []
    for n in range(1, ORDER + 1):
        at = places[usable >= n]
        shorter = hashes[n - 2] if n > 1 else np.zeros_like(hashes[0])
        table = pd.DataFrame({"language": language[at - 1], "n": n, "gram": hashes[n - 1, at].view(np.int64), "context": shorter[at - 1].view(np.int64),
                              "suffix": shorter[at].view(np.int64), "initial": usable[at - 1] == n, "count": weight[at - 1]})
        tables.append(table.groupby(["language", "n", "gram"], sort=False, as_index=False).agg(
            {"context": "first", "suffix": "first", "initial": "first", "count": "sum"}))
    return pd.concat(tables, ignore_index=True)


def estimate(counted: pd.DataFrame) -> LanguageModels:
    """Interpolated Kneser-Ney models from the n-grams of ``count_grams``.

    The highest order uses counts; lower orders count the different symbols
    that an n-gram follows, except at the start of a word, where nothing
    else can come before.
    """
    languages = sorted(counted["language"].unique())
    grams, raw, suffix, context, initial = [], [], [], [], []
    for n in range(1, ORDER + 1):
        part = counted[counted["n"] == n]
        gram, before, after = (part[c].to_numpy().view(np.uint64) for c in ("gram", "context", "suffix"))
        table, first, code = np.unique(gram, return_index=True, return_inverse=True)
        count = np.zeros((len(table), len(languages)))
        np.add.at(count, (code, np.searchsorted(languages, part["language"].to_numpy(dtype=str))), part["count"].to_numpy(dtype=float))
        grams.append(table)
        raw.append(count)
        initial.append(part["initial"].to_numpy(dtype=bool)[first])
        suffix.append(np.searchsorted(grams[n - 2], after[first]) if n > 1 else None)
        context.append(before[first])
    used = list(raw)
    for n in range(ORDER - 1, 0, -1):
        follows = np.zeros_like(raw[n - 1])
        np.add.at(follows, suffix[n], raw[n] > 0)
        starts_word = initial[n - 1] & (n > 1)
        used[n - 1] = np.where(starts_word[:, None], raw[n - 1], follows)
    unseen = 1.0 / (len(grams[0]) + 1)
    log_probability, contexts, log_backoff, lower = [], [], [], None
    for n in range(1, ORDER + 1):
        table, code = np.unique(context[n - 1], return_inverse=True)
        total, kinds = np.zeros((len(table), len(languages))), np.zeros((len(table), len(languages)))
        np.add.at(total, code, used[n - 1])
        np.add.at(kinds, code, used[n - 1] > 0)
        backoff = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        below = np.full_like(used[0], unseen) if n == 1 else lower[suffix[n - 1]]
        lower = np.maximum(used[n - 1] - DISCOUNT, 0) / np.maximum(total, 1)[code] + backoff[code] * below
        log_probability.append(np.log(lower).astype(np.float32))
        contexts.append(table)
        log_backoff.append(np.log(np.maximum(backoff, 1e-12)).astype(np.float32))
    return LanguageModels(languages, grams, log_probability, contexts, log_backoff, float(np.log(unseen)))


def fit(labelled: DataFrame, key: str, text: str = "text", language: str = "lang",
        calibration_texts: int = CALIBRATION_TEXTS) -> LanguageModels:
    """Fit on all labelled texts but those that calibrate: about ``calibration_texts`` of each language, drawn repeatably by key."""
    ensure_workers_import(labelled.sparkSession)
    rows = labelled.filter(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(language).alias("language"), F.col(text).alias("text"), shuffled_position(key, seed=1).alias("position"))
    sizes = rows.groupBy("language").agg(F.count("*").alias("count"), F.max("position").alias("last")).withColumn(
        "limit", F.least(F.lit(CALIBRATION_SHARE), calibration_texts / F.col("count")) * float(2**63))
    rows = rows.join(F.broadcast(sizes), "language")
    # The text at the last position never calibrates, so every language has one to learn from.
    calibrates = (F.col("position") < F.col("limit")) & (F.col("position") < F.col("last"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch.column(1), 4 << 20):
                data = batch.slice(start, end - start).to_pandas()
                words = data["text"].str.lower().str.findall(_LETTERS)
                long = pd.DataFrame({"language": data["language"], "word": words}).explode("word").dropna()
                yield pa.RecordBatch.from_pandas(
                    long.groupby(["language", "word"]).size().astype("int64").rename("count").reset_index(), preserve_index=False)

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pandas(count_grams(batch.to_pandas()), preserve_index=False)

    words = rows.filter(~calibrates).select("language", "text").mapInArrow(
        count_words, "language string, word string, count long").groupBy("language", "word").agg(F.sum("count").alias("count"))
    counts = words.mapInArrow(
        count_all, "language string, n long, gram long, context long, suffix long, initial boolean, count long").groupBy("language", "n", "gram").agg(
        F.first("context").alias("context"), F.first("suffix").alias("suffix"), F.first("initial").alias("initial"), F.sum("count").alias("count")).toPandas()
    if counts.empty:
        counts = count_grams(pd.DataFrame({"language": [UNKNOWN], "word": ["a"], "count": [1]}))
    models = estimate(counts)
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entropies, symbols = shared.value.entropies(batch.column(1).to_pylist())
            yield pa.record_batch({"language": batch.column(0), "entropies": pa.array(list(entropies), pa.list_(pa.float64())), "symbols": pa.array(symbols)})

    held = rows.filter(calibrates).select("language", "text").mapInArrow(
        measure, "language string, entropies array<double>, symbols double").filter("symbols > 0").toPandas()
    return calibrate(models, held)


def calibrate(models: LanguageModels, held: pd.DataFrame) -> LanguageModels:
    """Set rejection limits (mean plus four deviations per language) and the sharpness with the least log-loss."""
    models.most_entropy = np.full(len(models.languages), np.inf)
    held = held[held["language"].isin(models.languages)]
    if held.empty:
        return models
    entropies, symbols = np.stack(held["entropies"].to_numpy()), held["symbols"].to_numpy()
    truth = np.searchsorted(models.languages, held["language"])
    own = entropies[np.arange(len(truth)), truth]
    for i in np.unique(truth):
        values = own[truth == i]
        models.most_entropy[i] = values.mean() + 4 * max(values.std(), 0.05 * values.mean())
    losses = {}
    for sharpness in (0.1, 0.2, 0.5, 1.0, 2.0, 5.0):
        logits = -sharpness * np.sqrt(symbols)[:, None] * (entropies - own[:, None])
        losses[sharpness] = np.logaddexp.reduce(logits, axis=1).mean()
    models.sharpness = min(losses, key=losses.get)
    return models


def identify_languages(docs: DataFrame, models: LanguageModels, key: str, text: str = "text") -> DataFrame:
    """Columns key, language, score and rejected for every row of ``docs``."""
    ensure_workers_import(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(models)
    rows = docs.select(key, text)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch.column(1), 4 << 20):
                language, score, rejected = shared.value.predict(batch.column(1).slice(start, end - start).to_pylist())
                yield pa.record_batch({key: batch.column(0).slice(start, end - start), "language": pa.array(language, pa.string()),
                                       "score": pa.array(score), "rejected": pa.array(rejected)})

    return rows.mapInArrow(identify, f"`{key}` {rows.schema[key].dataType.simpleString()}, language string, score double, rejected boolean")
