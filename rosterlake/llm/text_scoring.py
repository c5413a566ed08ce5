"""Log-probability of texts under a word n-gram automaton learned from a whole corpus.

States of the automaton are the n-grams of up to ``ORDER - 1`` words that the
training texts hold; an arc leads from a state to each word seen after it.
Where a state has no arc for the next word, its failure arc leads to the state
without the first word, at the price of the back-off weight.  Probabilities
are smoothed with Dirichlet priors: a state with ``c`` occurrences counts as
``c`` observations, the shorter state as ``CONCENTRATION`` more.

The automaton of a large corpus fits on no machine, and none holds it.  Texts
are dealt into batches; each batch asks for the corpus counts of its own
n-grams, builds the part of the automaton that its texts can reach, and walks
through it once from left to right.

Words are runs of characters other than ASCII white space, with A-Z
lower-cased; each text ends with an end token.  Null texts are empty texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_workers_import
from .words import Words, mix, text_slices

ORDER = 3
# Weight of the shorter state, in observations, for states of one word, two words and so on.
CONCENTRATION = (1000.0, 10.0)
# Text of one batch, and text whose n-grams of one length are counted by one task; both bound a worker's memory.
BATCH_BYTES = 8 << 20
COUNT_BYTES = 8 << 20
# Texts are walked through in pieces of this many tokens, all pieces of a batch side by side.
PIECE = 512

_STEP = np.uint64(0xD6E8FEB86659FD93)
_END = np.uint64(0x5851F42D4C957F2D)
# N-grams are known by this many more bits of their hash than it takes to number the corpus's bytes, up to 64:
# about one in a million shares its name with another.
_SURE_BITS = 17


def _pack(values: np.ndarray) -> bytes:
    """Integers as byte planes: those of small numbers are all zero, which shuffle compression removes."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class Tokens:
    """Tokens of a batch of texts, and the n-grams that end at each.

    ``grams[n - 1]`` are the sorted distinct n-grams of n tokens, and
    ``ending[n - 1]`` the place there of the one that ends at each token.
    Tokens with fewer before them in their text have place 0, to be ignored.
    """

    def __init__(self, texts: pa.ChunkedArray, order: int, bits: int = 64):
        texts = texts.combine_chunks()
        words = [Words(texts.slice(start, end - start), fold_case=True) for start, end in text_slices(texts)]
        lengths = np.concatenate([np.diff(w.first) for w in words]) + 1
        self.text = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        self.first = np.cumsum(lengths) - lengths
        self.depth = np.arange(1, len(self.text) + 1, dtype=np.int32) - self.first.astype(np.int32)[self.text]
        codes = np.full(len(self.text), _END)
        codes[self.depth < lengths[self.text]] = np.concatenate([w.hashes for w in words])
        del words
        self.lengths, self.grams, self.ending = lengths, [], []
        hashes = codes
        for n in range(1, order + 1):
            if n > 1:
                longer = codes.copy()
                longer[1:] += hashes[:-1] * _STEP
                hashes = mix(longer)
            whole = np.flatnonzero(self.depth >= n)
            table, place = np.unique(hashes[whole] >> np.uint64(64 - bits), return_inverse=True)
            ending = np.zeros(len(codes), dtype=np.int32)
            ending[whole] = place
            self.grams.append(table)
            self.ending.append(ending)

    def counts(self, n: int, counted: np.ndarray) -> np.ndarray:
        """How often each n-gram of n tokens stands in the texts marked by ``counted``."""
        where = (self.depth >= n) & counted[self.text]
        return np.bincount(self.ending[n - 1][where], minlength=len(self.grams[n - 1]))


class Automaton:
    """The states and arcs that a batch of texts can reach.

    ``arcs[n - 1]`` tells which n-grams are arcs (and, if shorter than the
    order, states); ``weights`` are their log10 probabilities, ``failures``
    the log10 weights of the failure arcs that leave them.
    """

    def __init__(self, tokens: Tokens, counts: list[np.ndarray], total: int, kinds: int, concentration: tuple[float, ...]):
        self.tokens = tokens
        self.arcs = [c > 0 for c in counts]
        shorter = (counts[0] + 0.5) / (total + 0.5 * (kinds + 1))
        self.weights, self.failures = [np.log10(shorter)], []
        for n in range(2, len(counts) + 1):
            prior = concentration[n - 2]
            ends = np.zeros(len(counts[n - 1]), dtype=np.int64)
            whole = np.flatnonzero(tokens.depth >= n)
            ends[tokens.ending[n - 1][whole]] = whole
            state, suffix = tokens.ending[n - 2][ends - 1], tokens.ending[n - 2][ends]
            shorter = (counts[n - 1] + prior * shorter[suffix]) / (counts[n - 2][state] + prior)
            self.weights.append(np.log10(shorter))
            self.failures.append(np.log10(prior / (counts[n - 2] + prior)))

    def walk(self, piece: int = PIECE) -> np.ndarray:
        """Log10 probability of every text.

        A state holds fewer tokens than the order, so a piece that starts
        that many tokens early is in the right state when its own tokens begin.
        """
        tokens, order = self.tokens, len(self.arcs)
        pieces = -(-tokens.lengths // piece)
        text = np.repeat(np.arange(len(pieces)), pieces)
        begin = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * piece
        stop = np.minimum(begin + piece, tokens.lengths[text])
        at = np.maximum(begin - order + 1, 0)
        state, scores = np.zeros(len(text), dtype=np.int64), np.zeros(len(text))
        lanes = np.arange(len(text))
        while len(lanes := lanes[at[lanes] < stop[lanes]]):
            here = tokens.first[text[lanes]] + at[lanes]
            length, gained = state[lanes], np.zeros(len(lanes))
            for n in range(order, 0, -1):
                tries = np.flatnonzero(length == n - 1)
                gram = tokens.ending[n - 1][here[tries]]
                known = self.arcs[n - 1][gram]
                taken = tries if n == 1 else tries[known]
                gained[taken] += self.weights[n - 1][gram if n == 1 else gram[known]]
                state[lanes[taken]] = np.minimum(n, order - 1) * (known if n == 1 else 1)
                if n > 1:
                    failed = tries[~known]
                    gained[failed] += self.failures[n - 2][tokens.ending[n - 2][here[failed] - 1]]
                    length[failed] = n - 2
                length[taken] = -1
            scores[lanes] += np.where(at[lanes] >= begin[lanes], gained, 0.0)
            at[lanes] += 1
        return np.bincount(text, scores, len(pieces))


def _add_counts(asked: pa.Table) -> pa.Table:
    """Sum what all batches counted for one range of n-grams, and answer each batch in the order it asked."""
    grams = [np.cumsum(_unpack(g, np.uint64)) for g in asked["grams"].to_pylist()]
    own = np.concatenate([_unpack(c, np.uint32) for c in asked["counts"].to_pylist()])
    table, place = np.unique(np.concatenate(grams), return_inverse=True)
    total = np.bincount(place, own, len(table)).astype(np.int64)
    answers = np.split(total[place], np.cumsum([len(g) for g in grams])[:-1])
    everywhere = lambda value: pa.array(np.full(len(grams), value, dtype=np.int64))
    return pa.table({"batch": asked["batch"], "n": asked["n"], "part": asked["part"], "counts": pa.array(map(_pack, answers), pa.binary()),
                     "total": everywhere(total.sum()), "kinds": everywhere((total > 0).sum())})


def score_texts(docs: DataFrame, trains: Column, key: str = "doc_id", text: str = "text", order: int = ORDER,
                concentration: tuple[float, ...] = CONCENTRATION, batch_bytes: int = BATCH_BYTES, count_bytes: int = COUNT_BYTES) -> DataFrame:
    """Columns key, n_tokens, n_known, train_tokens, base_score and score for every row of ``docs``.

    The automaton learns from the rows that ``trains`` marks.  ``n_known``
    counts tokens that the training texts hold, ``train_tokens`` all tokens
    of the training texts.  ``base_score`` is the log10 probability by word
    frequencies alone, ``score`` that of the automaton.  Without any
    training text both are 0.
    """
    if order > len(concentration) + 1:
        raise ValueError(f"order {order} needs {order - 1} concentrations")
    ensure_workers_import(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    batches, parts = math.ceil(size / batch_bytes) or 1, math.ceil(size / count_bytes) or 1
    bits = min(64, size.bit_length() + _SURE_BITS)
    edges = np.array([(part << bits) // parts for part in range(1, parts)], dtype=np.uint64)
    dealt = docs.select(F.pmod(F.xxhash64(key, text), F.lit(batches)).cast("int").alias("batch"), F.col(key).alias("key"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"))

    def ask(texts: pa.Table) -> pa.Table:
        tokens, counted = Tokens(texts["text"], order, bits), texts["trains"].to_numpy()
        out = {"batch": [], "n": [], "part": [], "grams": [], "counts": []}
        for n in range(1, order + 1):
            table = tokens.grams[n - 1]
            cuts, counts = np.searchsorted(table, edges), tokens.counts(n, counted).astype(np.uint32)
            for part, (grams, own) in enumerate(zip(np.split(table, cuts), np.split(counts, cuts))):
                # Totals of all words come with the answers, so each batch asks for every range of words.
                if len(grams) or n == 1:
                    for name, value in zip(out, (texts["batch"][0].as_py(), n, part, _pack(np.diff(grams, prepend=np.uint64(0))), _pack(own))):
                        out[name].append(value)
        return pa.table(out, schema=pa.schema({"batch": pa.int32(), "n": pa.int32(), "part": pa.int32(), "grams": pa.binary(), "counts": pa.binary()}))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = Tokens(texts["text"], order, bits)
        answers = answers.sort_by([("n", "ascending"), ("part", "ascending")])
        counts = [np.zeros(0, np.int64)] * order
        for n, packed in zip(answers["n"].to_pylist(), answers["counts"].to_pylist()):
            counts[n - 1] = np.append(counts[n - 1], _unpack(packed, np.int64))
        words = answers.filter(pa.compute.equal(answers["n"], 1))
        total, kinds = (pa.compute.sum(words[name]).as_py() for name in ("total", "kinds"))
        automaton = Automaton(tokens, counts, total, kinds, concentration)
        per_text = lambda values: np.add.reduceat(values[tokens.ending[0]], tokens.first)
        return pa.table({key: texts["key"], "n_tokens": tokens.lengths, "n_known": per_text(automaton.arcs[0].astype(np.int64)),
                         "train_tokens": np.full(len(tokens.lengths), total), "base_score": per_text(automaton.weights[0]), "score": automaton.walk()})

    answers = (
        dealt.groupBy("batch").applyInArrow(ask, "batch int, n int, part int, grams binary, counts binary")
        .groupBy("n", "part").applyInArrow(_add_counts, "batch int, n int, part int, counts binary, total long, kinds long")
    )
    return dealt.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        score, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
