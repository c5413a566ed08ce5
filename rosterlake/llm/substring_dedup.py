"""Exact removal of long passages that repeat across documents.

A passage repeats if a window of ``WINDOW`` consecutive words also starts in
a document with a smaller key; all words under such windows are removed.

Hashing every window of a corpus is avoided with a difference cover: a set of
offsets modulo ``PERIOD`` such that any two positions in two texts have a
common shift that puts both on the cover.  Short anchor windows are hashed at
cover positions only, and any long match contains an anchor that both texts
have.  Only around anchors that occur in several documents is the match
extended: the full windows there are hashed and traced to the smallest key.

Documents are dealt into parts of about ``PART_ROWS`` rows.  A part asks for
each hash once, however many of its documents have it, so passages that a
large share of the corpus has make no large group.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_workers_import
from .words import Words, text_slices

WINDOW = 50
# All differences modulo 31 occur between two of these offsets.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
PART_ROWS = 4000


def _slices(docs: pa.Table, key: str):
    """Keys and words of slices of a part's documents, with the slice itself."""
    docs = docs.combine_chunks()
    texts, keys = docs["_text"].combine_chunks(), docs[key].to_numpy()
    for start, end in text_slices(texts):
        part = texts.slice(start, end - start)
        yield keys[start:end], Words(part), part


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and hashes of the anchor windows at cover positions of each text."""
    at, hashes = words.windows(window - PERIOD + 1)
    offset = at - words.first[words.text_of(at)]
    on = np.isin(offset % PERIOD, COVER)
    return at[on], hashes[on]


def _spread(hashes: list[np.ndarray], keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes with their smallest and largest key."""
    hashes, keys = np.concatenate(hashes or [np.empty(0, np.uint64)]), np.concatenate(keys or [np.empty(0, np.int64)])
    order = np.argsort(hashes, kind="stable")
    hashes, keys = hashes[order], keys[order]
    starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.empty(0, np.int64)
    if not len(starts):
        return hashes, keys, keys
    return hashes[starts], np.minimum.reduceat(keys, starts), np.maximum.reduceat(keys, starts)


def _is_in(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW,
                             with_text: bool = True) -> DataFrame:
    """Columns key, n_words, n_removed, kept_sha256 and, if asked for, kept (the text left over).

    ``kept`` joins the remaining words by one space; ``kept_sha256`` is the
    hash of its UTF-8 bytes.  Windows are judged on the input.  Keys are
    whole numbers; a document never repeats itself or a document of equal
    key.  Null texts have no words.
    """
    if window < 2 * PERIOD - 12:
        raise ValueError(f"windows need at least {2 * PERIOD - 12} words")
    ensure_workers_import(docs.sparkSession)
    parts = max(1, round(docs.count() / PART_ROWS))
    dealt = docs.select(F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("part"), F.col(key).cast("long").alias(key),
                        F.coalesce(F.col(text), F.lit("")).alias("_text"))
    same_hash = Window.partitionBy("hash")

    def anchors(docs: pa.Table) -> pa.Table:
        hashes, keys = [], []
        for key_of, words, _ in _slices(docs, key):
            at, found = _anchors(words, window)
            hashes.append(found)
            keys.append(key_of[words.text_of(at)])
        found, low, high = _spread(hashes, keys)
        return pa.table({"part": pa.array(np.full(len(found), docs["part"][0].as_py()), pa.int32()),
                         "hash": found.astype(np.int64), "several": low < high})

    shared = (
        dealt.groupBy("part").applyInArrow(anchors, "part int, hash long, several boolean")
        .select("part", "hash", (F.count("*").over(same_hash) > 1).alias("_spread"), "several")
        .filter("_spread or several").select("part", "hash")
    )

    def windows(docs: pa.Table, shared: pa.Table) -> pa.Table:
        table = np.sort(shared["hash"].to_numpy().astype(np.uint64))
        hashes, keys = [], []
        for key_of, words, _ in _slices(docs, key) if len(table) and docs.num_rows else ():
            at, found = _anchors(words, window)
            marked = np.zeros(len(words.starts) + window + 1, dtype=np.int32)
            marked[at[_is_in(table, found)[1]] + 1] = 1
            before = np.cumsum(marked)
            at, found = words.windows(window)
            # Anchors that start in a window's first PERIOD places lie inside it.
            inside = before[at + PERIOD] > before[at]
            hashes.append(found[inside])
            keys.append(key_of[words.text_of(at[inside])])
        found, low, high = _spread(hashes, keys)
        part = docs["part"][0].as_py() if docs.num_rows else 0
        return pa.table({"part": pa.array(np.full(len(found), part), pa.int32()), "hash": found.astype(np.int64), "low": low, "high": high})

    repeated = (
        dealt.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(windows, "part int, hash long, low long, high long")
        .select("part", "hash", F.min("low").over(same_hash).alias("low"), "high").filter("low < high").select("part", "hash", "low")
    )

    def remove(docs: pa.Table, repeated: pa.Table) -> pa.Table:
        order = np.argsort(repeated["hash"].to_numpy().astype(np.uint64))
        table, low = repeated["hash"].to_numpy().astype(np.uint64)[order], repeated["low"].to_numpy()[order]
        out = {key: [], "n_words": [], "n_removed": [], "kept_sha256": [], "kept": []}
        for key_of, words, texts in _slices(docs, key) if docs.num_rows else ():
            covered = np.zeros(len(words.starts) + window + 1, dtype=np.int32)
            if len(table):
                at, found = words.windows(window)
                where, known = _is_in(table, found)
                hit = at[known & (low[where] < key_of[words.text_of(at)])]
                np.add.at(covered, hit, 1)
                np.add.at(covered, hit + window, -1)
            gone = np.cumsum(covered) > 0
            removed = np.r_[0, np.cumsum(gone[:len(words.starts)])]
            removed = removed[words.first[1:]] - removed[words.first[:-1]]
            for i, body in enumerate(texts.cast(pa.binary()).to_pylist()):
                left = body.split()
                if removed[i]:
                    start = words.first[i]
                    left = [left[j] for j in np.flatnonzero(~gone[start:start + len(left)]).tolist()]
                kept = b" ".join(left)
                out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
                if with_text:
                    out["kept"].append(kept.decode())
            out[key].append(key_of)
            out["n_words"].append(np.diff(words.first))
            out["n_removed"].append(removed)
        numbers = {name: np.concatenate(out[name] or [np.empty(0)]).astype(np.int64) for name in (key, "n_words", "n_removed")}
        strings = {name: pa.array(out[name], pa.string()) for name in ("kept_sha256", "kept")[:1 + with_text]}
        return pa.table(numbers | strings)

    schema = f"`{key}` long, n_words long, n_removed long, kept_sha256 string" + ", kept string" * with_text
    return dealt.groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(remove, schema)
