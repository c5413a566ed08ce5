"""How far the vocabulary of each source lies from that of the other sources of its language.

The counts of terms by source are a large, mostly empty matrix for each
language.  It is kept as a quadtree: a square is split into quarters until it
is empty or a single count.  Two sources are compared by walking their rows
down the tree together.  Where both have only zeros, the difference is that of
their prices for an unseen term, times the width of the square; only squares
with counts are opened.  All pairs of sources walk together.

Terms are runs of letters: A-Z, lower-cased, a-z and all characters beyond
ASCII.  A term's price in a group of texts is its smoothed share of the
group's terms, in billionths, computed in whole numbers.  Null texts,
languages and sources count as empty strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_workers_import
from .storage import settle
from .words import text_slices

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
UNIT = 1_000_000_000
# Counts that one task holds as a tree, and sources on one side of it.
BLOCK_COUNTS = 1 << 17
BLOCK_SOURCES = 1 << 10
# Pairs of squares that are opened at once.
AT_ONCE = 1 << 15
SLICE_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[ord("a"):ord("z") + 1] = _IS_LETTER[ord("A"):ord("Z") + 1] = _IS_LETTER[128:] = True


def find_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of ``texts`` in order, and the number of terms of each text."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    letters = _IS_LETTER[data]
    # A text's end ends a term, as a character that is no letter does.
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[offsets - offsets[0]] = True
    starts = np.flatnonzero(letters & (breaks[:-1] | ~np.r_[False, letters[:-1]]))
    kept = np.r_[0, np.cumsum(letters)]
    ends = np.r_[kept[starts[1:]], kept[-1]] if len(starts) else starts
    bounds = np.r_[0, ends].astype(np.int64)
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(_LOWER[data[letters]]))
    return terms.dictionary_encode(), np.diff(np.searchsorted(starts, offsets - offsets[0]))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in text_slices(batch.column("text"), SLICE_BYTES):
            part = batch.slice(start, end - start)
            terms, lengths = find_terms(part.column("text"))
            if not len(terms):
                continue
            langs, sources = (part.column(name).dictionary_encode() for name in ("lang", "source"))
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            kinds = len(terms.dictionary)
            seen, count = np.unique(np.repeat(np.arange(len(part)), lengths) * kinds + terms.indices.to_numpy(), return_counts=True)
            cells, place = np.unique(group[seen // kinds] * kinds + seen % kinds, return_inverse=True)
            group = cells // kinds
            yield pa.record_batch({
                "lang": langs.dictionary.take(pa.array(group // len(sources.dictionary))),
                "source": sources.dictionary.take(pa.array(group % len(sources.dictionary))),
                "term": terms.dictionary.take(pa.array(cells % kinds)).cast(pa.string()),
                "count": pa.array(np.bincount(place, count).astype(np.int64)), "documents": pa.array(np.bincount(place).astype(np.int64))})


class CountTree:
    """Quadtree over the prices of terms (columns) by source (rows).

    ``squares[level]`` are the sorted codes of the squares of side
    ``2 ** level`` that hold a count.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, prices: np.ndarray, unseen: np.ndarray, width: int):
        self.unseen, self.width = unseen, width
        self.levels = max(len(unseen) - 1, width - 1, 1).bit_length()
        order = np.argsort((rows << 32) + columns)
        self.prices = prices[order]
        self.squares = [((rows << 32) + columns)[order]]
        for level in range(1, self.levels + 1):
            self.squares.append(np.unique(((rows >> level) << 32) + (columns >> level), return_index=True)[0])

    def find(self, level: int, row: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of squares among those with counts, and whether they are there."""
        table, wanted = self.squares[level], (row << 32) + column
        if not len(table):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
        return at, table[at] == wanted

    def distances(self, split: int | None = None) -> np.ndarray:
        """Sums of price differences over all terms, for every pair of rows a < b.

        With ``split``, only pairs with a row on either side of it are compared.
        """
        size = len(self.unseen)
        total = np.zeros((size, size), dtype=np.int64)
        empty = [np.zeros((-(-size >> level), -(-size >> level)), dtype=np.int64) for level in range(self.levels + 1)]
        origin = np.zeros(1, dtype=np.int64)
        waiting = [(self.levels, origin, origin, origin)]
        halves = np.indices((2, 2, 2)).reshape(3, 8)
        while waiting:
            level, a, b, column = waiting.pop()
            (at_a, has_a), (at_b, has_b) = self.find(level, a, column), self.find(level, b, column)
            zeros = ~(has_a | has_b)
            widths = np.minimum(self.width - (column << level), 1 << level)
            np.add.at(empty[level], (a[zeros], b[zeros]), widths[zeros])
            if level == 0:
                price = lambda at, has, row: np.where(has, self.prices[at], self.unseen[row])
                apart = np.abs(price(at_a, has_a, a) - price(at_b, has_b, b))[~zeros]
                np.add.at(total, (a[~zeros], b[~zeros]), apart)
                continue
            a, b, column = ((2 * square[~zeros, None] + half).ravel() for square, half in zip((a, b, column), halves))
            last_a, first_b = (a << (level - 1)), ((b + 1) << (level - 1)) - 1
            open_ = (a <= b) & (b << (level - 1) < size) & (column << (level - 1) < self.width)
            if level == 1:
                open_ &= a < b
            if split is not None:
                open_ &= (last_a < split) & (first_b >= split)
            a, b, column = a[open_], b[open_], column[open_]
            for start in range(0, len(a), AT_ONCE):
                waiting.append((level - 1, *(x[start:start + AT_ONCE] for x in (a, b, column))))
        row = np.arange(size)
        shared = sum(width[np.ix_(row >> level, row >> level)] for level, width in enumerate(empty))
        return total + shared * np.abs(self.unseen[:, None] - self.unseen[None, :])


def _compare_block(cells: pa.Table) -> pa.Table:
    """Distances of all pairs of sources over one block of terms.

    Rows without a term name the sources and their prices for unseen terms.
    """
    missing = cells["term"].is_null()
    sources = cells.filter(missing).sort_by("row")
    cells = cells.filter(pa.compute.invert(missing))
    names, numbers = sources["source"], sources["row"].to_numpy()
    terms = cells["term"].combine_chunks().dictionary_encode()
    tree = CountTree(np.searchsorted(numbers, cells["row"].to_numpy()), terms.indices.to_numpy().astype(np.int64), cells["price"].to_numpy(),
                     sources["price"].to_numpy(), len(terms.dictionary))
    side = sources["side"].to_numpy()
    split = int(np.searchsorted(side, side[-1])) if side[0] != side[-1] else None
    a, b = np.triu_indices(len(numbers), 1)
    if split is not None:
        across = (a < split) & (b >= split)
        a, b = a[across], b[across]
    return pa.table({"lang": pa.repeat(sources["lang"][0], len(a)), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)),
                     "value": tree.distances(split)[a, b]})


def _price(count: Column, total: Column, kinds: Column) -> Column:
    """1 + floor(UNIT * (count + 5) / (total + 5 * kinds)), exact; 1 for an empty vocabulary."""
    return F.when(kinds > 0, F.call_function(
        "div", F.lit(UNIT).cast("decimal(10,0)") * (count + 5).cast("decimal(20,0)"), (total + 5 * kinds).cast("decimal(20,0)"))).otherwise(0) + 1


def divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
               least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Columns lang, source, part, item, value and rank.

    A language's vocabulary is the terms in at least ``least_documents`` of
    its documents.  Part ``pair`` lists the other sources of the language by
    falling distance: the sum of price differences over the vocabulary.  Part
    ``term`` lists the ``top_terms`` terms that the source uses more than its
    language does.  Equal values stand in the order of their items.
    """
    ensure_workers_import(docs.sparkSession)
    named = docs.select(F.coalesce(lang, F.lit("")).alias("lang"), F.coalesce(source, F.lit("")).alias("source"), F.col(text).alias("text"))
    everywhere = Window.partitionBy("lang", "term")
    kept = settle(
        named.filter("text IS NOT NULL").mapInArrow(_count_terms, "lang string, source string, term string, count long, documents long")
        .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .withColumn("documents", F.sum("documents").over(everywhere)).withColumn("lang_count", F.sum("count").over(everywhere))
        .filter(F.col("documents") >= least_documents).drop("documents"))
    vocabulary = (
        kept.groupBy("lang", "term").agg(F.max("lang_count").alias("lang_count"), F.count("*").alias("cells"))
        .groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("lang_count").alias("lang_total"), F.sum("cells").alias("cells")))
    by_lang = Window.partitionBy("lang")
    sources = settle(
        named.select("lang", "source").distinct()
        .join(kept.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left").join(vocabulary, "lang", "left").fillna(0)
        .withColumn("row", F.row_number().over(by_lang.orderBy("source")) - 1)
        .withColumn("sides", F.ceil(F.count("*").over(by_lang) / BLOCK_SOURCES))
        .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("cells") / BLOCK_COUNTS))).drop("cells"))

    priced = kept.join(sources, ["lang", "source"]).withColumn("price", _price(F.col("count"), F.col("total"), F.col("kinds")))
    place = ["lang", "source", "row", "sides"]
    counts = priced.select(*place, F.pmod(F.xxhash64("term"), "blocks").alias("block"), "term", "price")
    unseen = sources.select(*place, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.lit(None).cast("string").alias("term"),
                            _price(F.lit(0), F.col("total"), F.col("kinds")).alias("price"))
    # Every side of up to BLOCK_SOURCES sources meets itself and each other side once.
    blocks = (
        counts.unionByName(unseen).withColumn("side", F.floor(F.col("row") / BLOCK_SOURCES)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1)))
        .withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("sides", "other"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (
        blocks.groupBy("lang", "block", "low", "high").applyInArrow(_compare_block, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
        .select("lang", "value", F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("pair"))
        .select("lang", "pair.*", "value").withColumn("rank", F.row_number().over(order)))
    terms = (
        priced.withColumn("value", F.col("price") - _price(F.col("lang_count"), F.col("lang_total"), F.col("kinds"))).filter("value > 0")
        .select("lang", "source", F.col("term").alias("item"), "value").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms))
    named_part = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return named_part(pairs, "pair").unionByName(named_part(terms, "term"))
