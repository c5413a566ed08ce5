"""Exact Jaccard join of texts on word n-grams, as classes of linked texts.

Two texts link if their sets of shingles (runs of ``SHINGLE`` words, ASCII
letters in lower case) have a Jaccard similarity of at least ``percent``
percent.  The join loses no link:

* Equal sets are one set from the start.
* Shingles have one global order: rare ones by hash, common ones last.  Two
  similar sets share several shingles in their prefixes, about the first 20%
  in this order, so only prefixes enter the index lists.
* A list is ordered by set size and cut wherever the next size is out of
  reach.  Sets that meet others less often than similar sets would are
  skipped, as are pairs that meet only in lists of their own, too rarely.
* The members of a list are judged together with its smallest member.  Inside
  such a group, one central set's answers are computed first.  The sets that
  link to it take over its class and skip their own search; only the others
  are compared, and they skip all positions in the size-ordered group whose
  sizes cannot reach the similarity.
* Large groups are cut into blocks, each judged in a task of its own together
  with a few members that all blocks get, so that classes join up across
  blocks.  Only sets outside the group's largest class then meet the other
  blocks.  A text of a group of near-duplicates is thus sent a fixed number of
  times, however large the group is.

Null texts and texts without words have an empty set, which links with
nothing.  Rows with words that share a key count as linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_workers_import
from .components import connected_components
from .storage import settle
from .words import Words, mix, run_hashes, text_slices

SHINGLE = 4
PERCENT = 85
# A shingle is common if more than one in so many texts has it.  The table of common shingles then
# holds at most this number times the mean set size, however large the corpus is.
COMMON_ONE_IN = 4000
# A block holds about so many sets with so many shingles at most, and so many members are in all blocks of a group.
GROUP = 1000
GROUP_SHINGLES = 2_000_000
SHARED = 8
# Prefixes are long enough that similar sets share this many of their shingles, and this share of the set more.
MEETINGS = 4
MEETING_SHARE = 0.04
# Size of the bitmap that marks the texts to compare: 1 MB.
MARKS = 1 << 23
_COLUMNS = 4096


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct 63-bit shingle hashes of each text."""
    words = Words(texts, fold_case=True)
    at, hashes = words.windows(shingle)
    bounds = np.searchsorted(at, words.first)
    short = (np.diff(words.first) > 0) & (np.diff(words.first) < shingle)
    whole = dict(zip(np.flatnonzero(short).tolist(), run_hashes(words.hashes, words.first[:-1][short], words.first[1:][short])))
    hashes = hashes >> np.uint64(1)
    out = []
    for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if i in whole:
            out.append(np.array([whole[i]], dtype=np.uint64) >> np.uint64(1))
            continue
        found = np.sort(hashes[start:end])
        out.append(found[np.r_[True, found[1:] != found[:-1]]] if len(found) else found)
    return out


def _common_shingles(docs: DataFrame, text: str, shingle: int) -> np.ndarray:
    """Shingles that more than one text in ``COMMON_ONE_IN`` has, the rarest first.

    Such a shingle is that frequent in at least one batch of texts, so each
    batch reports only those.  The order among shingles decides how much work
    the join has, not what it finds.
    """
    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            sets = [s for a, b in text_slices(column) for s in shingle_sets(column.slice(a, b - a), shingle)]
            found, count = np.unique(np.concatenate(sets or [np.empty(0, np.uint64)]), return_counts=True)
            often = count >= max(4, len(column) / COMMON_ONE_IN)
            yield pa.record_batch({"shingle": found[often].astype(np.int64), "texts": count[often].astype(np.int64)})

    least = max(4, docs.count() / COMMON_ONE_IN)
    found = (
        docs.select(text).mapInArrow(frequent, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
        .filter(F.col("texts") >= least).toArrow()
    )
    shingles, texts = found["shingle"].to_numpy().astype(np.uint64), found["texts"].to_numpy()
    return shingles[np.lexsort((shingles, texts))]


def _prefixes(docs: DataFrame, key: str, text: str, percent: int, shingle: int) -> DataFrame:
    """Columns key, n_shingles, class_a and class_b (a 128-bit fingerprint of the set), prefix."""
    common = _common_shingles(docs, text, shingle)
    order = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[order], order.astype(np.uint64) | np.uint64(1 << 63)))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, ranks = shared.value
        for batch in batches:
            for start, end in text_slices(batch.column(1)):
                sets = shingle_sets(batch.column(1).slice(start, end - start), shingle)
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                marks = np.zeros((2, len(sets)), dtype=np.uint64)
                chosen = []
                for i, found in enumerate(sets):
                    if not len(found):
                        chosen.append(found.astype(np.int64))
                        continue
                    marks[:, i] = mix(found + np.uint64(1)).sum(), mix(found ^ np.uint64(0x5BD1E995)).sum()
                    if len(table):
                        at = np.minimum(np.searchsorted(table, found), len(table) - 1)
                        known = table[at] == found
                        found = np.r_[found[~known], np.sort(ranks[at[known]])]
                    chosen.append(found[:len(found) - -(-percent * len(found) // 100) + MEETINGS + int(MEETING_SHARE * len(found))].astype(np.int64))
                yield pa.record_batch({
                    key: batch.column(0).slice(start, end - start), "n_shingles": sizes, "class_a": marks[0].astype(np.int64),
                    "class_b": marks[1].astype(np.int64), "prefix": pa.array(chosen, pa.list_(pa.int64()))})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(prefixes, f"`{key}` {kind}, n_shingles long, class_a long, class_b long, prefix array<long>")


def _grouped(sets: DataFrame, percent: int) -> DataFrame:
    """Columns leader, node, n_shingles, blocks: every list member with the list's smallest member, itself included, once.

    ``blocks`` is the number of blocks that the leader's group needs.  In a
    group of two, ``n_shingles`` of the smaller node is that of its partner.
    """
    lists = sets.select("node", "n_shingles", F.explode("prefix").alias("shingle"))
    # Lists of common shingles (negative numbers) can be long: they are combined before they are shuffled.
    common = lists.filter("shingle < 0")
    leaders = common.groupBy("shingle").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    long_lists = common.join(leaders, "shingle").filter("leader < last").select("leader", "node", "n_shingles")

    by_size = Window.partitionBy("shingle").orderBy("n_shingles", "node")
    reach = percent / 100 * F.col("n_shingles") - 1e-6
    near = (F.lag("n_shingles").over(by_size) >= reach, F.lead("n_shingles").over(by_size) * (percent / 100) <= F.col("n_shingles") + 1e-6)
    run = F.sum(F.when(F.col("_after"), 0).otherwise(1)).over(by_size)
    cut = lists.filter("shingle >= 0").withColumns({"_after": F.coalesce(near[0], F.lit(False)), "_before": F.coalesce(near[1], F.lit(False))})
    runs = cut.filter("_after or _before").withColumn("_run", run)
    same_run = Window.partitionBy("shingle", "_run")
    members = settle(runs.select("node", "n_shingles", "shingle", "_run", F.min("node").over(same_run).alias("leader"), F.count("*").over(same_run).alias("_members")))

    # The partner may be smaller by `percent`, and its prefix shorter accordingly.
    smallest = percent / 100 * F.col("n_shingles") - 1e-6
    least = F.least(F.lit(MEETINGS) + F.floor(MEETING_SHARE * smallest), F.ceil(smallest))
    meets = members.select("node", "n_shingles").unionByName(common.select("node", "n_shingles")).groupBy("node", "n_shingles").agg(F.count("*").alias("_met"))
    active = settle(meets.filter(F.col("_met") >= least).select("node"))
    members = members.join(active, "node")
    larger = members.filter("_members > 2").select("leader", "node", "n_shingles")
    pairs = members.filter("_members = 2 and leader < node").groupBy("leader", "node", "n_shingles").agg(F.count("*").alias("_met"))
    pairs = pairs.filter(F.col("_met") >= least).select("leader", F.explode(F.array("leader", "node")).alias("node"), "n_shingles")
    once = lambda rows: rows.groupBy("leader", "node").agg(F.max("n_shingles").alias("n_shingles"))
    found = once(long_lists.join(active, "node").select("leader", "node", "n_shingles").unionByName(larger).unionByName(pairs))
    # A leader that follows another leader hands its group over, so that fewer sets are in several groups.
    found = settle(found)
    above = found.groupBy(F.col("node").alias("leader")).agg(F.min("leader").alias("_above"))
    found = once(found.join(above, "leader", "left").select(F.coalesce("_above", "leader").alias("leader"), "node", "n_shingles"))
    sizes = found.groupBy("leader").agg(F.count("*").alias("_size"), _blocks(F.lit(True)).alias("blocks")).filter("_size > 1")
    return found.join(sizes, "leader").select("leader", "node", "n_shingles", "blocks")


def _blocks(which: Column) -> Column:
    """Aggregate: the number of blocks for the rows where ``which`` is true."""
    return F.ceil(F.greatest(F.count_if(which) / GROUP, F.sum(F.when(which, F.col("n_shingles"))) / GROUP_SHINGLES)).cast("int")


def _within_blocks(groups: DataFrame) -> DataFrame:
    """Columns leader, node, left, right (the same block): all members in one block each, a few of large groups in all."""
    own = groups.select("leader", "node", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("left"))
    shared = (
        groups.filter("blocks > 1").groupBy("leader", "blocks", F.pmod(F.xxhash64("node", F.lit(1)), F.lit(SHARED)).alias("_turn"))
        .agg(F.min("node").alias("node")).select("leader", "node", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("left"))
    )
    return own.unionByName(shared).withColumn("right", F.col("left"))


def _across_blocks(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Columns leader, node, left, right: pairs of blocks in which sets outside their group's largest class meet all others.

    Sets of the largest class are linked already, so they meet only the
    others.  Groups that are one class, or one block, are complete.
    """
    classes = groups.filter("blocks > 1").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = classes.groupBy("leader", "component").count().groupBy("leader").agg(
        F.max_by("component", F.struct("count", "component")).alias("_largest"))
    members = classes.join(largest, "leader").select("leader", "node", "n_shingles", (F.col("component") != F.col("_largest")).alias("_apart"))
    sizes = members.groupBy("leader").agg(_blocks(F.col("_apart")).alias("_few"), _blocks(~F.col("_apart")).alias("_many")).filter("_few > 0")
    number = lambda blocks: F.pmod(F.xxhash64("node"), blocks).cast("int")
    block = F.when(F.col("_apart"), number("_few")).otherwise(F.col("_few") + number("_many"))
    every = F.sequence(F.lit(0), F.col("_few") + F.col("_many") - 1)
    others = F.when(F.col("_apart"), F.filter(every, lambda j: j != F.col("_block"))).otherwise(F.sequence(F.lit(0), F.col("_few") - 1))
    return (
        members.join(sizes, "leader").withColumn("_block", block).select("leader", "node", "_block", F.explode(others).alias("_other"))
        .select("leader", "node", F.least("_block", "_other").alias("left"), F.greatest("_block", "_other").alias("right"))
    )


def _texts_of(docs: DataFrame, nodes: DataFrame, key: str, text: str) -> DataFrame:
    """Columns node and text of the rows of ``docs`` whose key may be in ``nodes``.

    Nodes are marked in a bitmap of fixed size, so that most other texts are
    left out before they are shuffled; the join that follows is exact.
    """
    mark = lambda column: F.pmod(F.xxhash64(column), F.lit(MARKS)) + 1
    marked = nodes.select(mark("node").alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits")).toArrow()
    bits = np.zeros(MARKS, dtype=bool)
    for bucket, found in zip(marked["bucket"].to_pylist(), marked["bits"].to_pylist()):
        flags = np.unpackbits(np.frombuffer(found, dtype=np.uint8), bitorder="little")
        bits[(bucket - 1) * len(flags):bucket * len(flags)] = flags
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def marked_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            yield batch.select(["node", "text"]).filter(pa.array(bits[batch.column("mark").to_numpy() - 1]))

    rows = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
    return rows.withColumn("mark", mark("node")).mapInArrow(marked_only, rows.schema)


def _links_of_group(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set (by position) of its class within the group."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    twice = count > 1
    place = np.where(twice, np.cumsum(twice) - 1, -1)[code]
    keep = place >= 0
    owner, place, width = owner[keep], place[keep], int(twice.sum())
    central = int(np.argmax(np.bincount(owner, weights=count[code][keep], minlength=len(sets)) / np.maximum(sizes, 1)))

    def links(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        overlap = np.zeros((len(rows), len(others)), dtype=np.float32)
        row_of, other_of = np.full(len(sets), -1), np.full(len(sets), -1)
        row_of[rows], other_of[others] = np.arange(len(rows)), np.arange(len(others))
        for start in range(0, width, _COLUMNS):
            here = (place >= start) & (place < start + _COLUMNS)
            who, column = owner[here], place[here] - start
            left = np.zeros((len(rows), min(_COLUMNS, width - start)), dtype=np.float32)
            right = np.zeros((len(others), left.shape[1]), dtype=np.float32)
            mine, theirs = row_of[who] >= 0, other_of[who] >= 0
            left[row_of[who[mine]], column[mine]] = 1
            right[other_of[who[theirs]], column[theirs]] = 1
            overlap += left @ right.T
        return 100 * overlap >= percent * (sizes[rows][:, None] + sizes[others][None, :] - overlap)

    group = np.arange(len(sets))
    answered = links(np.array([central]), group)[0]
    answered[central] = True
    label = np.where(answered, np.flatnonzero(answered)[0], group)
    rest = np.flatnonzero(~answered)
    rest, by_size = rest[np.argsort(sizes[rest], kind="stable")], np.argsort(sizes, kind="stable")
    ordered, pairs = sizes[by_size], []
    for start in range(0, len(rest), 256):
        rows = rest[start:start + 256]
        low = np.searchsorted(ordered, percent * sizes[rows[0]] / 100 - 1e-6)
        high = np.searchsorted(ordered, 100 * sizes[rows[-1]] / percent + 1e-6, side="right")
        others = by_size[low:high]
        a, b = np.nonzero(links(rows, others))
        pairs.append(np.stack([rows[a], others[b]]))
    if pairs:
        a, b = np.concatenate(pairs, axis=1)
        while True:
            new = label.copy()
            np.minimum.at(new, a, label[b])
            np.minimum.at(new, b, label[a])
            # A lower label found for one set of a class holds for the whole class.
            np.minimum.at(new, label, new)
            new = new[new]
            if (new == label).all():
                break
            label = new
    return label


def linked_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT,
                 shingle: int = SHINGLE) -> DataFrame:
    """Columns key, n_shingles and component_id for every row of ``docs``.

    ``component_id`` is the smallest key that can be reached over links; a
    text without links is its own component.
    """
    ensure_workers_import(docs.sparkSession)
    sets = settle(_prefixes(docs, key, text, percent, shingle))
    classes = settle(sets.filter("n_shingles > 0").groupBy("class_a", "class_b").agg(
        F.min(F.col(key).cast("long")).alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("prefix").alias("prefix")))
    groups = settle(_grouped(classes, percent))

    def judge(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes, texts = table["node"].to_numpy(), table["text"].combine_chunks()
        order = np.argsort(nodes, kind="stable")
        sets = [s for a, b in text_slices(texts) for s in shingle_sets(texts.slice(a, b - a), shingle)]
        nodes = nodes[order]
        first = nodes[_links_of_group([sets[i] for i in order], percent)]
        linked = first != nodes
        return pa.table({"a": pa.array(nodes[linked], pa.int64()), "b": pa.array(first[linked], pa.int64())})

    def links(units: DataFrame) -> DataFrame:
        return units.join(_texts_of(docs, units, key, text), "node").groupBy("leader", "left", "right").applyInArrow(judge, "a long, b long")

    repeated = sets.filter("n_shingles > 0").groupBy(key).count().filter("count > 1").select(key)
    same_key = sets.join(repeated, key, "left_semi").join(classes, ["class_a", "class_b"]).select(F.col(key).cast("long").alias("a"), F.col("node").alias("b"))
    components = connected_components(links(_within_blocks(groups)).unionByName(same_key))
    units = settle(_across_blocks(groups, components))
    if not units.isEmpty():
        known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        components = connected_components(known.unionByName(links(units)))
    named = classes.select("class_a", "class_b", "node").join(components, "node", "left").select(
        "class_a", "class_b", F.coalesce("component", "node").alias("component_id"))
    return sets.join(named, ["class_a", "class_b"], "left").select(
        key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))
