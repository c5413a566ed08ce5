"""Main text of web pages: boosted trees over DOM nodes, decoded along the hierarchy.

A page becomes its element nodes in page order.  Each node has features of
its tag, attribute tokens, depth, subtree density and siblings.  Boosted trees
give the odds that a node belongs to the article; a decoding over the tree
then picks the likeliest consistent choice: what lies inside a dropped node
is dropped too, and each change between kept and dropped has a price.

The trees learn from pages composed here: paragraphs of a bounded sample of
the pages stand in layouts whose article and surroundings are known.

Null and empty pages give an empty text.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_workers_import
from .boosted_trees import BoostedTrees
from .running import shuffled_position
from .words import text_slices

# Pages whose paragraphs fill the training layouts, and the number of layouts.
SAMPLE_PAGES = 300
LAYOUTS = 500
# Sentences for the layouts that are longer than this many characters are split.
SENTENCE = 2000
# Price, in log-odds, of a change between kept and dropped from a node to its child.
CHANGE_PRICE = 2.0

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# An opening tag of the key's kind also ends an open element of the same group.
ENDED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol pre section table ul".split())
SCOPES = frozenset("table ul ol dl div section article aside main nav header footer form body".split())

# Elements without page text.  One that lacks its end tag holds only tags of these kinds, and ends at any other tag or at text.
SKIPPED = {
    "head": frozenset("base basefont bgsound link meta noscript template".split()),
    "select": frozenset("option optgroup hr".split()),
    "svg": frozenset("animate animatemotion animatetransform circle clippath defs desc ellipse filter foreignobject g image line lineargradient marker mask "
                     "metadata mpath path pattern polygon polyline radialgradient rect set stop switch symbol text textpath tspan use view".split()),
    "noscript": frozenset(), "template": frozenset()}

# Scripts, styles, titles, text fields and frames run to their end tag or to the end of the page.  Other elements
# without page text are one token only if they are closed and hold none of their own kind.
_TOKEN = (
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(template|noscript|svg|select)(?=[\s/>])[^>]*(?<!/)>[^<]*(?:<(?!/?\2[\s/>])[^<]*)*</\2\s*>"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)(ATTRIBUTES)>|(?P<endless><)(?=/?[a-zA-Z]|[!?])")
# A quote opens a value only right after an equals sign.  The second pattern is for what follows a tag that never ends if its quotes count.
TOKEN, PLAIN_TOKEN = (re.compile(_TOKEN.replace("ATTRIBUTES", attributes), re.S | re.I) for attributes in (
    r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+""", "[^>]*+"))
NAMES = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
SPLIT_NAMES = re.compile(r"[a-z]+|[A-Z][a-z]*")

TAG_GROUPS = ["article main", "nav menu", "header", "footer", "aside", "form fieldset button input label", "p blockquote pre", "h1 h2 h3 h4 h5 h6",
              "ul ol dl li dt dd", "table tbody thead tr td th", "a", "div section", "figure figcaption img"]
# Words in class, id and role attributes.
TOKEN_GROUPS = ["article articlebody content main post entry story body text prose", "nav menu navigation breadcrumb breadcrumbs pagination tabs toolbar",
                "header masthead banner topbar logo", "footer copyright legal bottom", "sidebar aside related recommended widget trending popular more",
                "ad ads advert adverts advertisement sponsor sponsored promo promoted", "comment comments reply replies respond disqus discussion",
                "cookie cookies consent notice notices alert popup modal gdpr banner overlay message", "share social follow newsletter subscribe signup login search form",
                "meta byline author tags date hidden"]
_TAGS = {tag: i for i, group in enumerate(TAG_GROUPS) for tag in group.split()}
_TOKENS = {token: i for i, group in enumerate(TOKEN_GROUPS) for token in group.split()}
_SETTING = 1 + len(TAG_GROUPS) + len(TOKEN_GROUPS)


def _tokens(page: str) -> tuple[list[re.Match], int]:
    """Tags and other markup of a page, and the place where its text ends: the page's end or a tag without an end.

    The first endless tag ends the use of a pattern, so the page is searched to its end in vain once for each at most.
    """
    found, at = [], 0
    for pattern in (TOKEN, PLAIN_TOKEN):
        for match in pattern.finditer(page, at):
            at = match.start()
            if match["endless"]:
                break
            found.append(match)
        else:
            return found, len(page)
    return found, at


def _skipped_ends(tokens: list[re.Match]) -> dict[int, int]:
    """Of skipped elements that have an end tag and hold others of their kind: number of the start tag to that of the end tag."""
    opened, ends = {}, {}
    for number, token in enumerate(tokens):
        tag = token[4] and token[4].lower()
        if tag not in SKIPPED or tag == "head":
            continue
        if not token[3]:
            if tag != "svg" or not token[5].endswith("/"):
                opened.setdefault(tag, []).append(number)
        elif opened.get(tag):
            ends[opened[tag].pop()] = number
    return ends


class Pages:
    """Element nodes of several pages in page order, with their texts.

    Nodes are numbered over all pages; node ``i`` has the subtree ``i`` to
    ``end[i] - 1``.  Every text is (node, block, text); blocks are numbered.
    """

    def __init__(self) -> None:
        self.parent, self.end, self.depth, self.groups = [], [], [], []
        self.texts: list[tuple[int, int, str]] = []
        self.page_nodes, self.page_texts, self.names, self.block = [0], [0], [], 0

    def _open(self, parent: int, depth: int, tag: str, attributes: str) -> int:
        groups = {_TAGS[tag]} if tag in _TAGS else set()
        if attributes:
            for value in NAMES.findall(attributes):
                groups.update(len(TAG_GROUPS) + _TOKENS[t] for t in map(str.lower, SPLIT_NAMES.findall(value)) if t in _TOKENS)
        self.parent.append(parent)
        self.depth.append(depth)
        self.groups.append(groups)
        self.names.append(attributes)
        self.end.append(0)
        return len(self.parent) - 1

    def add(self, page: str) -> None:
        stack = [("", self._open(-1, 0, "", ""))]
        self.block += 1
        at = 0

        def leave(level: int) -> None:
            for _, node in stack[level:]:
                self.end[node] = len(self.parent)
            del stack[level:]

        def text(until: int) -> None:
            if until > at:
                self.texts.append((stack[-1][1], self.block, page[at:until]))

        tokens, page_end = _tokens(page)
        ends, resume = _skipped_ends(tokens), 0
        # Tags that the open skipped element may hold, and whether an option's label comes next.
        held, label = None, False
        for number, match in enumerate(tokens):
            if number < resume:
                continue
            closing, tag, attributes = match.group(3, 4, 5)
            tag = tag and tag.lower()
            if held is not None:
                if label or not page[at:match.start()].strip():
                    at = match.start()
                    if tag is None or tag in held and number not in ends:
                        at, label = match.end(), tag == "option" and not closing
                        continue
                held, label = None, False
            text(match.start())
            at = match.end()
            if tag is None:
                continue
            if tag in SKIPPED and not closing:
                if number in ends:
                    resume = ends[number] + 1
                    at = tokens[ends[number]].end()
                elif tag != "svg" or not attributes.endswith("/"):
                    held = SKIPPED[tag]
                continue
            if tag not in INLINE:
                self.block += 1
            if closing:
                for level in range(len(stack) - 1, 0, -1):
                    if stack[level][0] == tag:
                        leave(level)
                        break
                continue
            ended = ENDED_BY.get(tag, {"p"} if tag in ENDS_PARAGRAPH else ())
            if ended:
                for level in range(len(stack) - 1, 0, -1):
                    if stack[level][0] in ended:
                        leave(level)
                        break
                    if stack[level][0] in SCOPES:
                        break
            if tag == "br":
                self.texts.append((stack[-1][1], self.block, " "))
            elif tag in VOID:
                self.end[self._open(stack[-1][1], len(stack), tag, attributes)] = len(self.parent)
            else:
                stack.append((tag, self._open(stack[-1][1], len(stack), tag, attributes)))
        if not label:
            text(page_end)
        leave(0)
        self.page_nodes.append(len(self.parent))
        self.page_texts.append(len(self.texts))

    def features(self) -> np.ndarray:
        """One row per node: own groups, groups of the nodes around it, density, place and siblings."""
        n = len(self.parent)
        start, end, parent = np.arange(n), np.array(self.end), np.array(self.parent)
        own = np.zeros((n, _SETTING - 1), dtype=np.float32)
        for i, groups in enumerate(self.groups):
            if groups:
                own[i, list(groups)] = 1
        around = np.zeros((n + 1, own.shape[1]), dtype=np.float32)
        np.add.at(around, start, own)
        np.subtract.at(around, end, own)
        around = np.minimum(around.cumsum(axis=0)[:n], 1)
        length, stops = np.zeros(n), np.zeros(n)
        for node, _, text in self.texts:
            length[node] += len(text)
            stops[node] += text.count(". ") + text.count(", ")
        link = around[:, _TAGS["a"]]

        def subtree(values: np.ndarray) -> np.ndarray:
            total = np.r_[0, np.cumsum(values)]
            return total[end] - total[start]

        size, linked, marks, nodes = subtree(length), subtree(length * link), subtree(stops), end - start
        up = np.maximum(parent, 0)
        siblings = np.bincount(up, minlength=n)[up]
        page = np.repeat(self.page_nodes[:-1], np.diff(self.page_nodes))
        numbers = np.stack([
            np.array(self.depth), np.log1p(length), np.log1p(size), linked / np.maximum(size, 1), 100 * marks / np.maximum(size, 1),
            size / nodes, size / np.maximum(size[page], 1), siblings, size / np.maximum(size[up], 1), np.log1p(size[up] / np.maximum(siblings, 1)),
            (start - page) / np.maximum(nodes[page], 1)], axis=1)
        return np.concatenate([own, around, numbers], axis=1)

    def decode(self, odds: np.ndarray, price: float = CHANGE_PRICE) -> np.ndarray:
        """True for the nodes to keep: the likeliest choice without a kept node inside a dropped part of the article.

        A node is before the article (0), in it (1) or in a dropped part (2);
        0 may lead to any state, 1 to 1 or 2, and 2 only to 2.
        """
        gain = odds.tolist()
        before, inside, dropped = [0.0] * len(gain), [0.0] * len(gain), [0.0] * len(gain)
        for i in range(len(gain) - 1, -1, -1):
            inside[i] += gain[i]
            up = self.parent[i]
            if up >= 0:
                before[up] += max(before[i], inside[i] - price)
                inside[up] += max(inside[i], dropped[i] - price)
        state = [0] * len(gain)
        for i, up in enumerate(self.parent):
            above = state[up] if up >= 0 else 0
            if above == 0:
                state[i] = int(inside[i] - price > before[i])
            else:
                state[i] = 2 if above == 2 or dropped[i] - price > inside[i] else 1
        return np.array(state) == 1

    def kept_texts(self, keep: np.ndarray) -> list[str]:
        """Text of each page: kept blocks with single spaces, one per line."""
        out, keep = [], keep.tolist()
        for start, end in zip(self.page_texts[:-1], self.page_texts[1:]):
            blocks: dict[int, list[str]] = {}
            for node, block, text in self.texts[start:end]:
                if keep[node]:
                    blocks.setdefault(block, []).append(text)
            lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
            out.append("\n".join(line for line in lines if line))
        return out


# Layout parts: (tag, class) choices for the article and for what surrounds it.
ARTICLES = [("article", ""), ("main", ""), ("div", "content"), ("div", "post-body"), ("section", "story"), ("div", "entry-content"), ("article", "post")]
SURROUNDINGS = {
    "links": [("nav", ""), ("div", "menu"), ("ul", "navigation"), ("div", "breadcrumbs"), ("aside", "related"), ("div", "tags")],
    "line": [("header", ""), ("div", "masthead"), ("footer", ""), ("div", "footer"), ("div", "ad"), ("div", "sponsored"), ("div", "cookie-notice"), ("div", "notice"),
             ("div", "share"), ("p", "copyright"), ("div", "advert")],
    "prose": [("aside", ""), ("div", "sidebar"), ("section", "comments"), ("div", "comment-list"), ("div", "newsletter"), ("form", ""), ("div", "promo")],
}


def composed_page(sentences: list[str], rng: random.Random) -> str:
    """A training page: paragraphs in a random layout.  Article elements carry the attribute ``data-kept``."""
    some = lambda low, high: [rng.choice(sentences) for _ in range(rng.randint(low, high))]

    def surrounding() -> str:
        kind = rng.choice(list(SURROUNDINGS))
        tag, name = rng.choice(SURROUNDINGS[kind])
        if kind == "links":
            inside = "".join(f'<li><a href="/">{s[:rng.randint(3, 25)]}</a></li>' for s in some(2, 8))
            inside = inside if tag == "ul" else f"<ul>{inside}</ul>"
        else:
            inside = " ".join(some(1, 2)) if kind == "line" else "".join(f"<p>{s}</p>" for s in some(1, 6))
        return f'<{tag} class="{name}">{inside}</{tag}>' if name else f"<{tag}>{inside}</{tag}>"

    tag, name = rng.choice(ARTICLES)
    kept = "data-kept"
    parts = [f"<h1 {kept}>{rng.choice(sentences)[:60]}</h1>"]
    for _ in range(rng.choice([1, 2, 3, 5, 8, 12, 20])):
        body = " ".join(some(1, 6)) if rng.random() < 0.8 else rng.choice(sentences)[:rng.randint(3, 20)]
        shape = rng.random()
        if shape < 0.75:
            parts.append(f"<p {kept}>{body}</p>")
        elif shape < 0.85:
            parts.append(f"<p {kept}><b {kept}>{body}</b> <a {kept} href='/'>{body[:12]}</a> {body}</p>")
        elif shape < 0.9:
            parts.append(f"<ul {kept}>" + "".join(f"<li {kept}>{s}</li>" for s in some(2, 5)) + "</ul>")
        elif shape < 0.95:
            parts.append(f"<h2 {kept}>{body[:40]}</h2>")
        else:
            parts.append(f"<blockquote {kept}><p {kept}>{body}</p></blockquote>")
        if rng.random() < 0.05:
            parts.append(surrounding())
    article = f'<{tag} class="{name}" {kept}>{"".join(parts)}</{tag}>'
    page = [surrounding() for _ in range(rng.randint(0, 4))] + [article] + [surrounding() for _ in range(rng.randint(0, 4))]
    inner = "".join(page)
    return f"<html><body>{f'<div>{inner}</div>' if rng.random() < 0.3 else inner}</body></html>"


def sample_sentences(pages: DataFrame, key: str = "page_id", page: str = "html", sample_pages: int = SAMPLE_PAGES) -> list[str]:
    """Sentences of about ``sample_pages`` whole pages, drawn repeatably by key."""
    ensure_workers_import(pages.sparkSession)
    share = sample_pages / max(pages.count(), 1)
    drawn = pages.filter(shuffled_position(key, seed=1) < share * float(2**63)).select(key, page)
    pieces = re.compile(r"[^.]{1,%d}" % SENTENCE)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sentences = []
            for body in batch.column(1):
                found = Pages()
                found.add(body.as_py() or "")
                sentences.append([s.strip() + "." for _, _, text in found.texts for s in pieces.findall(text) if len(s) > 20])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sentences, pa.list_(pa.string()))], [key, "sentences"])

    found = drawn.mapInArrow(split, T.StructType([drawn.schema[key], T.StructField("sentences", T.ArrayType(T.StringType()))]))
    return [s for row in found.orderBy(key, "sentences").collect() for s in row["sentences"]]


def fit(pages: DataFrame, key: str = "page_id", page: str = "html", sample_pages: int = SAMPLE_PAGES, layouts: int = LAYOUTS) -> BoostedTrees:
    """Trees fitted on ``layouts`` composed pages with sentences of about ``sample_pages`` pages."""
    sentences = sample_sentences(pages, key, page, sample_pages)
    rng = random.Random(5)
    composed = Pages()
    for _ in range(layouts):
        composed.add(composed_page(sentences or ["Plain words stand here, one after another."], rng))
    return BoostedTrees().fit(composed.features(), np.array(["data-kept" in names for names in composed.names], dtype=float))


def extract_main_text(pages: DataFrame, trees: BoostedTrees, page: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (by default all but the page), text and n_chars (its code points) for every row of ``pages``.

    Columns already called text or n_chars are replaced.
    """
    ensure_workers_import(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(trees)
    kept = [c for c in ([c for c in pages.columns if c != page] if keep is None else keep) if c not in ("text", "n_chars")]
    rows = pages.select(*kept, F.col(page).alias("_page"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, texts = batch.column(len(kept)), []
            for start, end in text_slices(bodies):
                found = Pages()
                for body in bodies.slice(start, end - start).to_pylist():
                    found.add(body or "")
                texts += found.kept_texts(found.decode(shared.value.margin(found.features())))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], [*kept, "text", "n_chars"])

    added = [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]
    return rows.mapInArrow(extract, T.StructType([*(rows.schema[c] for c in kept), *added]))
