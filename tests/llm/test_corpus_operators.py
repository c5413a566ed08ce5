"""Corpus operators against brute force, exact expectations or held-out rows, with odd rows included.

All texts, pages, vectors and personal data here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rosterlake.llm import (
    jaccard_join,
    language_id,
    main_text,
    mixing,
    nearest_vectors,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    substring_dedup,
)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, part int, score string"


def frame(spark, texts):
    """Documents with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, i, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def copies():
    """Random texts with exact copies, edited copies, a shared passage, and null, empty and short texts."""
    rng = random.Random(4)
    text = lambda n: [rng.choice("abcdefghijklmnop") + str(rng.randint(0, 40)) for _ in range(n)]
    passage, out = text(60), [None, "", " \n", "One two", "one  TWO", "x"]
    for _ in range(12):
        words = text(rng.randint(60, 200))
        out.append(" ".join(words))
        for edits in (0, 1, 2, 4, 8):
            changed = list(words)
            for _ in range(edits):
                changed[rng.randrange(len(changed))] = "new" + str(rng.random())
            out.append("\n".join(changed))
        out.append(" ".join(words[:20] + passage + words[20:]))
    return out


def test_near_duplicates_match_all_pairs(spark, copies):
    sets = []
    for t in copies:
        w = WORDS.findall((t or "").lower())
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.linked_texts(frame(spark, copies)).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_large_groups_are_compared_in_blocks(spark, copies, monkeypatch):
    want = sorted(map(tuple, jaccard_join.linked_texts(frame(spark, copies)).collect()))
    monkeypatch.setattr(jaccard_join, "GROUP", 3)
    assert sorted(map(tuple, jaccard_join.linked_texts(frame(spark, copies)).collect())) == want
    monkeypatch.setattr(jaccard_join, "GROUP", 1000)
    monkeypatch.setattr(jaccard_join, "GROUP_SHINGLES", 300)
    assert sorted(map(tuple, jaccard_join.linked_texts(frame(spark, copies)).collect())) == want


@pytest.mark.parametrize("apart", [0, 50])
def test_texts_of_a_large_group_are_sent_a_fixed_number_of_times(spark, apart):
    size, blocks = 100_000, 100
    groups = spark.range(size).select(F.lit(0).alias("leader"), F.col("id").alias("node"), F.lit(200).alias("n_shingles"), F.lit(blocks).alias("blocks"))
    components = groups.select("node", F.when(F.col("node") < size - apart, 0).otherwise(F.col("node")).alias("component"))
    assert jaccard_join._within_blocks(groups).count() == size + jaccard_join.SHARED * blocks
    across = jaccard_join._across_blocks(groups, components)
    assert across.count() == (size - apart + apart * blocks if apart else 0)
    together = across.groupBy("left", "right").agg(F.count_if(F.col("node") >= size - apart).alias("few"), F.count("*").alias("all"))
    assert together.filter((F.col("few") != apart) | (F.col("all") > 1300)).count() == 0


def test_rows_that_share_a_key_are_linked(spark):
    a, b = "one two three four five six seven", "red green blue pink grey black white"
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (3, b), (4, None), (4, "")], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in jaccard_join.linked_texts(docs).collect()) == [(1, 1), (2, 1), (2, 1), (3, 1), (4, 4), (4, 4)]


def test_repeated_passages_match_all_windows(spark, copies):
    words = [WORDS.findall(t or "") for t in copies]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    for row in substring_dedup.remove_repeated_passages(frame(spark, copies)).collect():
        w = words[row.doc_id]
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < row.doc_id for j in range(k, k + 50)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (row.n_words, row.n_removed, row.kept) == (len(w), len(gone), kept)
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_text_measures(spark):
    texts = ["a b c a b c d", "a a a a", "x y\n\nx y\n \nz #$", None, "", "é ü ab"]
    rows = quality_rules.text_measures(frame(spark, texts)).orderBy("doc_id").select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert [tuple(r) for r in rows] == [(7, 7, 0, 0, 6), (4, 4, 0, 0, 4), (6, 7, 2, 1, 0), (0,) * 5, (0,) * 5, (3, 4, 0, 0, 0)]


def test_cascade_keeps_what_no_rule_rejects(spark):
    measured = quality_rules.text_measures(frame(spark, ["Plain words stand here today.", "BUY NOW OR ELSE", "a# b$ c% d&", None]))
    kept = measured.withColumn("kept", quality_rules.passes_cascade(measured)).orderBy("doc_id")
    assert [r.kept for r in kept.collect()] == [True, False, False, True]


def test_rules_are_measured_on_a_bounded_sample(spark, monkeypatch):
    sizes, measure = [], quality_rules.measure_rules
    monkeypatch.setattr(quality_rules, "measure_rules", lambda sample, rules: sizes.append(sample.count()) or measure(sample, rules))
    texts = spark.range(20_000, numPartitions=16).select(F.concat(F.lit("text "), "id").alias("text"))
    quality_rules.passes_cascade(quality_rules.text_measures(texts), sample_rows=500)
    quality_rules.passes_cascade(quality_rules.text_measures(texts.limit(0)))
    assert 350 < sizes[0] < 650 and sizes[1] == 0


def test_personal_data(spark):
    texts = ["é a@b.com, card 4111 1111 1111 1111 or 4111 1111 1111 1112", "+49 (30) 123456 at 10.0.0.255 not 10.0.0.256",
             "IBAN GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32", None, ""]
    found = personal_data.find_personal_data(frame(spark, texts)).orderBy("doc_id")
    assert [[(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()] == [
        [("email", 2, 9), ("card", 16, 35)], [("ip", 19, 29), ("phone", 0, 15)], [("iban", 5, 32)], [], []]
    assert [r.text for r in personal_data.redact(found).orderBy("doc_id").collect()][1:] == [
        "<PHONE> at <IP> not 10.0.0.256", "IBAN <IBAN>, GB83 WEST 1234 5698 7654 32", None, ""]


def test_overlapping_personal_data_is_masked_as_one(spark):
    texts = ["see 10.0.0.1@host.example.com now", "a@b.example, " * 8000]
    found = personal_data.find_personal_data(frame(spark, texts))
    masked = personal_data.redact(found).orderBy("doc_id").collect()
    assert [r.text for r in masked] == ["see <IP> now", "<EMAIL>, " * 8000]


def test_mix_meets_targets(spark):
    rows = [(i, "abc"[i % 7 % 3] if i % 10 else None, i % 5 * 10) for i in range(400)]
    mix = mixing.fair_queue(spark.createDataFrame(rows, "id long, source string, size long"), "id", "source", "size").toPandas()
    assert len(mix) == 400 and (mix.taken <= 3 * mix["size"]).all()
    by_source = mix.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (by_source.taken == np.floor(by_source.target)).all() and (by_source.target <= 3 * by_source["size"] + 1e-6).all()
    assert by_source.target.sum() == pytest.approx(mix["size"].sum())


def test_bucket_boundaries_are_optimal(spark):
    lengths, counts = [1, 2, 5, 6, 9, 20], [5, 1, 7, 2, 3, 1]
    padding = lambda bounds: sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))
    best = min(padding([*some, 20]) for some in combinations(lengths[:-1], 2))
    assert padding(packing.best_boundaries(lengths, counts, 3)) == best
    docs = spark.createDataFrame([(i, n) for i, n in enumerate([None, 0, 1, 30, 31, 95])], "doc_id long, n long")
    packed = packing.pack(docs, "doc_id", "n", longest=30, buckets=2, batch_tokens=60).toPandas()
    assert packed.groupby("doc_id").n_tokens.sum().to_dict() == {2: 1, 3: 30, 4: 31, 5: 95}
    assert packed.groupby(["bucket", "batch"]).bucket.sum().max() <= 60


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 8)).astype(np.float32)
    points[100:300] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8), (603, [None] * 8)]
    found = nearest_vectors.nearest_neighbours(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, shard_size=150).toPandas()
    hits = 0
    for query, got in found.groupby("query_id"):
        distance = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(600), distance)) if i != query][:10]
        assert got["rank"].tolist() == list(range(1, 11)) and np.allclose(got.score, distance[got.vec_id])
        hits += len(set(best) & set(got.vec_id))
    assert found.query_id.nunique() == 12 and hits >= 0.9 * 120


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(2)
    vocabulary = {"en": "the of and thing water house".split(), "de": "der und ist wasser haus schön".split()}
    texts = [(i, " ".join(rng.choices(vocabulary["en" if i % 2 else "de"], k=30)) + ("." if i % 3 else " !!! ### $$$" * 9), "en" if i % 2 else "de")
             for i in range(300)] + [(300, None, "en"), (301, "12 !", None), (302, "", "de")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    models = language_id.fit(docs.filter("doc_id % 5 != 0"), "doc_id")
    found = language_id.identify_languages(docs, models, "doc_id").toPandas().set_index("doc_id")
    assert all(found.language[i] == lang for i, _, lang in texts[:300:5]) and set(found.language[300:]) == {"und"}
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality")).filter("doc_id < 200")
    scores = quality_classifier.score_quality(docs, quality_classifier.fit(docs, labels)).toPandas()
    assert len(scores) == 303 and scores.score.between(0, 1).all()
    assert ((scores.score[200:300] >= 0.5) == (scores.doc_id[200:300] % 3 != 0)).all()


def test_quality_by_wording_alone(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5))
    common, marked = [word() for _ in range(200)], [[word() for _ in range(20)] for _ in range(2)]
    texts = [(i, " ".join(rng.sample(common, 40) + rng.sample(marked[i % 2], 10)), i % 2) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = quality_classifier.fit(docs, docs.filter("doc_id < 400").select("doc_id", "quality"))
    held_out = quality_classifier.score_quality(docs.filter("doc_id >= 400"), model)
    assert held_out.filter((F.col("score") >= 0.5) == (F.col("quality") == 1)).count() >= 190


def test_languages_with_few_texts_are_learned(spark):
    rng = random.Random(3)
    vocabulary = {"en": "the of and thing water house", "de": "der und ist wasser haus schön", "fi": "talo vesi kaunis joka mutta yksi", "pl": "dom woda jest piękny który ale"}
    text = lambda lang: " ".join(rng.choices(vocabulary[lang].split(), k=30))
    known = [lang for lang, n in {"en": 500, "de": 80, "fi": 10, "pl": 1}.items() for _ in range(n)]
    models = language_id.fit(spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(known)], "doc_id long, text string, lang string"), "doc_id")
    unseen = [lang for lang in vocabulary for _ in range(20)]
    found = language_id.identify_languages(spark.createDataFrame([(i, text(lang)) for i, lang in enumerate(unseen)], "doc_id long, text string"), models, "doc_id")
    assert [r.language for r in found.orderBy("doc_id").collect()] == unseen


def test_language_models_learn_from_all_texts(spark):
    rng = random.Random(8)
    word = lambda letters: "".join(rng.choices(letters, k=8))
    texts = [(i, word("abcdefghijklm" if i % 2 else "nopqrstuvwxyz"), "ab"[i % 2]) for i in range(4000)]
    models = language_id.fit(spark.createDataFrame(texts, "doc_id long, text string, lang string"), "doc_id")
    seen = {t[i:i + 4] for _, t, _ in texts for i in range(5)}
    assert len(models.grams[3]) > 0.9 * len(seen)


def test_main_text_of_an_unseen_layout(spark):
    page = ("<html><body><div class='top-menu'><a href='/'>Home</a> <a href='/n'>News</a></div><div class='post-content'><h1>A &amp; B</h1><p>First <b>bold</b>\n text, "
            "with a  comma.<p>Second one. It goes on, and on.</div><section class='comments'><p>Nice post, thanks. Bye.</p></section><footer>&copy; me</footer></body></html>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    rows = main_text.extract_main_text(pages, main_text.fit(pages)).orderBy("page_id").collect()
    assert [r.text for r in rows] == ["A & B\nFirst bold text, with a comma.\nSecond one. It goes on, and on.", "", ""]


@pytest.mark.parametrize("before, after", [
    ("<html><head><meta charset='utf-8'><title>T</title><link href='/a'><body>", ""),
    ("<head><style>p {}</style>\n<noscript><style>b {}</noscript>", ""),
    ("<head><title>T</title></head><body><svg class='icon'/>", "<svg><path d='M0'/></svg>"),
    ("<svg viewBox='0 0 1 1'><g><path d='M0'/>", ""),
    ("<svg><svg><title>Icon</svg><text>Icon</text></svg>", ""),
    ("<select name='a'><option>One<option selected>Two", "<select><option>Three</option></select>"),
    ("<template>", "<template><p>Hidden</p></template>"),
    ("<template><template><p>Hidden</p></template><p>Hidden</p></template>", ""),
    ("<noscript><img src='/a'>", "<noscript>Hidden</noscript>"),
    ("<title-bar></title-bar>", "<script>var a = '<p>Hidden</p>';"),
])
def test_page_text_after_elements_without_text(before, after):
    pages = main_text.Pages()
    pages.add(f"{before}<p>First words.</p><p>Last words.</p>{after}")
    assert pages.kept_texts(np.ones(len(pages.parent), dtype=bool)) == ["First words.\nLast words."]


@pytest.mark.parametrize("page, text", [
    ("<p title=it's>First words.</p><p>It's the last word.</p><p>end</p>", "First words.\nIt's the last word.\nend"),
    ('<p><a href="x"">First words.</a></p>', "First words."),
    ("<p data-a='1 > 0' data-b = \"a>b\">First words.</p>", "First words."),
    ('<p title="open>First words.</p><p>Last words.</p>', "First words.\nLast words."),
    ("<p>1 < 2 and <b>3</b> <4</p>tail<a href=", "1 < 2 and 3 <4\ntail"),
])
def test_page_text_beside_untidy_tags(page, text):
    pages = main_text.Pages()
    pages.add(page)
    assert pages.kept_texts(np.ones(len(pages.parent), dtype=bool)) == [text]


@pytest.mark.parametrize("piece", ["<a ", "<!x ", "<svg ", '<a b="x>"', "<a b='"])
def test_long_broken_pages_take_linear_time(piece):
    pages, start = main_text.Pages(), time.process_time()
    pages.add("<p>First words.</p>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20


def test_sample_sentences_come_from_whole_pages(spark):
    page = f"<script>{'x' * 30000}</script><p>This one stands after a long script. {'word ' * 1000}</p>"
    found = main_text.sample_sentences(spark.createDataFrame([(1, page), (2, None)], "page_id long, html string"))
    assert found[0] == "This one stands after a long script." and "".join(found[1:]).count("word") == 1000


def test_one_row_stays_of_rows_that_share_an_id(spark):
    a, b, c = ("one two three four five six seven", "red green blue pink grey black white", "north south east west up down left")
    docs = spark.createDataFrame([(1, a), (2, b), (2, b), (3, c), (3, b + " x"), (4, c), (5, a), (5, "other words stand in this text alone")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in kept] == [(1, a), (2, b), (3, c)]


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).limit(0)
    assert jaccard_join.linked_texts(docs).count() == 0
    assert substring_dedup.remove_repeated_passages(docs).count() == 0
    assert mixing.mixed_documents(docs).count() == 0
    assert packing.pack(docs.withColumn("n", F.lit(1)), "doc_id", "n").count() == 0
    models = language_id.fit(docs, "doc_id", language="source")
    assert language_id.identify_languages(docs, models, "doc_id").count() == 0
    model = quality_classifier.fit(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert quality_classifier.score_quality(frame(spark, ["x", None]), model).filter("score = 0.5").count() == 2
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors.nearest_neighbours(vectors, F.col("vec_id") % 2 == 0).count() == 0
