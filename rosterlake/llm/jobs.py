"""Corpus jobs: each applies one operator to its whole table with production settings.

Every job is ``job(spark, tables_dir)`` and returns one row per document,
page or query vector, or per packed piece.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (
    jaccard_join,
    language_id,
    main_text,
    mixing,
    nearest_vectors,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    source_divergence,
    substring_dedup,
    text_scoring,
    whitening,
)
from .words import word_count

# What ``source_differences`` returns, as SQL in DuckDB's dialect.
SOURCE_DIFFERENCES_SQL = Path(__file__).with_name("source_divergence.sql").read_text(encoding="utf-8")


def fold(key: str, folds: int) -> Column:
    """A fixed fold of each key, for held-out evaluation."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by models that never saw fold 0 of 5."""
    docs = read_table(spark, tables_dir, "documents")
    models = language_id.fit(docs.filter(fold("doc_id", 5) != 0), "doc_id")
    found = language_id.identify_languages(docs, models, "doc_id")
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether the rules keep it."""
    measured = quality_rules.text_measures(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    passes = quality_rules.passes_cascade(measured)
    failed = quality_rules.fails_base()
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), F.when(failed, False).otherwise(passes).alias("kept"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a hash of what is left."""
    return substring_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents"), with_text=False)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, as ``kind:start:end`` lists, with counts by kind."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    plain = [k.name for k in personal_data.KINDS if not k.added]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, plain),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(plain))), 256).alias("base_sha256"), listed("spans").alias("spans"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_vectors.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mixing.fair_queue(docs, "doc_id", "source", "size").select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to, named by its smallest id."""
    return jaccard_join.linked_texts(read_table(spark, tables_dir, "documents"))


def packed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket and batch of every piece of every document, measured in words."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", word_count("text").alias("n_words"))
    return packing.pack(docs, "doc_id", "n_words")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    trees = main_text.fit(pages)
    return main_text.extract_main_text(pages, trees, keep=["page_id", "url"])


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by labels that leave out fold 1 of 3."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = quality_classifier.fit(docs, labels.filter(fold("doc_id", 3) != 1))
    return quality_classifier.score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the vocabulary of every source lies from those of the other sources of its language, and its own terms."""
    return source_divergence.divergence(read_table(spark, tables_dir, "documents"))


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, by n-grams of the documents outside fold 1 of 5."""
    held_out = fold("doc_id", 5) == 1
    scored = text_scoring.score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of every vector on the four axes of most variance, scaled to variance one."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))
