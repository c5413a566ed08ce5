"""Corpus preparation: from raw documents to training batches.

Low-quality documents go, one document of each near-duplicate group stays,
personal data is masked, sources are mixed to their weights, and the result
is packed into batches.  Every stage reads what the stage before it wrote, so
a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm import jaccard_join, mixing, packing, personal_data, quality_classifier
from rosterlake.llm.words import word_count
from rosterlake.sources.tables import read_table, write_table

# Near-duplicates share at least 80% of their runs of five words.
SHINGLE = 5
PERCENT = 80


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier scores below one half."""
    model = quality_classifier.fit(docs, read_table(spark, tables_dir, "labels"))
    return quality_classifier.score_quality(docs, model, into="_score").filter("_score >= 0.5").drop("_score")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the smallest id, and of its rows the first in the order of the other columns.

    Rows that share an id are one group; rows without an id all stay.
    """
    linked = jaccard_join.linked_texts(docs, percent=PERCENT, shingle=SHINGLE)
    repeated = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    first = F.min(F.struct(*[c for c in docs.columns if c != "doc_id"])).alias("_first")
    chosen = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(first).select("doc_id", "_first.*")
    single = docs.join(repeated, "doc_id", "left_anti").unionByName(chosen)
    return single.join(linked.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    masked = personal_data.redact(personal_data.find_personal_data(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut documents into pieces and assign them to padded batches."""
    return packing.pack(docs.select("doc_id", word_count("text").alias("n_words")), "doc_id", "n_words")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read back."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), spark, f"corpus/{name.replace(' ', '_')}")
    return docs
