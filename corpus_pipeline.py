"""Cleans a document corpus for training in five stages.

Each stage takes the session, the documents its predecessor kept and the folder of the other
tables. Between stages the documents are written as Parquet and read again, so a lost executor
never repeats earlier stages. All but the last stage return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.llm import bpe, contamination, language, line_templates, near_duplicates, token_files
from marquee.session import run_folder
from marquee.sources.tables import load

# Characters at once and pieces remembered: executors still hold memory of the earlier stages here.
TOKENIZER_SIZES = (1 << 20, 100_000)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the language found for each document into ``lang`` and drops those without a letter or without text.

    If no document has a language to learn from, ``lang`` stays as it is.
    """
    model = language.learn(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("lang", language.predicted_language(model, F.col("text"), docs)["lang"])
    return found.where(F.col("lang") != language.UNDETERMINED)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines that recur across documents out of their texts."""
    cleaned = line_templates.without_recurring_lines(docs)
    chars = F.when(F.col("dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", chars.cast("long")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every class of near duplicates."""
    classes = near_duplicates.near_duplicate_classes(docs, F.col("text"))
    first = (
        classes.where("text_key is not null")
        .groupBy("class_id")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("kept"))
        .select("kept.*")
        .toDF("__id", "__key")
    )
    keyed = docs.withColumn("__text", F.unhex(F.md5("text")))
    kept = keyed.join(first, (F.col("__text") == F.col("__key")) & F.col("doc_id").eqNullSafe(F.col("__id")), "left_semi")
    return kept.dropDuplicates(["doc_id", "__text"]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("__key"))
    leaks = contamination.contaminated(texts, F.col("text"), load(spark, sf_dir, "benchmark"))
    found = leaks.select("__key").distinct()
    return docs.withColumn("__key", F.xxhash64("text")).join(found, "__key", "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, packed as 32-bit integers."""
    path = token_files.tokenizer_path("word_bpe_49k.json")
    encoded = docs.select("doc_id", bpe.encoded(F.col("text"), path, *TOKENIZER_SIZES).alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("lines", own_lines),
    ("near_duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns what the last one made."""
    folder = run_folder(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
