"""Jobs over the corpus tables ``documents``, ``pages``, ``benchmark`` and ``embeddings``.

Each takes a session and the folder of the tables, applies one operator to a whole table and
returns its results, with checksums in place of texts and ids where rows would be long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marquee.llm import bpe, contamination, language, line_templates, main_text, near_duplicates, neighbour_graph, sharding, token_files, vector_search
from marquee.session import run_folder
from marquee.sources.tables import load

SHARDS = 24


def is_held_out() -> Column:
    """About a fifth of the documents, by their id; those without an id too."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document in one of 24 shards of nearly equal bytes; equal texts lie together."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    documents = load(spark, source_dir, "documents").select("doc_id", "text", size.alias("size"))
    sharded = sharding.range_shards(documents, F.xxhash64("text"), F.col("size"), SHARDS)
    return sharded.select(
        "doc_id",
        "size",
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all documents as compressed token-id files and tells from them where each one lies."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(load(spark, source_dir, "documents"), path, token_files.tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by a model that a fifth of them, held out, never took part in."""
    documents = load(spark, source_dir, "documents")
    model = language.learn(documents.where(~is_held_out()))
    return documents.select(
        "doc_id", is_held_out().alias("held_out"), language.predicted_language(model, F.col("text"), documents).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def documents_without_recurring_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents, and how many it lost."""
    documents = load(spark, source_dir, "documents").select("doc_id", "text")
    return line_templates.without_recurring_lines(documents)


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = load(spark, source_dir, "pages")
    extracted = pages.select("page_id", "url", main_text.extracted_text(F.col("html")).alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and edits."""
    documents = load(spark, source_dir, "documents").select("doc_id", "text")
    found = contamination.contaminated(documents, F.col("text"), load(spark, source_dir, "benchmark"))
    return found.drop("text")


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of equal and near-duplicate texts that each document belongs to."""
    documents = load(spark, source_dir, "documents")
    return near_duplicates.near_duplicate_classes(documents, F.col("text")).select("doc_id", "class_id")


def document_word_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checksums of the token ids of every document and of the text they decode to."""
    path = token_files.tokenizer_path("word_bpe_49k.json")
    encoded = load(spark, source_dir, "documents").select("doc_id", bpe.encoded(F.col("text"), path).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decoded(F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 other vectors with the highest inner product for every fiftieth vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = load(spark, source_dir, "embeddings").where(finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return vector_search.top_inner_products(vectors.select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0)


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """About the 20 other vectors with the largest inner product for every twentieth vector."""
    vectors = load(spark, source_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbour_graph.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
