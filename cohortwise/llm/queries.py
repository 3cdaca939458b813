"""Each operator applied to a folder of tables, with its results as ids, counts and digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm import byte_bpe, exact_search, html_text, importance, line_dedup, ngram_join, packing, source_audit, substring_dedup, toxicity, vector_dedup, vector_search, warc


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), byte_bpe.vocabulary_path(None, "byte_bpe_50k.json"), capacity=1024, end_id=2)


def without_boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more sources carry."""
    return line_dedup.remove_spread_lines(_table(spark, tables_dir, "documents"))


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with equal label and a cosine of 0.98 or more."""
    return vector_dedup.link_near_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.98)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.nearest_by_inner_product(vectors, F.col("vec_id") % 20 == 0, k=20)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity.learn(docs, _table(spark, tables_dir, "labels")))
    return scored.select("doc_id", toxicity.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web-archive records of all pages, each distinct payload stored once."""
    return warc.archived_pages(_table(spark, tables_dir, "pages"), min_payload_bytes=0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page."""
    found = html_text.extract_main_text(_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "path")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    linked = ngram_join.link_similar_documents(_table(spark, tables_dir, "documents"), size=5, percent=80)
    return linked.select("doc_id", "n_shingles", "component_id")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-word runs of documents with a smaller id."""
    cut = substring_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"), window=50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, ids and round trip of every document as checksums."""
    vocabulary = byte_bpe.vocabulary_path(None, "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary)
    decoded = byte_bpe.decode_ids(encoded, vocabulary)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings of largest whole-number inner product with every fiftieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return exact_search.largest_inner_products(vectors, F.col("vec_id") % 50 == 0, k=5, scale=256)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's word use is from its language's other sources, and by which terms."""
    return source_audit.audit_sources(_table(spark, tables_dir, "documents"), min_docs=3, top_terms=200)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of all documents by likeness to the benchmark's texts, and the five in a hundred drawn."""
    docs, target = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    found = importance.resample_towards(docs, target, percent=5, longest=3, buckets=10_000, min_words=20)
    return found.select("doc_id", "n_features", "weight", "score", "rank")
