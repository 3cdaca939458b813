"""Turn raw documents into packed training sequences, one operator after another.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written before the next
one reads it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm import byte_bpe, line_dedup, ngram_join, packing, substring_dedup, toxicity
from cohortwise.llm.tables import WorkTables, step_settings

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of ``documents``, with the length of the text as it is now."""
    length: Column = F.length("text").cast("long").alias("n_chars")
    return docs.select(*[length if c == "n_chars" else F.col(c) for c in COLUMNS])


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    with step_settings(spark):
        model = toxicity.learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, model).where("score < 0.5").select(*COLUMNS)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that many sources carry."""
    return _documents(line_dedup.remove_spread_lines(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.keep_one_of_similar(docs, size=5, percent=80).select(*COLUMNS)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that a document with a smaller id holds."""
    return _documents(substring_dedup.remove_repeated_passages(docs, window=50))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and pack what is left into sequences of 1024 tokens, ids included."""
    return packing.pack_documents(docs, byte_bpe.vocabulary_path(None, "byte_bpe_50k.json"), capacity=1024, end_id=2, with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", reject_toxic),
    ("line dedup", remove_boilerplate),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``tables_dir``."""
    work = WorkTables(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, tables_dir), f"stage-{number}")
        if number:
            work.drop(f"stage-{number - 1}")
    return docs
