"""The corpus pipeline: from raw documents to token ids, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the folder of the
input tables.  Its result is written as Parquet and read again, so that a stage can be looked at
or repeated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.llm.byte_pairs import encode_and_decode
from docflat.llm.line_alignment import remove_common_lines
from docflat.llm.near_duplicates import keep_one_per_class
from docflat.llm.quality_rules import keep_good_documents
from docflat.llm.source_mixing import mix_sources
from docflat.session import read_table, work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete line blocks of earlier documents, and documents of which nothing is left."""
    cut = remove_common_lines(docs)
    return (cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_lines")))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_per_class(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source meets its share of words."""
    return mix_sources(docs)


def byte_pair_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its very text."""
    decoded = encode_and_decode(docs)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return decoded.select("doc_id", "lang", "source", "token_ids",
                          F.expr("cast(length(token_ids) div 4 as long)").alias("n_tokens"),
                          (F.col("decoded") == text).alias("round_trip"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("byte pair ids", byte_pair_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
