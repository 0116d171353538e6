"""From raw documents to token ids: the stages of corpus preparation in order.

Each stage takes ``(spark, docs, data_dir)``. All but the last return the columns of the
``documents`` table, with what the stage rejects gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adreach.llm.decontaminate import drop_contaminated
from adreach.llm.encoding import encoded_documents, tokenizer_file
from adreach.llm.line_dedup import dedupe_lines
from adreach.llm.ngram_join import keep_one_of_each
from adreach.llm.quality_rules import keep_good_documents
from adreach.session import work_path
from adreach.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that others share."""
    return dedupe_lines(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return keep_one_of_each(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't hold benchmark passages."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encoded_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_text),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored and read again."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"corpus/{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
