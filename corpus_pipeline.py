"""From raw documents to packed training sequences, one stage after another.

Each stage takes what the one before kept. All but the last return the columns
of ``documents``; the last returns the packed pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm.host_rules import keep_good_documents
from gradeflow.llm.language_models import keep_known_languages, learn_languages
from gradeflow.llm.packing import pack_documents
from gradeflow.llm.repeated_text import shorten_documents
from gradeflow.llm.simhash import keep_one_per_group
from gradeflow.llm.storage import stored
from gradeflow.llm.token_ids import tokenizer_file
from gradeflow.session import table_path


def drop_bad_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and whose source mostly passes them."""
    return keep_good_documents(docs, host="source")


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the labelled languages."""
    return keep_known_languages(docs, learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: three-word shingles, at most two differing bits."""
    return keep_one_per_group(docs, words=3, distance=2)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without strings of 100 bytes that stand in an earlier one."""
    # Without the old length, which nothing reads, all steps share one shuffle of the texts.
    shorter = shorten_documents(docs.drop("n_chars"))
    return shorter.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents' token ids in sequences of 2048."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, size=2048)


STAGES = [
    ("quality_rules", drop_bad_quality),
    ("language_id", drop_unknown_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder, each stage's result written before the next."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
