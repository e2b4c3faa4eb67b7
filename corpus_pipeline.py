"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and returns a table; all but the last return documents with their columns as they
came. ``run`` writes every stage's result to the shared checkpoint folder and reads it back as the next one's input, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.llm import decontaminate, line_quality, packing, simhash, text_outliers
from civicspark.llm.text import read_corpus
from civicspark.llm.tokens import vocabulary_path
from civicspark.session import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the line-level classifier predicts to be bad."""
    return line_quality.drop_bad(docs, read_corpus(spark, root, "labels"))


def keep_ordinary(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the plain limits or lie far from others of their language and source."""
    return text_outliers.drop_outliers(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_corpus(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary_path("byte_bpe_50k.json"), capacity=2048, end_id=0)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_ordinary),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, scratch = read_corpus(spark, root, "documents"), Scratch(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, root))
    return docs
