"""The text operators applied to the corpus tables of a data folder.

Every job takes (spark, root) and returns one row per document, or per finding. ``tokenizers`` names the folder of the
tokenizer files; it defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm import decontaminate, kneser_ney, licenses, line_quality, line_runs, packing, phrases, records, sharding, simhash, text_outliers
from civicspark.llm.text import read_corpus
from civicspark.llm.tokens import vocabulary_path


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, by fingerprints of three-word shingles at most two bits apart."""
    found = simhash.near_duplicates(read_corpus(spark, root, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return line_quality.score_documents(read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels"))


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document and whether its language and source would keep it."""
    return text_outliers.judge_documents(read_corpus(spark, root, "documents")).drop("lang", "source")


def run_packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every document's pieces in training sequences of 2048 tokens."""
    return packing.pack_documents(read_corpus(spark, root, "documents"), vocabulary_path("byte_bpe_50k.json", tokenizers), capacity=2048, end_id=0)


def run_language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a bigram model of the corpus."""
    return kneser_ney.score_documents(read_corpus(spark, root, "documents"))


def run_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document among 24, and the shard it would have among 25."""
    tree = sharding.even_tree(24)
    placed = sharding.place_documents(read_corpus(spark, root, "documents"), tree, sharding.with_new_region(tree, 24))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def run_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.benchmark_passages(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))


def run_license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in documents."""
    return licenses.license_notices(read_corpus(spark, root, "documents"))


def run_token_records(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and checksums of every document, read back from record files."""
    return records.encode_to_records(read_corpus(spark, root, "documents"), vocabulary_path("word_bpe_49k.json", tokenizers), end_id=2)


def run_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document before and after dropping those that recur across documents."""
    cleaned = line_runs.drop_repeated_lines(read_corpus(spark, root, "documents"), min_chars=40, min_documents=5)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Word pairs and triples of every language that occur together more often than their parts suggest."""
    return phrases.collocations(read_corpus(spark, root, "documents"), least=10, top=2000)
