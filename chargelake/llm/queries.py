"""Corpus operators applied to the tables of a folder: functions of (spark, folder).

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url). Tokenizer
files are taken from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.llm.decontamination import benchmark_leaks
from chargelake.llm.exact_dedup import exact_duplicates, text_digest
from chargelake.llm.fill_in_middle import fill_in_middle, restored
from chargelake.llm.near_duplicates import near_duplicates
from chargelake.llm.packing import pack_documents
from chargelake.llm.personal_data import learn_entities, personal_data
from chargelake.llm.quality import learn_quality, quality_score
from chargelake.llm.substring_dedup import unique_passages
from chargelake.llm.tokens import token_counts
from chargelake.llm.toxicity import learn_toxicity, toxicity_score
from chargelake.llm.url_rules import Rule, judge_urls
from chargelake.session import fresh_folder
from chargelake.sources.tables import read_table

URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it stands."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one of its equal texts that stays, and the text's digest."""
    documents = read_table(spark, folder, "documents")
    digested = documents.select("doc_id", "text", text_digest(F.col("text")).alias("text_sha256"))
    return exact_duplicates(digested, carry=("text_sha256",))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds 4,096 tokens."""
    documents = read_table(spark, folder, "documents")
    counts = token_counts(documents, tokenizer_file("piece_bpe_32k.model"), fresh_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def documents_without_copied_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, those in passages of an earlier one, and the digest of the rest."""
    kept = unique_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    documents = read_table(spark, folder, "documents")
    return personal_data(documents, learn_entities(documents))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two of three folds."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold("doc_id", 3) == 1
    model = learn_quality(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of two of three folds."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold("doc_id", 3) == 1
    model = learn_toxicity(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def documents_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle: form, lengths, and digests of the result and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
