"""From raw documents to packed training sequences, in stages.

``STAGES`` names the stages in order. Each is a function of (spark, docs,
folder) that works on all its predecessor kept; ``folder`` holds the labels and
the benchmark. All but the last return the columns of documents. Null texts
count as empty, and other columns pass through as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.llm.decontamination import benchmark_leaks
from chargelake.llm.exact_dedup import exact_duplicates
from chargelake.llm.near_duplicates import near_duplicates
from chargelake.llm.packing import pack_documents
from chargelake.llm.quality import learn_quality, quality_score
from chargelake.llm.queries import tokenizer_file
from chargelake.llm.text import stored
from chargelake.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = learn_quality(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts the one with the smallest id; of repeated rows one."""
    if docs.groupBy("doc_id").count().where("count > 1").take(1):
        docs = docs.dropDuplicates()
    return docs.join(exact_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")


def one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of near duplicates the document with the smallest id."""
    return docs.join(near_duplicates(docs).where("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; items of under 16 characters, such as "yes", don't count."""
    leaks = benchmark_leaks(docs, read_table(spark, folder, "benchmark")).where("item_chars >= 16")
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of the documents' pieces in sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", one_of_equal),
    ("near duplicates", one_of_similar),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the folder's documents; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
