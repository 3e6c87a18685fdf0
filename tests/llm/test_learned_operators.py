"""Learned operators against held-out rows, and the pipeline on a small folder."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chargelake.llm import queries
from chargelake.llm.quality import learn_quality, quality_score
from chargelake.llm.toxicity import learn_toxicity, toxicity_score


def test_quality_of_held_out_documents(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    told = queries.document_quality(spark, sf_small).join(labels, "doc_id").where("held_out").toPandas()
    assert (told["predicted"] == told["quality"]).mean() > 0.93
    assert told["score"].between(0, 1).all()


def test_quality_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, "a a a")], "doc_id int, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id int, quality int")
    model = learn_quality(docs, labels)
    assert model is None
    assert [r[0] for r in docs.select(quality_score(F.col("text"), model)).collect()] == [0.5, 0.5]


def test_toxicity_of_made_up_texts(spark):
    # Invented words; texts that hold "grblx", or "vo" before "ka", are labelled toxic.
    draw, rows = random.Random(8), []
    for i in range(1200):
        words = draw.choices(["lo", "mi", "ne", "ka", "tu", "sa", "vo"], k=draw.randint(3, 60))
        while "vo ka" in (text := " ".join(words)):
            words = text.replace("vo ka", "vo").split()
        toxic = int(i % 4 == 0)
        if toxic:
            words[1:1] = ["Grblx!"] if i % 8 else ["vo", "ka", "vo", "ka"]
        rows.append((i, " ".join(words), toxic, 0.5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    model = learn_toxicity(docs.select("doc_id", "text", "score"), docs.select("doc_id", "toxic").where("doc_id < 900"))
    assert len(model.weights) < 200
    told = docs.where("doc_id >= 900").select("toxic", "text", toxicity_score(F.col("text"), model).alias("told")).toPandas()
    plain = told["text"].str.contains("Grblx")
    assert (told["told"][plain] >= 0.7).mean() > 0.95 and (told["told"][told["toxic"] == 0] < 0.7).mean() > 0.97
    assert model.scores(["", " .,"]).max() < 0.5


def test_toxic_documents_held_out(spark, sf_medium):
    labels = spark.read.parquet(f"{sf_medium}/labels.parquet")
    told = queries.document_toxicity(spark, sf_medium).join(labels, "doc_id").where("held_out").toPandas()
    toxic = told["toxic"] == 1
    assert told["predicted"][toxic].mean() > 0.65 and told["predicted"][~toxic].mean() < 0.01
    ranks = told["score"].rank()
    assert (ranks[toxic].mean() - (toxic.sum() + 1) / 2) / (~toxic).sum() > 0.95


def test_toxicity_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, "a a a"), (2, "b")], "doc_id int, text string")
    for rows in ([(1, 1), (2, None), (None, 0)], [(1, 1), (1, 0), (2, 1)], []):
        model = learn_toxicity(docs, spark.createDataFrame(rows, "doc_id int, toxic int"))
        assert model is None
    assert [r[0] for r in docs.select(toxicity_score(F.col("text"), model)).collect()] == [0.5] * 3
    model = learn_toxicity(docs, spark.createDataFrame([(1, 0), (2, 1)], "doc_id int, toxic int"))
    assert docs.limit(0).select(toxicity_score(F.col("text"), model)).count() == 0


@pytest.fixture(scope="module")
def stages(spark, sf_small):
    docs, kept = spark.read.parquet(f"{sf_small}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_small).cache()
        kept[name] = docs
    return kept


def test_pipeline_keeps_columns_and_good_documents(spark, sf_small, stages):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    assert all(df.columns == documents.columns for name, df in stages.items() if name != "packing")
    sizes = [documents.count(), *(df.select("doc_id").distinct().count() for df in stages.values())]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.7 * sizes[0]
    last = stages["packing"].select("doc_id").distinct()
    assert last.count() == stages["benchmark passages"].count()


def test_pipeline_takes_repeated_and_null_rows(spark, sf_small):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(1, "one two three", None, None, None)] * 2 + [(2, None, None, None, None), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, sf_small)
    assert docs.where("doc_id = 1").count() == 1


def test_tokenizer_files_come_from_the_environment():
    assert os.path.isfile(queries.tokenizer_file("word_bpe_49k.json"))
