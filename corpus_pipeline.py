"""From raw documents to packed training sequences, in stages that each write a table.

A stage takes the session, the documents its predecessor kept and the folder of tables, and
returns the documents it keeps, with their columns; the last returns pieces of sequences.  Null
and empty texts, null ids and sources and repeated rows pass through like others, an empty table
gives an empty one, and columns named like those that stages compute keep their values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm import near_duplicates, quality_classifier, sequence_packing, source_mixing, texts
from haulcast.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on all labels, finds more likely good than not."""
    texts.prepare(spark)
    model = quality_classifier.learn(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_classifier.keep_good(docs, model)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies; of rows that repeat id and text, one."""
    texts.prepare(spark)
    found = near_duplicates.near_duplicates(docs).checkpoint()
    rest = near_duplicates.only(docs, found.where("not kept").select("doc_id").distinct(), "left_anti")
    repeated = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    again = near_duplicates.only(rest, repeated).dropDuplicates(["doc_id", "text"])
    return near_duplicates.only(rest, repeated, "left_anti").select(docs.columns).union(again.select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more, in random order."""
    texts.prepare(spark)
    return source_mixing.mix(docs, number="_copy").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, cut into sequences of equal length."""
    texts.prepare(spark)
    return sequence_packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality", keep_good), ("near duplicates", keep_distinct), ("source mix", mix_sources), ("packing", pack_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's table is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        stage(spark, docs, folder).write.parquet(path := work_dir(spark, "corpus"))
        docs = spark.read.parquet(path)
    return docs
