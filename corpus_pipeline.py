"""From raw documents to packed training sequences.

Each stage takes the Spark session, the documents that the stage before it left, and the
folder with the other tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import mixture, near_duplicates, packing, quality_classifier, repeated_passages
from strata.session import new_run_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents unlike those that people labelled as good."""
    return quality_classifier.resample(docs, quality_classifier.clean_labels(spark, folder)).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, which share 80% of their shingles or more."""
    return near_duplicates.one_of_each(docs, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of over 50 words, or of 400 bytes or more, that an earlier document, or the same one, already has."""
    left = repeated_passages.without_passages(docs, words=51, length=400)
    return left.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their shares; one taken for the most part is taken whole."""
    quotas = mixture.by_turns(mixture.WEIGHTS, mixture.PERCENT, mixture.MOST)
    mix = mixture.mix_sources(docs, F.array("source"), mixture.word_count("text"), quotas, mixture.MOST)
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return mix.where("size > 0").select(*docs.columns, F.explode(F.array_repeat(F.lit(0), times)).alias("_time")).drop("_time")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of the documents into training sequences."""
    return packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to what the one before it has written."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = new_run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
