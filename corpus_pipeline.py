"""Turn raw documents into token ids for training: five stages, each written before the next one reads it."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import decontamination, language_id, sentencepiece_codec, simhash, substring_dedup
from shopstream.llm.arrow import column
from shopstream.llm.queries import piece_model
from shopstream.session import new_work_dir
from shopstream.sources.topics import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_all_columns(stage: Stage) -> Stage:
    """Set columns other than ``COLUMNS`` aside while ``stage`` runs, so that none of its own can replace them."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, sf_dir)
        held = docs.select(*COLUMNS, F.struct(*map(column, others)).alias("__others"))
        return stage(spark, held, sf_dir).select(*[F.col("__others")[c].alias(c) if c in others else c for c in docs.columns])

    return run


@with_all_columns
def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are far from every language the labelled documents are in."""
    model = language_id.train(docs, F.lit(True))
    found = language_id.identify(docs, model, keep=docs.columns)
    return found.where("not rejected").select(docs.columns)


@with_all_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group whose fingerprints differ in at most two bits."""
    return simhash.keep_one_per_group(docs)


@with_all_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 or more words that occur more than once."""
    cut = substring_dedup.remove_repeats(docs)
    return cut.withColumns({"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}).select(docs.columns)


@with_all_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    found = decontamination.find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"), keep=docs.columns)
    return found.where(F.size("benchmark_items") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    return sentencepiece_codec.encode_and_decode(docs, piece_model())


STAGES = [
    ("language_identification", drop_unknown_languages),
    ("near_deduplication", drop_near_duplicates),
    ("substring_deduplication", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("token_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
