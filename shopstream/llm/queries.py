"""Corpus preparation jobs over the tables of a folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import (decontamination, html_extraction, language_id, quality_classifier, quality_rules,
                            sentencepiece_codec, simhash, substring_dedup, token_counts, url_filter)
from shopstream.llm.holdout import held_out
from shopstream.sources.topics import read_table

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def piece_model() -> str:
    """The SentencePiece vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest id of its group of near copies."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of SentencePiece ids of each document, with digests of the ids and of their decoded text."""
    return sentencepiece_codec.encode_and_decode(read_table(spark, tables_dir, "documents"), piece_model(),
                                                 keep=["doc_id"], digests_only=True)


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of greedy longest-match word pieces of each document, for budgeting training tokens."""
    pieces = list(sentencepiece_codec.read_pieces(piece_model())["pieces"])
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), pieces,
                                     start=sentencepiece_codec.BLANK, keep=["doc_id"])


def screen_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    return quality_rules.apply_rules(read_table(spark, tables_dir, "documents"), keep=["doc_id"])


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, learnt from the labels outside the held-out fold."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = quality_classifier.train(docs, labels.where(~held_out("doc_id")), "quality")
    return quality_classifier.score(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, learnt from the labelled texts outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.train(docs, ~held_out("doc_id"))
    return language_id.identify(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected")


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each crawled page and its length."""
    pages = html_extraction.extract_main_text(read_table(spark, tables_dir, "pages"), keep=["page_id", "url"])
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items contained in each document, and whether there are any."""
    found = decontamination.find_benchmark_items(read_table(spark, tables_dir, "documents"),
                                                 read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", (F.size("benchmark_items") > 0).alias("contaminated"), "benchmark_items")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that passages of 35 words repeated elsewhere cover, and a digest of the rest."""
    return substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents"), keep=["doc_id"], digests_only=True)


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL rules allow each crawled page, and the rule that decides."""
    return url_filter.apply_url_rules(read_table(spark, tables_dir, "pages"),
                                      spark.createDataFrame(URL_RULES, "rule string, verdict string"), keep=["page_id"])
