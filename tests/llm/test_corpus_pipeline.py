"""The whole pipeline on a small table whose extra columns are named like those of its stages. All texts are made up."""

import hashlib

import pytest

import corpus_pipeline
from shopstream.llm.decontamination import find_benchmark_items
from shopstream.llm.language_id import identify, train

WORDS = {"en": "the cat and dog walk over a green hill with their old friends while rain falls on every house in town",
         "de": "der hund und die katze gehen mit ihren alten freunden auf einen berg wenn regen auf jedes haus fällt"}
EXTRA = {"score": "kept", "rejected": True, "n_words": -1, "kept_text": "x", "benchmark_items": "none", "fingerprint": 7, "Lang_Pred": "y"}


def sentence(lang, seed, n=60):
    words = WORDS[lang].split()
    return " ".join([words[int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), 16) % len(words)] for i in range(n)])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    item = sentence("en", "item", 30)
    texts = [(sentence(lang, i), lang) for i in range(40) for lang in ("en", "de")]
    texts += [(texts[0][0], "en"), (f"{sentence('en', 'before')} {item} {sentence('en', 'after')}", "en"), (None, None), ("123 ½", None)]
    rows = [(i, t, lang, "s", len(t or ""), *EXTRA.values()) for i, (t, lang) in enumerate(texts)]
    kinds = "score string, rejected boolean, n_words int, kept_text string, benchmark_items string, fingerprint int, Lang_Pred string"
    spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string, n_chars bigint, {kinds}").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, "the cat")], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_drop_what_they_should_and_leave_other_columns_alone(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, tables)
        assert found.columns == docs.columns, name
        docs = found.checkpoint()
        assert all(r[c] == v for r in docs.collect() for c, v in EXTRA.items()), name
    kept = {r["doc_id"] for r in docs.collect()}
    assert kept == set(range(80)) or kept == set(range(1, 81))  # one of the two copies, no leak, nothing without a language


def test_run_returns_tokens_of_every_document_that_is_left(spark, tables):
    assert corpus_pipeline.run(spark, tables).count() == 80


def test_texts_without_letters_have_no_language(spark):
    texts = [(i, t, "en") for i, t in enumerate(["some words here", "more words there", "½ ² ① Ⅷ 12 _", "", None])]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify(docs, train(docs, docs["doc_id"] < 2), keep=["doc_id"]).collect()}
    assert found == {0: "en", 1: "en", 2: "und", 3: "und", 4: "und"}


def test_very_short_items_are_no_leaks(spark):
    docs = spark.createDataFrame([(1, "A letter. Thank you very much for it."), (2, "so what is the capital of France it is Paris")],
                                 "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "thank you"), (2, "What is the capital of France? Paris")], "item_id bigint, text string")
    found = {r["doc_id"]: r["benchmark_items"] for r in find_benchmark_items(docs, items).collect()}
    assert found == {1: [], 2: [2]}
