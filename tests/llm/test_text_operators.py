"""Corpus operators against brute-force versions, exact round trips and hand-made cases.

All texts here are made up for the tests.
"""

import hashlib
import itertools
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopstream.llm import (decontamination, html_extraction, language_id, quality_classifier, quality_rules, quote_linking,
                            sentencepiece_codec, simhash, substring_dedup, token_counts)
from shopstream.llm.holdout import held_out, sampled
from shopstream.llm.queries import piece_model

ODD = [None, "", " ", "\n\n", "one", "one one one one", "x" * 5000, "é 漢字 🙂 ▁ \t\tend", " lead  and   trail ", "a\x00b"]
SCHEMA = "doc_id bigint, text string, score string"


def words(rng, n, pool=400):
    return " ".join(f"w{rng.randrange(pool)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, copies, shared passages, a repeated row and a null id, with a column that operators add too."""
    rng = random.Random(1)
    shared = words(rng, 60)
    texts = ODD + [words(rng, 120) for _ in range(20)] + [f"{words(rng, 30)} {shared}\n{words(rng, 20)}" for _ in range(5)]
    texts += texts[12:15] + [texts[15] + " more"] + [" ".join(["again and"] * 60)]
    rows = [(i, t, "old") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[11], (None, texts[20], "old")], SCHEMA).repartition(3).cache()


def test_sentencepiece_equals_the_library(spark, docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    rng = random.Random(2)
    encoder = sentencepiece_codec.PieceEncoder(**sentencepiece_codec.read_pieces(piece_model()))
    made = ["".join(rng.choice(" abcdeth\nàé漢🙂.,!  ▁12") for _ in range(rng.randint(1, 40))) for _ in range(2000)]
    for text in made + [" " * n + "the" for n in range(40)]:
        ids = library.encode(text)
        assert encoder.encode_and_decode(text) == (len(ids), ",".join(map(str, ids)), library.decode(ids))
    for row in sentencepiece_codec.encode_and_decode(docs, piece_model(), keep=["text"]).collect():
        assert row["ids"] == library.encode(row["text"] or "") and row["decoded"] == library.decode(row["ids"])


def test_token_counts_equal_greedy_matching(docs):
    pieces = ["^", "^w", "^w1", "w", "1", "2", "12", "123", "3", "34", "4", "5", "6", "7", "8", "9", "0", "^on", "e", "one"]

    def greedy(word):
        rest, n = "^" + word, 0
        while rest:
            piece = max((p for p in pieces if rest.startswith(p)), key=len, default=None)
            if piece is None:
                return 1
            rest, n = rest[len(piece):], n + 1
        return n

    for row in token_counts.token_counts(docs, pieces, "^", keep=["text"]).collect():
        assert row["n_tokens"] == sum(map(greedy, (row["text"] or "").split()))


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), k)) for c in centres for k in (0, 1, 2, 2, 3, 4, 5)}
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    parent = {s: s for s in signed}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(signed, 2):
        if (signed[a] ^ signed[b]).bit_count() <= 2 and find(a) != find(b):
            parent[max(find(a), find(b))] = min(find(a), find(b))
    want = {s: find(s) for s in signed if sum(find(t) == find(s) for t in signed) > 1}
    got = simhash.fingerprint_groups(spark.createDataFrame([(s,) for s in signed], "fingerprint bigint")).collect()
    assert {r["fingerprint"]: r["group"] for r in got} == want


def test_one_document_of_each_group_stays(docs):
    groups = simhash.near_duplicate_groups(docs).collect()
    kept = simhash.keep_one_per_group(docs)
    assert len(groups) == docs.count() and kept.columns == docs.columns
    assert kept.count() == len({r["group"] for r in groups}) < docs.count()


def test_repeated_passages_equal_all_windows(docs):
    rows = docs.collect()
    split = [(r["text"] or "").encode().split() for r in rows]
    for length in (12, 35):
        seen = Counter(tuple(w[i:i + length]) for w in split for i in range(len(w) - length + 1))
        want = Counter()
        for row, w in zip(rows, split):
            cut = {j for i in range(len(w) - length + 1) if seen[tuple(w[i:i + length])] > 1 for j in range(i, i + length)}
            left = b" ".join(x for j, x in enumerate(w) if j not in cut)
            want[row["doc_id"], len(w), len(cut), hashlib.sha256(left).hexdigest()] += 1
        got = substring_dedup.remove_repeats(docs, keep=["doc_id"], length=length, digests_only=True).collect()
        assert Counter(map(tuple, got)) == want


def test_cutting_keeps_the_other_white_space(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(1, f"first\nline  {passage}\nlast"), (2, f"{passage} other")]
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["kept_text"] for r in got} == {1: "first\nline  last", 2: "other"}


def test_quality_rules(spark, docs):
    for row in quality_rules.apply_rules(docs.withColumnRenamed("score", "kept"), keep=["doc_id", "text", "kept"]).collect():
        w = [x for x in (row["text"] or "").encode().split()]
        seen = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        repeated = {j for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (row["n_words"], row["n_repeat_words"]) == (len(w), len(repeated))
        assert row["base_failed"] == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    prose = "It was the end of a long day and " + "the " + " ".join(f"river{c} of stones" for c in "abcdefghijklmnopqrst")
    noisy = " ".join(f"{w}***" for w in prose.split())
    got = quality_rules.apply_rules(spark.createDataFrame([(1, prose), (2, noisy)], "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["kept"] for r in got} == {1: True, 2: False}


def test_leaked_items_are_found_by_the_index_and_no_others(spark, docs):
    rng = random.Random(4)
    items = [(i, words(rng, rng.randint(1, 12), 40), words(rng, rng.randint(0, 12), 40)) for i in range(150)]
    index = decontamination.ItemIndex(items, 0.3, 0.7)
    for _ in range(100):
        text = (words(rng, 30, 40) + " " + " ".join(rng.choice(items)[1:])).split()
        terms = {t for n in (1, 2, 3) for t in zip(*[text[i:] for i in range(n)]) if t in index.items}
        score = Counter()
        for t in terms:
            for item, weight in zip(index.items[t], index.weights[t]):
                score[item] += weight
        assert index.search(terms) == sorted(i for i, s in score.items() if s >= 0.3 - 1e-9)
    benchmark = [(1, "what is the tallest tree in the old garden? it is the grey elm by the well"), (2, None), (3, "")]
    rows = [(1, "before, " + benchmark[0][1].upper() + " after"), (2, "what is the tallest tree in the old garden?"), (3, None)]
    for size in (1, 100):  # the result does not depend on how the items are divided
        got = decontamination.find_benchmark_items(
            spark.createDataFrame(rows, "doc_id bigint, text string"),
            spark.createDataFrame(benchmark, "item_id bigint, text string"), items_per_block=size).collect()
        assert {r["doc_id"]: r["benchmark_items"] for r in got} == {1: [1], 2: [], 3: []}


def test_items_with_shared_wording_match_alike_in_any_block(spark):
    rng = random.Random(7)
    instruction = words(rng, 35, 10_000)
    items = [(i, f"{instruction} {words(rng, 5, 10_000)}") for i in range(41)] + [(41, words(rng, 60, 10_000)), (42, "")]
    rows = [(1, f"before {instruction} after"), (2, f"before {items[40][1]} after"), (3, f"{items[41][1]} {items[3][1]}")]
    for size in (20, 100):
        got = decontamination.find_benchmark_items(
            spark.createDataFrame(rows, "doc_id bigint, text string"),
            spark.createDataFrame(items, "item_id bigint, text string").coalesce(1), items_per_block=size).collect()
        assert {r["doc_id"]: r["benchmark_items"] for r in got} == {1: [], 2: [40], 3: [3, 41]}


def test_batches_without_any_match_or_text(spark):
    rows = spark.createDataFrame([(i, None if i < 600 else f"text {i}") for i in range(1300)], "doc_id bigint, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, "text 1200")], "item_id bigint, text string")
    found = decontamination.find_benchmark_items(rows, benchmark, least_words=1).where(F.size("benchmark_items") > 0).collect()
    assert [r["doc_id"] for r in found] == [1200]
    assert substring_dedup.remove_repeats(rows).where("kept_text is null").count() == 600


def test_minimum_cut_is_minimal():
    rng = random.Random(5)
    for _ in range(200):
        n = rng.randint(1, 7)
        a, b = [[rng.random() * 3 for _ in range(n)] for _ in range(2)]
        edges = [(rng.randrange(n), rng.randrange(n), rng.random() * 2) for _ in range(rng.randint(0, 10))]

        def cost(labels):
            return (sum(a[i] if x else b[i] for i, x in enumerate(labels))
                    + sum(w for i, j, w in edges if labels[i] != labels[j]))

        assert cost(html_extraction.minimum_cut(a, b, edges)) == pytest.approx(
            min(map(cost, itertools.product([False, True], repeat=n))))


def test_page_text(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
        <div class="cookie-notice">We store cookies to make this site better.</div>
        <article><header><h1>A &amp; B</h1></header><p>First   <b>words</b>.<p>Second.<div class="ad">Buy this now.</div>
        <form>Your mail <input></form></article><section id="comments"><p>I liked this text a lot, thank you.</p></section>
        <script>var a = "<p>no</p>";</script><footer>&copy; 2026</footer></body></html><a hre"""
    rows = [(1, page), (2, None), (3, ""), (4, "<nav><a>only a menu</a></nav>")]
    got = html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id bigint, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {1: "A & B\nFirst words.\nSecond.", 2: "", 3: "", 4: ""}


def test_text_and_links_outweigh_labels():
    long = " ".join(f"The river ran past house number {i} and on to the sea." for i in range(6))
    prose = f"<h1>The river</h1><p>{long}</p><p>It was cold.</p><p>{long}</p>"
    text = f"The river\n{long}\nIt was cold.\n{long}"
    menu = "<nav><a href=/>Home</a></nav>"
    links = "<ul>" + "".join(f"<li><a href=/{i}>Other story {i}</a></li>" for i in range(8)) + "</ul>"
    for page in (f'<div class="content has-sidebar">{prose}</div>', f'<div class="elementor-widget-theme-post-content">{prose}</div>',
                 f'<div class="has-sidebar"><article>{prose}</article></div>', f'<div class="has-sidebar">{prose}</div>',
                 f"<article>{prose}{links}</article>", f"<main>{links}{prose}</main>",
                 f'<article>{prose}<div class="ad">Buy this now.</div></article><div class="comments"><article class="comment">'
                 "<p>I liked this text a lot.</p></article></div>"):
        assert html_extraction.main_text(f"<body>{menu}{page}<footer>All rights reserved.</footer></body>") == text


@pytest.mark.parametrize("part", [
    "<aside>{}</aside>", "<footer>{}</footer>", "<form>{}</form>", "<div class='cookie-notice'>{}</div>", "<div class='advert'>{}</div>",
    "<section id='comments'><article class='comment'>{}</article></section>", "<div class=sidebar><div><p>{}</div></div>"])
def test_marked_parts_stay_out_whatever_their_length(part):
    # Made-up page.
    article = "The first paragraph of the article says what has happened.\nThe second one explains why it matters to readers."
    prose = " ".join(["A long and well written sentence that could stand in any article."] * 30)
    body = "".join(f"<p>{t}</p>" for t in article.split("\n"))
    for page in (f"<article>{body}</article>{part.format(prose)}", f"<article>{body}{part.format(prose)}</article>",
                 f"{part.format(prose)}<main>{body}</main>"):
        assert html_extraction.main_text(f"<body>{page}</body>") == article


def test_formulas_links_and_unclosed_elements_keep_the_article():
    # Made-up page.
    page = ("<body><article><p>The area of a circle is <math><mi>π</mi><msup><mi>r</mi><mn>2</mn></msup></math> for every radius.</p>"
            "<button>Play<p>More words follow after the button that nobody closed.</p><button>Stop</button>"
            "<p><a href=x>Read the whole study here</a></p></article></body>")
    text = html_extraction.main_text(page)
    assert "πr2 for every radius." in text and "More words follow" in text and text.endswith("Read the whole study here")


def test_quotes_are_linked_through_levels(spark):
    rows = [(1, 0, "a", "Where is it?\nI need it."), (1, 1, "b", "> Where is it?\nOver there."), (1, 2, "c", "Me too."),
            (1, 3, "a", "> > where is IT\n> Over there.\nThanks."), (1, 4, "d", "> never said\nHm."), (2, 0, "a", "> Over there.\nNo."),
            (None, 1, "a", "> x"), (3, None, None, None)]
    got = quote_linking.link_quotes(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    found = {(r["conv_id"], r["turn"]): (r["root"], r["depth"], r["reply_to"], r["content"]) for r in got.collect()}
    assert found == {
        (1, 0): (0, 0, None, "Where is it?\nI need it."), (1, 1): (0, 1, 0, "Over there."), (1, 2): (2, 0, None, "Me too."),
        (1, 3): (0, 2, 1, "Thanks."), (1, 4): (4, 0, None, "Hm."), (2, 0): (0, 0, None, "No."), (None, 1): (1, 0, None, ""),
        (3, None): (None, 0, None, "")}


def test_recurring_lines_link_to_their_latest_holder(spark):
    rng = random.Random(8)
    rows, want, held = [(1, 0, "a", "Rarely.")], {}, {"Rarely.": 0}
    for turn in range(1, 1500):
        line, kind = rng.choice(["Yes.", "Thanks.", "No."]), rng.random()
        quoted = rng.choice(["Yes.", "Thanks.", "No.", "Rarely."])
        if kind < 0.5:
            rows.append((1, turn, "a", f"> {quoted}\n{line}"))
            want[turn] = held.get(quoted)
        elif kind < 0.6:
            rows.append((1, turn, "a", line))
        else:
            rows.append((1, turn, "a", f"Something else {turn}"))
            continue
        held[line] = turn
    rows += [(1, 1500, "a", "Rarely."), (1, 1501, "a", "> Rarely.\nNo.")]
    want[1501] = 1500
    got = quote_linking.link_quotes(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    assert {r["turn"]: r["reply_to"] for r in got.collect()} == {t: want.get(t) for t in range(1502)}


def test_long_reply_chains(spark):
    rows = [(1, i, "a", (f"> line {i - 1}\n" if i else "") + f"line {i}") for i in range(100)]
    got = quote_linking.link_quotes(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    assert {(r["turn"], r["root"], r["depth"]) for r in got.collect()} == {(i, 0, i) for i in range(100)}


def test_learned_models_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    tested = docs.where(held_out("doc_id"))
    languages = language_id.identify(tested, language_id.train(docs, ~held_out("doc_id")), keep=["lang"]).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in languages) >= 0.98 * len(languages)
    model = quality_classifier.train(docs, labels.where(~held_out("doc_id")), "quality")
    scores = quality_classifier.score(tested.join(labels, "doc_id"), model, keep=["quality"]).collect()
    assert sum((r["score"] >= 0.5) == (r["quality"] == 1) for r in scores) >= 0.95 * len(scores)


def test_samples_have_the_expected_size_for_any_share(spark):
    ids = spark.range(20_000_000)
    sizes = ids.select(*[F.count_if(sampled("id", share)).alias(str(share)) for share in (5e-7, 2.5e-6, 0.25, 1.0)]).first()
    assert 2 <= sizes[0] <= 25 and 25 <= sizes[1] <= 80 and abs(sizes[2] - 5_000_000) < 10_000 and sizes[3] == 20_000_000


def test_texts_in_unlearned_languages_are_rejected(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    model = language_id.train(docs, ~held_out("doc_id"))
    rng = random.Random(6)
    unlearned = [
        "Nel mezzo del cammin di nostra vita mi ritrovai per una selva oscura, che la diritta via era smarrita. Quanto a "
        "dir qual era è cosa dura questa selva selvaggia e aspra e forte.",
        "Litwo, ojczyzno moja, ty jesteś jak zdrowie; ile cię trzeba cenić, ten tylko się dowie, kto cię stracił.",
        "Все счастливые семьи похожи друг на друга, каждая несчастливая семья несчастлива по-своему.",
        "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(300)),
        " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(100))]
    assert [t for t in unlearned if not model.predict(t)[2]] == []
    kept = language_id.identify(docs.where(held_out("doc_id")), model, keep=["doc_id"]).groupBy("rejected").count().collect()
    kept = {r["rejected"]: r["count"] for r in kept}
    assert kept.get(True, 0) <= 0.01 * kept[False]


def test_models_on_odd_and_empty_tables(spark, docs):
    none = docs.limit(0)
    labelled = docs.withColumn("lang", F.lit("xx"))
    for row in language_id.identify(docs, language_id.train(labelled, F.lit(True)), keep=["text"]).collect():
        has_letter = any(c.isalpha() for c in row["text"] or "")
        assert row["lang_pred"] == ("xx" if has_letter else "und") and 0 <= row["score"] <= 1
    empty = language_id.train(labelled.limit(0), F.lit(True))
    assert {r["lang_pred"] for r in language_id.identify(docs, empty).collect()} == {"und"}
    model = quality_classifier.train(docs, spark.createDataFrame([], "doc_id bigint, quality int"), "quality")
    scored = quality_classifier.score(docs, model)
    assert scored.columns == ["doc_id", "score"] and all(0 <= r["score"] <= 1 for r in scored.collect())
    for result in (quality_classifier.score(none, model), language_id.identify(none, empty), simhash.keep_one_per_group(none),
                   substring_dedup.remove_repeats(none), quality_rules.apply_rules(none)):
        assert result.count() == 0
