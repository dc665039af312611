"""The corpus operators against plain versions of what they compute, on small made-up texts."""

from __future__ import annotations

import collections
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from made_up import WORDS, line

from daybook.llm import (
    embedding_dedup,
    line_dedup,
    line_quality,
    markov_model,
    mixing,
    packing,
    page_text,
    quality_rules,
    simhash_dedup,
    toxicity,
)


def test_repeated_lines_equal_all_pairs(docs, empty):
    lines = []
    rows = {(r.doc_id, r.text) for r in docs.collect() if r.text and r.doc_id is not None}
    for doc_id, text in sorted(rows):
        for k, part in enumerate(text.split("\n")):
            words = re.findall(r"[^\x20\x09-\x0D]+", part)
            shingles = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
            if shingles:
                lines.append((doc_id, k, shingles))
    expected = {
        (d, k)
        for n, (d, k, s) in enumerate(lines)
        if any(len(s & t) / len(s | t) >= 0.8 for _, _, t in lines[:n])
    }
    found = line_dedup.repeated_lines(docs).where("doc_id is not null").collect()
    assert {(r.doc_id, r.line) for r in found} == expected
    assert (2, 0) in expected and (3, 0) in expected
    assert line_dedup.drop_repeated_lines(docs).count() == docs.count()
    assert line_dedup.repeated_lines(empty).count() == 0


def test_one_document_of_each_group_stays(docs, empty):
    groups = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates(docs).collect()}
    assert groups[5] == groups[4] == 4
    kept = simhash_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == sorted({g for g in groups.values() if g})
    assert simhash_dedup.near_duplicates(empty).count() == 0


def test_packed_pieces_hold_every_token_once(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    limits = packing.Limits(tokens=256, segments=4, loss_tokens=200)
    pieces = packing.pack(docs, path, limits, prompt="lang").toPandas()
    per_sequence = pieces.groupby("sequence_id")
    assert per_sequence["length"].sum().max() <= 256
    assert per_sequence.size().max() <= 4
    assert per_sequence["loss_tokens"].sum().max() <= 200
    for doc_id, own in pieces[pieces.doc_id != 7].groupby("doc_id"):
        own = own.sort_values("start")
        assert list(own.start) == [0, *own.length.cumsum()[:-1]], doc_id
        assert own.length.sum() == own.doc_tokens.iloc[0]
    assert packing.pack(empty, path).count() == 0


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 10), ("a", "y", 100), ("b", "x", 100), ("b", "y", 100)], "domain string, lang string, tokens long"
    )
    mixture = mixing.Mixture({"domain": {}, "lang": {}}, share=100 / 310, epochs=1)
    got = {(r.domain, r.lang): r.budget for r in mixing.leaf_budgets(leaves, mixture).collect()}
    assert got == pytest.approx({("a", "x"): 10, ("a", "y"): 40, ("b", "x"): 25, ("b", "y"): 25})


def test_unnamed_languages_share_a_small_weight(spark):
    leaves = spark.createDataFrame([("en", 1000), ("it", 1000), ("", 1000)], "lang string, tokens long")
    mixture = mixing.Mixture({"lang": {"en": 0.55, "de": 0.15}}, share=1 / 3, epochs=1)
    got = {r.lang: r.budget for r in mixing.leaf_budgets(leaves, mixture).collect()}
    assert got == pytest.approx({"en": 1000 * 0.55 / 0.6, "it": 1000 * 0.025 / 0.6, "": 1000 * 0.025 / 0.6})


def test_children_of_weight_zero_supply_nothing(spark):
    """The sibling of their parent gets what they can't use, and the whole budget is given out."""
    rows = [("a", "x", 10), ("a", "off", 1000), ("b", "x", 1000)]
    leaves = spark.createDataFrame(rows, "domain string, lang string, tokens long")
    mixture = mixing.Mixture({"domain": {"a": 1, "b": 1}, "lang": {"off": 0}}, share=0.5, epochs=1)
    got = {(r.domain, r.lang): r.budget for r in mixing.leaf_budgets(leaves, mixture).collect()}
    assert got == pytest.approx({("a", "x"): 10, ("b", "x"): 995})


def test_mixing_handles_odd_rows(docs, empty):
    assert set(mixing.mixed(docs, mixing.corpus_mixture()).columns) == set(docs.columns)
    assert mixing.mixed(empty, mixing.corpus_mixture()).count() == 0


def test_quality_measures_equal_a_plain_count(docs, empty):
    trusted = docs.where("doc_id = 1").select("doc_id")
    texts = collections.Counter()
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        texts[r.doc_id, len(words), sum(map(len, words)), len(covered)] += 1
    got = quality_rules.judged(docs, trusted).select("doc_id", "n_words", "word_chars", "n_repeat_words").collect()
    assert collections.Counter(map(tuple, got)) == texts
    assert quality_rules.judged(empty, trusted).count() == 0


def test_model_probabilities_add_up(docs, empty):
    got = {r.doc_id: r for r in markov_model.scored(docs, docs).collect()}
    assert got[4].n_tokens == got[5].n_tokens == 1
    assert all(r.score < 0 and r.base_score < 0 and r.n_known == r.n_tokens for r in got.values())
    assert markov_model.scored(empty, docs).count() == 0


def test_training_tells_topics_apart_beside_many_copies(spark):
    """Made-up texts of two topics, and many copies of one other text."""
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(WORDS[:4] if k % 2 else WORDS[4:8], 40)) for k in range(300)]
    docs = spark.createDataFrame([(t,) for t in ["metal2545"] * 3000 + texts], "text string").coalesce(1)
    model = markov_model.train(docs)
    tokens = markov_model.tokens_of(_batch(texts)[0]["text"])
    # A text costs the choice of its topic and, for each word, of one in four; one in eight without topics.
    assert model.log10(tokens).sum() / (300 * 40) > np.log10(1 / 5)


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(20, 16))
    vectors = np.vstack([base, base[:10] + 0.05 * rng.normal(size=(10, 16)), base[:3]])
    rows = [(i, v.tolist(), i % 2 if i < 20 else (i - 20) % 2 if i < 30 else (i - 30) % 2) for i, v in enumerate(vectors)]
    rows += [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, base[0].tolist(), None), (104, [1.0], 0)]
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for i in range(len(vectors)):
        linked = [j for j in range(len(vectors)) if j != i and rows[j][2] == rows[i][2] and units[i] @ units[j] >= 0.93]
        assert got[i].n_links == len(linked), i
        assert got[i].component_id == min([i, *linked])
    assert all(got[i].n_links == 0 and got[i].kept for i in range(100, 105))


def test_main_text_of_a_page():
    page = """<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><script>var t="</p>";</script>
    <article><h1>Head&amp;line</h1><p>First  <b>bold</b>\n text.<br>More</p><p>Short.</p>
    <div class="comments"><p>I disagree with this</p></div></article><footer>&copy; 2022</footer></body></html>"""
    assert page_text.main_text(page, page_text.trained()) == "Head&line\n\nFirst bold text. More\n\nShort."
    assert page_text.main_text(None, page_text.trained()) == ""


def test_short_paragraphs_stay_without_an_article_element():
    tree, menu = page_text.trained(), '<ul><li><a href="/">Home</a></li><li><a href="/b">All posts</a></li></ul>'
    for sizes in ([20], [6, 40, 12, 1, 25, 2, 9], [2, 15, 1, 5], [3, 30, 2, 2, 8, 3]):
        text = [line(n, n) for n in sizes]
        blocks = "".join(f"<p>{x}</p>" for x in text)
        for page in (f"<body>{blocks}</body>", f"<body>{menu}{blocks}</body>", f"<body>{menu}{blocks}{menu}</body>"):
            assert page_text.main_text(page, tree).split("\n\n") == text


def test_marked_wrappers_keep_the_text_inside():
    tree, text = page_text.trained(), [line(1, 7), line(2, 40), line(3, 12)]
    post = "".join(f"<p>{x}</p>" for x in text)
    side = f'<div class="sidebar"><p>{line(4, 15)}</p></div>'
    replies = f'<div id="comments"><article>{line(5, 50)}</article><article>{line(6, 90)}</article></div>'
    for page in (
        f'<form id="aspnetForm">{side}<article>{post}</article></form>',
        f'<form id="aspnetForm">{side}<div>{post}</div></form>',
        f'<div class="content-sidebar-wrap"><main>{post}</main>{side}</div>{replies}',
        f'<main><div class="share-wrap">{post}</div>{side}</main>',
        f'<article><div class="search-result">{post}</div></article>{side}',
        f"<div>{post}</div>{side}{replies}",
        f"<article>{post}{replies}</article>",
        f'<form id="aspnetForm"><article>{post}</article>{replies}</form>',
    ):
        assert page_text.main_text(f"<body>{page}</body>", tree).split("\n\n") == text, page


def test_ids_made_from_titles_say_nothing():
    tree, text = page_text.trained(), [line(n, 8 + 9 * n) for n in range(1, 6)]
    page = f"""<article><h2 id="legal">{text[0]}</h2><p>{text[1]}</p><h2 id="comments-on-method">{text[2]}</h2>
    <section id="share-price"><p>{text[3]}</p></section><div id="search-and-rescue"><p>{text[4]}</p></div>
    <div id="comments"><p>{line(7, 12)}</p></div><div id="share-buttons"><p>{line(8, 5)}</p></div></article>"""
    assert page_text.main_text(page, tree).split("\n\n") == text


def test_copyright_notices_are_left_out():
    tree, text = page_text.trained(), "Copyright law has changed since 2022 and " + line(1, 30)
    for notice in ("Copyright 2022 A Paper. All rights reserved.", "&copy; 2022 A Paper", "Copyright (c) 2021, some author"):
        page = f"<article><p>{text}</p><p>{notice}</p></article>"
        assert page_text.main_text(page, tree) == text


def test_words_and_links_decide_where_no_mark_does():
    tree = page_text.trained()
    text, menu = line(1, 40), line(2, 6)
    linked = f'<p>{text}</p><p><a href="/">{menu}</a></p><p><a href="/">{menu}</a></p>'
    plain = linked.replace('<a href="/">', "").replace("</a>", "")
    assert page_text.main_text(linked, tree) == text
    assert page_text.main_text(plain, tree).split("\n\n") == [text, menu, menu]


def test_silent_elements_end_where_they_should():
    tree, text = page_text.trained(), line(1, 40)
    for page in (
        f"<html><head><title>T</title><script>var t='<p>'</script><body><p>{text}</p></html>",
        f"<title>T</title><meta charset=utf-8><p>{text}",
        f'<head><title>T</title></head><body><svg class="line" /><p>{text}</p><math/></body>',
        f'<svg-icon name="x"></svg-icon><p>{text}</p><svg><text>x</text></svg>',
        f"<body><button><p>{text}</p></body>",
        f"<body><p>{text}</p><script>var open = 1;<p>x</p>",
    ):
        assert page_text.main_text(page, tree) == text, page


def test_disguised_words_are_restored():
    counts = sum(toxicity._trigrams(b) for b in _batch(["the idiot saw a stupid moron "] * 50 + WORDS))
    speller = toxicity.Speller(counts)
    assert [speller.restore(w) for w in ("i d i o t", "m0r0n", "stuuupid", "idi0t")] == ["idiot", "moron", "stupid", "idiot"]


def test_words_of_signs_and_with_a_leading_bracket_are_restored():
    """Made-up disguises."""
    speller = toxicity.Speller(sum(toxicity._trigrams(b) for b in _batch(["what an ass and a clown he is "] * 50)))
    assert {"ass", "clown", "an"} <= toxicity.restored_words("4$$ (l0wn (an", speller, {})
    assert "clown" in toxicity.restored_words("so (cl0wn) it is", speller, {})


def _batch(texts):
    import pyarrow as pa

    return [pa.record_batch({"text": pa.array(texts)})]


def test_line_quality_on_held_out_documents(spark, sf01):
    scores = line_quality.score_quality_job(spark, sf01)
    known = spark.read.parquet(f"{sf01}/labels.parquet").join(scores.where("held_out"), "doc_id")
    assert known.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_toxicity_on_held_out_documents(spark, sf01):
    scores = toxicity.score_toxicity_job(spark, sf01)
    known = spark.read.parquet(f"{sf01}/labels.parquet").join(scores.where("held_out"), "doc_id")
    assert known.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.9


@pytest.mark.parametrize(("operator", "label"), [("quality", "quality"), ("toxicity", "toxic")])
def test_scores_of_odd_texts(spark, docs, empty, operator, label):
    """Null, empty and repeated texts, a clashing column, and tables without rows or labels."""
    labels = spark.createDataFrame([(1, 1), (3, 0), (4, 1), (7, None)], f"doc_id long, {label} int")
    for known in (labels, labels.limit(0)):
        for rows in (docs, empty):
            if operator == "quality":
                scores = line_quality.scored(rows, line_quality.trained(rows, known))
            else:
                speller = toxicity.Speller(toxicity.slot_totals(rows.select("text"), 28**3, toxicity._trigrams))
                scores = toxicity.scored(rows, speller, toxicity.learn_terms(rows, known, speller))
            got = collections.defaultdict(set)
            for r in scores.collect():
                got[r.doc_id].add(r.score)
            assert all(len(x) == 1 and 0 <= min(x) <= 1 for x in got.values())
            assert len(got) == (9 if rows is docs else 0)
            assert got[4] == got[5]
