import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flowlens.llm import html_text, language, licenses, token_totals, toxicity

#: Made-up words of three languages that share no letters' order.
WORDS = {"en": "the thing other with those then that worth".split(), "de": "schicht nacht auch ich nicht schon acht sich".split(),
         "fr": "eaux beau jeu peu lieu eau feu bleu".split()}


def prose(language, n, seed):
    return " ".join(random.Random(seed).choices(WORDS[language], k=n))


def test_languages_from_text_and_from_evidence(spark):
    rows = [(i, prose(name, 30, i), name, f"{name}.example.{name}") for i, name in enumerate(list(WORDS) * 20)]
    rows += [(100, "", "fr", "fr.example.fr"), (101, None, None, None), (102, "12 34 !!", "de", ""), (103, prose("de", 40, 1), "fr", "fr.example.fr"),
             (104, "zq", "fr", "fr.example.fr")]
    pages = spark.createDataFrame(rows, "id long, text string, lang string, host string").withColumn("language", F.lit(0))
    model = language.fit_trigrams(pages, "id", "text", "lang")
    found = {r.id: r for r in language.identify(pages, model, "id", "text", F.col("lang"), F.col("host"),
                                                F.substring_index("host", ".", -1)).collect()}
    assert all(found[i].language == name for i, name in enumerate(list(WORDS) * 20))
    assert [found[i].language for i in (100, 101, 102)] == ["und"] * 3
    assert found[103].language == "de"      # a long text outweighs a wrong declaration
    assert found[104].language == "fr"      # evidence decides where the text says little
    assert all(0 < r.confidence <= 1 for r in found.values())


def test_rare_languages_are_learned(spark):
    rows = [(i, prose("en" if i % 50 else "de", 30, i), "en" if i % 50 else "de") for i in range(500)]
    texts = spark.createDataFrame(rows, "id long, text string, lang string")
    assert language.fit_trigrams(texts, "id", "text", "lang", max_texts=50).languages == ["de", "en"]


@pytest.mark.parametrize("declared", ["en", None])
def test_texts_in_languages_too_rare_to_learn_are_kept(spark, declared):
    pick = random.Random(3)
    noise = " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60))  # made up for the test
    greek = "η γλώσσα είναι το μέσο με το οποίο οι άνθρωποι μιλούν μεταξύ τους κάθε μέρα"
    english = "the quick brown fox jumps over the lazy dog while five wizards pack my box with liquor jugs "
    rows = [(i, english + prose("en", 30, i), declared, "a") for i in range(200)]
    rows += [(300, greek, "el", "b"), (301, greek, None, "b"), (302, "12 34", "el", "b"), (303, noise, "en", "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in corpus_pipeline.keep_identified(spark, documents, "").collect()}
    # Without any declared language there is nothing to tell random letters by.
    assert kept == {*range(200), 300, 301} | ({303} if declared is None else set())


def test_addresses_and_markup(spark):
    row = spark.createDataFrame([("HTTPS://www.Example.org/fr/1?x", "http://a.de", '<!DOCTYPE html><HTML class=x lang="de-AT">')], "a string, b string, h string")
    host, suffix = language.page_address("a")
    other, plain = language.page_address("b")
    assert tuple(row.select(host, suffix, other, plain, language.declared_language("h")).first()) == \
        ("www.example.org", "org/fr", "a.de", "de", "de")


def test_clause_machine_tells_how_an_insult_is_meant():
    assert toxicity.MACHINE[("anyone", "plain", "direct"), "target"] == ("someone", "plain", "direct")
    grammar = toxicity.Grammar({}, toxicity.UNFITTED)
    plain, negated, reported, clean, empty = grammar.scores(
        ["You are an idiot.", "You are not an idiot.", "They said you are an idiot.", "You are kind. They said it.", ""])
    assert plain > 0.5 > clean and plain > negated and plain > reported and clean == pytest.approx(empty, abs=0.01)


def test_toxicity_learns_unknown_insults(spark):
    pick = random.Random(7)
    rows = []
    for i in range(600):
        words = [pick.choice("lorem ipsum dolor sit amet elit sed tempor".split()) for _ in range(40)]
        if i % 4 == 0:
            words[pick.randrange(40)] = "blargh" + pick.choice(["ed", "ing", "er", "est", "ish"])  # an insult made up for the test
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.fit(documents.drop("toxic"), documents.where("doc_id < 400").select("doc_id", "toxic"))
    scored = documents.where("doc_id >= 400").select("toxic", toxicity.toxicity(grammar).alias("score")).collect()
    assert all((r.score >= 0.5) == (r.toxic == 1) for r in scored)


def test_toxicity_learns_from_rare_labels(spark):
    rows = [(i, "lorem ipsum dolor sit amet" + " blargh" * (i % 50 == 0), int(i % 50 == 0)) for i in range(2000)]  # an insult made up for the test
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.fit(documents.drop("toxic"), documents.select("doc_id", "toxic"), max_texts=100)
    assert "blargh" in grammar.weights


def test_toxicity_without_labels(spark):
    documents = spark.createDataFrame([(1, "you idiot"), (2, None), (3, "fine")], "doc_id long, text string")
    grammar = toxicity.fit(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r[0] >= 0.5 for r in documents.orderBy("doc_id").select(toxicity.toxicity(grammar)).collect()] == [True, False, False]


PAGE = """<html><head><title>No</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
<div class="cookie-notice"><p>We use cookies on this site, which takes many words to say in full length here.</p></div>
<article><h1>Head&amp;line</h1><p>A first paragraph with <b>many</b>\n words, so that it is dense enough to be found.<p>Short.
<div class="ad">Buy this now, it is cheaper than ever before and you will surely like it a lot.</div>
<ul><li>one<li>two</ul><script>var a = "<p>";</script></article>
<section id="comments"><p>I have read all of this text and I am not of the same opinion as its author at all.</p></section>
<footer>Imprint</footer></body></html>"""


def test_main_text_of_a_page():
    assert html_text.main_text(PAGE) == ("Head&line\nA first paragraph with many words, so that it is dense enough to be found.\nShort.\none\ntwo")


@pytest.mark.parametrize("html, text", [("", ""), ("plain\n text", "plain text"), ("<p>a<p>b", "a\nb"), ("<nav>menu</nav>", ""),
                                        ("<div><p>unclosed <b>bold", "unclosed bold"), ("</p></div>x", "x")])
def test_odd_pages(html, text):
    assert html_text.main_text(html) == text


# Made-up pages without article or main; L stands for a long sentence.
LONG = "A sentence that goes on for quite a while, so that its line is dense enough to count as text of the page."
MENU = "<div><a href=1>Home</a> <a href=2>News</a></div>"
PAGES = {
    "form around the page": ("<form><div><h1>T</h1><p>L<p>L</div></form><footer>x</footer>", "T\nL\nL"),
    "form around an article": ("<form><article><h1>T</h1><p>L</article></form><div class=comments><p>L L L L</div>", "T\nL"),
    "remark on the layout": ('<div class="content with-sidebar"><h1>T</h1><p>L</div><div class=sidebar>L L L</div>', "T\nL"),
    "wrapper named like furniture": ('<div class="sidebar layout"><h1>T</h1><p>L</div>', "T\nL"),
    "long list": (MENU + "<div><h1>T</h1><p>intro</p><ul>" + "<li>L" * 9 + "</ul></div>", "T\nintro" + "\nL" * 9),
    "shorter section": ("<section><p>L L L L L L</section><section><p>L</section>", "L L L L L L\nL"),
    "headline in a header": ("<header>Site</header><div><header><h1>T</h1></header><p>L</div>", "T\nL"),
    "headline before the text": (MENU + "<div><h1>T</h1><p>By A<div><p>L<p>L</div></div>", "T\nBy A\nL\nL"),
    "text in the body": ("<ul><li><a href=1>Home</a><li><a href=2>News</a></ul><h1>T</h1><p>L<p>Short.<p>L", "T\nL\nShort.\nL"),
    "more comments than text": ("<div><h1>T</h1><p>L</div><div id=comments><p>L L L L<p>L L L</div>", "T\nL"),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages_without_article(name):
    html, text = (part.replace("L", LONG) for part in PAGES[name])
    assert html_text.main_text(f"<body>{html}") == text


def test_density_decides_the_region(monkeypatch):
    html, text = (part.replace("L", LONG) for part in PAGES["long list"])
    monkeypatch.setattr(html_text, "dense_lines", lambda ratios: ratios >= 0)
    assert html_text.main_text(f"<body>{html}") == "Home News\n" + text


def test_many_unclosed_elements():
    start = time.perf_counter()
    assert html_text.main_text("<div>" * 30_000 + "<b>x<p>" * 30_000).count("x") == 30_000
    assert time.perf_counter() - start < 20


def test_pages_of_an_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, html string, text string")
    assert pages.select("page_id", html_text.content_text("html").alias("text")).collect() == []
    assert spark.createDataFrame([(None,)], "html string").select(html_text.content_text("html")).first()[0] == ""


def test_licenses_in_other_spellings(spark):
    own = "COPYRIGHT (c) 2020 Someone\n\n" + licenses.MIT_GRANT.upper().replace(",", " ,").replace("SUBLICENSE", "sublicence")
    rows = [(1, own), (2, "Some text.\nreleased under the MIT licence"), (3, None), (4, "MIT"), (4, "MIT"), (5, own + " More.")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("license", F.lit("clash"))
    found = sorted((r.doc_id, r.license or "", r.notices) for r in licenses.scan(documents, licenses.known_digests(spark)).collect())
    assert [x[:2] for x in found] == [(1, "MIT"), (2, ""), (3, ""), (4, ""), (4, ""), (5, "")]
    assert found[1][2] == ["MIT"] and found[2][2] == []


MIT_FILE = """MIT License

Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
ISC_FILE = """ISC License

Copyright 2020 Someone

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""


def test_licenses_wrapped_as_published(spark):
    rows = [(1, MIT_FILE), (2, ISC_FILE), (3, MIT_FILE.replace("The above copyright notice and this permission notice shall be included in all\n", ""))]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_digests(spark))
    assert {r.doc_id: r.license for r in found.collect()} == {1: "MIT", 2: "ISC", 3: None}


def test_totals_follow_changes_and_repeated_commits(spark, tmp_path):
    store = f"{tmp_path}/store"
    kind = "doc_id long, source string, lang string, n_tokens int"
    first = spark.createDataFrame([(1, "a", "en", 10), (2, "a", "en", 5), (3, "b", None, 7), (None, "b", "en", 1)], kind)
    second = spark.createDataFrame([(1, "a", "en", 12), (2, "a", "en", None), (3, "c", "de", 7), (9, "a", "en", None)], kind)

    def now():
        return sorted((r.source, r.lang or "", r.documents, r.tokens) for r in token_totals.totals(spark, store).collect())

    token_totals.create_store(spark, store)
    assert now() == []
    for _ in range(2):
        token_totals.commit_batch(spark, store, 1, first, "v1")
        assert now() == [("a", "en", 2, 15), ("b", "", 1, 7)]
    for _ in range(2):
        token_totals.commit_batch(spark, store, 2, second, "v1")
        assert now() == [("a", "en", 1, 12), ("c", "de", 1, 7)]
    token_totals.create_store(spark, store)
    assert len(now()) == 2
