"""Licence scan and main-text extraction."""

import time

from docweave.llm.extract import extract_text, labeller_for
from docweave.llm.html_blocks import page_blocks
from docweave.llm.license_templates import TEMPLATES
from docweave.llm.licenses import scan_licenses, template_bigrams
from tests.llm.rows import ODD, documents


def test_licence_notices(spark):
    mit = next(t for n, t in TEMPLATES if n == "MIT" and len(t) > 200)
    wrapped = "\n".join(mit[i : i + 70] for i in range(0, 0, 70)) or mit.replace(", ", ",\n")
    texts = [*ODD, "Text.\nlicensed under CC-BY-NC 4.0", f"Head\n\n{wrapped}\n\nTail", "A license to kill is not a notice.", mit]
    docs, n = documents(spark, texts), len(ODD)
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert {i: r.license for i, r in got.items()} == {n: "CC-BY-NC-4.0", n + 1: "MIT", n + 3: "MIT"}
    for r in got.values():
        own = set(template_bigrams(r.passage))
        best = max(2 * len(own & set(template_bigrams(t))) / (len(own) + len(set(template_bigrams(t)))) for _, t in TEMPLATES)
        assert abs(r.dice - best) < 1e-9
    assert scan_licenses(docs.limit(0)).count() == 0


def test_licences_among_other_words(spark):
    # Made-up notices in running text, and every full text within a longer one.
    texts = ["Copyright (c) 2020 Jane Doe. Released under the MIT License.", "the parser, which is licensed under CC BY-SA 4.0 and was then changed by us",
             "one\nReleased under\nthe MIT License\ntwo", "Licensed under CC BY 4.0. Other parts are licensed under CC BY-NC 4.0, see there."]
    full = [(name, text) for name, text in TEMPLATES if len(text) > 1000]
    docs = documents(spark, [*texts, *[f"My notes\n\nsome words {text} and more words.\n\nThe end" for _, text in full]])
    got = sorted((r.doc_id, r.license) for r in scan_licenses(docs).collect())
    assert got[:5] == [(0, "MIT"), (1, "CC-BY-SA-4.0"), (2, "MIT"), (3, "CC-BY-4.0"), (3, "CC-BY-NC-4.0")]
    assert got[5:] == [(len(texts) + i, name) for i, (name, _) in enumerate(full)]
    assert {"AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "LGPL-2.1", "Unlicense"} < {name for name, _ in full}


def test_blocks_of_malformed_pages():
    page = "<p>a<br>b &amp; c&nbsp;d<p>e <b>f</b>. <img src='a>b'> 1 < 2<DIV class='side-Bar x'>t<script>'<p>'</script><!-- u"
    assert [b.text for b in page_blocks(page)] == ["a b & c d", "e f. 1 < 2", "t"]
    assert page_blocks(page)[2].path[-1] == "div side bar x"
    assert page_blocks(None) == page_blocks("") == page_blocks("<html><body>") == []


def test_cut_off_tags_and_elements_that_hold_no_text():
    start = time.monotonic()
    assert [b.text for b in page_blocks("<p>one</p><a b=" + "\"'" * 500)][0] == "one"
    assert time.monotonic() - start < 1
    page = "<template-card>card</template-card><styled>s</styled><script>'</style>' var x</script ><p>one<noscript>no <script>y</script> z</noscript>"
    assert [b.text for b in page_blocks(page)] == ["card", "s", "one"]
    assert [b.text for b in page_blocks("<p>one</p><script>var x = 1")] == ["one"]


def test_article_without_its_frame(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    labeller = labeller_for(pages)
    # Made-up pages built unlike the ones that the labeller was trained on.
    text = "Some longer sentence of the story, with words enough to be one."
    other = (
        "<html><head><title>T</title></head><body><div class='navbar'><a href='/'>Home</a></div>"
        f"<div id='cookie-notice'>We use cookies.</div><div class='post'><h1>Title here</h1><p>{text}</p><p>{text}</p>"
        f"<div class='comments'><p>{text}</p></div></div><div class='sidebar'><p>Most read</p></div>"
        "<div class='footer'>&copy; us</div></body></html>"
    )
    rows = [(1, "u", other, "old"), (2, None, None, None), (3, "u", "", "x"), (3, "u", "<nav>Menu</nav>", "x")]
    odd = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [(r.page_id, r.text) for r in extract_text(odd, labeller).collect()]
    assert sorted(got) == [(1, f"Title here\n{text}\n{text}"), (2, ""), (3, ""), (3, "")]
    right = 0
    found = {r.page_id: r.text for r in extract_text(pages, labeller).collect()}
    for r in pages.collect():
        article = [b.text for b in page_blocks(r.html) if any(p.split()[0] == "article" for p in b.path)]
        right += found[r.page_id] == "\n".join(article)
    assert right >= 0.99 * len(found)
