"""Test exact extraction of article text from templated HTML pages. All sites are synthetic."""

import html
import random
import re
import time

import pytest

from matchlake.llm import queries, templates
from matchlake.llm.html_tokens import tokenise
from matchlake.llm.stages import read_corpus_table
from tests.llm.corpus import make_documents, random_text
from tests.support import assert_same_rows


def extract_texts(spark, rows, training_rows=None):
    def make_pages(page_rows):
        docs = make_documents(
            spark,
            (
                (page_id, markup, url)
                for page_id, (url, markup, _) in enumerate(page_rows)
            ),
            "url string",
        )
        return docs.withColumnsRenamed({"doc_id": "page_id", "text": "html"})

    extracted = templates.extract_main_text(
        make_pages(rows), templates.infer_templates(make_pages(training_rows or rows))
    )
    return [row.text for row in sorted(extracted.collect())]


def make_unmarked_site(rng, n_pages):
    """Yield pages with no semantic markup and varying boilerplate around the article."""
    for i in range(n_pages):
        title, paragraphs = random_text(rng, 4), [
            random_text(rng, 60) for _ in range(rng.randint(2, 6))
        ]
        if i % 3 == 0:
            paragraphs.insert(1, "A sentence that many articles quote.")
        links = "".join(
            f"<li><a href='/{word}'>{word}</a>"
            for word in random_text(rng, rng.randint(2, 5)).split()
        )
        comments = "".join(
            f"<div class=r><p>{random_text(rng, 15)}</div>"
            for _ in range(rng.randint(0, 3))
        )
        promo = "<p class=z9>Try our app today" if i % 2 else ""
        markup = f"""<div><ul>{links}</ul></div><div><div>{random_text(rng, 12)}</div><h1>{title}</h1>
            <div id=p{i}>{"".join(f"<p>{text}" for text in paragraphs)}
            {promo}<p>All rights reserved.<ul>{links}</ul></div>
            <div>{comments}</div></div><div>{random_text(rng, 8)}</div>"""
        yield f"https://Plain.example.org:80/{i}", markup, "\n".join(
            [title, *paragraphs]
        )


def make_table_layout_site(rng, n_pages):
    for i in range(n_pages):
        lines = [random_text(rng, 30) for _ in range(3)]
        markup = f"<table><tr><td>{random_text(rng, 9)}<td>{'<br>'.join(lines)}<td>{random_text(rng, 9)}</table>"
        yield f"plain.example.org/old/{i}", markup, "\n".join(lines)


def test_templates_remove_boilerplate_without_semantic_markup(spark):
    rng = random.Random(1)
    training_rows = [*make_unmarked_site(rng, 30), *make_table_layout_site(rng, 10)]
    rows = [*training_rows, *make_unmarked_site(rng, 3)]
    assert extract_texts(spark, rows, training_rows) == [text for *_, text in rows]


def test_handles_single_page_sites_malformed_html_and_duplicate_pages(spark):
    single_page_html = """<!doctype html><title>Tab</title><script>if (a<b) write("</p><p>no")</script><style>p > b</style>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav>Menu</nav><div class=cookieBanner>Cookies</div>
        <article class="post tag-social"><header><h1>Fish &amp; chips</h1></header><!-- <p>no</p> -->
        <div class=body><p title="a > b">One <b>bo</b>ld\n\t word&nbsp;&#x1F600; &lt;p&gt; 1 < 2<p>Two
        <div class="ad-slot">Buy</div><p hidden>no<form><label>Name</label></form>
        <ul><li>Three<li><a href=x>Four</a></ul>
        </div><section id=comments><p>{}</section></article><aside>More</aside><footer>Legal</footer>"""
    rows = [
        (
            "http://lone.example.org/",
            single_page_html.format("First! " * 200),
            "Fish & chips\nOne bold word 😀 <p> 1 < 2\nTwo\nThree\nFour",
        ),
        (
            "http://form.example.org/",
            "<form><nav>Menu</nav><article><p>Inside</article></form>",
            "Inside",
        ),
        (
            "http://wrap.example.org/",
            "<div class=content-sidebar-wrap><main>Inside</main><aside>No</aside>",
            "Inside",
        ),
        *[
            (
                "http://copies.example.org/",
                "<nav>Menu</nav><article><p>Same</p><p>Same</p></article>",
                "Same\nSame",
            )
        ]
        * 6,
        (None, None, ""),
        (None, "", ""),
        ("::", "just text", "just text"),
        (None, "<nav>Menu</nav>", ""),
        ("", "</div></p><p>Cut <a href='never closed", "Cut"),
        ("http://deep.example.org/", "<div>" * 5000 + "Deep", "Deep"),
        ("http://long.example.org/", "<p>word " * 30_000, "\n".join(["word"] * 30_000)),
    ]
    assert extract_texts(spark, rows) == [text for *_, text in rows]


def test_repeated_text_in_varying_order_is_kept_as_content(spark):
    rng = random.Random(2)
    shared_lines = ["Every page quotes this.", "And this."]
    articles = [rng.sample([*shared_lines, random_text(rng, 20)], 3) for _ in range(12)]
    rows = [
        (
            "http://example.org/",
            "".join(f"<p>{line}</p>" for line in lines),
            "\n".join(lines),
        )
        for lines in articles
    ]
    assert extract_texts(spark, rows) == [text for *_, text in rows]


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", "<a b='", "<!--", "<script>", "<script ", "</p", "&#", "<form><h1>"],
)
def test_adversarial_markup_is_tokenized_in_linear_time(piece):
    start_time = time.process_time()
    tokenise(piece * 20_000)
    assert time.process_time() - start_time < 3


def test_extracts_articles_from_sample_pages(spark, sample):
    def extract_article(markup):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", markup)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_corpus_table(spark, sample, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert_same_rows(queries.page_text(spark, sample), expected)
