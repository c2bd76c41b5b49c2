"""Tests for article extraction across page layouts with random text. All data is synthetic."""

import html
import random
import re
from itertools import product

import pytest

from loamline.llm.queries import page_main_text
from loamline.llm.wrappers import extract_main_text
from tests.llm.corpora import generate_random_text
from tests.samples import make_dataframe

# TITLE, LINE, TEXT and BODY are article content. OTHER, LINKS and TALK (comments) are boilerplate.
LAYOUTS = {
    "camel-case": "<div id=topBar>LINKS</div><article><h1>TITLE</h1>BODY"
    "<div class=adBox>OTHER</div>BODY<div class=commentList>TALK</div></article>",
    "numbered": "<div class=c1>LINKS</div><div class=c9><p>OTHER</div><div class=c3><h1>TITLE</h1>"
    "BODY</div><div class=c4><p>OTHER</div><div class=c5>TALK</div><div class=c7>OTHER</div>",
    "grid": "<div class=row><div class=col-md-8><h1>TITLE</h1>BODY</div>"
    "<div class=col-md-4><p>OTHER</div></div>",
    "shared-class": "<div class='box top'>OTHER</div><div class='box story'><h1>TITLE</h1>BODY"
    "</div><div class='box more'><p>OTHER</div>",
    "div-paragraphs": "<div>LINKS</div><div id=content><h1>TITLE</h1><div>TEXT</div>"
    "<div>TEXT</div></div><div>OTHER</div>",
    "rich": "<main><h1>TITLE</h1>BODY<ul><li>TEXT<li><a href=y>LINE</a></ul><table><tr><td>LINE"
    "<td>LINE</table><div class=quote>BODY</div><pre>LINE</pre></main><footer>OTHER</footer>",
    "lead": "<main><h1>TITLE</h1><div class=lead>LINE</div><div class=text>BODY</div></main>",
    "opening": "<div class=top><h1>TITLE</h1><p>LINE</div><div class=text>BODY BODY BODY</div>",
    "own-header": "<header>OTHER</header><main><header><h1>TITLE</h1></header>BODY</main>",
    "second-level": "<header>OTHER</header><article><header><h2>TITLE</h2></header>BODY</article>",
    "site-name": "<div id=header><h1>OTHER</h1></div><div id=main><h2>TITLE</h2>BODY</div>",
    "teasers": "<main><article><h1>TITLE</h1>BODY</article>"
    + "<article><h3><a href=z>OTHER</a></h3><p>OTHER</article>" * 3,
    "articles-as-comments": "<div class=post><h1>TITLE</h1>BODY</div><div class=thread>"
    + "<article><p>OTHER OTHER OTHER</article>" * 2,
    "replies": "<article><h1>TITLE</h1>BODY<section class=discussion>TALK</section></article>",
    "table": "<table><tr><td>LINKS<td><h1>TITLE</h1>TEXT<br><br>TEXT<td>OTHER<tr><td>OTHER</table>",
    "states": "<h1>TITLE</h1><div class='entry has-ads'>BODY</div><div class=side>OTHER</div>",
    "topics": "<article class='post category-menu comments-open'><h1>TITLE</h1><p>LINE"
    "<h2 id=baking-cookies>LINE</h2></article><div id=comments>TALK TALK</div>",
    "interrupted": "<div class=w><h1>TITLE</h1><div class=part>BODY</div>"
    "<div class=advert>OTHER</div><div class=part>BODY</div></div><div class=x>OTHER</div>",
    "loose-notices": "<p class=n>OTHER</p><div class=text><h1>TITLE</h1>BODY</div><p>OTHER</p>",
}


def render_layout(layout, rng):
    """Fill the layout with random text and return the page HTML and expected article text."""
    article_parts = []

    def add_article_text(num_words):
        article_parts.append(generate_random_text(rng, num_words))
        return article_parts[-1]

    def render_comment():
        return f"<div class=c6><b>{generate_random_text(rng, 1)}</b><p>{generate_random_text(rng, rng.randint(5, 40))}</div>"

    renderers = {
        "TITLE": lambda: add_article_text(5),
        "LINE": lambda: add_article_text(4),
        "TEXT": lambda: add_article_text(30),
        "BODY": lambda: "".join(
            f"<p>{add_article_text(40)}</p>" for _ in range(rng.randint(1, 5))
        ),
        "OTHER": lambda: generate_random_text(rng, 12),
        "LINKS": lambda: "<ul>"
        + f"<li><a href=x>{generate_random_text(rng, 2)}</a>" * 4
        + "</ul>",
        "TALK": lambda: "".join(render_comment() for _ in range(rng.randint(0, 5))),
    }
    return re.sub(
        "|".join(renderers), lambda match: renderers[match[0]](), layout
    ), " ".join(article_parts)


def texts_by_url(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages.items())]
    extracted_df = extract_main_text(
        make_dataframe(spark, rows, "page_id long, url string, html string")
    )
    return {row.url: row.text for row in extracted_df.collect()}


def test_extracts_articles_from_every_layout_on_multi_and_single_page_hosts(spark):
    rng = random.Random(0)
    hosts = [f"site.example/{i}" for i in range(6)] + ["lone.example/"]
    cases = {
        f"http://{name}.{host}": render_layout(LAYOUTS[name], rng)
        for name, host in product(LAYOUTS, hosts)
    }
    actual = texts_by_url(spark, {url: page for url, (page, _) in cases.items()})
    assert [url for url, (_, article) in cases.items() if actual[url] != article] == []


def test_removes_rotating_boilerplate_but_keeps_duplicate_articles(spark):
    rng, cases = random.Random(0), {}
    snippets = [generate_random_text(rng, 10) for _ in range(3)]
    for i in range(12):
        text = snippets[i % 3]
        layout = f"<article><h1>TITLE</h1>BODY<div class=k>{text}</div>BODY</article>"
        cases[f"http://rotating.example/{i}"] = render_layout(layout, rng)
        duplicate_page = f"<article><h1>{text}</h1><p>{text}</article><div>{generate_random_text(rng, 30)}</div>"
        cases[f"http://copies.example/{i}"] = duplicate_page, f"{text} {text}"
    actual = texts_by_url(spark, {url: page for url, (page, _) in cases.items()})
    assert actual == {url: article for url, (_, article) in cases.items()}


def test_main_text_matches_article_element_on_sample_pages(spark, medium_dir):
    def extract_article(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = spark.read.parquet(f"{medium_dir}/pages.parquet").collect()
    actual = {
        row.page_id: row.text for row in page_main_text(spark, medium_dir).collect()
    }
    assert actual == {page.page_id: extract_article(page.html) for page in pages}
