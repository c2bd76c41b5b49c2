"""Tests for HTML parsing, tree matching and main text extraction on synthetic sites."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loamline.llm import dom
from loamline.llm.tree_matching import (
    match_trees,
    compute_shapes,
    assign_slots,
    get_text_slots,
)
from loamline.llm.wrappers import extract_main_text
from tests.llm.corpora import generate_random_text, with_clashing_columns
from tests.samples import make_dataframe

# Page templates with placeholders for a title, paragraphs, and three other texts that vary by page.
SITES = {
    "semantic": "<header><h1>Site</h1></header><nav>{2}</nav><main><article><header><h1>{0}</h1>"
    "</header>{1}<div class='ad-box'>{3}</div><p>Thanks for reading!</p></article>"
    "<section id=comments><article>{4}</article></section></main><footer>{2}</footer>",
    "unmarked": "<div>Welcome to our site</div><div><div>{2}</div><div><h1>{0}</h1>"
    "<div>Share this page</div>{1}</div><div><div><p>{3}</p></div><div><p>{4}</p></div></div></div>"
    "<p>Everything here is ours alone</p>",
    "tables": "<table><tr><td><a href=a>{2}</a> <a href=b>{3}</a><td class=text><h2>{0}</h2>{1}"
    "<tr><td>Printed by the table press</table>",
    "wrapped": "<form><div class='has-sidebar'><div class=top><h1>{0}</h1></div>"
    "<div class=story>{1}</div><div class=sidebar>{2} {3}</div></div></form>",
    "talkative": "<div class=k><h1>{0}</h1>{1}</div><div class=m>"
    + "<div class=q><p>{2} {3} {4}</p></div>" * 12,
    "flat": "<p>We bake our own biscuits</p><h1>{0}</h1>{1}<p>Come again</p>",
}


def extract_texts(spark, rows):
    pages_df = with_clashing_columns(
        make_dataframe(spark, rows, "page_id long, url string, html string")
    )
    return [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]


def get_visible_text(html):
    return " ".join(filter(None, dom.parse_html(html)[1]))


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a<b>b</b>c<br>d<p> e\n&nbsp; f", "abc d e f"),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F600; 1 < 2", "<p> &amp; é😀 1 < 2"),
        ("<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->x", "x"),
        ("<p hidden>h</p><select><option>o</select><button>b</button>x</i></div>", "x"),
        ("<![weird]>x &#" + "9" * 5000 + ";", "x \ufffd"),
    ],
    ids=["blocks", "references", "code", "controls", "malformed"],
)
def test_visible_text(html, text):
    assert get_visible_text(html) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/!&#-[ x", "<p>", "</p>", "<li>", "<div", "</div>", "<a>"])
    )
)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    nodes, texts = dom.parse_html("".join(fragments))
    assert len(nodes) == len(texts) and all(
        node.parent < i for i, node in enumerate(nodes) if i
    )


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    article = ("div", ("h1",), ("p",))
    template = ("body", ("nav",), ("div", ("p",)), article, ("footer",))
    assert match_trees(("body", article, ("footer",), ("nav",)), template) == (
        5,
        {1: 3, 2: 4},
    )


@settings(deadline=None)
@given(
    *[
        st.lists(
            st.sampled_from(["x", "<p>", "<div>", "<div class=a>", "</div>", "<li>"])
        )
    ]
    * 2
)
def test_text_slots_from_shape_match_assigned_slots(page, template_page):
    nodes, template_nodes = (
        dom.parse_html("".join(fragments))[0] for fragments in (page, template_page)
    )
    shape, template = (
        json.dumps(compute_shapes(tree)[0][0]) for tree in (nodes, template_nodes)
    )
    node_slots = zip(nodes, assign_slots(nodes, template))
    assert get_text_slots(shape, template) == {
        slot for node, slot in node_slots if node.label == dom.TEXT
    }


def test_extracts_articles_from_every_layout_despite_duplicate_pages(spark):
    rng, pages, articles = random.Random(0), [], []
    for host, layout in SITES.items():
        for page_index in range(8):
            title = generate_random_text(rng, 4)
            other_texts = [generate_random_text(rng, 10) for _ in range(3)]
            body = [generate_random_text(rng, 40) for _ in range(page_index)] or [
                "Brief."
            ]
            html = layout.format(
                title, "".join(f"<p>{text}" for text in body) + "</p>", *other_texts
            )
            num_copies = 100 if page_index == 3 else 1
            pages += [(f"https://{host}.example/{page_index}", html)] * num_copies
            articles += [" ".join([title, *body])] * num_copies
    assert (
        extract_texts(spark, [(n, *page) for n, page in enumerate(pages)]) == articles
    )


def test_removes_boilerplate_from_small_sections_regardless_of_host_size(spark):
    rng, pages = random.Random(0), []
    boilerplate = [generate_random_text(rng, 8) for _ in range(2)]

    def add_section(hosts, num_pages, layout, expected_suffix=()):
        for page_index in range(num_pages):
            title, body = generate_random_text(rng, 4), generate_random_text(rng, 40)
            html = layout.format(title, body, boilerplate[page_index % 2])
            pages.extend(
                (host, html, " ".join([title, body, *expected_suffix]))
                for host in hosts
            )

    shop_layout = "<div class=ware><h1>{0}</h1><p>{1}<p>Prices include tax</p><div class=k>{2}</div></div>"
    quote_layout = "<article><h1>{0}</h1><p>{1}</p><pre>Said by both</pre></article>"
    add_section(
        ["large"], 200, "<p>Welcome</p><div class=post><h1>{0}</h1><p>{1}</div>"
    )
    add_section(["large", "shop"], 8, shop_layout)
    add_section(
        ["large", "help"],
        2,
        "<div class=help><h1>{0}</h1><p>{1}<p>Call us any time</div>",
    )
    add_section(["large", "quotes"], 2, quote_layout, ["Said by both"])
    pages.append(("large", "<p>Welcome</p>", ""))

    rows = [
        (n, f"http://{host}.example/{n}", html)
        for n, (host, html, _) in enumerate(pages)
    ]
    assert extract_texts(spark, rows) == [article for *_, article in pages]


def test_article_shared_by_all_host_pages_is_not_treated_as_boilerplate(spark):
    def make_page(page_index):
        shared_html = "<h1>Title</h1><p>The very same long story"
        return f"<div class=ad>{page_index}</div><article>{shared_html}<p>{page_index % 2}</article>"

    actual = extract_texts(
        spark, [(n, "http://mirror.example/", make_page(n)) for n in range(6)]
    )
    assert actual == [f"Title The very same long story {n % 2}" for n in range(6)]


def test_handles_edge_case_rows_and_large_or_deeply_nested_pages(spark):
    long_html = "<h2>x</h2><p>y</p>" * 10_000
    nested_html = "<div>" * 5000 + "deep"
    rows = [(None, "http://a/", "plain"), (1, None, "<p>lone"), (1, None, "<p>lone")]
    rows += [(2, "http://a/", None), (3, "a", ""), (4, "http://a/", "<nav>menu</nav>")]
    rows += [
        (5, "http://a/", long_html),
        (6, "http://b/", nested_html),
        (7, "http://b/", f"{nested_html}er"),
    ]
    expected = [
        "plain",
        "lone",
        "lone",
        "",
        "",
        "",
        " ".join(["x y"] * 10_000),
        "deep",
        "deeper",
    ]
    assert extract_texts(spark, rows) == expected


def test_empty_input_returns_no_rows(spark):
    assert extract_texts(spark, []) == []
