"""Tests for URL rules, and for character n-gram models against a reference. Hosts are fictional."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from loamline.llm.queries import URL_RULES
from loamline.llm.url_filter import CharNgramModels, classify_urls
from loamline.llm.urls import UrlRule
from tests.llm.corpora import get_executed_plan, with_clashing_columns
from tests.samples import make_dataframe


def pages(spark, rows):
    return with_clashing_columns(
        make_dataframe(spark, rows, "page_id long, url string")
    )


def reference_log_likelihood(examples, text, order):
    def extract_ngrams(url):
        padded = "\x02" * order + url + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts, total = defaultdict(Counter), 0
    for context, character in (
        ngram for url in examples for ngram in extract_ngrams(url)
    ):
        for start in range(order + 1):
            counts[context[start:]][character] += 1
    for context, character in extract_ngrams(text):
        prob = 1 / 256
        for char_counts in filter(
            None, (counts[context[start:]] for start in range(order, -1, -1))
        ):
            prob = (char_counts[character] + len(char_counts) * prob) / (
                char_counts.total() + len(char_counts)
            )
        total += math.log(prob)
    return total / (len(text) + 1)


@pytest.mark.parametrize(
    "common_grams", [1, 30, 1000], ids=["shuffled", "mixed", "broadcast"]
)
def test_log_ratios_match_reference_witten_bell_smoothing(spark, common_grams):
    rejected = ["abracadabra", "a😀\nb", "aaaa"]
    accepted = ["barbara", "cab", ""]
    examples = [(text, text in rejected) for text in rejected + accepted]
    models = CharNgramModels.fit(
        make_dataframe(spark, examples, "text string, label boolean"), order=3
    )
    texts = [*rejected, *accepted, "unseen", "😀😀abra"]
    urls = make_dataframe(spark, [*zip(texts, texts)], "key string, text string")
    ratios_df = models.log_ratios(urls, common_grams)
    expected = {
        text: reference_log_likelihood(rejected, text, 3)
        - reference_log_likelihood(accepted, text, 3)
        for text in texts
    }
    assert dict(ratios_df.collect()) == pytest.approx(expected, abs=1e-8)


def test_models_generalize_rules_to_unseen_hosts(spark):
    rng = random.Random(0)
    topics = {
        "block": ["casino", "jackpot", "pills", "bonus"],
        "allow": ["history", "garden", "atlas"],
    }

    def make_url(host, verdict):
        slug = "-".join(rng.choices(topics[verdict], k=4))
        return f"http://{host}.test/{slug}/{rng.random():.3}"

    urls = [
        make_url(host, verdict)
        for host, verdict in zip("xy", topics)
        for _ in range(150)
    ]
    urls += [make_url("unseen", verdict) for verdict in topics for _ in range(30)] + [
        make_url("y", "block")
    ]
    rules = [UrlRule("x.test", "/", blocks=True), UrlRule("y.test", "/", blocks=False)]
    classified_df = classify_urls(pages(spark, list(enumerate(urls))), rules)
    results = classified_df.where("page_id >= 300").orderBy("page_id").collect()
    assert [row.verdict for row in results] == ["block"] * 30 + ["allow"] * 31
    assert results[-1].rule == "y.test/" and results[-1].block_probability > 0.9
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(classified_df))


def test_url_parsing_and_rule_matching_handle_edge_cases(spark):
    cases = {
        "https://WWW.Example.NET/en/a?x=/y": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
        ),
        "http://example.net/EN/#/en/": ("example.net", "/EN/", "net/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "x://net/": ("net", "/", "net/"),
        "http://a.net?to=http://b.org/fr/": ("a.net", "", None),
        "http://É.planet/": ("É.planet", "/", None),
        "http://a.org/fr/"
        + "x" * 100_000: ("a.org", "/fr/" + "x" * 100_000, "org/fr/"),
        "example.net/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = [(None, ""), (None, ""), *enumerate(cases)]
    results = classify_urls(pages(spark, rows), URL_RULES).orderBy("page_id").collect()
    assert [row[1:4] for row in results] == [cases[url] for _, url in rows]
    assert [row.verdict for row in results if row.rule] == [
        "allow",
        *["block"] * 3,
        "allow",
    ]


@pytest.mark.parametrize(
    "urls", [[], ["http://a.net/", "http://b.net/", "http://b.com/"]]
)
def test_falls_back_to_rules_without_examples_of_both_classes(spark, urls):
    results = (
        classify_urls(pages(spark, list(enumerate(urls))), URL_RULES)
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict for row in results] == ["block", "block", "allow"][: len(urls)]
