"""Tests comparing PII detection with reference regexes. All addresses and numbers are fictional."""

import hashlib
import random
import re

from loamline.llm import queries
from loamline.llm.personal_data import find_pii, mask_pii
from loamline.llm.recognizers import CORE_RECOGNIZERS
from tests.llm.corpora import make_documents, get_executed_plan
from tests.samples import make_dataframe


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    reversed_digits = extract_digits(text)[::-1]
    total = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and total % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans)


def test_core_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *" .-+@_(\n😀é",
        "0",
        "25",
        "256",
        "0000255",
        "a@b.c",
        "1.2.3",
        "version ",
    ]
    fragments += ["4111 1111 1111 1111", "+49 30 1234567", "000000"]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([5, 20, 400]))) for _ in range(400)
    ]
    rows = [*enumerate([None, "", *texts]), (None, "a@b.c"), (2, texts[0])]
    results = find_pii(make_documents(spark, rows), CORE_RECOGNIZERS).collect()
    assert [[span[:4] for span in row.spans] for row in results] == [
        reference_spans(t) for _, t in rows
    ]
    assert {span.kind for row in results for span in row.spans} == set(
        REFERENCE_DETECTORS
    )


def test_masks_extended_pii_types_using_checksums_and_context_words(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 EUR": "pay <IBAN> EUR",
        "pay GB82WEST12345698765432.": "pay <IBAN>.",
        "pay GB83WEST12345698765432.": None,
        "her SSN is 078-05-1120": "her SSN is <SSN>",
        "code 078-05-1120": None,
        "routing 011000015, not 011000016": "routing <ROUTING>, not 011000016",
        "943 476 5919 (NHS)": "<NHS> (NHS)",
        "Call (202) 555-0143": "Call <LOCAL_PHONE>",
        "Call about order 202-555-0143": None,
        "from 2001:db8::8a2e:370 at 12:30:45, std::map": "from <IPV6> at 12:30:45, std::map",
        "😀 10.0.0.1@example.org, +1 202 555 0143!": "😀 <EMAIL>, <PHONE>!",
    }
    docs = make_documents(spark, list(enumerate(cases)))
    masked_df = mask_pii(docs)
    assert [row.text for row in masked_df.collect()] == [
        masked or original for original, masked in cases.items()
    ]
    assert masked_df.dtypes == docs.dtypes
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(masked_df))


def test_context_words_adjust_score(spark):
    rows = list(enumerate(["server 1.2.3.4", "1.2.3.4", "version 1.2.3.4"]))
    results = find_pii(make_documents(spark, rows), CORE_RECOGNIZERS).collect()
    assert [row.spans[0].score for row in results] == [1.0, 0.8, 0.55]


def test_masking_handles_null_and_adversarial_text_and_updates_n_chars(spark):
    adversarial = ["a" * 300_000 + "@", "7" * 300_000, "1 " * 100_000, "300." * 50_000]
    adversarial += ["+1" + "(" * 99_999]
    texts = [None, *adversarial, "a@b" + ".c" * 100_000, "é a@b.c " * 20_000]
    docs = make_dataframe(
        spark, [(text, -1) for text in texts], "text string, n_chars int"
    )
    assert mask_pii(docs.repartition(1)).collect() == [
        *((text, -1) for text in (None, *adversarial)),
        ("<EMAIL>", 7),
        ("é <EMAIL> " * 20_000, 200_000),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_pii(make_documents(spark, [])).collect() == []


def test_query_returns_counts_and_digest_of_core_spans(spark, small_dir):
    texts = dict(
        queries.read_documents(spark, small_dir).select("doc_id", "text").collect()
    )
    for doc_id, *counts, digest, reported_spans in queries.personal_data_spans(
        spark, small_dir
    ).collect():
        spans = [
            f"{kind}:{start}:{end}"
            for start, _, end, kind in reference_spans(texts.pop(doc_id))
        ]
        assert counts == [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert digest == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(reported_spans.split(","))
    assert not texts
