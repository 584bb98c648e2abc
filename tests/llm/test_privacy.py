"""Personal data: rules against plain patterns, the trees, redaction. All data is made up."""

import random
import re

import pytest

from punchclock.llm.privacy import add_personal_spans, made_up_examples, passes_luhn, redact, rule_spans, train_detector


@pytest.fixture(scope="module")
def detector():
    return train_detector()


def plain_rules(text):
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", r"[0-9]([\x20-]?[0-9])+", 12, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                found.append((*m.span(), kind))
    return sorted(found)


def test_rules_equal_plain_patterns_on_random_text():
    rng = random.Random(3)
    pieces = ["a", "Z9", "@", ".", "-", "+1", " ", "4111 1111 1111 1111", "255", "007", "1.2.3.4", "(5", ")", "é", "_", "a@b.c", "\n", "00000"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        assert sorted(rule_spans(text)) == plain_rules(text), text


def test_trees_tell_unseen_examples_apart(detector):
    examples = made_up_examples(1500, seed=99)
    right = sum((span in detector.spans(text, rule_spans(text)) or bool(rule_spans(text))) == bool(label) for text, span, label in examples)
    assert right > 0.93 * len(examples)


def test_keys_without_digits(detector):
    # Keys and names are made up for this test.
    for text, key in (
        ('use api_key = "qXvTbKzRwPjHnLsGdFcYmWkB" here', "qXvTbKzRwPjHnLsGdFcYmWkB"),
        ("see kWqZrTxVbNhJpLmCgDsFyXzR for it", "kWqZrTxVbNhJpLmCgDsFyXzR"),
        ("token: xkqzvwbtrjphgnfdlmscwyzkqtrv", "xkqzvwbtrjphgnfdlmscwyzkqtrv"),
    ):
        assert [(text[a:b], kind) for a, b, kind in detector.spans(text, [])] == [(key, "secret")]
    for text in ("the AbstractMessageHandlerFactory of", "key = DefaultConnectionManager", "see public-school-history-index", "International/Research/System"):
        assert detector.spans(text, []) == []


def test_spans_and_redaction(spark, detector):
    texts = [
        None, "", "Nothing at all here, in 2024-05-17 or 12.5 of 3 400.",
        "éé write ann.b@mail.example.org or call +1 (227) 555-6608 now",
        'token = "0750d6c56f8330c3f36f4cf792067980f395df95" mit', "phone (227) 555-6608", "from 10.0.0.255 x",
        "9" * 200_000 + " " + "a" * 200_000 + "@",
    ]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end], s.rule) for s in r.personal] for r in add_personal_spans(docs, detector).collect()}
    assert got[0] == got[1] == got[2] == []
    assert got[3] == [("email", "ann.b@mail.example.org", 1), ("phone", "+1 (227) 555-6608", 1)]
    assert got[4] == [("secret", "0750d6c56f8330c3f36f4cf792067980f395df95", 0)]
    assert got[5] == [("phone", "(227) 555-6608", 0)]
    assert got[6] == [("ip", "10.0.0.255", 1)]
    clean = redact(docs, detector)
    assert clean.columns == docs.columns
    cleaned = {r.doc_id: r.text for r in clean.collect()}
    assert cleaned[0] is None and cleaned[1] == "" and cleaned[2] == texts[2]
    assert cleaned[3] == "éé write [email] or call [phone] now"
    assert redact(docs.limit(0), detector).collect() == []
