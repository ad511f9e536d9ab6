"""Personal data: strict formats exactly, proposals by learnt judgement.  All data below is made up."""

import hashlib
import random
import re
import time

import numpy as np

from railbands.llm.boosting import BoostedTrees
from railbands.llm.personal_data import (find_personal_data, fit_selector, fits, luhn, redact_personal_data, select_spans,
                                         settled_proposals, strict_spans)
from tests.llm.helpers import clashing, documents, odd_texts, prose

CARD = "4111 1111 1111 1111"
KEY = "9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c"


def test_strict_formats():
    text = f"a.b@mail.example.com 10.0.0.255 or 10.0.0.256 or {CARD} or 4111111111111112, +1 (017) 555-7713, +12 34 @x 1.2.3"
    found = [(kind, text[b:e]) for kind, b, e in strict_spans(text)]
    assert found == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", CARD), ("phone", "+1 (017) 555-7713")]
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_learnt_spans_and_redaction(spark):
    texts = [f"{prose(i, 5)} token = \"{KEY[i % 7:]}{i}\" {prose(i, 3)} {CARD} id 12345678{i}abcdefghij" for i in range(200)]
    training = documents(spark, texts)
    selector = fit_selector(training.select("doc_id", "text"))
    docs = clashing(documents(spark, [*odd_texts(), f"é token = \"{KEY}\" and me@example.com", prose(3, 100)]))
    spans = {r.doc_id: [(s.kind, s.begin, s.end, s.strict) for s in r.spans] for r in find_personal_data(docs, selector).collect()}
    assert spans[9] == [("email", 57, 71, True), ("secret", 11, 51, False)]
    assert not any(spans[i] for i in (None, 0, 1, 2, 3, 4, 5, 7, 10))
    clean = redact_personal_data(docs, selector)
    assert clean.schema == docs.schema and clean.count() == docs.count()
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[9] == "é token = \"[SECRET]\" and [EMAIL]" and texts[0] is None
    assert find_personal_data(docs.limit(0), fit_selector(docs.select("doc_id", "text").limit(0))).collect() == []


def test_personal_data_without_the_cues_of_strict_formats(spark):
    # Made-up numbers, addresses and secrets; two thirds of them lack the country code, have spaces or no name.
    texts, strict = [], set(random.Random(3).sample(range(600), 200))
    for i in range(600):
        phone, key = f"({200 + i}) 555-{1000 + 7 * i}", hashlib.sha256(str(i).encode()).hexdigest()[:40]
        address = f"{prose(i, 1)}@host{i % 9}.com" if i in strict else f"{prose(i, 1)} @ host{i % 9}.com"
        texts.append(f"{prose(i, 4)} {'+1 ' if i in strict else ''}{phone} {prose(i + 1, 3)}; {address} {prose(i, 2)} "
                     f"{'token = ' if i in strict else ''}{key} {prose(i, 2)}, 2026-01-{10 + i % 19} part-{i}-of-the-long-list")
    docs = documents(spark, texts)
    selector = fit_selector(docs.select("doc_id", "text"))
    clean = {r.doc_id: r.text for r in redact_personal_data(docs, selector).collect()}
    plain = [i for i in range(600) if i not in strict]
    for mark in ("[NUMBER]", "[ADDRESS]", "[SECRET]"):
        assert sum(mark in clean[i] for i in plain) >= 0.9 * len(plain), mark
    assert sum("2026-01-" in t and "of-the-long-list" in t for t in clean.values()) >= 0.95 * len(texts)


def test_every_settled_proposal_teaches_the_trees(spark):
    # One made-up text with more keys than a text may weigh: all of them count, together as much as the weight.
    keys = [hashlib.sha256(str(i).encode()).hexdigest()[:40] for i in range(120)]
    docs = documents(spark, [" ".join(f"token = {k} {prose(i, 2)} part-{i}-of-the-long-list" for i, k in enumerate(keys))]).select("doc_id", "text")
    found = settled_proposals(docs).where("kind = 'secret'").collect()
    assert sum(r.label for r in found) == 120 and sum(r.weight for r in found) <= 20.001
    assert fit_selector(docs)[1]["secret"] <= 1


def test_trees_are_the_same_for_fetched_and_distributed_rows(spark):
    draw = random.Random(4)
    rows = [([float(draw.randrange(9)), draw.random()], 1.0) for _ in range(400)]
    table = spark.createDataFrame([(n, float(n[0] > 4 and n[1] > 0.3), w) for n, w in rows], "numbers array<double>, label double, weight double")
    near, far = (BoostedTrees(rounds=4).fit(table, limit) for limit in (400, 0))
    numbers = np.array([n for n, _ in rows])
    assert np.allclose(near.predict(numbers), far.predict(numbers))
    assert ((near.predict(numbers) > 0.5) == ((numbers[:, 0] > 4) & (numbers[:, 1] > 0.3))).mean() > 0.95


def test_strict_spans_equal_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    draw = random.Random(5)
    for symbols in ("ab@@..-_ +", "012. +-(", "0123456789 -", "a1@.+ 9"):
        for _ in range(3000):
            text = "".join(draw.choices(symbols, k=draw.randrange(60)))
            want = [(kind, m.start(), m.end()) for kind, p in patterns.items() for m in re.finditer(p, text) if kind == "email" or fits(kind, m[0])]
            assert strict_spans(text) == want


def test_very_long_texts_take_time_in_proportion():
    selector = BoostedTrees(), dict.fromkeys(("address", "number", "secret"), 2.0)
    many = " ".join(f"name{i}@host.example, call {i} 555 0100" for i in range(50_000))  # made-up addresses
    started = time.monotonic()
    assert sum(s[0] == "email" for s in select_spans(many, selector)) == 50_000
    for run in ("a" * 1_000_000 + " @", "7" * 1_000_000, "0" * 5000 + "1.2.3.4"):
        select_spans(run, selector)
    assert time.monotonic() - started < 60


def test_a_long_secret_is_found_from_its_start():
    secret = "abcdefgh-" * 100 + "1xyz"  # made up
    spans = select_spans(f"password: {secret} end", (BoostedTrees(), dict.fromkeys(("address", "number", "secret"), 2.0)))
    assert spans == [("secret", 10, 10 + len(secret), False)]
