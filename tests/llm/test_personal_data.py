"""All names, addresses and numbers here are made up for the tests."""

import random
import re

from jobtrace.llm import personal_data as p

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def test_addresses_equal_a_plain_search():
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices("aB1.-_@@ é", k=rng.randint(0, 25)))
        assert [s[1:] for s in p.strict_spans(text) if s[0] == "email"] == [m.span() for m in EMAIL.finditer(text)], text


def test_strict_rules():
    text = "é 10.0.0.255 1.2.3.256, 4111 1111-1111 1111, 4111111111111112, +49 (30) 1234-567 +1 23"
    assert [(k, text[a:b]) for k, a, b in p.strict_spans(text)] == [("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"), ("phone", "+49 (30) 1234-567")]


def test_numbers_of_any_length():
    text = f"{'1' * 200_000} {'0' * 5000}10.1.2.003 {'9' * 5000}.1.1.1 " + "1." * 100_000
    ips = [text[a:b] for k, a, b in p.strict_spans(text) if k == "ip"]
    assert ips == ["0" * 5000 + "10.1.2.003"] + ["1.1.1.1"] * 25_000


def test_labelers_add_spans_and_masking_replaces_them(spark):
    phones = [f"call my phone (555) {200 + k}-01{k:02}" for k in range(60)]
    others = [f"invoice nr. 555-{100 + k}-77" for k in range(60)]
    odd = [None, "", "mail a.b@c.example and +49 30 1234567 now", "x" * 200_000 + " a@b.example"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(odd + phones + others)], "doc_id long, text string, personal_data string")
    found = {r.doc_id: r for r in p.find_personal_data(docs).collect()}
    assert [len(found[i].personal_data) for i in range(4)] == [0, 0, 2, 1]
    assert all(s.kind == "phone" for i in range(4, 64) for s in found[i].personal_data) and all(found[i].personal_data for i in range(4, 64))
    assert not any(found[i].personal_data for i in range(64, 124))
    masked = {r.doc_id: r.text for r in p.masked(p.find_personal_data(docs)).collect()}
    assert (masked[0], masked[2], masked[4], masked[70]) == (None, "mail <email> and <phone> now", "call my phone <phone>", others[6])


def test_overlapping_spans_are_masked_whole(spark):
    texts = ["to +4915112345678.mueller@web.example now", "to +49 151 12345678.mueller@web.example now, a@b.example"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in p.masked(p.find_personal_data(docs)).collect()}
    assert masked == {0: "to <email> now", 1: "to <phone> now, <email>"}


def test_no_documents(spark):
    assert p.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
