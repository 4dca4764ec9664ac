import random
import re

import pytest

from jobtrace.llm import decontamination as d


def plain(text, items):
    """Every window at every place."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
    words, hit, found = split(text), set(), set()
    for item, t in items:
        own = split(t)
        for window in ([own] if 0 < len(own) < 13 else [own[k : k + 13] for k in range(len(own) - 12)]):
            for k in range(len(words) - len(window) + 1):
                if words[k : k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("block_chars", [20_000_000, 60])
def test_hits_equal_a_plain_search(spark, monkeypatch, block_chars):
    monkeypatch.setattr(d, "BLOCK_CHARS", block_chars)
    rng = random.Random(3)
    words = lambda n: " ".join(rng.choices(["a", "B", "é", "d4", "e"], k=n))
    items = [(k, words(n)) for k, n in enumerate([20, 13, 14, 3, 1, 30, 5])] + [(9, ""), (10, None), (None, "x y"), (3, "second text of three")]
    texts = [None, "", "?!", items[0][1] + ", " + words(40), "É " + words(200), "é—b! D4. " + items[1][1].upper(), "second\ntext of THREE", *(words(n) for n in (5, 60, 900))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    found = d.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(texts)
    for r in found:
        want = plain(r.text, [x for x in items if x[0] is not None])
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == want
        assert sum(len(d.words_of(r.text[p.start : p.end])) for p in r.passages) == r.n_hit


def test_empty_benchmark(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    r = d.find_contamination(docs, spark.createDataFrame([], "item_id long, text string")).first()
    assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (2, 0, [], False)
