"""Audits against filters that are applied one after the other."""

import random
import re
from fractions import Fraction
from itertools import permutations

from jobtrace.llm import filter_audit, queries


def fails(letter, doc, docs):
    text = doc["text"] or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": any((d["text"] or "") == text and d["doc_id"] < doc["doc_id"] for d in docs),
    }[letter]


def plain_audit(docs, labels):
    failed = {d["doc_id"]: {x for x in "ABCDE" if fails(x, d, docs)} for d in docs}
    rows = {}
    for part in {d["source"] or "" for d in docs}:
        ids = [d["doc_id"] for d in docs if (d["source"] or "") == part]
        share = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, x in enumerate(order, 1):
                removed = {i for i in left if x in failed[i]}
                share[x] += len(removed)
                left -= removed
                marked = lambda k: sum(labels.get(i, (0, 0))[k] for i in removed)
                rows[part, "".join(order), step] = [len(left), len(removed), sum(x in failed[i] for i in ids) - len(removed), sum(failed[i] == {x} for i in ids), marked(0), marked(1)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(share[order[step - 1]])
    return rows


def test_registered_audit_equals_filters_in_turn(spark, tmp_path):
    rng = random.Random(3)
    word = lambda: rng.choice(["one", "two", "three", "Four", "FIVE", f"w{rng.randint(0, 500)}"])
    texts = [None, "", " \n", "a #", *(" ".join(word() for _ in range(rng.choice([5, 49, 50, 80]))) for _ in range(40)), "é " * 60, "$ " + " ".join(map(str, range(60)))]
    docs = [{"doc_id": i, "text": rng.choice(texts), "source": rng.choice(["web", "web", "web", "book", "", None])} for i in range(150)]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 150, 2)}
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {(r.part, r.filter_order, r.step): list(r)[3:] for r in queries.filter_effects(spark, str(tmp_path)).collect()}
    assert found == plain_audit(docs, labels)


def test_shares_of_filters_that_remove_the_same_are_equal():
    assert filter_audit.shapley_values([0, 6, 6, 6]) == [3, 3]
    assert filter_audit.shapley_values([0, 5]) == [5]
    assert filter_audit.shapley_values([0, 1, 0, 1, 0, 2, 0, 2]) == [Fraction(3, 2), 0, Fraction(1, 2)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, good boolean, toxic boolean")
    marked = filter_audit.failures(docs, []).crossJoin(docs.select("good", "toxic"))
    assert filter_audit.audit_filters(marked, "E").count() == 0
