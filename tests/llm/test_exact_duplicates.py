"""Groups of equal texts against a dictionary."""

import hashlib
import random
import re

import pytest

from jobtrace.llm import exact_duplicates

TEXTS = [None, "", " ", "a b", "a \t\n b", "a b ", "A b", "é x", "é x", "x" * 100_000]


@pytest.mark.parametrize("fan, run_rows", [(2, 10), (3, 40), (32, 500_000)])
def test_groups_equal_a_plain_count(spark, fan, run_rows):
    rng = random.Random(fan)
    rows = [(f"d{i}", rng.choice([*TEXTS, f"text {rng.randint(0, 60)}"]), i) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, keep_id int").repartition(7)
    normal = lambda text: re.sub("[\x20\x09-\x0d]+", " ", text or "")
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(normal(text), []).append(i)
    found = exact_duplicates.equal_texts(docs, fan=fan, run_rows=run_rows).collect()
    want = [(i, min(g), len(g), i == min(g), hashlib.sha256(text.encode()).hexdigest()) for text, g in groups.items() for i in g]
    assert sorted(map(tuple, found)) == sorted(want)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a"), (2, "a"), (2, "a"), (3, "a"), (None, "b"), (None, "b")]
    found = exact_duplicates.equal_texts(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((str(r.keep_id), r.group_size) for r in found) == [("2", 4)] * 4 + [("None", 2)] * 2
    assert [r.doc_id for r in found if r.kept and r.group_size == 4] == [2] and sum(r.kept for r in found) == 2


def test_no_documents(spark):
    assert exact_duplicates.equal_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
