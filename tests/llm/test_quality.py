import random
import re

import numpy as np

from jobtrace.llm import quality, weak_labels


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a", "é | b\x0b\n\na b\n a b\na b"]
    texts += ["".join(rng.choice(["a", "b#", "c"]) + rng.choice([" ", "\n", "\t ", "\r\n"]) for _ in range(n)) for n in (7, 8, 9, 40, 300)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    for r in quality.judge(docs).collect():
        assert tuple(r[m] for m in quality.MEASURES) == plain(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_repeated_windows_are_found_for_many_texts_at_once(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice(["a ", "A ", "é\n"]) for _ in range(rng.choice([0, 5, 8, 30, 200]))) for _ in range(300)]
    found = quality.measure(spark.createDataFrame(enumerate(texts), "doc_id long, text string"))
    counts = [r.n_repeat_words for r in found.orderBy("doc_id").collect()]
    assert counts == [plain(text)[-1] for text in texts] and any(counts)


def test_texts_are_measured_without_python_workers(spark):
    found = quality.measure(spark.range(3).selectExpr("id doc_id", "'a b' text"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Project" in plan and not re.search("Python|Arrow|Pandas", plan)


def test_reliability_of_rules_is_found():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.8
    votes = np.column_stack([np.where(rng.random(20_000) < a, truth, ~truth) for a in (0.95, 0.9, 0.85, 0.6)]).astype(int)
    votes[rng.random(votes.shape) < 0.2] = weak_labels.ABSTAIN
    start, adds = weak_labels.fit(votes, np.ones(len(votes)))
    assert ((weak_labels.posterior(votes, start, adds) > 0.5) == truth).mean() > 0.93
    assert adds[0, weak_labels.YES] > adds[3, weak_labels.YES]


def test_verdicts_agree_with_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    found = quality.judge(docs, keep_text=False).join(labels.withColumnRenamed("quality", "label"), "doc_id").filter("not base_failed").toPandas()
    assert found[found.label == 1].kept.mean() > 0.99 and found[found.label == 0].kept.mean() < 0.1


def test_no_documents(spark):
    assert quality.judge(spark.createDataFrame([], "doc_id long, text string")).count() == 0
