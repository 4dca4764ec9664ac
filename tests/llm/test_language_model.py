"""The model against one counted with dictionaries, token by token."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from jobtrace.llm import language_model


def tokens(text, order):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return ["<begin>"] * (order - 1) + words + ["<end>"]


def discounts(counts):
    n = [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
    if 0 in n:
        return [0, 0.5, 1, 1.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0), k) for k in (1, 2, 3)]


class Plain:
    def __init__(self, texts, order):
        self.order = order
        grams = Counter(tuple(t[i - order + 1 : i + 1]) for t in (tokens(x, order) for x in texts) for i in range(order - 1, len(t)))
        self.levels = {order: grams}
        raw = grams
        for k in range(order - 1, 0, -1):
            before, count = defaultdict(set), Counter()
            for g, n in raw.items():
                before[g[1:]].add(g[0])
                count[g[1:]] += n
            raw = count
            # An n-gram at a text's start has nothing but begin marks before it, and counts as often as it occurs.
            self.levels[k] = Counter({g: count[g] if g[0] == "<begin>" else len(before[g]) for g in count})
        self.words = raw
        self.cuts = {k: discounts(v) for k, v in self.levels.items()}

    def p(self, gram):
        k = len(gram)
        if not k:
            return 1 / (len(self.words) + 1)
        followers = [n for g, n in self.levels[k].items() if g[:-1] == gram[:-1]]
        if not followers:
            return self.p(gram[1:])
        cut = self.cuts[k]
        left = sum(cut[min(n, 3)] for n in followers)
        n = self.levels[k][gram]
        return (n - cut[min(n, 3)] + left * self.p(gram[1:])) / sum(followers)


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_a_plain_count(spark, scratch, order):
    rng = random.Random(order)
    texts = [" ".join(rng.choices(["the", "The", "cat", "sat", "é", "on", "mat", "dog", "a1"], [9, 2, 3, 3, 2, 3, 2, 1, 1], k=rng.randint(1, 30))) for _ in range(40)]
    texts += [None, "", " \n", texts[0], texts[0], "unseen words here"]
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    model = language_model.train(rows, scratch, order=order, where=rows.doc_id < 45)
    plain, n = Plain(texts[:45], order), sum(len(tokens(t, 1)) for t in texts[:45])
    assert (model.train_tokens, model.vocabulary) == (n, len(plain.words))
    for row in model.score(rows).collect():
        t = tokens(texts[row.doc_id], order)
        real = t[order - 1 :]
        assert (row.n_tokens, row.n_known) == (len(real), sum((w,) in plain.words for w in real))
        assert row.base_score == pytest.approx(sum(math.log10((plain.words[w,] + 1) / (n + len(plain.words) + 1)) for w in real))
        assert row.score == pytest.approx(sum(math.log10(plain.p(tuple(t[i - order + 1 : i + 1]))) for i in range(order - 1, len(t))), rel=1e-5)


def test_probabilities_of_all_words_sum_to_one():
    plain = Plain(["a b a c a b", "b a", "c c a b d", "a b b b c"], 2)
    for before in ("a", "b", "<begin>", "never"):
        assert sum(plain.p((before, w)) for w in [*(w for (w,) in plain.words), "unseen"]) == pytest.approx(1)


def test_no_training_text(spark, scratch):
    rows = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    found = language_model.train(rows.limit(0), scratch).score(rows).first()
    assert (found.n_tokens, found.n_known, found.base_score, found.score) == (3, 0, 0.0, 0.0)


def test_scores_depend_on_more_than_the_word_before(spark, scratch):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(["a x b", "d x c"] * 5 + ["d x b"])], "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.train(rows, scratch, where=rows.doc_id < 10).score(rows).collect()}
    assert found[0] > found[10] + 0.1


def test_held_out_documents_are_likelier_than_by_single_words(spark, data_root, scratch):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    held = [i for (i,) in rows.select("doc_id").collect() if zlib.crc32(str(i).encode()) % 7 == 2]
    model = language_model.train(rows, scratch, where=~rows.doc_id.isin(held))
    found = model.score(rows.filter(rows.doc_id.isin(held))).toPandas()
    assert len(found) == len(held) and found.score.sum() > found.base_score.sum()
