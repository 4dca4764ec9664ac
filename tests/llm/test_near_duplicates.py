import random

from jobtrace.llm.components import connected_components
from jobtrace.llm.near_duplicates import group_near_duplicates


def classes(links, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(400, 460)] + [(500, 500), (501, 502), (502, 501)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "x int, y int"), "x", "y").collect()}
    links = [x for x in links if x[0] != x[1]]
    assert found == classes(links, {n for x in links for n in x})


def test_groups_equal_all_pairs(spark, scratch):
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(4000)]
    words = lambda n: rng.choices(vocabulary, k=n)
    shared, texts = words(60), {}
    for base in [words(n) for n in (12, 80, 200, 600)] + [shared + words(60) for _ in range(12)]:
        for _ in range(6):  # copies with up to one word in fifty changed, and exact ones
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 50)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts[len(texts)] = " ".join(copy)
    texts |= {len(texts) + k: t for k, t in enumerate([None, "", "?!", "?!", "one", "One.", "two words", " ".join(words(30_000))])}
    docs = spark.createDataFrame([*texts.items(), (0, texts[0]), (None, "one")], "doc_id long, text string").repartition(4)
    found = group_near_duplicates(docs, scratch).collect()
    assert len(found) == len(texts) + 1
    runs = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().strip("?!.").split()) else set() for i, t in texts.items()}
    near = lambda a, b: len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]) > 0
    want = classes([(a, b) for a in texts for b in range(a) if near(a, b)], texts)
    assert sum(want[r.doc_id] != r.class_id for r in found) <= 2  # weights move a few pairs over the bound


def test_copies_among_many_texts_around_one_passage(spark, scratch):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passage = words(100)
    own = [words(12) for _ in range(1500)]
    copies = {k: [*own[k][:-1], "changed"] for k in range(700, 1500, 40)}
    texts = [" ".join(passage + x) for x in [*own, *copies.values()]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.class_id for r in group_near_duplicates(docs, scratch).collect()}
    assert found == {k: k for k in range(1500)} | dict(zip(range(1500, len(texts)), copies))


def test_no_documents(spark, scratch):
    assert group_near_duplicates(spark.createDataFrame([], "doc_id long, text string"), scratch).count() == 0
