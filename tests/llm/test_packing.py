import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobtrace.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", "  a  b\n\n c", "x\x1cy \x1f z", "a  <|endoftext|> b's it's  ", "\u3000\u2003é x \x85y\u200b", "1234 {}[] !!\t\t"]


def test_ids_equal_those_of_the_tokenizers_library():
    other, own = Tokenizer.from_file(VOCABULARY), packing.encoding(VOCABULARY)
    for text in ODD:
        assert own.encode(text, allowed_special="all") == other.encode(text, add_special_tokens=False).ids


def test_very_long_white_space():
    text = "a" + " " * 1_200_000 + "b\n"
    ids = packing.id_encoder(VOCABULARY)(text)
    assert ids.tolist() == Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(60))
def test_plans_place_every_piece_without_gaps(seed):
    rng = random.Random(seed)
    capacity = rng.choice([5, 10, 100, 2048])
    counts = {rng.randint(1, capacity): rng.randint(1, 60) for _ in range(rng.randint(0, 40))}
    sequences, placed = {}, dict.fromkeys(counts, 0)
    for length, rank, n, first, each, offset in packing.plan(counts, capacity):
        assert rank == placed[length]
        placed[length] += n
        for k in range(n):
            sequences.setdefault(first + k // each, []).append((offset + k % each * length, length))
    assert placed == counts
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= capacity
        assert sum(3 * n > capacity for _, n in pieces) <= 2
    total = sum(length * n for length, n in counts.items())
    assert len(sequences) <= 2 * total / capacity + 1


def test_documents_can_be_read_back(spark):
    texts = [*ODD, None, "many words " * 90, "many words " * 90, "short"] * 3
    docs = spark.createDataFrame([(i % 25, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, length int, offset string").repartition(3)
    rows = packing.pack(docs, VOCABULARY, capacity=64, with_ids=True).collect()
    other, sequences = Tokenizer.from_file(VOCABULARY), {}
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        assert sorted(pieces) == [(sum(n for _, n in sorted(pieces)[:k]), n) for k, (_, n) in enumerate(sorted(pieces))]
    whole = sorted(i for r in rows for i in r.ids)
    assert whole == sorted(i for t in texts for i in [*other.encode(t or "", add_special_tokens=False).ids, 0])


def test_no_documents(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
