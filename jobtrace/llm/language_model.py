"""An interpolated modified Kneser-Ney n-gram model of a corpus.

Spark counts the words, then the n-grams, longest first: each merged level is
written as sorted hash arrays and deals out, for the level below, how often its contexts
occur, with how many continuations, and in how many places a shorter n-gram
continues something. Scoring maps these arrays in every worker, so the model
may be larger than memory.

Words are separated by ASCII white space, A-Z count as a-z, and every text
ends in an end token. A null or empty text is the end token alone.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrace.llm import hash_tables as tables
from jobtrace.llm.ngram_tables import BEGIN, NgramTable, Vocabulary, dealt, gathered, magnitude, ngram_keys, write_table
from jobtrace.llm.words import SPACED, blocks, hashed_words

END = np.uint64(2)
#: What an n-gram tells the next shorter ones: how often what it begins with goes on like this, and how often what it ends in occurs.
CONTEXT, SHORTER = 0, 1
#: Tokens that a task gathers before it sums them up and sends them on.
GATHERED = 2_500_000
#: Tokens for each bucket of n-grams.
BUCKET_TOKENS = 1_000_000
#: Numbers kept for n-grams below the longest: occurrences, distinct words before, and as a context
#: the sum of its continuations' counts and how many of these are 1, 2 and more.
STATISTICS = 6


def _token_grid(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens with ``order - 1`` begin marks before each text; the places of
    the tokens that count; and where each text's tokens start among those."""
    words, first = hashed_words(data, offsets, SPACED)
    texts = len(offsets) - 1
    row = np.repeat(np.arange(texts), np.diff(first))
    grid = np.full(len(words) + texts * order, BEGIN, np.uint64)
    at = np.arange(len(words)) + row * order + order - 1
    ends = first[1:] + np.arange(1, texts + 1) * order - 1
    grid[at], grid[ends] = words, END
    real = np.ones(len(grid), bool)
    for k in range(order - 1):
        real[first[:-1] + np.arange(texts) * order + k] = False
    return grid, np.flatnonzero(real), first[:-1] + np.arange(texts)


def _id_grid(data: np.ndarray, offsets: np.ndarray, order: int, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`_token_grid` with the words' ids."""
    grid, at, first = _token_grid(data, offsets, order)
    ids = np.full(len(grid), BEGIN, np.uint64)
    ids[at] = vocabulary.ids(grid[at])
    return ids, at, first


def _ngrams(ids: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The n-grams of this length that end at the given places, a column each."""
    return np.stack([ids[at - k] for k in range(length - 1, -1, -1)])


def _count_words(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _in_portions(batches, lambda data, offsets: (lambda grid, at, _: np.vstack([grid[at], np.ones(len(at), np.uint64)]))(*_token_grid(data, offsets, 1))):
            yield tables.dealt(tables.summed(counts), buckets)

    return run


def _in_portions(batches: Iterator[pa.RecordBatch], columns: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[np.ndarray]:
    """What ``columns`` makes of the texts, :data:`GATHERED` columns at a time."""
    waiting, held = [], 0
    for batch in batches:
        for _, data, offsets in blocks(batch.column(0)):
            waiting.append(columns(data, offsets))
            held += waiting[-1].shape[1]
            if held >= GATHERED:
                yield np.concatenate(waiting, axis=1)
                waiting, held = [], 0
    if held:
        yield np.concatenate(waiting, axis=1)


def _vocabulary(texts: DataFrame, folder: str) -> tuple[Vocabulary, int]:
    """The words of all texts, and how many tokens there are."""
    buckets = tables.bucket_count(texts)

    def finish(bucket: int, matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, count = matrix
        of = magnitude(count)
        order = np.argsort(of, kind="stable")
        sizes = np.bincount(of)
        place = np.empty(len(keys), np.int64)
        place[order] = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        path = tables.write_part(folder, "words", keys, np.vstack([count, place.astype(np.uint64)]), "u4")
        yield tables.report(bucket, json.dumps([bucket, path, sizes.tolist(), int(count.sum())]))

    told = [json.loads(r.done) for r in tables.merged(texts.mapInArrow(_count_words(buckets), tables.ROWS), 2, 0, finish).select("done").collect()]
    table = tables.HashTable({b: path for b, path, *_ in told}, buckets, 2, "u4")
    return Vocabulary(table, {b: sizes for b, _, sizes, _ in told}), sum(x[-1] for x in told)


def _count_task(order: int, buckets: int, vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids in _in_portions(batches, lambda data, offsets: (lambda ids, at, _: _ngrams(ids, at, order))(*_id_grid(data, offsets, order, vocabulary))):
            yield dealt(SHORTER, ids, np.ones(ids.shape[1], np.uint64), buckets)

    return run


def _merge_level(level: int, order: int, buckets: int, folder: str):
    """Writes a bucket of n-grams of one length and deals out what the next
    shorter ones and the contexts gain from it."""

    def run(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        return table if bucket < 0 else pa.Table.from_batches(merge(bucket, *gathered(table["data"], level)))

    def merge(bucket: int, starts: np.ndarray, key: np.ndarray, ids: np.ndarray, kind: np.ndarray, value: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
        total = lambda rows: np.add.reduceat(rows, starts)
        own = kind == SHORTER
        seen = total(value * times * own)
        values = seen[None]
        # What starts a text has nothing before it, so its occurrences count instead.
        count = seen
        if level < order:
            before = total(times * (own & (value > 0))) * (ids[0] != BEGIN)
            followed = times * ~own
            values = np.stack([seen, before, total(value * followed), *(total(followed * x) for x in (value == 1, value == 2, value > 2))])
            count = np.where(before == 0, seen, before)
        of = [int((count == n).sum()) for n in (1, 2, 3, 4)]
        path = write_table(folder, f"{level}-grams", key, values, bucket, buckets)
        told = {"level": level, "bucket": bucket, "path": path, "of": of, "more": int((count > 2).sum()), "sum": int(count.sum()), "tokens": int(seen.sum()), "known": int((seen > 0).sum())}
        yield tables.report(bucket + level * buckets, json.dumps(told))
        if level > 1:
            yield dealt(CONTEXT, ids[:-1], count, buckets)
            yield dealt(SHORTER, ids[1:], seen, buckets)

    return run


def _discounts(of: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, from the
    numbers of n-grams counted 1 to 4 times; halves where a corpus is too small to tell."""
    if (of == 0).any():
        return np.array([0, 0.5, 1, 1.5])
    y = of[0] / (of[0] + 2 * of[1])
    return np.array([0, *(np.clip(k - (k + 1) * y * of[k] / of[k - 1], 0, k) for k in (1, 2, 3))])


@dataclass
class NgramModel:
    """A trained model: its tables by n-gram length and their discounts."""

    order: int
    words: Vocabulary
    tables: dict[int, NgramTable]
    discounts: dict[int, np.ndarray]
    train_tokens: int
    vocabulary: int
    continuations: int
    left_over: float

    def token_scores(self, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's occurrences in training and its log10 probability."""
        places = np.arange(len(ids))
        # The statistics of what ends at each place serve the place itself and, as a context, the next one.
        shorter = self.tables[1].lookup(ngram_keys(ids[None]))
        known = shorter[:, at]
        count = np.where(known[1] == 0, known[0], known[1])
        p = np.full(len(at), 1 / (self.vocabulary + 1))
        if self.continuations:
            cut = self.discounts[1][np.minimum(count, 3).astype(int)]
            p = (count - cut + self.left_over * p) / self.continuations
        for length in range(2, self.order + 1):
            ends = at if length == self.order else places[length - 1 :]
            values = self.tables[length].lookup(ngram_keys(_ngrams(ids, ends, length)))
            here = values if length == self.order else values[:, at - length + 1]
            count = here[0] if length == self.order else np.where(here[1] == 0, here[0], here[1])
            _, _, total, *of = shorter[:, at - length + 1]
            off = self.discounts[length]
            longer = (count - off[np.minimum(count, 3).astype(int)] + sum(d * n for d, n in zip(off[1:], of)) * p) / np.maximum(total, 1)
            p = np.where(total > 0, longer, p)
            shorter = values
        return known[0], np.log10(p)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` without ``text`` and with ``n_tokens``, ``n_known`` (tokens
        seen in training), ``base_score`` (add-one unigram log10 probability)
        and ``score`` (this model's log10 probability of the whole text)."""
        kept = [c for c in docs.columns if c not in (text, "n_tokens", "n_known", "base_score", "score")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = [[], [], [], []]
                for _, data, offsets in blocks(batch.column(0)):
                    ids, at, first = _id_grid(data, offsets, self.order, self.words)
                    seen, score = self.token_scores(ids, at)
                    base = np.log10((seen + 1) / (self.train_tokens + self.vocabulary + 1))
                    sizes = np.diff(np.append(first, len(at)))
                    for column, values in zip(out, (sizes, *(np.add.reduceat(x, first) for x in ((seen > 0).astype(np.int64), base, score)))):
                        column.append(values)
                if out[0]:
                    yield pa.RecordBatch.from_arrays([*batch.columns[1:], *(pa.array(np.concatenate(x)) for x in out)], names=[*kept, "n_tokens", "n_known", "base_score", "score"])

        schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
        return docs.select(text, *kept).mapInArrow(run, schema + "n_tokens long, n_known long, base_score double, score double")


@contextmanager
def _brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Removes the shuffle files of each job in the block as soon as it is done."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def train(docs: DataFrame, folder: str, text: str = "text", order: int = 3, where: Column | None = None) -> NgramModel:
    """Counts all texts of ``docs`` (those of ``where`` if given) and writes the
    model's arrays under ``folder``, which all executors share."""
    texts = (docs if where is None else docs.filter(where)).select(F.col(text).cast("string"))
    with _brief_shuffles(docs.sparkSession):
        return _trained(texts, folder, order)


def _trained(texts: DataFrame, folder: str, order: int) -> NgramModel:
    vocabulary, tokens = _vocabulary(texts, folder)
    buckets = 2 + tokens // BUCKET_TOKENS
    rows = texts.mapInArrow(_count_task(order, buckets, vocabulary), tables.ROWS)
    for level in range(order, 0, -1):
        rows = rows.groupBy("bucket").applyInArrow(_merge_level(level, order, buckets, folder), tables.ROWS)
    told = [json.loads(r.done) for r in rows.select("done").collect()]
    by = {level: [x for x in told if x["level"] == level] for level in range(1, order + 1)}
    discounts = {level: _discounts(np.array([x["of"] for x in found]).reshape(-1, 4).sum(0)) for level, found in by.items()}
    words = by[1]
    once, twice = (sum(x["of"][k] for x in words) for k in (0, 1))
    return NgramModel(
        order,
        vocabulary,
        {level: NgramTable({x["bucket"]: x["path"] for x in found}, buckets, 1 if level == order else STATISTICS) for level, found in by.items()},
        discounts,
        sum(x["tokens"] for x in words),
        sum(x["known"] for x in words),
        sum(x["sum"] for x in words),
        float(discounts[1][1:] @ [once, twice, sum(x["more"] for x in words)]),
    )
