"""Grouping near-duplicate documents by consistent weighted sampling.

A text is the weighted set of its runs of five words. A run weighs its number
of occurrences times the mean inverse document frequency of its words, scaled
to between 1 and 2: counting whole runs instead would let the one edited run
outweigh everything that a popular text shares with its many copies.

Improved consistent weighted sampling picks the same element from two sets with
a probability equal to their weighted Jaccard similarity. Bands of samples
bring candidates together, and their exact similarity decides.

A few rounds compare each text with one other member of its groups, which joins
most copies. Groups that still hold several classes are then searched in full:
similar texts must share one of their rarest runs, so that a passage common to
thousands of texts makes no candidates.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrace.llm import hash_tables as tables
from jobtrace.llm.components import connected_components
from jobtrace.llm.words import ALPHANUMERIC, blocks, hashed_words, mixed
from jobtrace.session import materialize

RUN_WORDS = 5
SIMILARITY = 0.8
#: Texts of similarity 0.8 share one of 9 bands of 3 samples with a probability of 0.998.
BANDS, SAMPLES_PER_BAND = 9, 3
#: Rounds that compare every text with another member of its groups, before the full search.
ROUNDS = 3
#: Bits of a run by which texts that hold it are counted: enough to tell rare runs from common ones.
COUNTED_BITS = np.uint64(0xFFFFFFFFFF000000)
#: Key under which the table of document frequencies counts the documents.
ALL_DOCUMENTS = np.uint64(0)

_random = np.random.default_rng(2024)
_FACTORS = _random.integers(1, 1 << 63, BANDS * SAMPLES_PER_BAND, np.uint64) * np.uint64(2) + np.uint64(1)
_STEPS = (np.arange(1 << 16) + 0.5) / (1 << 16)
#: Draws from the gamma distribution of shape 2, and uniform ones, picked by 16 bits of a hash.
_GAMMA = (-np.log(_random.permutation(_STEPS)) - np.log(_random.permutation(_STEPS))).astype(np.float32)
_UNIFORM = _STEPS.astype(np.float32)


def _count_documents(buckets: int):
    """For each word, in how many documents it is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, offsets in blocks(batch.column(0)):
                words, first = hashed_words(data, offsets, ALPHANUMERIC)
                row = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(first))
                order = np.lexsort((row, words))
                words, row = words[order], row[order]
                new = np.concatenate([[True], (words[1:] != words[:-1]) | (row[1:] != row[:-1])])[: len(words)]
                word, n = np.unique(words[new], return_counts=True)
                found.append(np.vstack([np.append(word, ALL_DOCUMENTS), np.append(n, len(offsets) - 1).astype(np.uint64)]))
            if found:
                yield tables.dealt(tables.summed(np.concatenate(found, axis=1)), buckets)

    return run


def document_frequencies(docs: DataFrame, folder: str, text: str = "text") -> tables.HashTable:
    """A table, written under ``folder``, of the documents that hold each word."""
    texts = docs.select(text)
    buckets = tables.bucket_count(texts)

    def finish(bucket: int, matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield tables.report(bucket, json.dumps([bucket, tables.write_part(folder, "words", matrix[0], matrix[1:], "f8")]))

    done = tables.merged(texts.mapInArrow(_count_documents(buckets), tables.ROWS), 2, 0, finish).select("done").collect()
    return tables.HashTable(dict(json.loads(r.done) for r in done), buckets, 1, "f8")


def weighted_runs(texts: pa.Array, frequencies: tables.HashTable) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of rows: the distinct runs of each text in order, their
    weights, where each text's runs start, and a hash of each text's words. A
    text of one to four words is a single run."""
    total = max(float(frequencies.lookup(np.array([ALL_DOCUMENTS]))[0, 0]), 2.0)
    for _, data, offsets in blocks(texts):
        words, first = hashed_words(data, offsets, ALPHANUMERIC)
        n = np.diff(first)
        rarity = 1 + np.log(total / np.maximum(frequencies.lookup(words)[0], 1)) / np.log(total)
        runs = np.maximum(n - RUN_WORDS + 1, np.minimum(n, 1))
        row = np.repeat(np.arange(len(n)), runs)
        at = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs) + first[row]
        key, weight, held = np.zeros(len(at), np.uint64), np.zeros(len(at)), np.minimum(n, RUN_WORDS)[row]
        for k in range(RUN_WORDS):
            inside = k < held
            place = np.where(inside, at + k, 0)
            key = np.where(inside, mixed(key + words[place] + np.uint64(k)), key)
            weight += np.where(inside, rarity[place], 0)
        same = np.zeros(len(n), np.uint64)
        if len(words):
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(words * (2 * (np.arange(len(words)) - first[np.repeat(np.arange(len(n)), n)]).astype(np.uint64) + np.uint64(1))))])
            same = mixed(sums[first[1:]] - sums[first[:-1]] + n.astype(np.uint64))
        order = np.lexsort((key, row))
        key, row, weight = key[order], row[order], (weight / np.maximum(held, 1))[order]
        starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (row[1:] != row[:-1])])[: len(key)])
        weight = np.add.reduceat(weight, starts) if len(starts) else weight
        yield key[starts], weight, np.searchsorted(row[starts], np.arange(len(n) + 1)), same


def band_keys(runs: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One key per text and band from the samples of its weighted set."""
    full = np.flatnonzero(np.diff(first))
    keys = np.zeros((len(first) - 1, BANDS), np.uint64)
    size = np.log(weights).astype(np.float32)
    for k, factor in enumerate(_FACTORS):
        draw = runs * factor
        r, c, beta = (table[(draw >> np.uint64(shift)) & np.uint64(0xFFFF)] for table, shift in ((_GAMMA, 48), (_GAMMA[::-1], 32), (_UNIFORM, 16)))
        level = np.floor(size / r + beta)
        a = c * np.exp(-r * (level - beta + 1))
        # The smallest positive number has the smallest bits; below them goes what was sampled.
        what = mixed(runs ^ level.astype(np.int64).view(np.uint64) * factor) & np.uint64(0xFFFFFFFF)
        sample = np.minimum.reduceat(a.view(np.uint32).astype(np.uint64) << np.uint64(32) | what, first[full]) & np.uint64(0xFFFFFFFF)
        keys[full, k // SAMPLES_PER_BAND] = mixed(keys[full, k // SAMPLES_PER_BAND] + sample + np.uint64(k))
    return keys


def _signatures(docs: DataFrame, frequencies: tables.HashTable, doc_id: str, text: str) -> DataFrame:
    """Per document: ``same``, equal for texts of the same words (null without
    any word), and the ``bands``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, bands = [np.zeros(0, np.int64)], [np.zeros((0, BANDS), np.int64)]
            for runs, weights, first, hashed in weighted_runs(batch.column(1), frequencies):
                bands.append(band_keys(runs, weights, first).view(np.int64))
                same.append(np.where(np.diff(first) > 0, hashed | np.uint64(1), 0).view(np.int64))
            same, bands = np.concatenate(same), np.concatenate(bands)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(same) + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(same, mask=same == 0), lists], names=["id", "same", "bands"])

    key = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"id {key}, same long, bands array<long>")


def _similar(pairs: DataFrame, frequencies: tables.HashTable) -> DataFrame:
    """The pairs whose ``left`` and ``right`` texts reach the similarity."""

    def sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for runs, weights, first, _ in weighted_runs(texts, frequencies):
            yield from ((runs[a:b], weights[a:b]) for a, b in zip(first, first[1:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for (a, x), (b, y) in zip(sets(batch.column(2)), sets(batch.column(3))):
                _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                shared = np.minimum(x[i], y[j]).sum()
                linked.append(shared >= SIMILARITY * (x.sum() + y.sum() - shared))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["id", "other"]).filter(pa.array(linked, pa.bool_()))

    key = pairs.schema["id"].dataType.simpleString()
    return pairs.select("id", "other", "left", "right").mapInArrow(run, f"id {key}, other {key}")


def _count_runs(frequencies: tables.HashTable, buckets: int):
    """For each run, in how many texts it is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs & COUNTED_BITS for runs, _, _, _ in weighted_runs(batch.column(0), frequencies)]
            if found:
                key, n = np.unique(np.concatenate(found), return_counts=True)
                yield tables.dealt(np.vstack([key, n.astype(np.uint64)]), buckets)

    return run


def _shared_runs(texts: DataFrame, frequencies: tables.HashTable, folder: str) -> tables.HashTable:
    """A table, written under ``folder``, of the texts that hold each run; runs
    of a single text are left out."""
    buckets = tables.bucket_count(texts)

    def finish(bucket: int, matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
        key, n = matrix[:, matrix[1] > 1]
        if len(key):
            yield tables.report(bucket, json.dumps([bucket, tables.write_part(folder, "runs", key, n[None], "f4")]))

    done = tables.merged(texts.select("text").mapInArrow(_count_runs(frequencies, buckets), tables.ROWS), 2, 0, finish).select("done").collect()
    return tables.HashTable(dict(json.loads(r.done) for r in done), buckets, 1, "f4")


def _rarest_runs(texts: DataFrame, frequencies: tables.HashTable, shared: tables.HashTable) -> DataFrame:
    """The runs, rarest first, by which a similar text can be found: ``size`` is
    the weight of the whole text, and ``reach`` the largest size of a similar
    text that shares this run and none before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for runs, weights, first, _ in weighted_runs(batch.column(2), frequencies):
                row = np.repeat(np.arange(len(first) - 1), np.diff(first))
                n = shared.lookup(runs & COUNTED_BITS)[0]
                order = np.lexsort((runs, n, row))
                sums = np.concatenate([[0], np.cumsum(weights[order])])
                size, left = (sums[first[1:]] - sums[first[:-1]])[row], sums[first[1:]][row] - sums[:-1]
                # Two similar texts share at least this part of their summed sizes; the rest allows for rounding.
                reach = left * (1 + SIMILARITY) / SIMILARITY - size + 1e-6 * size
                kept = np.flatnonzero((n[order] > 1) & (reach >= SIMILARITY * size))
                ids = pa.array(row[kept] + done)
                columns = [pa.array(runs[order][kept].view(np.int64)), batch.column(0).take(ids), batch.column(1).take(ids), pa.array(size[kept]), pa.array(reach[kept])]
                yield pa.RecordBatch.from_arrays(columns, names=["run", "id", "class_id", "size", "reach"])
                done += len(first) - 1

    key = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "class_id", "text").mapInArrow(run, f"run long, id {key}, class_id {key}, size double, reach double")


def _chosen_pairs(texts: DataFrame, classes: DataFrame | None, depth: int) -> DataFrame:
    """Each text with one other member of each of its groups, if of another class.
    Later rounds take another member to compare with, and narrower groups."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, *(F.get("bands", (b + k) % BANDS) for k in range(depth + 1))))
    members = texts.select("id", F.explode(bands).alias("band"))
    chosen = members.groupBy("band").agg(F.min_by("id", F.xxhash64("id", F.lit(depth)) if depth else F.col("id")).alias("other"), F.count("*").alias("n"))
    pairs = members.join(materialize(chosen.filter("n > 1").select("band", "other")), "band").filter("id != other").select("id", "other").distinct()
    if classes is None:
        return pairs
    of = lambda name: classes.select(F.col("id").alias(name), F.col("class_id").alias(f"{name}_class"))
    return pairs.join(of("id"), "id").join(of("other"), "other").filter("id_class != other_class").select("id", "other")


def _remaining_pairs(signed: DataFrame, classes: DataFrame, docs: DataFrame, frequencies: tables.HashTable, folder: str) -> DataFrame:
    """All pairs of texts that share a band but no class and may be similar."""
    members = signed.select("id", F.explode("bands").alias("band")).join(classes, "id")
    open_bands = members.groupBy("band").agg(F.min("class_id").alias("a"), F.max("class_id").alias("b")).filter("a != b")
    unsettled = members.join(open_bands, "band", "left_semi").select("id", "class_id").distinct()
    texts = materialize(unsettled.join(docs, "id"))
    runs = materialize(_rarest_runs(texts, frequencies, _shared_runs(texts, frequencies, folder)))
    # Classes meet before their texts do, so the members of a large class are never paired with each other.
    met = runs.groupBy("run", "class_id").agg(F.min("size").alias("least"), F.max("reach").alias("most"), F.max(F.expr("reach >= size")).alias("leads"))
    met = materialize(met)
    other = met.select("run", F.col("class_id").alias("other_class"), F.col("least").alias("other_least"), F.col("most").alias("other_most"))
    met = met.filter("leads").join(other, "run").filter("class_id != other_class and least <= other_most and other_least <= most")
    smaller = runs.filter("reach >= size")
    larger = runs.select("run", *(F.col(c).alias(name) for c, name in (("id", "other"), ("class_id", "other_class"), ("size", "other_size"), ("reach", "other_reach"))))
    pairs = met.select("run", "class_id", "other_class").join(smaller, ["run", "class_id"]).join(larger, ["run", "other_class"])
    pairs = pairs.filter("size <= other_size and other_size <= reach and size <= other_reach").select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")).distinct()
    bands = lambda name: signed.select(F.col("id").alias(name), F.col("bands").alias(f"{name}_bands"))
    return pairs.join(bands("id"), "id").join(bands("other"), "other").filter(F.arrays_overlap("id_bands", "other_bands")).select("id", "other")


def group_near_duplicates(docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``text_id`` (smallest id with the same
    words), ``class_id`` (smallest id in its group of near duplicates) and
    ``n_links`` (similar texts found for this text).

    Documents without an id are left out; null texts and texts without a word
    are alone in their class. Rows that share an id count as one document.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).filter("id is not null")
    frequencies = document_frequencies(docs, folder)
    signed = materialize(_signatures(docs, frequencies, "id", "text"))
    texts = materialize(signed.filter("same is not null").groupBy("same").agg(F.min("id").alias("id"), F.first("bands").alias("bands")))
    classes = texts.select("id", F.col("id").alias("class_id"))
    links = None
    for depth in range(ROUNDS + 1):
        if depth == ROUNDS:
            pairs = _remaining_pairs(texts, classes, docs, frequencies, folder)
        else:
            pairs = _chosen_pairs(texts, classes if depth else None, depth)
        pairs = materialize(pairs)
        with_text = pairs.join(docs.select("id", F.col("text").alias("left")), "id").join(docs.select(F.col("id").alias("other"), F.col("text").alias("right")), "other")
        found = materialize(_similar(with_text, frequencies).distinct())
        new = found.isEmpty()
        links = found if links is None else links.unionByName(found)
        if not new:
            classes = texts.select("id").join(connected_components(links, "id", "other"), "id", "left").select("id", F.coalesce("component", "id").alias("class_id"))
            classes = materialize(classes)
    ends = links.select("id").unionAll(links.select("other")).groupBy("id").agg(F.count("*").alias("n_links"))
    by_text = texts.select("same", "id").join(classes, "id").join(ends, "id", "left")
    by_text = materialize(by_text.select("same", F.col("id").alias("text_id"), "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links")))
    placed = signed.filter("same is not null").select("id", "same").join(by_text, "same").select("id", "text_id", "class_id", "n_links")
    alone = signed.filter("same is null").select("id", F.col("id").alias("text_id"), F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return placed.unionAll(alone).withColumnRenamed("id", doc_id)
