"""Naming a text's language by the rank order of its most frequent n-grams.

A profile lists the most frequent runs of one to three letters of a language,
word edges included. A text goes to the language whose profile puts the text's
own most frequent runs least out of place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Runs in a profile, and the distance of a run that a profile lacks.
PROFILE = 300
#: Runs that a task gathers for the profiles before it sums them up.
GATHERED = 4_000_000
UNKNOWN = "und"
_LETTERS: list[np.ndarray] = []


def letter_runs(text: str) -> np.ndarray:
    """Every run of one to three letters as a number; a word's edge counts as a letter."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate([[0], np.where(_LETTERS[0][codes], codes, 0), [0]]).astype(np.uint64)
    codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
    two = codes[:-1] << np.uint64(21) | codes[1:]
    three = (two[:-1] << np.uint64(21) | codes[2:])[codes[1:-1] > 0]
    return np.concatenate([codes[codes > 0], two, three])


def most_frequent(runs: np.ndarray) -> np.ndarray:
    """The profile of a text: its most frequent runs in order; equals by number."""
    run, n = np.unique(runs, return_counts=True)
    return run[np.argsort(-n, kind="stable")[:PROFILE]]


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, held = defaultdict(list), 0

    def summed() -> Iterator[pa.RecordBatch]:
        for lang, runs in waiting.items():
            run, n = np.unique(np.concatenate(runs), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(run)), pa.array(run.astype(np.int64)), pa.array(n)], names=["lang", "run", "n"])

    for batch in batches:
        for lang, text in zip(*batch.columns):
            runs = letter_runs(text.as_py())
            waiting[lang.as_py()].append(runs)
            held += len(runs)
            if held >= GATHERED:
                yield from summed()
                waiting, held = defaultdict(list), 0
    yield from summed()


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The profile of each language of ``docs``, over whole texts; rows without
    text or language teach nothing. The result has 300 numbers a language."""
    known = docs.select(F.col(lang).cast("string"), text).dropna()
    runs = known.mapInArrow(_count_runs, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "run"))
    top = runs.withColumn("place", place).filter(F.col("place") <= PROFILE)
    profiles = defaultdict(list)
    for row in sorted(top.select("lang", "place", "run").collect()):
        profiles[row.lang].append(row.run)
    return {lang: np.array(runs, np.uint64) for lang, runs in profiles.items()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` without ``text`` and with ``lang_pred`` and ``score``: 1 for a
    text in the very order of the profile, 0 for one that shares nothing with
    it. A null text or one without a letter is ``und`` with score 0; the first
    language by name wins a tie."""
    languages = sorted(profiles)
    runs = np.unique(np.concatenate([np.zeros(1, np.uint64), *profiles.values()]))
    places = np.full((len(languages), len(runs)), -1, np.int64)
    for k, lang in enumerate(languages):
        places[k, np.searchsorted(runs, profiles[lang])] = np.arange(len(profiles[lang]))
    kept = [c for c in docs.columns if c not in (text, "lang_pred", "score")]

    def predicted(value: str | None) -> tuple[str, float]:
        own = most_frequent(letter_runs(value)) if value else ()
        if not languages or len(own) < 2:  # the edge of nothing
            return UNKNOWN, 0.0
        at = np.searchsorted(runs, own) % len(runs)
        there = np.where(runs[at] == own, places[:, at], -1)
        distance = np.where(there < 0, PROFILE, np.abs(there - np.arange(len(own)))).sum(axis=1)
        best = int(distance.argmin())
        return languages[best], float(1 - distance[best] / (PROFILE * len(own)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predicted(x.as_py()) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], names=[*kept, "lang_pred", "score"])

    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
    return docs.select(text, *kept).mapInArrow(run, schema + "lang_pred string, score double")
