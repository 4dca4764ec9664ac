"""Finding passages of benchmark questions and answers in a corpus.

Texts are compared as words: runs of ASCII letters and digits and of all
non-ASCII characters, A-Z as a-z. Every 13 consecutive words of a benchmark
item are a window; a shorter item is one window. One automaton of all windows
goes through each document's words once, and its hits lead back to the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrace.session import materialize

WINDOW_WORDS = 13
#: Text of the benchmark in one automaton; a larger benchmark takes several passes.
BLOCK_CHARS = 20_000_000
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SPACED = bytes(c + 32 if 65 <= c <= 90 else c if WORD.match(bytes([c])) else 32 for c in range(256))
_HITS = "array<struct<first: int, last: int>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_SPACED).split()


class Windows:
    """The automaton of some items' windows, over numbered words."""

    def __init__(self, items: list[tuple[str, str]]):
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for k in range(max(min(len(words), 1), len(words) - WINDOW_WORDS + 1)):
                found.setdefault(tuple(words[k : k + WINDOW_WORDS]), set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, of in found.items():
            self.automaton.add_word(window, (len(window), of))
        if found:
            self.automaton.make_automaton()

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Ranges of word places that windows cover, merged, and the windows' items."""
        ranges: list[tuple[int, int]] = []
        items: set[str] = set()
        if not self.numbers or not words:
            return ranges, items
        for last, (length, of) in self.automaton.iter(tuple([self.numbers.get(w, 0) for w in words])):
            first = last - length + 1
            while ranges and ranges[-1][1] >= first - 1:
                first = min(first, ranges.pop()[0])
            ranges.append((first, last))
            items |= of
        return ranges, items


def _passages(text: str, ranges: list[dict]) -> list[dict]:
    """Places of the hit words in the text itself, in code points."""
    data = text.encode()
    spans = [m.span() for m in WORD.finditer(data.lower())]
    chars = np.cumsum([0, *((b & 0xC0) != 0x80 for b in data)]) if len(data) != len(text) else range(len(data) + 1)
    return [{"start": int(chars[spans[r["first"]][0]]), "end": int(chars[spans[r["last"]][1]])} for r in ranges]


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words in any window), ``items``
    (sorted ids of the items found), ``passages`` (start and end of the hit
    runs in the text) and ``contaminated``: at least a twentieth is hit.

    A null text has no words. Items without an id or a word are passed over; an
    id may have several texts. Columns of ``docs`` with these names are replaced.
    """
    made = ("n_words", "n_hit", "items", "passages", "contaminated")
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).dropna()
    blocks, size = [[]], 0
    for row in items.toLocalIterator():
        if blocks[-1] and size + len(row.text) > BLOCK_CHARS:
            blocks.append([])
            size = 0
        blocks[-1].append((row.item, row.text))
        size += len(row.text)
    docs = docs.drop(*(c for c in made if c != text)).withColumns({"_hits": F.array().cast(_HITS), "_items": F.array().cast("array<string>")})
    for k, block in enumerate(blocks):
        docs = _search_block(materialize(docs) if k else docs, docs.sparkSession.sparkContext.broadcast(block), text, k == len(blocks) - 1)
    hit = F.aggregate("_hits", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)
    found = docs.withColumns({"n_hit": hit, "items": F.array_sort("_items")}).drop("_hits", "_items")
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def _search_block(docs: DataFrame, block, text: str, last: bool) -> DataFrame:
    """Adds the hits of one part of the benchmark to those found before."""
    kept = [c for c in docs.columns if c not in ("_hits", "_items", "n_words", "passages", text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(block.value)
        for batch in batches:
            n_words, hits, items, passages = [], [], [], []
            for value, old, known in zip(*batch.columns[:3]):
                words = words_of(value.as_py())
                ranges, found = windows.search(words)
                if len(old):
                    ranges = _united([*ranges, *((r["first"], r["last"]) for r in old.as_py())])
                    found |= set(known.as_py())
                n_words.append(len(words))
                hits.append([{"first": a, "last": b} for a, b in ranges])
                items.append(list(found))
                passages.append(_passages(value.as_py(), hits[-1]) if last and ranges else [])
            place, span = pa.struct([("first", pa.int32()), ("last", pa.int32())]), pa.struct([("start", pa.int32()), ("end", pa.int32())])
            new = [pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(place)), pa.array(items, pa.list_(pa.string())), pa.array(passages, pa.list_(span))]
            yield pa.RecordBatch.from_arrays([*batch.columns[3:], batch.column(0), *new], names=[*kept, text, "n_words", "_hits", "_items", "passages"])

    docs = docs.select(text, "_hits", "_items", *kept)
    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in [*kept, text])
    return docs.mapInArrow(run, schema + f"n_words long, _hits {_HITS}, _items array<string>, passages array<struct<start: int, end: int>>")


def _united(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and out[-1][1] >= first - 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out
