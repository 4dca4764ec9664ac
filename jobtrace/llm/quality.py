"""Judging text quality by rules that vote, weighed by how reliable they prove.

Each rule finds a text good or bad or abstains. Over the whole corpus, the
agreement of the rules shows how far each can be trusted; a text stays if it is
probably good given all votes. Only texts that fail the two hard limits go
whatever the rules say. All columns are Spark expressions.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrace.llm import weak_labels
from jobtrace.session import materialize

SYMBOLS = "#*$%&|<>"
SPACES = "[ \\t-\\r]+"
#: Words in a window; a window found twice in a text is a repeat.
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_OTHERS = ("n_lines", "n_letters", "n_capitals", "n_ended_lines", "n_marks")
#: Words without a letter or digit.
MARKS = "(?<![^ \\t-\\r])[^ \\t-\\r\\p{L}\\p{N}]++(?![^ \\t-\\r])"


def _with_windows(rows: DataFrame) -> DataFrame:
    """``rows`` and ``_windows``, a hash of each window of :data:`WINDOW` of their
    ``_words`` in order; none of fewer words."""
    rows, width = rows.withColumn("_windows", F.transform("_words", lambda word: F.xxhash64(word))), 1
    while width < WINDOW:  # each step joins two neighbours to one of twice the width
        n = F.greatest(F.size("_windows") - width, F.lit(0))
        joined = F.zip_with(F.slice("_windows", 1, n), F.slice("_windows", width + 1, n), lambda a, b: F.xxhash64(a, b))
        rows, width = rows.withColumn("_windows", joined), 2 * width
    return rows


def _repeated_words(starts: Column) -> Column:
    """Words that the windows starting at these sorted places cover."""
    step = lambda seen, at: F.struct((seen["n"] + at + WINDOW - F.greatest(seen["end"], at)).alias("n"), (at + WINDOW).alias("end"))
    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda seen: seen["n"])


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with :data:`MEASURES` and the other counts that the rules use.
    A null text has no words; lines without a word don't count."""
    value = F.coalesce(F.col(text), F.lit(""))
    removed = lambda pattern: F.length(value) - F.length(F.regexp_replace(value, pattern, ""))
    rows = docs.drop(*(c for c in chain(MEASURES, _OTHERS) if c != text)).withColumns({
        "_words": F.array_remove(F.split(value, SPACES), ""),
        "_lines": F.filter(F.split(value, "\n"), lambda line: line.rlike("[^ \\t-\\r]")),
        "n_symbols": F.regexp_count(value, F.lit(f"[{SYMBOLS}]")).cast("long"),
        "n_marks": F.regexp_count(value, F.lit(MARKS)).cast("long"),
        "n_letters": removed("\\p{L}+").cast("long"),
        "n_capitals": removed("\\p{Lu}+").cast("long"),
    })
    rows = _with_windows(rows).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_ended_lines": F.size(F.filter("_lines", lambda line: line.rlike("[.!?:;\"'”»)][ \\t-\\r]*$"))).cast("long"),
    }).drop("_words", "_lines")
    # Most texts repeat nothing; only the others sort their windows.
    by_hash = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), by_hash)).drop("_windows")
    same = lambda item, k: (item["h"] == F.get("_sorted", k - 1)["h"]) | (item["h"] == F.get("_sorted", k + 1)["h"])
    starts = F.array_sort(F.transform(F.filter("_sorted", lambda item, k: F.coalesce(same(item, k), F.lit(False))), lambda item: item["i"]))
    return rows.withColumn("n_repeat_words", F.coalesce(_repeated_words(starts), F.lit(0)).cast("long")).drop("_sorted")


def rule_votes() -> list[Column]:
    """One column per rule over the measures: bad (0), good (1) or abstain (2)."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))

    def vote(value: Column, good: tuple[float, float], bad: tuple[float, float]) -> Column:
        """Good inside the first bounds, bad outside the second, else no vote."""
        return F.when(value.between(*good), weak_labels.YES).when(~value.between(*bad), weak_labels.NO).otherwise(weak_labels.ABSTAIN)

    return [
        vote(share("n_symbols", "n_words"), (0, 0.02), (0, 0.1)),
        vote(share("n_repeat_words", "n_words"), (0, 0.1), (0, 0.3)),
        vote(share("n_dup_lines", "n_lines"), (0, 0.2), (0, 0.5)),
        vote(share("n_capitals", "n_letters"), (0, 0.1), (0, 0.3)),
        vote(share("n_letters", "word_chars"), (0.85, 1), (0.7, 1)),
        vote(share("n_ended_lines", "n_lines"), (0.7, 1), (0.3, 1)),
        vote(share("word_chars", "n_words"), (3.5, 9), (2.5, 12)),
        vote(share("n_marks", "n_words"), (0, 0.02), (0, 0.1)),
    ]


def judge(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with their measures, ``base_failed`` (under 20 words, or over 30
    of 100 words in repeats), ``quality`` (the probability that the text is
    good) and ``kept``. Columns of ``docs`` with these names are replaced."""
    measured = measure(docs.drop("base_failed", "quality", "kept"), text)
    measured = materialize(measured if keep_text else measured.drop(text))
    votes = rule_votes()
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    patterns = measured.groupBy(*(v.alias(f"v{k}") for k, v in enumerate(votes))).count().collect()
    cast = np.array([r[:-1] for r in patterns], int).reshape(-1, len(votes))
    start, adds = weak_labels.fit(cast, np.array([r[-1] for r in patterns]))
    odds = F.lit(start)
    for column, (no, yes, _) in zip(votes, adds.tolist()):
        odds = odds + F.when(column == weak_labels.YES, yes).when(column == weak_labels.NO, no).otherwise(0.0)
    judged = measured.withColumns({"base_failed": failed, "quality": 1 / (1 + F.exp(-odds))})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop(*_OTHERS)
