"""What each of several document filters removes, alone and after the others.

Filters overlap, so what one removes depends on those before it. Documents are
counted by the set of filters that they fail. These few counts per part give
what every coalition of filters removes, from which follow the steps of every
order and each filter's fair share, its Shapley value.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrace.session import materialize

STEPS = (
    "array<struct<filter_order:string,step:int,kept:long,removed:long,redundant:long,"
    "unique_fails:long,good_lost:long,toxic_lost:long,shapley:long>>"
)


def solved(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """The solution of a regular system of linear equations, without rounding."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for k in range(len(rows)):
        pivot = next(i for i in range(k, len(rows)) if rows[i][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for i, row in enumerate(rows):
            if i != k and row[k]:
                rows[i] = [x - row[k] * y for x, y in zip(row, rows[k])]
    return [row[-1] for row in rows]


def shapley_values(removed: list[int]) -> list[Fraction]:
    """Each filter's Shapley value, where ``removed[s]`` is what the filters of
    the bit set ``s`` remove together.

    They are the additive shares nearest to all coalitions' removals, in squares
    weighted by the Shapley kernel, that add up to what all filters remove.
    """
    n = len(removed).bit_length() - 1
    if n == 1:
        return [Fraction(removed[1])]
    matrix = [[Fraction(0)] * n + [Fraction(1)] for _ in range(n)] + [[Fraction(1)] * n + [Fraction(0)]]
    right = [Fraction(0)] * n + [Fraction(removed[-1])]
    for coalition in range(1, len(removed) - 1):
        members = [i for i in range(n) if coalition >> i & 1]
        weight = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            right[i] += weight * removed[coalition]
            for j in members:
                matrix[i][j] += weight
    return solved(matrix, right)[:n]


def audit_steps(names: str, total: int, removed: list[int], good: list[int], toxic: list[int]) -> list[tuple]:
    """A row of :data:`STEPS` for every step of every order of the filters; the
    lists hold what each coalition removes of all, good and toxic documents."""
    everyone = len(removed) - 1
    shares = [int(v * factorial(len(names))) for v in shapley_values(removed)]
    rows = []
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            gone = removed[after] - removed[before]
            rows.append((
                "".join(names[k] for k in order), step, total - removed[after], gone, removed[1 << i] - gone,
                removed[everyone] - removed[everyone ^ 1 << i], good[after] - good[before], toxic[after] - toxic[before], shares[i],
            ))
            before = after
    return rows


def failures(docs: DataFrame, conditions: list[Column], doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """``doc_id``, ``part`` (null: empty), ``failed`` (bit ``k`` for condition ``k``;
    an unknown one is not failed) and ``digest`` of each text (null: empty)."""
    failed = F.lit(0)
    for k, condition in enumerate(conditions):
        failed = failed.bitwiseOR(F.when(condition, 1 << k).otherwise(0))
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))
    return docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed.alias("failed"), digest.alias("digest"))


def audit_filters(failed: DataFrame, names: str) -> DataFrame:
    """Audits the filters named by the letters ``names``, the last of which fails
    every document whose text a document with a smaller id has too.

    ``failed`` comes from :func:`failures`, with boolean columns ``good`` and
    ``toxic`` (null: neither). A missing id counts as the largest; of rows that
    repeat a text's smallest id, one passes. There is a row per part, order and
    step; without documents there are none.
    """
    copy = 1 << len(names) - 1
    failed = materialize(failed.select("doc_id", "part", "failed", "digest", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))
    # All documents count as copies, but for the first one of each text.
    marks = ["part", "failed", "good", "toxic"]
    first = failed.groupBy("digest").agg(F.min_by(F.struct(*marks), F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first")).select("first.*")
    counted = failed.groupBy(*marks).agg(F.count("*").alias("n"))
    passing = first.groupBy(*marks).agg(F.count("*").alias("n"))
    as_copy = F.col("failed").bitwiseOR(F.lit(copy)).alias("failed")
    table = counted.select("part", as_copy, "good", "toxic", "n").unionAll(passing.select("part", as_copy, "good", "toxic", -F.col("n"))).unionAll(passing)

    hit = lambda coalition: F.col("failed").bitwiseAND(F.lit(coalition)) != 0
    sums = lambda which: F.array(*(F.sum(F.when(hit(s) & which, F.col("n")).otherwise(0)) for s in range(2 * copy)))
    coalitions = table.groupBy("part").agg(
        F.sum("n").alias("total"), sums(F.lit(True)).alias("removed"), sums(F.col("good")).alias("good"), sums(F.col("toxic")).alias("toxic")
    )
    steps = F.udf(lambda *counts: audit_steps(names, *counts), STEPS)
    return coalitions.select("part", F.explode(steps("total", "removed", "good", "toxic")).alias("row")).select("part", "row.*")
