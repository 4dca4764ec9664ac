"""Finding credentials, and telling live ones from examples by who holds them.

Patterns find candidates. Over the whole corpus, the hash of each candidate's
value is counted by distinct repositories and owners: a value that many owners
hold was copied from a manual, one that a single owner holds looks live. What
the strict patterns find is always reported; strings that only look random are
reported if their value belongs to few owners.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrace.session import materialize

#: Strict patterns: least length, and the group that it and the value are taken from.
STRICT = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 6, 2),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20, 0),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 24, 0),
}
KINDS = (*STRICT, "random")
#: Long strings of letters and digits, as keys and signed tokens are.
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{24,}={0,2}(?![A-Za-z0-9+/_=-])")
#: Bits per character from which such a string counts as random.
RANDOM_BITS = 3.8
#: Owners from which on a value counts as an example.
SHARED_OWNERS = 3
_SPANS = "array<struct<kind: string, start: int, end: int, value: string, owners: long, repositories: long, live: boolean>>"


def _bits(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def candidates(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, value)`` by place. A random-looking string is one of
    upper and lower case and digits that no strict match touches."""
    found = [(kind, *m.span(), m[group]) for kind, (pattern, least, group) in STRICT.items() for m in pattern.finditer(text) if len(m[group]) >= least]
    taken = bytearray(len(text))
    for _, start, end, _ in found:
        taken[start:end] = b"\1" * (end - start)
    for m in RANDOM.finditer(text):
        value, (start, end) = m[0], m.span()
        mixed = all(any(test(c) for c in value) for test in (str.isupper, str.islower, str.isdigit))
        if mixed and _bits(value) >= RANDOM_BITS and 1 not in taken[start:end]:
            found.append(("random", start, end, value))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _find(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        found = [[(k, a, b, hashlib.sha256(v.encode()).hexdigest()) for k, a, b, v in candidates(x.as_py() or "")] for x in batch.column(0)]
        spans = pa.array([[dict(zip(("kind", "start", "end", "value"), s)) for s in x] for x in found], pa.list_(span))
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(range(row, row + len(found)), pa.int64()), spans], names=names)
        row += len(found)


def find_secrets(docs: DataFrame, repository: str, owner: str, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` and with ``secrets``: each span's kind, place in
    code points, hash of its value, how many ``owners`` and ``repositories``
    hold that value, and whether it looks ``live``. A null text has none; a
    null owner or repository isn't counted."""
    kept = [c for c in docs.columns if c not in (text, "secrets")]
    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
    names = [*kept, "_row", "_spans"]
    found = materialize(docs.select(text, *kept).mapInArrow(lambda b: _find(b, names), schema + "_row long, _spans array<struct<kind: string, start: int, end: int, value: string>>"))
    spans = found.select("_row", F.col(owner).alias("_owner"), F.col(repository).alias("_repository"), F.explode("_spans").alias("span")).withColumn("value", F.col("span.value"))
    # Distinct holders first, so that a value copied everywhere is summed up before it meets.
    holders = spans.groupBy("value", "_owner", "_repository").agg(F.lit(1).alias("n"))
    by_owner = holders.groupBy("value", "_owner").agg(F.count("_repository").alias("repositories"))
    ownership = materialize(by_owner.groupBy("value").agg(F.count("_owner").alias("owners"), F.sum("repositories").alias("repositories")))
    told = spans.join(ownership, "value").withColumn("live", F.col("owners") < SHARED_OWNERS)
    told = told.filter("live or span.kind != 'random'")
    item = F.struct("span.kind", "span.start", "span.end", "value", "owners", "repositories", "live")
    by_row = told.groupBy("_row").agg(F.collect_list(F.struct("span.start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("span.kind")), item.alias("item"))).alias("secrets"))
    by_row = by_row.select("_row", F.transform(F.array_sort("secrets"), lambda x: x["item"]).cast(_SPANS).alias("secrets"))
    with_any = found.filter(F.size("_spans") > 0).join(by_row, "_row", "left")
    without = found.filter(F.size("_spans") == 0).withColumn("secrets", F.lit(None).cast(_SPANS))
    return with_any.unionByName(without).withColumn("secrets", F.coalesce("secrets", F.array().cast(_SPANS))).drop("_row", "_spans")
