"""Column-level parsers and scalar metrics for accounting fields.

Every helper returns a ``pyspark.sql.Column`` built only from Spark's own
functions, so the work stays inside whole-stage code generation: no Python
UDF is involved anywhere in the job pipeline.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact `YYYY-MM-DDTHH:MM:SS`: four-two-two digits, `T`, two-two-two digits.
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"

# A host list: letters, then either digits or `[piece|piece...]`, a piece
# being digits or digits-digits.
NODE_LIST_SHAPE = r"^[A-Za-z]+(\d+|\[\d+(-\d+)?(\|\d+(-\d+)?)*\])$"

# `[D-]HH:MM:SS` with any number of digits in each part.
TIME_LIMIT_SHAPE = r"^(?:(\d+)-)?(\d+):(\d+):(\d+)$"

# Order matters: the first state that occurs as a substring wins.
EXIT_CLASSES = ["COMPLETED", "TIMEOUT", "CANCELLED", "FAILED", "NODE_FAIL", "RUNNING", "OUT_OF_MEMORY"]

# Reservation labels that keep their own purpose; everything else is DAT.
KEPT_PURPOSES = ["job", "reservation", "PreventMaint", "fixnodes", "GPUMaint", "wlmtest"]

NODE_RANGE_TYPE = "array<struct<lo:int,hi:int>>"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Zone-less timestamp when the text is exactly ``YYYY-MM-DDTHH:MM:SS`` and a real
    calendar time, else null (``Unknown``, ``None``, spaces, 30 February ...)."""
    t = col_(text)
    return F.when(t.rlike(TIMESTAMP_SHAPE), t.try_cast("timestamp_ntz"))


def format_timestamp(ts: Column | str) -> Column:
    """Inverse of :func:`parse_timestamp`: ``YYYY-MM-DDTHH:MM:SS`` text, the same in
    any session time zone."""
    return F.translate(F.substring(col_(ts).cast("string"), 1, 19), " ", "T")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``; wall-clock, no zone rules."""
    return F.timestamp_diff("SECOND", col_(start), col_(end))


def null_if_blank_token(piece: Column) -> Column:
    """An export field that is empty or exactly ``None`` is missing."""
    return F.when((piece == "") | (piece == "None"), F.lit(None).cast("string")).otherwise(piece)


def canonical_state(state: Column | str) -> Column:
    """``CANCELLED by <digits>`` at the start becomes ``CANCELLED``; the rest stays."""
    return F.regexp_replace(col_(state), r"^CANCELLED by [0-9]+", "CANCELLED")


def classify_purpose(reservation: Column | str, kept: list[str] | None = None) -> Column:
    """Purpose of a job from its reservation: ``job`` when none, a kept label when the
    reservation (with every ``debug`` read as ``job``) names one, else ``DAT``."""
    kept = KEPT_PURPOSES if kept is None else kept
    r = col_(reservation)
    renamed = F.replace(r, F.lit("debug"), F.lit("job"))
    return (
        F.when(r.isNull() | (r == ""), F.lit("job"))
        .when(renamed.isin(kept), renamed)
        .otherwise(F.lit("DAT"))
    )


def node_count_int(nnodes: Column | str) -> Column:
    return F.trim(col_(nnodes)).try_cast("int")


def parse_node_list(node_list: Column | str) -> Column:
    """Host list text to ``array<struct<lo,hi>>`` in text order, unmerged.

    ``nid[000010-000013|000016]`` gives ``[(10, 13), (16, 16)]`` and ``nid000000``
    gives ``[(0, 0)]``. Any other shape, a descending piece or an id beyond the int
    range gives null.
    """
    s = col_(node_list)
    pieces = F.regexp_extract_all(s, F.lit(r"(\d+(?:-\d+)?)"), 1)
    ranges = F.transform(
        pieces,
        lambda p: F.struct(
            F.substring_index(p, "-", 1).try_cast("int").alias("lo"), F.substring_index(p, "-", -1).try_cast("int").alias("hi")
        ),
    )
    valid = lambda found: F.forall(found, lambda r: r["lo"].isNotNull() & r["hi"].isNotNull() & (r["lo"] <= r["hi"]))
    # Inside a one-element array the ranges have a name, so they are parsed once, not again for the check.
    checked = F.get(F.transform(F.array(ranges), lambda found: F.when(valid(found), found)), 0)
    return F.when(s.rlike(NODE_LIST_SHAPE), checked).cast(NODE_RANGE_TYPE)


def merge_node_ranges(nodes: Column | str) -> Column:
    """Canonical node set: sorted, disjoint, non-adjacent closed ranges.

    Sorting then one left fold merges overlapping and touching ranges, so the
    result is independent of the input order and idempotent.
    """
    sorted_ranges = F.array_sort(col_(nodes))
    empty = F.array().cast(NODE_RANGE_TYPE)

    def step(acc: Column, r: Column) -> Column:
        last = F.element_at(acc, -1)
        touches = (F.size(acc) > 0) & (r["lo"].cast("long") <= last["hi"].cast("long") + 1)
        merged = F.struct(last["lo"].alias("lo"), F.greatest(last["hi"], r["hi"]).alias("hi"))
        return F.when(
            touches, F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(merged))
        ).otherwise(F.concat(acc, F.array(r)))

    return F.when(col_(nodes).isNotNull(), F.aggregate(sorted_ranges, empty, step))


def node_id_count(merged: Column | str) -> Column:
    """Number of distinct ids in a merged node set."""
    m = col_(merged)
    return F.when(
        m.isNotNull(),
        F.aggregate(m, F.lit(0).cast("long"), lambda acc, r: acc + r["hi"] - r["lo"] + 1),
    )


def parse_time_limit(timelimit: Column | str) -> Column:
    """``[D-]HH:MM:SS`` to seconds; a missing limit is 0, any other text and a
    limit beyond the range of a long are null."""
    t = col_(timelimit)
    clock = F.substring_index(t, "-", -1)

    def part(i: int) -> Column:
        return F.split_part(clock, F.lit(":"), F.lit(i - 1)).try_cast("long")

    days = F.when(t.contains("-"), F.coalesce(F.substring_index(t, "-", 1).try_cast("long"), F.lit(0))).otherwise(F.lit(0))
    terms = (F.try_multiply(days, F.lit(86400)), F.try_multiply(part(2), F.lit(3600)), F.try_multiply(part(3), F.lit(60)))
    total = reduce(F.try_add, terms, part(4))
    return F.when(t.isNull(), F.lit(0).cast("long")).when(t.rlike(TIME_LIMIT_SHAPE), total)


def wasted_seconds(limit_s: Column | str, run_s: Column | str) -> Column:
    """Requested but unused seconds, never below zero; null for an unknown limit."""
    lim, run = col_(limit_s), col_(run_s)
    return F.when(lim.isNotNull() & run.isNotNull(), F.greatest(lim - run, F.lit(0).cast("long")))


def launcher(submit_line: Column | str) -> Column:
    """First run of non-white-space characters of the submit line."""
    word = F.regexp_extract(col_(submit_line), r"^\s*(\S+)", 1)
    return F.when(word != "", word)


def dependency_parent(submit_line: Column | str) -> Column:
    """Digits directly after the first ``afterany:`` or ``afterok:`` that has any, as a long."""
    digits = F.regexp_extract(col_(submit_line), r"(?:afterany|afterok):(\d+)", 1)
    return F.when(digits != "", digits.try_cast("long"))


def split_flags(flags: Column | str) -> Column:
    """Scheduler flags split on every pipe, empty pieces kept."""
    return F.split(col_(flags), r"[|]", -1)


def sched_flag(flag_list: Column | str) -> Column:
    """First flag that starts with ``Sched``."""
    return F.get(F.filter(col_(flag_list), lambda x: x.startswith("Sched")), 0)


def exit_class(state: Column | str) -> Column:
    """First exit class that occurs in the state text, else null."""
    s = col_(state)
    expr = None
    for name in EXIT_CLASSES:
        cond = s.contains(name)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def node_id_from_name(name: Column | str) -> Column:
    """Integer after the letter prefix of a node name such as ``nid000003``."""
    n = col_(name)
    return F.when(n.rlike(r"^[A-Za-z]+\d+$"), F.regexp_extract(n, r"(\d+)$", 1).try_cast("int"))


def truncated_score(numerator: Column, denominator: Column, one_minus: bool = False) -> Column:
    """Integer part (toward zero) of ``num / den * 100`` or ``(1 - num / den) * 100``,
    in doubles and in that order; null for a zero or null denominator."""
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    scaled = ((F.lit(1.0) - ratio) if one_minus else ratio) * F.lit(100.0)
    return F.when(denominator.isNotNull() & (denominator != 0), scaled.try_cast("int"))


def job_id_parts(label: Column | str) -> tuple[Column, Column, Column]:
    """``A`` / ``A_B`` / ``A+B`` job labels to (base id, array index, het offset)."""
    s = col_(label)
    shape = r"^(\d+)(?:([_+])(\d+))?$"
    ok = s.rlike(shape)
    base = F.when(ok, F.regexp_extract(s, shape, 1).try_cast("long"))
    sep = F.regexp_extract(s, shape, 2)
    tail = F.regexp_extract(s, shape, 3).try_cast("long")
    array_index = F.when(ok & (sep == "_"), tail)
    het_offset = F.when(ok & (sep == "+"), tail)
    return base, array_index, het_offset


def plain_number_text(value: Column) -> Column:
    """Numbers as plain decimal text: integral values without a fraction, other
    doubles in their shortest round-trip form, never with an exponent."""
    v = value.cast("double")
    integral = F.when(v == F.floor(v), v.try_cast("decimal(38,0)").cast("string"))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(integral, F.when(v.cast("string").contains("E"), F.regexp_replace(v.try_cast("decimal(38,20)").cast("string"), "0+$", "")), v.cast("string"))
    )
