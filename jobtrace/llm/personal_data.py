"""Finding e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find most of it, and what they find always counts. Looser
patterns propose more spans: addresses written out, numbers without a country
code. On these, labelers vote or abstain: the shape, lists of known endings and
prefixes, and words nearby. Expectation-maximisation estimates over the whole
corpus how far to trust each labeler on each kind, and the resulting
probabilities train the classifier that decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrace.llm import weak_labels
from jobtrace.llm.weak_labels import ABSTAIN, NO, YES
from jobtrace.session import materialize

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
#: An address starts with a whole number, so a long run of digits is tried only once.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Looser forms: "name at host dot com", and numbers in groups, as cards and phones are written.
_LOOSE = {
    "email": re.compile(r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]+(?: ?[\[(] ?(?:@|at) ?[\])] ?| ?@ ?| at )[a-z0-9-]+(?:(?: ?[\[(] ?(?:\.|dot) ?[\])] ?| ?\. ?| dot )[a-z0-9-]+)+\b"),
    "card": re.compile(r"(?<![0-9.-])[0-9]{4}(?:[ -]?[0-9]){9,11}(?![0-9.-])"),
    "phone": re.compile(r"(?<![0-9A-Za-z.+-])(?:\([0-9]{2,4}\) ?|0[0-9]{1,4}[ /-]|[0-9]{3}[ .-])[0-9]{2,4}(?:[ .-][0-9]{2,4}){1,3}(?![0-9A-Za-z-])"),
}
#: Endings of hosts, and first digits of card issuers and of phone numbers dialled within a country.
KNOWN = {
    "email": re.compile(r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|eu|ch|at|us|ca|au)$"),
    "card": re.compile(r"3[47]|30[0-5]|3[68]|4|5[1-5]|6011|65"),
    "phone": re.compile(r"\(?0[1-9]|\(?[2-9][0-9]{2}\)?[ .-]?[2-9]"),
}
#: Words before a span that speak for it, and words that speak for another number.
NEARBY = {
    "email": re.compile(r"(?i)\b(e-?mail|mail|contact|write|kontakt|correo|courriel)\b"),
    "card": re.compile(r"(?i)\b(card|visa|mastercard|amex|credit|karte|carte|tarjeta)\b"),
    "phone": re.compile(r"(?i)\b(phone|tel|telefon|téléphone|teléfono|call|fax|mobile|cell)\b"),
}
OTHERWISE = re.compile(r"(?i)\b(order|invoice|isbn|issn|version|page|lines?|serial|id|no|nr|item)\b[ .:#]*$")
CONTEXT_CHARS = 30
WRITTEN_OUT = re.compile(r"(?i)\bat\b.*\bdot\b")
#: Probability from which the classifier adds a span.
ADDED_FROM = 0.9
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("votes", pa.int32())])
SPANS = "array<struct<kind: string, start: int, end: int, votes: int>>"
_STRICT = -1


def _is_byte(digits: str) -> bool:
    """Whether a number of any length, leading zeros included, is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def luhn(digits: str) -> bool:
    double = sum(divmod(2 * int(d), 10)[0] + divmod(2 * int(d), 10)[1] for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + double) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, looked up from their ``@``: what stands before it
    begins where another character or the last address ends."""
    done = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield start, (done := m.end())


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """What the strict patterns find, by kind and place."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_is_byte(part) for part in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]


def loose_spans(text: str, strict: list[tuple[str, int, int]]) -> list[tuple[str, int, int, tuple[int, ...]]]:
    """Further candidates that no strict span touches, with the labelers' votes."""
    found = []
    taken = bytearray(len(text))
    for _, start, end in strict:
        taken[start:end] = b"\1" * (end - start)
    for kind, pattern in _LOOSE.items():
        for m in pattern.finditer(text):
            start, end = m.span()
            if 1 in taken[start:end]:
                continue
            before, number = text[max(0, start - CONTEXT_CHARS) : start], re.sub("[^0-9]", "", m[0])
            shape = {"email": WRITTEN_OUT.search(m[0]) is not None, "card": len(number) in (13, 14, 15) and luhn(number), "phone": 9 <= len(number) <= 12}[kind]
            votes = (
                YES if shape else NO,
                YES if (KNOWN[kind].search if kind == "email" else KNOWN[kind].match)(m[0]) else NO,
                NO if OTHERWISE.search(before) else YES if NEARBY[kind].search(before) else ABSTAIN,
            )
            found.append((kind, start, end, votes))
            taken[start:end] = b"\1" * (end - start)
    return found


LABELERS = 3


def _packed(kind: str, votes: tuple[int, ...]) -> int:
    return KINDS.index(kind) * 3**LABELERS + sum(v * 3**k for k, v in enumerate(votes))


def _unpacked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kinds and votes of packed numbers."""
    return keys // 3**LABELERS, keys[:, None] // 3 ** np.arange(LABELERS) % 3


def train_classifier(votes: np.ndarray, kinds: np.ndarray, target: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logistic regression of the estimated truth on the kind and each labeler's vote
    on this kind; returns the probability for each row. Newton's steps with a
    small penalty."""
    x = np.hstack([np.eye(len(KINDS))[kinds], *(np.eye(3 * len(KINDS))[3 * kinds + v] for v in votes.T)])
    w = np.zeros(x.shape[1])
    scale = weights / max(weights.max(initial=1), 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (scale * (target - p)) - 0.001 * w
        w += np.linalg.solve((x.T * (scale * p * (1 - p) + 1e-9)) @ x + 0.001 * np.eye(len(w)), slope)
        w = np.clip(w, -20, 20)
    return 1 / (1 + np.exp(-x @ w))


def find_personal_data(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``personal_data``: kind, start and end (code points) of
    every span, by kind and place; ``votes`` is -1 on what the strict patterns
    found. A null text has none. A column of that name is replaced."""
    kept = [c for c in docs.columns if c not in (text, "personal_data")] + [text] * keep_text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch.column(0):
                value = value.as_py() or ""
                strict = strict_spans(value)
                spans = [(*s, _STRICT) for s in strict] + [(kind, a, b, _packed(kind, votes)) for kind, a, b, votes in loose_spans(value, strict)]
                out.append([dict(zip(("kind", "start", "end", "votes"), s)) for s in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))])
            columns = [*batch.columns[1:], *[batch.column(0)] * keep_text, pa.array(out, pa.list_(_SPAN))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "personal_data"])

    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
    found = materialize(docs.select(text, *(c for c in kept if c != text)).mapInArrow(run, schema + f"personal_data {SPANS}"))
    # There are at most as many patterns of votes as kinds times 3 to the number of labelers.
    patterns = found.select(F.explode("personal_data.votes").alias("votes")).filter(F.col("votes") != _STRICT).groupBy("votes").count().collect()
    keys, weights = np.array([r[0] for r in patterns], int), np.array([r[1] for r in patterns], float)
    kinds, votes = _unpacked(keys)
    likely = np.zeros(len(keys))
    for kind in np.unique(kinds):
        own = kinds == kind
        likely[own] = weak_labels.posterior(votes[own], *weak_labels.fit(votes[own], weights[own]))
    added = keys[train_classifier(votes, kinds, likely, weights) >= ADDED_FROM].tolist() if len(keys) else []
    return found.withColumn("personal_data", F.filter("personal_data", lambda s: s["votes"].isin(_STRICT, *added)))


def masked(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of ``personal_data`` replaced by its kind, as in
    ``<email>``; overlapping spans are replaced together, by the kind of the first
    and longest. Drops the spans."""
    spans = F.array_sort(F.transform("personal_data", lambda s: F.struct(s["start"], (-s["end"]).alias("longest"), s["end"], s["kind"])))
    step = lambda seen, s: F.when(s["start"] < seen["end"], F.struct(seen["out"].alias("out"), F.greatest(seen["end"], s["end"]).alias("end"))).otherwise(
        F.struct(F.concat(seen["out"], F.substring(F.col(text), seen["end"] + 1, s["start"] - seen["end"]), F.lit("<"), s["kind"], F.lit(">")).alias("out"), s["end"].alias("end"))
    )
    rest = lambda seen: F.concat(seen["out"], F.substring(F.col(text), seen["end"] + 1, F.length(text)))
    new = F.aggregate(spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("end")), step, rest)
    return docs.withColumn(text, F.when(F.size("personal_data") > 0, new).otherwise(F.col(text))).drop("personal_data")
