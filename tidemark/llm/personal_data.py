"""Personal data in texts: mail and IP addresses, payment cards and phone numbers.

Strict patterns find well-formed spans, which are always reported.  Loose
generators propose further, overlapping spans such as numbers in unusual
groups or spelled-out mail addresses.  Gradient-boosted trees judge those by
their format and context, and spans above a calibrated threshold are added.
The trees learn from a bounded sample of the texts, in which confirmed spans are
rewritten into forms that the strict patterns miss, or replaced by dates, order
numbers and card numbers that fail their check.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.boosting import BoostedTrees, threshold_for_precision, train_boosted_trees
from tidemark.llm.sampling import hashed_sample

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind after the first digit keeps long digit runs from being tried again at every digit.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?<![0-9][0-9])(?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE_NUMBER = re.compile(r"[0-9](?<![0-9][0-9])(?:[ ()./_-]{0,2}[0-9]){6,}")
_LONG_NUMBER = re.compile(r"[0-9](?<![0-9][0-9])[0-9]{12,18}(?![0-9])")
_DIALLED = re.compile(r"\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,3}(?![0-9])")
_LOOSE_MAIL = re.compile(r"(?:@|\(at\)|\[at\])[A-Za-z0-9-]+")
_DOTTED = re.compile(r"[A-Za-z0-9.-]*")
_CONTEXT = re.compile(r"mail|contact|phone|tel|call|mobile|fax|card|visa|account|ip|host|server|id|ref|no\b", re.IGNORECASE)
_DATE = re.compile(r"(?:19|20)[0-9]{2}([-./])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([-./])[01]?[0-9]\2(?:19|20)[0-9]{2}")
_DOUBLED = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]  # digit sums of doubled digits


def passes_luhn(digits: str) -> bool:
    values = [ord(c) - 48 for c in digits]
    return (sum(values[-1::-2]) + sum(_DOUBLED[v] for v in values[-2::-2])) % 10 == 0


def _digits(span: str) -> str:
    return "".join(c for c in span if "0" <= c <= "9")


def _emails(text: str) -> list[Span]:
    """As a left-to-right search for local part, @ and domain would find them, but anchored at each @."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            out.append((start, done))
        at = text.find("@", max(at + 1, done))
    return out


def strict_spans(text: str) -> dict[str, list[Span]]:
    """Well-formed spans per kind, leftmost first and without overlap within a kind."""
    if not text:
        return {kind: [] for kind in KINDS}
    return {
        "email": _emails(text),
        "ip": [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))],
        "card": [m.span() for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)],
        "phone": [m.span() for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15],
    }


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Loose proposals, which may overlap: longer groups of digits, with and without what joins them,
    and everything around an @ or (at)."""
    out = []
    for m in _LOOSE_NUMBER.finditer(text):
        start, end = m.span()
        digits = len(_digits(m[0]))
        kind = "ip" if m[0].count(".") == 3 and digits <= 12 else "card" if digits >= 13 else "phone"
        out.append((kind, start, end))
        opened = start - 1 if text[start - 1:start] in ("(", "+") else start
        if text[opened - 1:opened] == "+":
            opened -= 1
        if opened < start:
            out.append((kind, opened, end))
    for m in _LOOSE_MAIL.finditer(text):
        start = m.start() - len(_LOCAL_PART.search(text[max(0, m.start() - 64):m.start()])[0])
        out.append(("email", start, _DOTTED.match(text, m.end()).end()))
    out += [("card", *m.span()) for m in _LONG_NUMBER.finditer(text)]
    out += [("phone", *m.span()) for m in _DIALLED.finditer(text)]
    return sorted(set(out))


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of the span and what stands around it."""
    span, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 12]
    groups = re.findall(r"[0-9]+", span)
    return [KINDS.index(kind), end - start, sum(map(len, groups)), len(groups),
            max(map(len, groups), default=0), min(map(len, groups), default=0),
            span.count(" "), span.count("."), span.count("-"), span.count("("), float(span[:1] == "+"), span.count("@"),
            float(before[-1:].isalnum()), float(after[:1].isalnum()), float(before[-1:] in "/=_#"),
            float(bool(_CONTEXT.search(before))), float(sum(map(str.isdigit, before + after))),
            float(len(digits := _digits(span)) >= 13 and passes_luhn(digits))]


@dataclass
class SpanModel:
    trees: BoostedTrees
    threshold: float

    def added(self, text: str, strict: dict[str, list[Span]]) -> list[tuple[str, int, int]]:
        """Candidates above the threshold that touch no strict span; of overlapping ones the likeliest."""
        taken = sorted(span for spans in strict.values() for span in spans)
        free = [c for c in candidates(text) if not any(s < c[2] and c[1] < e for s, e in taken)] if text else []
        if not free or self.threshold > 1:
            return []
        p = self.trees.probability(np.array([features(text, *c) for c in free]))
        out: list[tuple[str, int, int]] = []
        for i in np.argsort(-p, kind="stable"):
            if p[i] >= self.threshold and not any(s < free[i][2] and free[i][1] < e for _, s, e in out):
                out.append(free[i])
        return out


def _loosened(kind: str, span: str, rng: random.Random) -> str:
    """The same data in a form that the strict patterns miss; an IP address has none."""
    digits = _digits(span)
    if kind == "email":
        return span.replace("@", rng.choice(("(at)", "[at]")))
    if kind == "card":
        return rng.choice((".", "/", "_", "  ")).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    if kind == "phone":
        area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
        return rng.choice((f"({area}) {office}-{line}", f"{area}-{office}-{line}", f"{area}.{office}.{line}", f"{area} {office} {line}"))
    return span


def _harmless(rng: random.Random) -> str:
    """A date, an order number, or a card number that fails its check."""
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    year, month, day = rng.randint(1990, 2035), rng.randint(1, 12), rng.randint(1, 28)
    card = number(16)
    card = card[:-1] + str((int(card[-1]) + passes_luhn(card)) % 10)
    return rng.choice((f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{year}-{number(7)}", number(rng.randint(7, 12)),
                       f"{number(3)}-{number(7)}-{number(7)}", card, rng.choice(".-/ ").join(card[i:i + 4] for i in range(0, 16, 4))))


def practice_text(text: str, rng: random.Random) -> tuple[str, list[tuple[str, int, int]], list[Span]]:
    """The text with its strict spans rewritten or replaced, the personal data in it, and all changed places."""
    pieces, personal, changed, done, size = [], [], [], 0, 0
    for start, end, kind in sorted((*span, kind) for kind, spans in strict_spans(text).items() for span in spans):
        if start < done:
            continue
        kept = rng.random() < 0.6
        new = _loosened(kind, text[start:end], rng) if kept else _harmless(rng)
        size += start - done
        pieces += [text[done:start], new]
        if kept:
            personal.append((kind, size, size + len(new)))
        changed.append((size, size + len(new)))
        size, done = size + len(new), end
    return "".join([*pieces, text[done:]]), personal, changed


def train_span_model(texts: list[str], precision: float = 0.98) -> SpanModel:
    """Learns which loose candidates are personal data; every fourth text sets the threshold.

    Of the texts' other numbers only dates count as harmless, since the rest may be personal data.
    """
    x, y, held = [], [], []
    for i, original in enumerate(texts):
        text, personal, changed = practice_text(original or "", random.Random(i))
        for candidate in candidates(text):
            _, start, end = candidate
            if any(s < end and start < e for s, e in changed) or _DATE.fullmatch(text, start, end):
                x.append(features(text, *candidate))
                y.append(candidate in personal)
                held.append(i % 4 == 3)
    if not x:
        return SpanModel(BoostedTrees(), 1.1)
    x, y, held = np.array(x), np.array(y, float), np.array(held)
    trees = train_boosted_trees(x[~held], y[~held])
    return SpanModel(trees, max(0.5, threshold_for_precision(trees.probability(x[held]), y[held], precision)))


def fit_spans(documents: DataFrame, sample: int = 4000, id_column: str = "doc_id", text_column: str = "text") -> SpanModel:
    """Trains on about ``sample`` texts that hold an @ or a longer group of digits."""
    rows = hashed_sample(documents.where(F.col(text_column).rlike(r"@|[0-9][ ().-]?[0-9]{3}")), F.col(id_column), sample)
    texts = sorted(r[0] for r in rows.select(text_column).collect())
    return train_span_model([texts[i] for i in np.random.default_rng(3).permutation(len(texts))])


SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "long").add("end", "long"))


def find_personal_data(documents: DataFrame, model: SpanModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """(id, strict, added): spans in code points, end exclusive, by kind and start.

    One row per input row; a null or empty text has no spans.  Rows are judged
    one by one, so repeated and null ids do no harm.
    """
    rows = documents.select(id_column, F.col(text_column).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strict, added = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                found = strict_spans(text)
                more = shared.value.added(text, found)
                strict.append([{"kind": k, "start": s, "end": e} for k in KINDS for s, e in found[k]])
                added.append([{"kind": k, "start": s, "end": e} for k, s, e in sorted(more, key=lambda c: (KINDS.index(c[0]), c[1]))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(strict, spans), pa.array(added, spans)],
                                             names=[id_column, "strict", "added"])

    return rows.mapInArrow(find, T.StructType([rows.schema[0], T.StructField("strict", SPANS), T.StructField("added", SPANS)]))
