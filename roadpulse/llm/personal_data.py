"""Personal data in texts: exact patterns, and a character tagger for what people write to escape them.

The tagger (see :mod:`roadpulse.llm.sequence_tagger`) learns from the spans that the patterns find, as they stand and
rewritten into forms that the patterns miss: addresses in words, phone numbers without a country code, numbers with other
signs between their parts.  What it finds must still hold a possible address or number, so it reads all places where one
could stand: around every name after an "at" that goes on after a dot, and around every group of digits long enough.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.sequence_tagger import WINDOW, Tagger, encode

KINDS = ("email", "ip", "card", "phone")
#: Distinct windows with a span, and without one, that the tagger is trained on at most.
TRAINING_SPANS, TRAINING_OTHERS = 1500, 3000
#: Least mean probability of a span that only the tagger sees.
SURE = 0.9

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
#: Where a span of the tagger could stand, see :func:`possible`: an address, four short numbers, or at least nine digits.
_WRITTEN_ADDRESS = re.compile(r"(?:@|\bat\b)\W{0,4}[A-Za-z0-9-]+\W{0,4}(?:\.|\bdot\b)\W{0,4}[A-Za-z]{2}", re.I)
_NUMBERS = re.compile(r"[0-9]{1,3}(?:[^0-9]{1,5}[0-9]{1,3}){3}|[0-9](?:[^0-9]{0,3}[0-9]){8,}")
_PLACE = re.compile(f"{_WRITTEN_ADDRESS.pattern}|{_NUMBERS.pattern}", re.I)
#: Characters around such a place that the tagger reads too.
CONTEXT = 40


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each at sign outwards, which takes a time in proportion to the text whatever it holds."""
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    other = sum(int(d) for d in digits[-1::-2])
    return (other + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all spans that the patterns find, sorted; kinds are places in :data:`KINDS`."""
    spans = [(s, 0, e) for s, e in _emails(text)]
    for m in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def rewritten(kind: int, span: str, rng: np.random.Generator) -> str:
    """A span in a form that the patterns miss."""
    pick = lambda *forms: forms[rng.integers(len(forms))]
    if kind == 0:
        name, _, host = span.partition("@")
        brackets = pick(("", ""), ("(", ")"), ("[", "]"))
        at, dot = (f" {brackets[0]}{word}{brackets[1]} " for word in ("at", "dot"))
        return name + at + host.replace(".", pick(".", dot))
    digits = _NOT_DIGIT.sub("", span)
    if kind == 1:
        return span.replace(".", pick("[.]", " . ", " dot "))
    if kind == 2:
        return pick(".", "/", "_").join(digits[i : i + 4] for i in range(0, len(digits), 4))
    local = "0" + digits[2:]
    area, rest = local[:3], local[3:]
    return pick(f"({area}) {rest[:4]} {rest[4:]}", f"{area}-{rest[:3]}-{rest[3:]}", f"{area} {rest[:4]} {rest[4:]}", f"{area}/{rest}")


def possible(kind: int, span: str) -> bool:
    """Whether a span that only the tagger sees can be what it says."""
    digits = _NOT_DIGIT.sub("", span)
    if kind == 0:
        return _WRITTEN_ADDRESS.search(span, 1) is not None
    if kind == 1:
        parts = re.findall("[0-9]+", span)
        return len(parts) == 4 and all(len(part) <= 3 and int(part) <= 255 for part in parts)
    return 14 <= len(digits) <= 19 and passes_luhn(digits) if kind == 2 else 9 <= len(digits) <= 15


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A window around each pattern span, and from each text one that holds none.

    Where a window starts depends on its words alone, so copies of a passage give equal windows.
    """
    for batch in batches:
        rows = []
        for text in batch["body"].to_pylist():
            spans = pattern_spans(text or "")
            for s, kind, e in spans:
                start = max(0, s - zlib.crc32(text[s:e].encode("utf-8", "replace")) % (WINDOW // 2))
                if e - start <= WINDOW:
                    rows.append((text[start : start + WINDOW], s - start, kind, e - start))
            start = zlib.crc32((text or "")[:WINDOW].encode("utf-8", "replace")) % max(1, len(text or "") - WINDOW)
            if text and not any(s < start + WINDOW and e > start for s, _, e in spans):
                rows.append((text[start : start + WINDOW], -1, -1, -1))
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), *[pa.int32()] * 3))], names=["body", "start", "kind", "end"])


def train_tagger(texts: DataFrame) -> Tagger | None:
    """A tagger that learns from the pattern spans in ``texts`` (body); None where the patterns find nothing.

    Windows without a pattern span count as free of personal data, so forms that are both common in ``texts`` and unknown to
    the patterns are learnt less surely.  It sees distinct windows only, those with the smallest hashes, as many as :data:`TRAINING_SPANS` and
    :data:`TRAINING_OTHERS` allow.
    """
    windows = texts.mapInArrow(_training_windows, "body string, start int, kind int, end int").distinct()
    drawn = lambda rows, most: rows.orderBy(F.xxhash64("body"), "start").limit(most)
    windows = drawn(windows.filter("kind >= 0"), TRAINING_SPANS).unionByName(drawn(windows.filter("kind < 0"), TRAINING_OTHERS))
    rows = sorted(tuple(r) for r in windows.collect())
    if not any(kind >= 0 for _, _, kind, _ in rows):
        return None
    rng = np.random.default_rng(11)
    examples = []
    for body, start, kind, end in rows:
        found = [(start, kind, end)] if kind < 0 else pattern_spans(body)
        examples.append((body, found))
        for _ in range(2 if kind >= 0 else 0):
            new = rewritten(kind, body[start:end], rng)
            before = body[max(0, start - int(rng.integers(WINDOW // 2))) : start]
            others = [(s - start + len(before), k, e - start + len(before)) for s, k, e in found if start - len(before) <= s and e <= start]
            examples.append((before + new + body[end:], [*others, (len(before), kind, len(before) + len(new))]))
    x, y = np.full((len(examples), WINDOW), 32, np.uint8), np.zeros((len(examples), WINDOW), np.int64)
    for i, (body, spans) in enumerate(examples):
        x[i, : len(body)] = encode(body[:WINDOW])
        for s, kind, e in spans:
            if kind >= 0:
                y[i, s:e] = kind + 1
    return Tagger(len(KINDS) + 1).fit(x, y)


def _places(text: str) -> list[tuple[int, int]]:
    """Stretches of a text around all places where the tagger could find a span."""
    stretches: list[tuple[int, int]] = []
    for m in _PLACE.finditer(text):
        start, end = max(0, m.start() - CONTEXT), min(len(text), m.end() + CONTEXT)
        if stretches and start <= stretches[-1][1]:
            start = stretches.pop()[0]
        stretches.append((start, end))
    return stretches


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int]]]:
    """(start, kind, end) of the spans that the tagger is sure of, for each text."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    stretches = [(i, start, text[start:end]) for i, text in enumerate(texts) for start, end in _places(text)]
    for (i, begin, text), chance in zip(stretches, tagger.chances([text for _, _, text in stretches])):
        tags = chance.argmax(axis=1)
        edges = [0, *(np.flatnonzero(np.diff(tags)) + 1), len(tags)]
        for s, e in zip(edges, edges[1:]):
            if s < e and tags[s] and chance[s:e, tags[s]].mean() >= SURE and possible(int(tags[s]) - 1, text[s:e]):
                start = begin + int(s) + e - s - len(text[s:e].lstrip())
                found[i].append((int(start), int(tags[s]) - 1, int(start) + len(text[s:e].strip())))
    return found


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def _digest(tagger: Tagger | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch["body"].to_pylist()]
            bases = [pattern_spans(text) for text in texts]
            spans = [list(base) for base in bases]
            for base, both, new in zip(bases, spans, tagged_spans(texts, tagger) if tagger else []):
                both += [(s, k, e) for s, k, e in new if not any(b[0] < e and s < b[2] for b in base)]
            counts = [pa.array([sum(s[1] == k for s in b) for b in bases], pa.int64()) for k in range(len(KINDS))]
            digests = [hashlib.sha256(_listed(b).encode()).hexdigest() for b in bases]
            yield pa.record_batch(
                [batch["id"], *counts, pa.array(digests, pa.string()), pa.array([_listed(sorted(s)) for s in spans], pa.string())],
                names=["id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
            )

    return run


def find_personal_data(spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of each document, one row per input row.

    Returns the id, ``n_<kind>`` and ``base_sha256`` of the pattern spans, and ``spans``: these and the tagger's, as
    ``kind:start:end``.  A span of the tagger counts only where it overlaps no pattern span.

    Ids are bigint.  Null and empty texts have no spans; repeated rows are each reported; a table in which the patterns find
    nothing teaches the tagger nothing and has no spans; other columns are ignored.
    """
    read = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("body"))
    columns = "".join(f", n_{k} bigint" for k in KINDS)
    digest = read.mapInArrow(_digest(train_tagger(read.select("body"))), f"id bigint{columns}, base_sha256 string, spans string")
    return digest.withColumnRenamed("id", id_col)
