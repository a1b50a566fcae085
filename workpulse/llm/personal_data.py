"""Personal data in text: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns give the base spans.  They miss numbers that run into their
neighbours or are written loosely, so looser patterns propose further spans.
Labelers vote on every span: pattern, checksum, gazetteer, surrounding words
and neighbouring characters.  Nobody knows the truth: expectation-maximisation
estimates how reliable each labeler is from their agreement over the whole
corpus, and a classifier over a span's written form learns from the outcome.
It decides which of the proposed spans are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workpulse.session import scratch_path

KINDS = ("email", "ip", "card", "phone")
CERTAIN = 0.9

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

LOOSE = (
    (0, re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63}(?: ?[\[(](?:dot|DOT)[\])] ?[A-Za-z0-9-]{1,63}|\.[A-Za-z0-9-]{1,63}){1,4}")),
    (2, re.compile(r"(?<![0-9])(?:[0-9]{16}|[0-9]{4}(?:([ -])[0-9]{4})(?:\1[0-9]{4}){2})(?![0-9])")),
    (3, re.compile(r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")),
)

# Endings of mail domains, first digits of card issuers, and words that name what follows.
MAIL_ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu")
ISSUER_DIGITS = "3456"
NAMING = (
    re.compile(r"mail|contact|write to|correo|courriel", re.I), re.compile(r"\bip\b|host|server|address|adresse", re.I),
    re.compile(r"card|visa|credit|karte|carte|tarjeta", re.I), re.compile(r"phone|tel|call|mobile|fax|ruf", re.I))
MISLEADING = re.compile(r"order|invoice|isbn|version|serial|\bref\b|ticket|bestell|factura|facture", re.I)

FOUND = "doc_id long, base array<struct<kind:int,start:long,end:long>>, proposed array<struct<kind:int,start:long,end:long,votes:string,form:string>>, checked array<struct<kind:int,votes:string,form:string>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from their @, so that text without one costs a single search."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the strict patterns, by kind and start."""
    found = [(0, *span) for span in emails(text)]
    if "." in text:
        found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return found


def votes_and_form(text: str, kind: int, start: int, end: int, strict: bool) -> tuple[str, str]:
    """One vote of each labeler (y, n, or - for no opinion) and the written form of a span."""
    span, before = text[start:end], text[max(0, start - 40):start]
    digits = digits_of(span)
    if kind == 0:
        checked, listed = "y" if span.count("@") == 1 or "(" in span or "[" in span else "n", span.rsplit(".", 1)[-1].lower() in MAIL_ENDINGS
    elif kind == 1:
        checked, listed = "y" if digits != "0000" else "n", not span.startswith(("0.", "127.", "255."))
    elif kind == 2:
        checked, listed = "y" if luhn(digits) else "n", digits[0] in ISSUER_DIGITS
    else:
        checked, listed = "y" if 8 <= len(digits) <= 15 else "n", "+" in span or "(" in span or len(digits) == 10
    named = "n" if MISLEADING.search(before) else "y" if NAMING[kind].search(before) else "-"
    around = (text[start - 1:start] + text[end:end + 1]) or " "
    alone = "y" if all(c.isspace() or c in ".,;:()<>\"'" for c in around) else "n"
    shape = re.sub(r"([a-z0])\1*", r"\1", re.sub(r"[0-9]", "0", re.sub(r"[^\W\d_]+", "a", span)))
    form = f"{KINDS[kind]} {shape if len(shape) <= 12 else 'long'} {min(len(digits), 20)} {checked} {alone}"
    return ("y" if strict else "-") + checked + ("y" if listed else "n") + named + alone, form


def proposed_spans(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Loosely written spans that touch no base span and none proposed before them."""
    taken, found = bytearray(len(text)), []
    for _, start, end in base:
        taken[start:end] = b"\x01" * (end - start)
    for kind, pattern in LOOSE:
        if kind == 0 and "(at)" not in text.lower() and "[at]" not in text.lower():
            continue
        new = [(kind, *m.span()) for m in pattern.finditer(text) if taken.find(1, *m.span()) < 0]
        for _, start, end in new:
            taken[start:end] = b"\x01" * (end - start)
        found += new
    return found


def scan(docs: DataFrame) -> DataFrame:
    """Base and proposed spans of ``docs(doc_id, text)``, with the votes on each."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part, rows = batch.slice(first, 512), []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    text = text or ""
                    base = base_spans(text)
                    more = [(*span, *votes_and_form(text, *span, False)) for span in proposed_spans(text, base)]
                    rows.append({
                        "doc_id": doc_id, "base": [dict(zip(("kind", "start", "end"), span)) for span in base],
                        "proposed": [dict(zip(("kind", "start", "end", "votes", "form"), span)) for span in more],
                        "checked": [dict(zip(("kind", "votes", "form"), (span[0], *votes_and_form(text, *span, True)))) for span in base]})
                yield pa.RecordBatch.from_pylist(rows, schema=FOUND_ARROW)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, FOUND)


SPAN_FIELDS = [("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]
VOTE_FIELDS = [("votes", pa.string()), ("form", pa.string())]
FOUND_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("base", pa.list_(pa.struct(SPAN_FIELDS))),
    ("proposed", pa.list_(pa.struct(SPAN_FIELDS + VOTE_FIELDS))), ("checked", pa.list_(pa.struct(SPAN_FIELDS[:1] + VOTE_FIELDS)))])


def vote_counts(found: DataFrame) -> list[tuple[str, str, int]]:
    """(votes, form, spans) over the corpus; votes and forms are cut to a bounded variety."""
    both = F.concat(F.transform("proposed", lambda s: F.struct(s["votes"].alias("votes"), s["form"].alias("form"))),
                    F.transform("checked", lambda s: F.struct(s["votes"].alias("votes"), s["form"].alias("form"))))
    counts = found.select(F.explode(both).alias("s")).groupBy("s.votes", "s.form").count()
    return [(row["votes"], row["form"], row["count"]) for row in counts.orderBy("votes", "form").collect()]


def truth_of(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each row of votes (1, -1 or 0) is on personal data.

    Each labeler has a rate of yes votes on true and on false spans; both, and
    the share of true spans, are re-estimated until they settle.
    """
    truth = np.clip(0.5 + votes.mean(axis=1) / 2, 0.05, 0.95)
    for _ in range(rounds):
        logs = []
        for weight in (truth * counts, (1 - truth) * counts):
            yes, no = weight @ (votes > 0) + 1, weight @ (votes < 0) + 1
            share = np.log((weight.sum() + 1) / (counts.sum() + 2))
            logs.append(share + (votes > 0) @ np.log(yes / (yes + no)) + (votes < 0) @ np.log(no / (yes + no)))
        truth = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -30, 30)))
    return truth


def accepted_forms(counted: list[tuple[str, str, int]], steps: int = 300) -> list[str]:
    """The written forms that the classifier takes for personal data.

    A logistic regression over the parts of a form, trained on every span of
    the corpus with its estimated truth as a soft label.  No spans: no forms.
    """
    if not counted:
        return []
    votes = np.array([[{"y": 1, "n": -1, "-": 0}[vote] for vote in row[0]] for row in counted])
    counts = np.array([row[2] for row in counted], dtype=float)
    truth = truth_of(votes, counts)
    parts = [[f"{i}{part}" for i, part in enumerate(row[1].split(" "))] + [row[1]] for row in counted]
    places = {part: i for i, part in enumerate(sorted({part for row in parts for part in row}))}
    x = np.zeros((len(parts), len(places) + 1))
    x[:, -1] = 1
    for i, row in enumerate(parts):
        x[i, [places[part] for part in row]] = 1
    weights, squares, share = np.zeros(x.shape[1]), np.full(x.shape[1], 1e-8), counts / counts.sum()
    importance = np.sqrt(share) / np.sqrt(share).sum()
    for _ in range(steps):
        slope = ((1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - truth) * importance) @ x + 1e-5 * weights
        squares += slope * slope
        weights -= 0.5 * slope / np.sqrt(squares)
    sure = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) >= CERTAIN
    return sorted({row[1] for row, taken in zip(counted, sure) if taken})


def find_spans(docs: DataFrame) -> DataFrame:
    """doc_id, ``base`` and ``spans`` (base and added ones), each ordered by kind and start.

    Null and empty texts have no spans; repeated rows are scanned each.
    """
    path = scratch_path(docs.sparkSession, "spans")
    scan(docs).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    accepted = F.array(*map(F.lit, accepted_forms(vote_counts(found)))).cast("array<string>")
    added = F.transform(F.filter("proposed", lambda s: F.array_contains(accepted, s["form"])),
                        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", F.array_sort("base").alias("base"), F.array_sort(F.concat("base", added)).alias("spans"))


def number_of(spans: str, kind: int) -> Column:
    """How many of the spans are of one kind, by its place in ``KINDS``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: str):
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets.

    The corpus is read twice: once to learn which forms count, once to rewrite.
    """
    accepted = frozenset(accepted_forms(vote_counts(scan(docs))))

    def clean(text: str | None) -> str | None:
        base = base_spans(text or "")
        spans = sorted([span[1:] + span[:1] for span in base] + [
            (start, end, kind) for kind, start, end in proposed_spans(text or "", base)
            if votes_and_form(text, kind, start, end, False)[1] in accepted])
        if not spans:
            return text
        out, at = [], 0
        for start, end, kind in spans:
            if start >= at:
                out += [text[at:start], f"<{KINDS[kind]}>"]
            at = max(at, end)
        return "".join(out) + text[at:]

    def rewrite(texts: pa.Array) -> pa.Array:
        return pa.array([clean(text) for text in texts.to_pylist()], pa.string())

    rewrite.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return docs.withColumn("text", F.arrow_udf(rewrite, "string")("text"))
