"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find the certain spans. Looser ones propose further spans, such
as a spelled-out address or a national phone number, which simple labelers vote
on. How far each labeler can be trusted is estimated from all votes in the
corpus, without labelled data, and a classifier trained on the result decides
which proposals to keep.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.texts import by_size, texts_of, whole_texts

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive, and only from the first digit of a run: long runs of digits take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED_EMAIL = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{1,63})+"
)
_NATIONAL_PHONE = re.compile(r"(?<![0-9.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])")

#: National numbers that can exist: neither area nor exchange begins with 0 or 1, and no area is a service code like 911.
_NUMBERING_PLAN = re.compile(r"[2-9](?!11)[0-9]{2}[2-9][0-9]{6}$")

#: Endings of mail domains, and first digits of card numbers by issuer.
DOMAIN_ENDINGS = frozenset("com org net edu gov io de fr es it uk eu ch at nl info".split())
CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65", "35")
#: Words before a span that speak for or against personal data.
_CUES = re.compile(r"\b(?:call|phone|tel|mobile|fax|mail|contact|reach|card|visa|address|login|user|host)", re.I)
_COUNTER_CUES = re.compile(r"\b(?:version|license|isbn|order|page|price|model|figure|section|rfc|total|serial)", re.I)
CONTEXT_CHARS = 40

_SPANS = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "base": pa.bool_(), "signs": pa.string()}))
_SPANS_DDL = "doc_id long, spans array<struct<kind string, start int, end int, base boolean, signs string>>"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for at, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + at % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern, looked for only where there is an @."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if match := _EMAIL.match(text, start):
            end = match.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


def _octets(text: str) -> bool:
    return all(len(part := octet.lstrip("0")) <= 3 and int(part or 0) <= 255 for octet in text.split("."))


def _candidates(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """``kind, start, end`` of every candidate, and whether it is certain; certain ones of a kind come first."""
    yield from (("email", *span, True) for span in _emails(text))
    if "at" in text:
        yield from (("email", *match.span(), False) for match in _SPELLED_EMAIL.finditer(text))
    for match in _IP.finditer(text):
        yield "ip", *match.span(), _octets(match[0])
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13 and 13 <= len(digits := _digits(match[0])) <= 19:
            yield "card", *match.span(), luhn(digits)
    if "+" in text:
        for match in _PHONE.finditer(text):
            yield "phone", *match.span(), 9 <= len(_digits(match[0])) <= 15
    yield from (("phone", *match.span(), False) for match in _NATIONAL_PHONE.finditer(text))


def _signs(text: str, kind: str, start: int, end: int, base: bool) -> str:
    """Votes of the pattern, gazetteer and context labelers (``+``, ``-`` or ``0`` to abstain), then kind and shape."""
    found, before = text[start:end], text[max(0, start - CONTEXT_CHARS) : start]
    if kind == "email":
        listed = re.split(r"[^A-Za-z0-9]+", found)[-1].lower() in DOMAIN_ENDINGS
    elif kind == "card":
        listed = base and _digits(found).startswith(CARD_STARTS)
    elif kind == "ip":
        listed = base and not found.startswith(("0.", "127.", "255."))
    else:
        listed = found[0] == "+" or bool(_NUMBERING_PLAN.match(_digits(found)))
    cue, counter = bool(_CUES.search(before)), bool(_COUNTER_CUES.search(before))
    apart = not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
    votes = ("+" if base else "-") + ("+" if listed else "-") + ("0" if cue == counter else "+" if cue else "-")
    return f"{votes}{kind}{'|' if apart else ''}"


def _spans(text: str) -> list[dict]:
    spans: list[dict] = []
    taken: list[tuple[int, int]] = []
    found = sorted(_candidates(text), key=lambda span: not span[3])
    for kind, start, end, base in found:
        if base:
            taken.append((start, end))
        elif any(start < stop and first < end for first, stop in taken):
            continue  # part of a certain span
        spans.append({"kind": kind, "start": start, "end": end, "base": base, "signs": _signs(text, kind, start, end, base)})
    return spans


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in by_size(texts_of(batches), lambda text: text.n_bytes, 8 << 20):
        spans = pa.array([_spans(text.content.as_py()) for text in part], _SPANS)
        yield pa.RecordBatch.from_arrays([pa.array([text.doc_id for text in part], pa.int64()), spans], ["doc_id", "spans"])


def label_spans(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns: the chance that each is personal data, and each labeler's reliability.

    ``votes`` has a row per pattern and a column per labeler, with 1, -1 or 0 to
    abstain; ``counts`` says how often each pattern occurs. A labeler's
    reliability is the share of its votes that agree with the estimate.
    """
    reliability = np.full(votes.shape[1], 0.8)
    prior = 0.5
    for _ in range(rounds):
        weight = np.log(reliability / (1 - reliability))
        chance = 1 / (1 + np.exp(-(np.log(prior / (1 - prior)) + votes @ weight)))
        agree = np.where(votes > 0, chance[:, None], 1 - chance[:, None]) * (votes != 0)
        # One agreeing and one disagreeing vote on top keep every estimate off 0 and 1.
        reliability = (counts @ agree + 1) / (counts @ (votes != 0) + 2)
        reliability = np.maximum(reliability, 0.5 + 1e-3)
        prior = float((counts @ chance + 1) / (counts.sum() + 2))
    return chance, reliability


def train_span_classifier(patterns: dict[str, int], rounds: int = 500) -> dict[str, float]:
    """How likely spans with each combination of signs are personal data, from how often each combination occurs.

    A logistic regression over the signs (votes, kind and shape) is fitted to
    the estimates of ``label_spans``.
    """
    if not patterns:
        return {}
    signs, counts = list(patterns), np.array(list(patterns.values()), float)
    votes = np.array([[{"+": 1, "-": -1, "0": 0}[vote] for vote in sign[:3]] for sign in signs], float)
    labels, _ = label_spans(votes, counts)
    kinds = np.array([[kind in sign for kind in KINDS] + ["|" in sign] for sign in signs], float)
    features = np.hstack([votes, kinds])
    share = np.sqrt(counts) / np.sqrt(counts).sum()  # frequent combinations do not drown out the others
    weights = np.zeros(features.shape[1])
    for _ in range(rounds):
        scores = 1 / (1 + np.exp(-features @ weights))
        weights += 2 * (features.T @ (share * (labels - scores)) - 1e-3 * weights)
    return dict(zip(signs, (1 / (1 + np.exp(-features @ weights))).tolist()))


def find_personal_data(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans`` of personal data for every document.

    A span has its ``kind``, ``start`` and exclusive ``end`` in code points,
    whether it is a ``base`` span, which strict patterns and checks alone
    establish, and the classifier's ``score``. Spans come in the order of
    ``KINDS``, then by start. Null and empty texts have no spans, and repeated
    rows give repeated results.

    The corpus is scanned once. The spans, few against the text, go to a
    checkpoint, so counting the votes and scoring do not read the text again.
    Only the count of each combination of votes reaches the driver; there are
    fewer than 300 combinations at any size.
    """
    found = whole_texts(documents).mapInArrow(_extract, _SPANS_DDL).checkpoint()
    signs = found.select(F.explode("spans.signs").alias("signs")).groupBy("signs").count()
    scores = train_span_classifier({row["signs"]: row["count"] for row in signs.collect()})
    table = F.create_map(*(F.lit(item) for pair in (scores or {"": 0.0}).items() for item in pair))
    order = F.create_map(*(F.lit(item) for at, kind in enumerate(KINDS) for item in (kind, at)))

    def scored(span: Column) -> Column:
        return F.struct(order[span["kind"]].alias("order"), span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"), span["base"].alias("base"), table[span["signs"]].alias("score"))

    kept = F.filter(F.transform("spans", scored), lambda span: span["base"] | (span["score"] >= threshold))
    return found.select("doc_id", F.array_sort(kept).alias("spans"))
