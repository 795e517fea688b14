"""Find personal data in texts by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  For everything
else no labelled spans exist: pattern, word-list and context labelers vote on candidate spans,
expectation-maximisation estimates how reliable each labeler is from how often they agree, and a span
classifier is trained on the resulting probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_columns import unused_name, with_struct

KINDS = ("email", "ip", "card", "phone", "secret", "contact")
SPANS = "struct<spans:array<struct<start:bigint,end:bigint,kind:string>>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")

# Candidates beyond the fixed patterns: long tokens with letters and digits, local phone numbers, and
# addresses written out in words.  Patterns start with a digit, which lets the search skip quickly.
_TOKEN_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_/+=-"
_TOKEN_TAIL = re.compile(r"[0-9][A-Za-z0-9_/+=-]*+")
_TOKEN_SIZE = 16  # characters at least; signed tokens and keys can be very long
_LOCAL_PHONE = re.compile(r"[0-9](?<![0-9+][0-9])[0-9]{2}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
_WRITTEN_EMAIL = re.compile(r"[A-Za-z0-9._-]{2,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{2,64} ?[\[(]dot[\])] ?[A-Za-z]{2,12}")
_SECRET_WORDS = re.compile(r"(?i)\b(?:token|secret|password|passwd|pwd|api[_-]?key|key|credential|bearer)\b")
_CONTACT_WORDS = re.compile(r"(?i)\b(?:phone|tel|mobile|fax|call|contact|e-?mail|mail|reach)\b")
_KNOWN_PREFIX = re.compile(r"(?:AKIA|ASIA|ghp_|gho_|xox[abp]-|sk-|sk_live_|AIza|eyJ)")
_HEX = re.compile("[0-9a-f]+|[0-9A-F]+")

# Rounds of expectation-maximisation and of the classifier's gradient descent.
EM_ROUNDS = 50
FIT_ROUNDS = 300


def luhn(digits: str) -> bool:
    """Whether the payment-card checksum of a digit string holds."""
    doubled = [2 * int(d) - 9 * (d > "4") for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def find_fixed(text: str) -> list[tuple[int, int, str]]:
    """Spans of the fixed patterns, leftmost and non-overlapping per kind, by start, then kind."""
    found = []
    done = 0
    at = text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, 0, match.end()))
        done = match.end() if match else at + 1
        at = text.find("@", done)
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = _NOT_DIGIT.sub("", match[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def find_candidates(text: str) -> Iterator[tuple[int, int, str, tuple[int, ...]]]:
    """Candidate spans with the labelers' votes: 1 for personal data, -1 against, 0 for no opinion."""
    done = 0
    for match in _TOKEN_TAIL.finditer(text):
        start, end = done + len(text[done : match.start()].rstrip(_TOKEN_CHARS)), match.end()
        done = end
        if end - start >= _TOKEN_SIZE and not text[start:end].isdigit():
            yield start, end, "secret", votes(text, start, end, "secret")
    patterns = [_LOCAL_PHONE, _WRITTEN_EMAIL] if "(dot" in text or "[dot" in text else [_LOCAL_PHONE]
    for pattern in patterns:
        for match in pattern.finditer(text):
            yield match.start(), match.end(), "contact", votes(text, match.start(), match.end(), "contact")


def votes(text: str, start: int, end: int, kind: str) -> tuple[int, ...]:
    """One vote each of the shape, known-form, variety, quoting and context labelers."""
    span, before = text[start:end], text[max(0, start - 40) : start]
    context = (_SECRET_WORDS if kind == "secret" else _CONTACT_WORDS).search(before)
    if kind == "contact":
        written = "dot" in span
        return (1 if written or before[-1:] == "(" else 0, 1 if written else 0, 0, 0, 1 if context else 0)
    digits = sum(map(str.isdigit, span))
    shape = 1 if _HEX.fullmatch(span) and len(span) % 8 == 0 else -1 if "/" in span or span.count("-") > 2 else 0
    known = 1 if _KNOWN_PREFIX.match(span) else 0
    variety = 1 if digits * 6 >= len(span) and len(set(span)) >= 10 else -1
    quoted = 1 if before[-1:] in "\"'=" and before else 0
    return shape, known, variety, quoted, 1 if context else -1


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = EM_ROUNDS) -> np.ndarray:
    """Probability that each vote pattern marks personal data.

    Expectation-maximisation over the labelers' hidden reliabilities: how often each votes for or
    against, or abstains, on personal data and on other spans.
    """
    belief = 1 / (1 + np.exp(-patterns.sum(axis=1)))
    for _ in range(rounds):
        like = []
        for weight in (belief * counts, (1 - belief) * counts):
            rate = np.log((weight.sum() + 1) / (counts.sum() + 2))
            for column in patterns.T:
                tally = np.bincount(column + 1, weights=weight, minlength=3) + 1
                rate = rate + np.log(tally / tally.sum())[column + 1]
            like.append(rate)
        belief = 1 / (1 + np.exp(np.clip(like[1] - like[0], -50, 50)))
    return belief


class SpanClassifier:
    """Logistic model over kind and votes of a span."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def fit(cls, table: pd.DataFrame, rounds: int = FIT_ROUNDS) -> SpanClassifier:
        """Train on counted vote patterns (columns kind, votes, n) of all documents."""
        weights = {}
        for kind, part in table.sort_values(["kind", "votes"]).groupby("kind"):
            patterns, counts = np.array(part["votes"].tolist(), dtype=int), part["n"].to_numpy(float)
            target = estimate(patterns, counts)
            inputs = np.column_stack([np.ones(len(patterns)), patterns == 1, patterns == -1]).astype(float)
            share, w = counts / counts.sum(), np.zeros(inputs.shape[1])
            for _ in range(rounds):
                error = 1 / (1 + np.exp(-inputs @ w)) - target
                w -= 2.0 * (inputs.T @ (share * error) + 1e-4 * w)
            weights[kind] = w
        return cls(weights)

    def accepts(self, kind: str, vote: tuple[int, ...]) -> bool:
        """Whether a span with these votes is more likely personal data than not."""
        w = self.weights.get(kind)
        return w is not None and w[0] + sum(
            w[1 + i + (len(vote) if v < 0 else 0)] for i, v in enumerate(vote) if v
        ) > 0


def train_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Count the labelers' vote patterns over all texts and train the span classifier on them.

    Only the counts reach the driver; there are at most 3**5 patterns per kind.
    """

    def prepare():
        return lambda texts: [
            {"votes": [f"{kind} {' '.join(map(str, v))}" for _, _, kind, v in find_candidates(text or "")]}
            for text in texts
        ]

    found = with_struct(documents.select("text"), "found", "struct<votes:array<string>>", "text", prepare)
    rows = found.select(F.explode("found.votes").alias("vote")).groupBy("vote").count().collect()
    parts = [(row["vote"].split(" "), row["count"]) for row in rows]
    table = pd.DataFrame(
        {"kind": [p[0] for p, _ in parts], "votes": [tuple(map(int, p[1:])) for p, _ in parts], "n": [n for _, n in parts]}
    )
    return SpanClassifier.fit(table)


def find_personal_data(documents: DataFrame, into: str = "personal", model: SpanClassifier | None = None) -> DataFrame:
    """``documents`` with a struct column of the personal data in each text.

    ``into.spans`` holds start, end (code points, end exclusive) and kind by start, then kind: all spans
    of the fixed patterns, and accepted candidates that overlap none of them.  A null or empty text has
    none.  Without a ``model``, one is trained on ``documents``.  An existing column named ``into`` is
    replaced.
    """
    model = model or train_span_classifier(documents)

    def spans(text: str | None) -> list[dict]:
        if not text:
            return []
        fixed = find_fixed(text)
        more = []
        for start, end, kind, vote in find_candidates(text):
            if model.accepts(kind, vote) and not any(s < end and start < e for s, e, _ in fixed):
                more.append((start, end, kind))
        if more:
            fixed = sorted(fixed + more, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))
        return [{"start": start, "end": end, "kind": kind} for start, end, kind in fixed]

    return with_struct(documents, into, SPANS, "text", lambda: lambda texts: [{"spans": spans(t)} for t in texts])


def mask_personal_data(documents: DataFrame, model: SpanClassifier | None = None) -> DataFrame:
    """Replace personal data in the texts by ``[KIND]``; all documents and columns stay.

    Overlapping spans become one mask, named by the first.  ``n_chars``, where it exists, is counted anew
    for changed texts.
    """
    name = unused_name(documents, "personal_data")
    found = find_personal_data(documents, name, model)

    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([mask_spans(text, places) for text, places in zip(texts, spans)], dtype=object)

    places = F.col(name)["spans"]
    out = found.withColumn("text", F.when(F.size(places) > 0, mask("text", places)).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        n_chars = F.when(F.size(places) > 0, F.length("text")).otherwise(F.col("n_chars"))
        out = out.withColumn("n_chars", n_chars.cast(documents.schema["n_chars"].dataType))
    return out.select(*documents.columns)


def mask_spans(text: str | None, spans) -> str | None:
    """The text with each span, in order of start, replaced by its kind."""
    if text is None:
        return None
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done : span["start"]], f"[{span['kind'].upper()}]"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])
