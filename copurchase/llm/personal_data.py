"""Personal data in texts: exact patterns, and a classifier learnt without labels.

Emails, network addresses, card and phone numbers follow fixed patterns. Other codes
(keys, passwords, numbers of accounts) have no fixed form: labelers vote on each
candidate by its shape, by known beginnings of keys, by known words before it and by
its context. Expectation maximisation finds how reliable the labelers are for each
origin of codes from how often they agree, and its verdicts train the classifier that
decides on spans.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.llm.logistic import fit

KINDS = ("email", "ip", "card", "phone")
#: Runs of an address's characters, with the domain if one follows. Possessive, so that long runs stay cheap.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
#: Codes of at least 12 characters with a digit among them. A sign of equality belongs only to their end.
CODE = re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+(?:={1,2}(?![A-Za-z0-9]))?")
#: Words that announce a code, in the order of the alphabet.
WORDS = r"(?i:(?<![A-Za-z])(?:account|api[_ -]?key|auth|card|iban|key|passport|passwd|password|pwd|secret|ssn|tel|token))"
ANNOUNCING = re.compile(WORDS + r"\W{0,5}$")
#: After such a word: account numbers and digits in groups, but no dates, and codes of at least 6 characters.
GROUPED = r"[A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]{4}){2,7}(?:[ -]?[0-9][A-Z0-9]{0,2})?|(?=(?:[ -]?[0-9]){6})[0-9]{2,}(?:[ -][0-9]{2,})+"
DATE = r"(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9-])"
ANNOUNCED = re.compile(
    WORDS + rf"\W{{1,5}}(?<![+/-])(?!{DATE})((?:{GROUPED})(?![A-Za-z0-9_+/=-])|(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{{6,}}+(?:={{1,2}}(?![A-Za-z0-9]))?)"
)
SHAPE = re.compile(rf"[0-9a-f]{{16,}}|[0-9A-F]{{16,}}|[0-9]{{12,19}}|[A-Z]{{2}}[0-9]{{2}}[A-Z0-9]{{10,}}|{GROUPED}")
#: Keys that begin as their issuers have them begin, in the order of the alphabet.
ISSUED = re.compile(
    r"AIza[A-Za-z0-9_-]{35}|A(?:KI|SI)A[A-Z0-9]{16}|gh[oprsu]_[A-Za-z0-9]{36}|glpat-[A-Za-z0-9_-]{20}|npm_[A-Za-z0-9]{36}|[rs]k_live_[A-Za-z0-9]{16,}|xox[abprs]-[A-Za-z0-9-]{10,}"
)
ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
#: How often labelers are expected to vote for codes of each origin. The last origin is everything that is not personal.
EXPECTED = np.array(
    [
        # shape, issued, named, assigned, varied
        [0.80, 0.01, 0.95, 0.80, 0.50],  # announced by a word
        [0.10, 0.99, 0.30, 0.30, 0.50],  # issued keys
        [0.30, 0.001, 0.15, 0.20, 0.50],  # plain codes
    ]
)
#: What the expected rates weigh, in candidates, and for each candidate of an origin. Without the latter an origin that a
#: corpus lacks would take on the codes of another.
TRUST, HOLD = 5, 4
VOTERS = EXPECTED.shape[1]
#: All rows of marks there can be: the votes, and the two plain features from 0 to 4.
POSSIBLE = np.array(list(product(*[(0, 1)] * VOTERS, range(5), range(5))), float)


def luhn(digits: str) -> bool:
    doubled = (2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, kind's place and span as ``kind:start:end``, in code points, in order."""
    found = []
    if "@" in text:
        found += [(m.start(), m.end(), 0) for m in EMAIL.finditer(text) if m[1]]
    if DIGIT.search(text):
        found += [(m.start(), m.end(), 1) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
        for kind, pattern, least, most in ((2, CARD, 12, 19), (3, PHONE, 9, 15)):
            for m in pattern.finditer(text):
                digits = "".join(c for c in m[0] if c in "0123456789")
                if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                    found.append((m.start(), m.end(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


def candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, tuple[int, ...]]]:
    """Codes outside the ``taken`` spans with the labelers' votes and two plain features."""
    if not DIGIT.search(text):
        return
    past = 0
    # No code starts before an announced one and reaches into it, so in order of starts the longer one comes first.
    for start, end in sorted([m.span(1) for m in ANNOUNCED.finditer(text)] + [m.span() for m in CODE.finditer(text)], key=lambda s: (s[0], -s[1])):
        if start < past:
            continue
        past = end
        if any(s < end and start < e for s, e, _ in taken):
            continue
        code, before = text[start:end], text[max(0, start - 24) : start]
        digits = sum(c in "0123456789" for c in code)
        votes = (
            SHAPE.fullmatch(code) is not None,
            ISSUED.fullmatch(code) is not None,
            ANNOUNCING.search(before) is not None,
            ASSIGNED.search(before) is not None,
            len(set(code)) >= 8 and 4 * digits >= len(code),
        )
        yield start, end, (*map(int, votes), min(len(code) // 12, 4), 4 * digits // len(code))


def reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability that each row of votes marks a real code, by expectation maximisation.

    Labelers agree on codes of one origin and not across origins, so each origin has its own
    rates of votes. They start as EXPECTED, which also steadies them where there are few rows.
    All origins are held to be equally likely, or else many plain codes would drown rare kinds.
    """
    rates = EXPECTED
    for _ in range(100):
        odds = votes @ np.log(rates).T + (1 - votes) @ np.log(1 - rates).T
        origin = np.exp(odds - odds.max(axis=1, keepdims=True))
        origin /= origin.sum(axis=1, keepdims=True)
        seen = origin * counts[:, None]
        size = seen.sum(axis=0)[:, None]
        steady = TRUST + HOLD * size
        rates = (seen.T @ votes + steady * EXPECTED) / (size + steady)
    return 1 - origin[:, -1]


def train_classifier(docs: DataFrame) -> np.ndarray:
    """Weights of the span classifier, from the votes in all texts of ``docs``.

    Marks that no text has weigh little, but enough for a sound verdict on new texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter(marks for batch in batches for text in batch["text"] for _, _, marks in candidates(text, base_spans(text)))
        if seen:
            yield pd.DataFrame({"marks": [list(m) for m in seen], "n": list(seen.values())})

    # There are at most 2 ** VOTERS * 25 different rows of marks, however many texts.
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.mapInPandas(count, "marks array<int>, n long").groupBy("marks").agg(F.sum("n").alias("n")).orderBy("marks").collect()
    marks = np.concatenate((POSSIBLE, np.array([r.marks for r in rows], float).reshape(-1, VOTERS + 2)))
    counts = np.array([0] * len(POSSIBLE) + [r.n for r in rows], float)
    return fit(marks, reliabilities(marks[:, :VOTERS], counts), 0.02 + np.log1p(counts), ridge=0.01)


def personal_data(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, counts of the four kinds, ``base_sha256`` of their
    joined spans, and ``spans``: these and what the classifier adds as ``code``.

    Null and empty texts have no spans, and ``base_sha256`` is then that of no bytes.
    """
    sent = docs.sparkSession.sparkContext.broadcast(train_classifier(docs))

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = (*KINDS, "code")
        join = lambda spans: ",".join(f"{names[kind]}:{start}:{end}" for start, end, kind in spans)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                base = base_spans(text)
                more = [(start, end, len(KINDS)) for start, end, marks in candidates(text, base) if np.dot((*marks, 1), sent.value) > 0]
                kinds = Counter(kind for _, _, kind in base)
                rows.append((doc_id, *(kinds[k] for k in range(4)), hashlib.sha256(join(base).encode()).hexdigest(), join(sorted(base + more, key=lambda s: (s[0], s[2])))))
            yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]).astype({"doc_id": "Int64"})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(work, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
