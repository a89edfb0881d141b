"""Spans against the plain patterns; every address, number and key here is made up."""

import hashlib
import random
import re

import numpy as np

from copurchase.llm import personal_data as pd_

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def slow_spans(text):
    found = []
    for place, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            total = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))
            good = {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else 0, "card": 12 <= len(digits) <= 19 and total % 10 == 0, "phone": 9 <= len(digits) <= 15}
            if good[kind]:
                found.append((m.start(), place, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(found))


def test_spans_match_patterns(spark, rows):
    rng = random.Random(8)
    parts = ["a.b@c.de", "x@y", "@", "_", "1.2.3.4", "5", ".", "+1 (274) 555-0100", "4242 4242 4242 4242", "4111111111111111", "300.1.1.1", "é", " ", "-", "+", "007.0.0.09", 'token = "3adc290f8f2f06a42b992a8f4e8411a7"', "password=2cdcffe816364e0a66", "word"]
    made = [(k, "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))) for k in range(1_500)]
    texts = [(r[0], r[1]) for r in rows] + made + [(5_000, "1" * 200_000), (5_001, "a" * 200_000 + "@"), (5_002, "9." * 50_000)]
    got = pd_.personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    short = {d: t for d, t in texts[len(rows) : -3]}
    seen = {r.doc_id: r for r in got[len(rows) :]}
    for doc_id, text in short.items():
        want = slow_spans(text)
        row = seen[doc_id]
        assert row.base_sha256 == hashlib.sha256(want.encode()).hexdigest(), text
        assert set(filter(None, want.split(","))) <= set(row.spans.split(","))
        assert row.n_email == want.count("email:") and row.n_card == want.count("card:")
    assert len(got) == len(texts)


def test_classifier_finds_keys_and_leaves_words(spark):
    texts = [(k, f'some words token = "{random.Random(k).getrandbits(160):040x}" and more') for k in range(50)]
    texts += [(k, "chapter section-12-overview of the well-known-2nd-edition text") for k in range(50, 100)]
    got = {r.doc_id: r.spans for r in pd_.personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert all(got[k].startswith("code:20:60") for k in range(50) if not got[k].count("card"))
    assert not any(got[k] for k in range(50, 100))


def test_issued_keys_are_found_without_announcement(spark):
    rng = random.Random(3)
    key = lambda: "AKIA" + "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16))
    texts = [(k, f"some words {key()} and more") for k in range(5)]
    texts += [(k, f"see part-{k}-of-the-guide and number 48087612{k:08d}") for k in range(100, 400)]
    got = {r.doc_id: r.spans for r in pd_.personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert all(got[k] == "code:11:31" for k in range(5))
    assert not any("code" in got[k] for k in range(100, 400))


def test_reliabilities_are_learnt_from_agreement():
    """Votes drawn with rates that differ from the expected ones; nobody tells which codes are real."""
    rng = np.random.default_rng(4)
    real = rng.random(20_000) < 0.2
    rates = np.where(real[:, None], [0.6, 0.02, 0.9, 0.95, 0.9], [0.1, 0.001, 0.05, 0.3, 0.2])
    votes, counts = np.unique((rng.random(rates.shape) < rates).astype(float), axis=0, return_counts=True)
    # The best possible verdict knows the rates.
    chance = lambda p: np.prod(np.where(votes == 1, p, 1 - np.array(p)), axis=1)
    best = chance([0.6, 0.02, 0.9, 0.95, 0.9]) > chance([0.1, 0.001, 0.05, 0.3, 0.2])
    got = pd_.reliabilities(votes, counts.astype(float)) > 0.5
    assert counts[got != best].sum() < 0.05 * counts.sum()


def test_announced_codes_are_found_in_every_form(spark):
    codes = {"ssn: ": "078-05-1120", "passport: ": "C01X00T47", "password: ": "hunter2x9", "password=": "2cdcffe816364e0a66", "IBAN ": "GB82 WEST 1234 5698 7654 32", "db_password = '": "s3cretword"}
    texts = [(k, f"é some {before}{code} and more") for k, (before, code) in enumerate(codes.items())]
    texts += [(90, "the key: 2024-01-10 was a day, and the card 12 of 40 lay on the account of 1999")]
    got = {r.doc_id: r.spans for r in pd_.personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    for k, (before, code) in enumerate(codes.items()):
        assert got[k] == f"code:{7 + len(before)}:{7 + len(before) + len(code)}", before
    assert not got[90]


def test_empty_table(no_docs):
    assert pd_.personal_data(no_docs).count() == 0
