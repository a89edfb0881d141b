"""SimHash groups against all pairs of fingerprints, made bit by bit."""

import re

import numpy as np
import xxhash

from copurchase.llm import simhash
from copurchase.llm.graph import components


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(items, near):
    """Smallest member of each item's group, by all pairs."""
    label = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            if near(items[i], items[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return label


def test_groups_match_all_pairs(docs, rows):
    marks = [slow_fingerprint(r[1]) for r in rows]
    label = groups(marks, lambda a, b: (a ^ b).bit_count() <= 2)
    least = {k: min(r[0] for r, x in zip(rows, label) if x == k and r[0] is not None or x == k and sum(y == k for y in label) == 1) for k in set(label)}
    want = [(str(r[0]), f"{m:016x}", least[k]) for r, m, k in zip(rows, marks, label)]
    assert sorted((str(r[0]), r[1], r[2]) for r in simhash.near_duplicates(docs, 3, 2).collect()) == sorted(want, key=str)
    assert len(set(label)) < len(rows) - 10


def test_trie_pairs_match_all_pairs():
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 2**63, 40, np.uint64)
    near = centre[rng.integers(0, 40, 900)] ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64))
    leaves = np.unique(np.concatenate([centre, near, rng.integers(0, 2**63, 500, np.uint64)]))
    i, j = simhash.pairs_below(leaves, leaves, 0, 2)
    close = np.bitwise_count(leaves[:, None] ^ leaves[None]) <= 2
    assert sorted(zip(i.tolist(), j.tolist())) == list(zip(*(x.tolist() for x in np.nonzero(np.triu(close, 1)))))


def test_components_of_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 51)} | {k: 100 for k in range(101, 130)} | {201: 200}


def test_empty_table(no_docs):
    assert simhash.near_duplicates(no_docs, 3, 2).count() == 0
