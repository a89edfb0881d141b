"""Near-duplicate documents by SimHash fingerprints and a self-join of their binary trie.

A fingerprint is a path in a trie of 64 levels. Two nodes on one level are walked
together; the bits in which their paths differ are added up, and a pair of nodes
is given up once there are more than allowed. Tasks share the work by the pairs of
nodes on an upper level; equal fingerprints are one leaf, however many documents
have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from copurchase.llm.graph import components
from copurchase.llm.storage import stored

BITS = 64
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Fingerprints below one node that a task takes, and the levels on which nodes are dealt out.
NODE_SIZE, LEVELS = 8_192, range(6, 13)
#: Pairs of nodes with at most this many pairs of leaves are compared directly.
DIRECT = 32
#: Shingles whose bits are added up at once.
BLOCK = 65_536


def fingerprint(text: str, shingle: int) -> int:
    """A bit is 1 if it is set in over half the hashes of the text's word shingles.

    Letters A-Z count as lower case; a text with fewer words than a shingle has is
    one shingle, and one without words has the fingerprint 0.
    """
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), np.uint64)
    ones = sum(np.unpackbits(hashes[k : k + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64) for k in range(0, len(hashes), BLOCK))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) for each row."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.fromiter((fingerprint(text, shingle) for text in batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "bits": bits.view(np.int64)})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(work, "doc_id long, bits long")


def pairs_below(a: np.ndarray, b: np.ndarray, level: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the leaves of two nodes on ``level`` that differ in at most ``distance`` bits.

    ``a`` and ``b`` are the sorted, distinct leaves; for the pairs within one node
    pass the same array twice.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    differing = int(np.bitwise_count((a[0] ^ b[0]) >> np.uint64(BITS - level))) if level else 0
    walk = np.array([[0, len(a), 0, len(b), differing]])
    while len(walk):
        size = (walk[:, 1] - walk[:, 0]) * (walk[:, 3] - walk[:, 2])
        small = walk[size <= DIRECT] if level < BITS else walk
        if len(small):
            width = small[:, 3] - small[:, 2]
            counts = (small[:, 1] - small[:, 0]) * width
            owner = np.repeat(np.arange(len(small)), counts)
            k = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            i, j = small[owner, 0] + k // width[owner], small[owner, 2] + k % width[owner]
            near = np.bitwise_count(a[i] ^ b[j]) <= distance
            if a is b:
                near &= i < j
            found.append((i[near], j[near]))
        walk = walk[size > DIRECT] if level < BITS else walk[:0]
        if not len(walk):
            break
        bit = np.uint64(1 << (BITS - 1 - level))
        path = ~np.uint64(2 * int(bit) - 1 & (1 << BITS) - 1)
        left, right = (np.clip(np.searchsorted(x, (x[walk[:, c]] & path) | bit), walk[:, c], walk[:, c + 1]) for x, c in ((a, 0), (b, 2)))
        a_lo, a_hi, b_lo, b_hi, bits = walk.T
        children = [(a_lo, left, b_lo, right, bits), (left, a_hi, right, b_hi, bits), (a_lo, left, right, b_hi, bits + 1)]
        crossed = np.stack((left, a_hi, b_lo, right, bits + 1), axis=1)
        if a is b:  # a node paired with itself has its two children paired once
            crossed = crossed[(a_lo != b_lo)]
        walk = np.concatenate([*(np.stack(child, axis=1) for child in children), crossed])
        walk = walk[(walk[:, 0] < walk[:, 1]) & (walk[:, 2] < walk[:, 3]) & (walk[:, 4] <= distance)]
        level += 1
    return tuple(np.concatenate(side) if found else np.array([], int) for side in (zip(*found) if found else ((), ())))


def spanning(one: np.ndarray, other: np.ndarray) -> list[tuple[int, int]]:
    """Links enough to connect all that the given links connect."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = root.get(up, up)
            x = up
        return x

    kept = []
    for x, y in zip(one.tolist(), other.tolist()):
        if (p := top(x)) != (q := top(y)):
            root[max(p, q)] = min(p, q)
            kept.append((x, y))
    return kept


def links(nodes: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all ``bits`` within ``distance`` of each other.

    ``nodes`` holds each fingerprint once. The level on which the trie is dealt out
    is the first where no node has more than ``NODE_SIZE`` leaves, if there is one.
    """
    sizes = {r.top: r["count"] for r in nodes.groupBy(F.shiftrightunsigned("bits", BITS - LEVELS[-1]).alias("top")).count().collect()}
    level = LEVELS[-1]
    for k in reversed(LEVELS):
        by = pd.Series(sizes, dtype="int64").groupby(lambda top: top >> (LEVELS[-1] - k)).sum()
        if by.max() > NODE_SIZE:
            break
        level = k
    masks = [sum(1 << k for k in on) for n in range(distance + 1) for on in combinations(range(level), n)]
    node = F.shiftrightunsigned("bits", BITS - level)
    met = nodes.select("bits", node.alias("own"), F.explode(F.array(*(F.lit(m).cast("long") for m in masks))).alias("mask")).select(
        "bits", F.least("own", F.expr("own ^ mask")).alias("first"), F.greatest("own", F.expr("own ^ mask")).alias("second")
    )

    def join(group: pd.DataFrame) -> pd.DataFrame:
        leaves = np.sort(group["bits"].to_numpy().view(np.uint64))
        first, second = int(group["first"].iloc[0]), int(group["second"].iloc[0])
        own = leaves >> np.uint64(BITS - level)
        a = leaves[own == first]
        b = a if first == second else leaves[own == second]
        if not len(a) or not len(b):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        i, j = pairs_below(a, b, level, distance)
        pairs = np.array(spanning(a[i].view(np.int64), b[j].view(np.int64)), np.int64).reshape(-1, 2)
        return pd.DataFrame(pairs, columns=["a", "b"])

    return met.groupBy("first", "second").applyInPandas(join, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` that links of at most ``distance``
    differing bits lead to.

    Null and empty texts have the fingerprint 0 and are linked like others. A null
    ``doc_id`` is in its group but never names it, unless no other is there.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("least")), "nodes")
    roots = components(links(nodes.select("bits"), distance))
    rooted = nodes.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("bits", "component_id")
    return marked.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
