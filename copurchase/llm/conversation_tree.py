"""The tree of first turns that conversations share.

Conversations are turned into keys, one digest for each turn, and sorted. How many
turns a conversation has in common with its neighbour is then all that the tree
needs: taking these edges from the deepest up and uniting what lies on both sides
makes a branching node with every union. Each range of the sorted keys grows its own
forest. Nodes that reach over the edge of a range come out as parts and are merged.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.llm.storage import stored

#: Turns of distinct conversations in one range of keys (about 300 bytes apiece while its forest grows).
RANGE_TURNS = 250_000
#: Conversation ids that are listed in one row before the rows are hashed in order.
LISTED_IDS = 4_096
DIGEST = 16

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
PART = f"{NODE}, node binary, parent binary"


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``key`` (a digest of role and text for each turn) and ``sizes`` (UTF-8 bytes of each text)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("key"), F.col("t.size").alias("sizes"))


def common_turns(a: bytes | None, b: bytes | None) -> int:
    """Number of first turns that two keys share; -1 if one of them is missing."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))
    return int(differ[0] if differ.size else n) // DIGEST


class Forest:
    """Grows the tree over one range of sorted, distinct keys.

    ``before`` and ``after`` say how many turns the first and the last key share with
    the ranges next to this one. Nodes up to that depth are shared as well: they come
    out as parts, with ``node``, a digest that is the same in every range.
    """

    def __init__(self, keys: list[bytes], sizes: list, counts: list[int], firsts: list[int], ends: list[str], before: int, after: int):
        self.keys, self.sizes, self.ends, self.before, self.after = keys, sizes, ends, before, after
        n = len(keys)
        self.shared = [common_turns(keys[k - 1], keys[k]) for k in range(1, n)]
        following = [*self.shared, after]
        self.root = list(range(n))
        # Of each united set: the node being made, its depth and what lies below it.
        self.depth = [len(key) // DIGEST for key in keys]
        self.members, self.least = list(counts), list(firsts)
        self.leaves = [int(following[k] < self.depth[k]) for k in range(n)]
        self.saved, self.children = [0] * n, [0] * n
        self.below: list[list[int]] = [[] for _ in keys]
        self.end: list[int | None] = list(range(n))
        self.left, self.right = list(range(n)), list(range(n))
        self.rows: list[list] = []
        self.paths: dict[int, list[bytes]] = {}

    def find(self, k: int) -> int:
        while self.root[k] != k:
            self.root[k] = k = self.root[self.root[k]]
        return k

    def path(self, k: int) -> list[bytes]:
        """Digests of all first turns of a key, by their number."""
        if k not in self.paths:
            running, found = hashlib.sha256(), []
            for at in range(0, len(self.keys[k]) + 1, DIGEST):
                found.append(running.digest())
                running.update(self.keys[k][at:at + DIGEST])
            self.paths[k] = found
        return self.paths[k]

    def close(self, s: int) -> None:
        """Write the node that set ``s`` is at, and go up to its parent."""
        depth, last = self.depth[s], len(self.keys) - 1
        seen = self.left[s] == 0 and depth <= self.before
        node = None
        if seen:
            node = self.path(0)[depth]
        elif self.right[s] == last and depth <= self.after:
            node = self.path(last)[depth]
        if depth:
            self.saved[s] += (self.members[s] - (not seen)) * int(self.sizes[self.left[s]][depth - 1])
        end = None if self.end[s] is None else self.ends[self.end[s]]
        row = len(self.rows)
        self.rows.append([self.least[s], depth, None, self.members[s], self.children[s], self.leaves[s], self.saved[s], end, node, None])
        for child in self.below[s]:
            self.rows[child][2], self.rows[child][9] = self.least[s], node
        self.below[s], self.end[s], self.depth[s] = [row], None, depth - 1
        self.children[s] = int(not seen)

    def unite(self, a: int, b: int) -> None:
        """Put two sets that are at one node together; ``a`` lies left of ``b``."""
        self.root[b] = a
        self.right[a] = self.right[b]
        self.members[a] += self.members[b]
        self.least[a] = min(self.least[a], self.least[b])
        self.leaves[a] += self.leaves[b]
        self.saved[a] += self.saved[b]
        self.children[a] += self.children[b]
        self.below[a] += self.below[b]
        self.end[a] = self.end[b] if self.end[a] is None else self.end[a]
        self.below[b] = []

    def grow(self) -> list[list]:
        for edge in np.argsort(-np.asarray(self.shared, dtype=np.int64), kind="stable").tolist():
            a, b = self.find(edge), self.find(edge + 1)
            for s in (a, b):
                while self.depth[s] > self.shared[edge]:
                    self.close(s)
            self.unite(a, b)
        top = self.find(0)
        while self.depth[top] >= 0:
            self.close(top)
        return self.rows


def hashed_ends(lists: list[str]) -> str:
    """SHA-256 of the lists joined by commas."""
    running = hashlib.sha256(lists[0].encode())
    for more in lists[1:]:
        running.update(b"," + more.encode())
    return running.hexdigest()


def range_nodes(group: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """All nodes of one range of keys. Rows of one key list its ids in blocks."""
    group = group.sort_values(["key", "block"])
    keys = group["key"].tolist()
    starts = [k for k in range(len(keys)) if k == 0 or keys[k] != keys[k - 1]]
    stops = [*starts[1:], len(keys)]
    count, first, ids, sizes = (group[name].tolist() for name in ("n", "first", "ids", "sizes"))
    spans = list(zip(starts, stops))
    forest = Forest([keys[k] for k in starts], [sizes[k] for k in starts], [sum(count[a:b]) for a, b in spans],
                    [min(first[a:b]) for a, b in spans], [hashed_ends(ids[a:b]) for a, b in spans],
                    common_turns(edges["before"].iloc[0], keys[0]), common_turns(keys[-1], edges["after"].iloc[0]))
    return pd.DataFrame(forest.grow(), columns=[column.split()[0] for column in PART.split(", ")], dtype=object)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out. Turns are in order of ``turn``, null first; those with one number are put in
    an order of their own that depends on role and text only. Null roles and texts
    count as empty, repeated rows as further turns; rows without a ``conv_id`` are left
    out. ``conversations`` may name
    (``conv_id``) conversations without any turn. No conversations: no rows.

    - ``conv_id``, ``depth``: smallest id of the conversations that start so, and the number of turns
    - ``parent_conv_id``: ``conv_id`` of the node one turn up, null at the top
    - ``n_convs``, ``n_children``, ``n_leaves``: conversations, next turns, and ends without a next turn
    - ``saved_tokens``: bytes of text that need no second pass if each node is read once, below and at the node
    - ``ends_sha256``: SHA-256 of the ids that end here, in ascending order, joined by commas

    Copies of a conversation are counted before they meet. A conversation takes 24 bytes
    for each turn, whatever the length of its texts.
    """
    block = F.floor(F.col("conv_id") / LISTED_IDS)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    listed = stored(conversation_keys(turns, conversations).groupBy("key", block.alias("block")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("first"), ids.alias("ids"), F.first("sizes").alias("sizes")), "conversations")
    total = listed.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranges = listed.repartitionByRange(max(1, -(-total // range_turns)), "key").withColumn("range", F.spark_partition_id())
    ranges = stored(ranges, "ranges")
    bounds = ranges.groupBy("range").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    edges = bounds.selectExpr("range", "lag(high) over (order by range) before", "lead(low) over (order by range) after")
    nodes = stored(ranges.groupBy("range").cogroup(edges.groupBy("range")).applyInPandas(range_nodes, PART), "nodes")

    merged = stored(nodes.where("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.max("parent").alias("parent"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends_sha256").alias("ends_sha256")), "merged")
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    inner = nodes.where("node is null")
    hanging = inner.where("parent is not null").drop("node").unionByName(merged.drop("node"), allowMissingColumns=True)
    hanging = hanging.join(above, "parent", "left").withColumn("parent_conv_id", F.col("above"))
    names = [column.split()[0] for column in NODE.split(", ")]
    whole = inner.where("parent is null").select(names).union(hanging.select(names))
    return whole.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
