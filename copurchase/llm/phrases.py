"""Phrases whose words keep company far more often than chance would have it.

Counting needs every place where a phrase may start: the suffixes of all pieces of
text, cut after three words. They are partitioned by their first words, so that each
group fits a memory budget: a word that starts too many suffixes is continued with the
next word, and that again. Every group then builds its own part of the suffix tree,
as sorted suffixes with their totals, and reads the counts of all its nodes from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copurchase.llm.scanning import byte_table, lots, split_words
from copurchase.llm.storage import stored

#: Suffixes in one group (32 bytes each, and as much again while they are sorted).
GROUP_SUFFIXES = 2_000_000
#: No first words may take more than this part of a group; those that do are continued.
LARGEST_SHARE = 8
BYTES = byte_table(" \t", ".,;:!?\n\v\f\r")
#: Stands behind the last word of a piece; no word has this number.
END = 0

WORDS = "hash long, lang string, word string, n long"
SUFFIXES = "part int, suffixes binary"
COUNTS = "first long, second long, third long, n long"


def word_hashes(vocabulary: list[bytes], lang: str, seed: int) -> np.ndarray:
    """A number for each word of a language, never ``END``."""
    own = xxhash.xxh64_intdigest(lang, seed)
    hashes = np.fromiter((xxhash.xxh64_intdigest(word, own) for word in vocabulary), np.uint64, len(vocabulary))
    return np.maximum(hashes, np.uint64(END + 1)).view(np.int64)


def by_language(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[tuple]:
    """``lang``, words and their hashes for every part of the input."""
    for batch in batches:
        for lot in lots(batch, "text"):
            for lang in lot["lang"].unique().to_pylist():
                words = split_words(lot.filter(pa.compute.equal(lot["lang"], lang))["text"], BYTES)
                if len(words.code):
                    yield lang, words, word_hashes(words.vocabulary, lang, seed)


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, hashes in by_language(batches, seed):
            n = np.bincount(words.code, minlength=len(hashes))
            columns = [pa.array(hashes), pa.array([lang] * len(n)), pa.array(words.vocabulary).cast(pa.string()), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "lang", "word", "n"])

    word = F.struct("lang", "word")
    found = docs.mapInArrow(count, WORDS).groupBy("hash").agg(F.min(word).alias("w"), (F.min(word) != F.max(word)).alias("clash"), F.sum("n").alias("n"))
    return found.select("hash", "w.lang", "w.word", "n", "clash")


def hashed_words(docs: DataFrame) -> tuple[DataFrame, int]:
    """All words with their counts, and a seed for which no two of them have one hash."""
    for seed in range(100):
        words = stored(count_words(docs, seed), "words")
        if words.where("clash").isEmpty():
            return words.drop("clash"), seed
    raise RuntimeError("every seed gave two words one hash")


def mixed(*numbers: np.ndarray) -> np.ndarray:
    """One well spread number for each row."""
    total = np.zeros(len(numbers[0]), np.uint64)
    for number in numbers:
        total = (total ^ number.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return total


def partition_suffixes(docs: DataFrame, seed: int, frequent: np.ndarray, groups: int) -> DataFrame:
    """``part`` and ``suffixes``: packed rows of three words and a count."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1)
        for _, words, hashes in by_language(batches, seed):
            order = np.argsort(hashes)
            rank = np.empty(len(hashes), np.int64)
            rank[order] = np.arange(1, len(hashes) + 1)
            known = np.concatenate([[END], hashes[order]])
            code = np.concatenate([rank[words.code], [0, 0]])
            piece = np.concatenate([words.piece, [-1, -1]])
            n = len(words.code)
            second = np.where(piece[1:n + 1] == piece[:n], code[1:n + 1], 0)
            third = np.where(piece[2:] == piece[:n], code[2:], 0)
            wide = len(known)
            if wide < 1 << 21:
                triple, count = np.unique((code[:n] * wide + second) * wide + third, return_counts=True)
                a, b, c = triple // wide // wide, triple // wide % wide, triple % wide
            else:
                (a, b, c), count = np.unique(np.stack([code[:n], second, third]), axis=1, return_counts=True)
            often = np.isin(known, frequent)
            first, second, third = known[a], known[b], known[c]
            # Continue first words that start too many suffixes.
            spread = mixed(first, np.where(often[a], second, END), np.where(often[a] & often[b], third, END))
            part = (spread % np.uint64(groups)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            rows = np.stack([first, second, third, count])[:, order]
            parts, starts = np.unique(part[order], return_index=True)
            packed = [pack.compress(np.ascontiguousarray(lot).tobytes()) for lot in np.split(rows, starts[1:], axis=1)]
            yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(packed, pa.binary())], ["part", "suffixes"])

    return docs.mapInArrow(split, SUFFIXES)


def node_totals(levels: list[np.ndarray], n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the nodes of one depth start among sorted suffixes, and their totals."""
    new = np.ones(len(n), bool)
    new[1:] = np.any([level[1:] != level[:-1] for level in levels], axis=0)
    starts = np.flatnonzero(new)
    return starts, np.add.reduceat(n, starts)


def subtree(frequent: np.ndarray, least: int):
    def build(group: pd.DataFrame) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor()
        first, second, third, n = np.concatenate([np.frombuffer(unpack.decompress(p), np.int64).reshape(4, -1) for p in group["suffixes"]], axis=1)
        order = np.lexsort((third, second, first))
        first, second, third, n = first[order], second[order], third[order], n[order]
        found = []
        for levels in ([first, second], [first, second, third]):
            starts, total = node_totals(levels, n)
            node = [level[starts] for level in levels]
            # Two frequent words are spread over groups by their third: only the sum over groups decides.
            divided = np.isin(node[0], frequent) & np.isin(node[1], frequent) if len(levels) == 2 else False
            keep = (node[-1] != END) & ((total >= least) | divided)
            columns = [*(part[keep] for part in node), *([np.full(keep.sum(), END)] if len(levels) == 2 else []), total[keep]]
            found.append(pd.DataFrame(dict(zip(("first", "second", "third", "n"), columns))))
        return pd.concat(found)

    return build


def phrase_counts(docs: DataFrame, least: int, group_suffixes: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """Words with their counts, and phrases of two and three words that occur ``least`` times.

    Phrases are given by the hashes of their words; ``third`` is ``END`` for two words.
    """
    words, seed = hashed_words(docs)
    total = words.agg(F.sum("n")).first()[0] or 0
    groups = -(-2 * total // group_suffixes) or 1
    # At most 8 words for each group can be that frequent.
    frequent = np.array([row[0] for row in words.where(F.col("n") > group_suffixes // LARGEST_SHARE).select("hash").collect()], np.int64)
    parts = partition_suffixes(docs, seed, frequent, groups).groupBy("part").applyInPandas(subtree(frequent, least), COUNTS)
    counts = parts.groupBy("first", "second", "third").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return words, stored(counts, "phrases")


def collocations(docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2_000, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of two and three words in each language, by how firmly they hold together.

    ``docs`` has ``text`` and ``lang``; other columns are left out. Null texts are empty, a
    null language is ``und``. Words are what spaces and tabs separate, with A-Z in lower
    case; phrases end at ``.,;:!?`` and line ends. A phrase that occurs ``a`` times, at
    least ``least``, is cut where its score is lowest, into parts that occur ``l`` and ``r``
    times: ``a * a / (l * r)`` in millionths, rounded down. Phrases of two words are left
    out where one of three words has at least ``covered`` percent of their occurrences. Ties are
    ranked by ``a``, then by the phrase's bytes. ``n`` is the number of words in the language.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words, counts = phrase_counts(texts, least, group_suffixes)
    common = words.where(F.col("n") >= least)
    pairs, triples = counts.where(F.col("third") == END).drop("third"), counts.where(F.col("third") != END)

    one = common.select(F.col("hash").alias("first"), "lang", F.col("word").alias("w1"), F.col("n").alias("n1"))
    two = common.select(F.col("hash").alias("second"), F.col("word").alias("w2"), F.col("n").alias("n2"))
    pairs = stored(pairs.join(one, "first").join(two, "second"), "pairs")
    left = pairs.select("first", "second", "lang", F.concat_ws(" ", "w1", "w2").alias("start"), "n1", F.col("n").alias("n12"))
    right = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("w2").alias("w3"), F.col("n2").alias("n3"), F.col("n").alias("n23"))
    triples = stored(triples.join(left, ["first", "second"]).join(right, ["second", "third"]), "triples")

    longer = triples.select("first", "second", "n").union(triples.select("second", "third", "n")).groupBy("first", "second").agg(F.max("n").alias("longer"))
    free = pairs.join(longer, ["first", "second"], "left").where(f"longer is null or 100 * longer < {int(covered)} * n")

    def score(l: str, r: str) -> Column:
        # Whole numbers of up to 38 digits: squares of counts pass 64 bits.
        return F.expr(f"cast(cast(n as decimal(15)) * cast(n as decimal(15)) * 1000000 div (cast({l} as decimal(15)) * cast({r} as decimal(15))) as long)")

    def cut(l: str, r: str, k: int) -> Column:
        return F.struct(score(l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))

    rows = free.select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "n", cut("n1", "n2", 1).alias("c")).union(
        triples.select("lang", F.concat_ws(" ", "start", "w3").alias("phrase"), "n", F.least(cut("n1", "n23", 1), cut("n12", "n3", 2)).alias("c")))
    rows = rows.select("lang", "phrase", F.col("n").alias("a"), "c.l", "c.r", "c.score")
    ranked = rows.selectExpr("*", "row_number() over (partition by lang order by score desc, a desc, phrase) rank").where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
