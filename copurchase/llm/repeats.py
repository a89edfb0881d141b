"""Removal of long byte strings that occur more than once in a corpus.

Suffix arrays of shards find the strings. What can repeat is brought together first:
every string of the given length is assigned to the place in it where a hash is
least, and equal strings have it at the same place. Neighbouring strings with the same
place form a run; only runs whose place looks alike somewhere else are sorted, those
that look alike in one shard, and of them only the parts whose strings share most of
their bytes with others. Where too many look alike (a passage that very many
documents share), one run stands for all equal ones, and those that are left are cut and
compared by what the strings of each piece share, until they are few or single strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.llm.storage import stored
from copurchase.llm.suffixes import common_prefixes, suffix_array

#: Bytes at the place that stands for a string, for strings of twice as many at least; a power of 2.
MARK = 32
#: Runs that may look alike in one shard, and bytes of a shard's suffix array.
CROWD, SHARD = 400, 1 << 20
#: Texts whose runs a task holds at once.
LOT = 256
#: Parts in which the strings of a run are looked at before they are sorted, and into which crowded ones are cut.
PARTS = 8
MIXER = np.uint64(0x9E3779B97F4A7C15)
RUN = "text_id binary, first int, last int, place int"


def mark_size(length: int) -> int:
    return min(MARK, 1 << (length // 2).bit_length() - 1)


def runs(text: bytes, length: int) -> np.ndarray:
    """First and last start of strings with one place, and the place; a row for each run."""
    n, mark = len(text) - length + 1, mark_size(length)
    if n < 1:
        return np.empty((0, 3), int)
    codes, size = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1
    power = MIXER
    while 2 * size <= mark:
        codes, size, power = codes[:-size] * power + codes[size:], 2 * size, power * power
    codes = codes * MIXER
    # The place is in the low bits, so that of equal hashes the first one is least.
    least = (codes ^ codes >> np.uint64(31)) & np.uint64(0xFFFFFFFF << 32) | np.arange(len(codes), dtype=np.uint64)
    width, reach = length - size + 1, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[:n], least[width - reach : width - reach + n])
    place = (least & np.uint64(0xFFFFFFFF)).astype(int)
    first = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1))
    return np.column_stack((first, np.concatenate((first[1:] - 1, [n - 1])), place[first]))


def part_marks(text: bytes, first: int, last: int, place: int, length: int) -> list[int]:
    """For each part of a run a hash of what all strings of the part share.

    Strings belong to a part by their distance from the place, so equal strings are in
    parts with one hash.
    """
    width, marks = -(-length // PARTS), []
    for part in range((place - last) // width, (place - first) // width + 1):
        shared = text[place - part * width : place - (part + 1) * width + 1 + length]
        marks.append(int.from_bytes(hashlib.blake2b(shared + b"%d" % part, digest_size=8).digest(), "little", signed=True))
    return marks


def narrowed(runs: DataFrame, length: int) -> DataFrame:
    """``runs`` from the first to the last part that has its ``parts`` hash in common with another.

    Runs are told apart by 64 bits; where two collide, both keep the parts of either.
    """
    width, run = -(-length // PARTS), F.xxhash64("text_id", "first").alias("run")
    parts = runs.select(run, F.expr(f"(place - last) div {width}").alias("from"), F.posexplode("parts").alias("k", "part")).select("run", "part", (F.col("from") + F.col("k")).alias("k"))
    again = parts.groupBy("part").count().where("count > 1").select("part")
    ends = parts.join(again, "part", "left_semi").groupBy("run").agg(F.min("k").alias("near"), F.max("k").alias("far"))
    met = runs.withColumn("run", run).join(ends, "run")
    met = met.withColumn("from", F.greatest("first", F.expr(f"place - (far + 1) * {width} + 1").cast("int"))).withColumn("to", F.least("last", F.expr(f"place - near * {width}").cast("int")))
    data = F.expr(f"substring(data, from - first + 1, to - from + {length})")
    return met.where(F.col("from") <= F.col("to")).select("text_id", F.col("from").alias("first"), F.col("to").alias("last"), "place", "key", data.alias("data"))


def matched(runs: DataFrame, by: str) -> DataFrame:
    """``runs`` that have the column ``by`` in common with another.

    They are ``repeated`` if another one is equal (has the same ``whole``, too). Of equal
    runs all strings repeat; one of them is ``compared``, for all, with those that differ.
    """
    kinds = runs.groupBy(by, "whole").agg(F.count("*").alias("n"), F.min(F.struct("text_id", "first")).alias("one"))
    common = stored(kinds.groupBy(by).agg(F.count("*").alias("kinds"), F.sum("n").alias("runs")).where("runs > 1").drop("runs"), "common")
    known = stored(kinds.join(common, by), "kinds")
    compared = (F.col("kinds") > 1) & (F.struct("text_id", "first") == F.col("one"))
    met = runs.join(known, [by, "whole"]).where((F.col("n") > 1) | (F.col("kinds") > 1))
    return met.withColumn("repeated", F.col("n") > 1).withColumn("compared", compared).drop("whole", "n", "kinds", "one")


def pieces(runs: DataFrame, width: int, length: int) -> DataFrame:
    """``runs`` cut where the distance from their place is a multiple of ``width``; keys also tell what all strings of a piece share."""
    part = F.explode(F.expr(f"sequence((place - last) div {width}, (place - first) div {width})")).alias("part")
    cut = runs.select("*", part).withColumn("from", F.greatest("first", F.expr(f"place - (part + 1) * {width} + 1"))).withColumn("to", F.least("last", F.expr(f"place - part * {width}")))
    data = F.expr(f"substring(data, from - first + 1, to - from + {length})")
    shared = F.expr(f"substring(data, place - part * {width} - first + 1, greatest(0, {length} - {width} + 1))")
    return cut.select("text_id", F.col("from").alias("first"), F.col("to").alias("last"), "place", F.unhex(F.md5(F.concat(F.col("key"), F.col("part").cast("string").cast("binary"), shared))).alias("key"), data.alias("data"))


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Starts in each text of strings of ``length`` that start elsewhere too."""
    sizes = np.array([len(t) + 1 for t in texts])
    # No byte of UTF-8 is 255, so all can move up by one; 1 parts the texts, 0 ends them.
    whole = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8) + np.uint8(1)
    whole[-1] = 0
    before, common = common_prefixes(whole, suffix_array(whole), max(sizes) + 8)
    starts = np.cumsum(sizes) - sizes
    room = np.repeat(starts + sizes - 1, sizes) - np.arange(len(whole)) >= length
    found = np.flatnonzero(room & (common >= length) & (before >= 0))
    again = np.zeros(len(whole), bool)
    again[found] = again[before[found]] = True
    again &= room
    return [np.flatnonzero(again[s : s + n]) for s, n in zip(starts, sizes)]


def remove_repeats(docs: DataFrame, length: int) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``, once every byte is removed that a string of ``length`` bytes covers
    which also starts anywhere else.

    ``spans`` lists what is removed (start and end, in bytes). Strings are judged on the
    input and do not cross documents. Null and empty texts have nothing to remove. Rows
    with equal texts are copies of each other, whatever their ids.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("text_id", F.unhex(F.sha2("text", 256)))
    texts = stored(rows.groupBy("text_id").agg(F.count("*").alias("copies"), F.first("text").alias("text")), "texts")

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = mark_size(length)
        digest = lambda data, n: hashlib.blake2b(data, digest_size=n).digest()
        for batch in batches:
            for k in range(0, len(batch), LOT):
                ids, parts, marks, wholes = [], [np.empty((0, 3), int)], [], []
                for text_id, data in zip(batch["text_id"][k : k + LOT], batch["text"][k : k + LOT]):
                    parts.append(found := runs(data, length))
                    ids += [text_id] * len(found)
                    for a, b, p in found.tolist():
                        marks.append(digest(data[p : p + size], 8))
                        wholes.append(digest(data[a : b + length] + b"%d" % (p - a), 12))
                first, last, place = np.concatenate(parts).T
                yield pd.DataFrame({"text_id": ids, "first": first, "last": last, "place": place, "mark": marks, "whole": wholes})

    # A text with copies is removed as a whole, and still matches others.
    marked = stored(texts.select("text_id", "text").mapInPandas(mark, f"{RUN}, mark binary, whole binary"), "runs")
    wanted = stored(matched(marked, "mark"), "wanted")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), LOT):
                rows = [
                    (row.text_id, r["first"], r["last"], r["place"], r["mark"], part_marks(row.text, r["first"], r["last"], r["place"], length), row.text[r["first"] : r["last"] + length])
                    for row in batch[k : k + LOT].itertuples()
                    for r in row.runs
                ]
                yield pd.DataFrame(rows, columns=["text_id", "first", "last", "place", "key", "parts", "data"])

    by_text = wanted.where("compared").groupBy("text_id").agg(F.collect_list(F.struct("first", "last", "place", "mark")).alias("runs"))
    alike = stored(texts.select("text_id", "text").join(by_text, "text_id").mapInPandas(cut, f"{RUN}, key binary, parts array<long>, data binary"), "alike")
    open_ = stored(narrowed(alike, length), "compared")

    # Groups that are small enough stay where they lie; only pieces of the others are written anew.
    calm, found, width = [], [wanted.where("repeated").select("text_id", "first", "last")], 1 << (length - 1).bit_length()
    sizes = open_.groupBy("key").count()
    while True:
        crowds = stored(sizes.where(F.col("count") > CROWD).select("key"), "crowds")
        calm.append(open_.join(crowds, "key", "left_anti"))
        if crowds.isEmpty():
            break
        whole = F.unhex(F.md5(F.concat((F.col("place") - F.col("first")).cast("string").cast("binary"), F.lit(b" "), "data")))
        crowded = stored(matched(open_.join(crowds, "key", "left_semi").withColumn("whole", whole), "key"), "crowded")
        found.append(crowded.where("repeated").select("text_id", "first", "last"))
        # Of width 1, what looks alike is one string.
        if width == 1:
            break
        width = max(1, width // PARTS)
        cuts = stored(pieces(crowded.where("compared"), width, length), "pieces")
        sizes = stored(cuts.groupBy("key").count().where("count > 1"), "sizes")
        open_ = cuts.join(sizes.select("key"), "key", "left_semi")
    open_ = reduce(DataFrame.unionByName, calm)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["key", "text_id", "first"])
        shard = (group["data"].map(len).cumsum() // SHARD).groupby(group["key"]).transform("first")
        again = []
        for _, part in group.groupby(shard):
            for text_id, first, starts in zip(part["text_id"], part["first"], repeated_starts(list(part["data"]), length)):
                again += [(text_id, first + a, first + b - 1) for a, b in joined([(s, s + 1) for s in starts.tolist()])]
        return pd.DataFrame(again, columns=["text_id", "first", "last"])

    size = open_.agg(F.sum(F.length("data"))).first()[0] or 0
    shards = max(1, size // (2 * SHARD) + 1)
    sorted_ = open_.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards))).groupBy("shard").applyInPandas(compare, "text_id binary, first int, last int")
    spans = reduce(DataFrame.union, found, sorted_).groupBy("text_id").agg(F.collect_list(F.struct("first", "last")).alias("found"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples():
                n = len(row.text)
                if row.copies > 1 and n >= length:
                    gone = [(0, n)]
                else:
                    gone = joined([(r["first"], r["last"] + length) for r in row.found]) if row.found is not None else []
                kept, at = hashlib.sha256(), 0
                for start, end in [*gone, (n, n)]:
                    kept.update(row.text[at:start])
                    at = end
                out.append((row.text_id, n, sum(b - a for a, b in gone), len(gone), kept.hexdigest(), ",".join(f"{a}:{b}" for a, b in gone)))
            yield pd.DataFrame(out, columns=["text_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    cleaned = texts.join(spans, "text_id", "left").mapInPandas(remove, "text_id binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans string")
    return rows.select("doc_id", "text_id").join(stored(cleaned, "cleaned"), "text_id").drop("text_id")
